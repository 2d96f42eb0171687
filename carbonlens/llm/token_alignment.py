"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers end a token before a space that follows a visible character, so
texts are cut there and each distinct piece of a block of documents is aligned
once. In a piece, ``merge_asof`` finds for every token start the other side's
token that covers it; both directions together give all overlapping tokens.

How often two ids overlap in the whole corpus is counted per block, summed by
Spark and sent back to the blocks in slices of bounded size, so neither texts
nor tokens are shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carbonlens.llm.shared import stored
from carbonlens.llm.tokens import byte_of_letter

BLOCK_CHARACTERS = 2_500_000    # texts that a task aligns together; a longer text is a block of its own
PIECES_PER_CALL = 5_000         # pieces that a tokenizer gets as one string
PAIRS_PER_SLICE = 2_000_000     # id pairs whose counts are broadcast at once, 24 bytes each in every Python worker
#: Blocks are rows of megabytes. Parquet would hold 100 of them before it looks at their size, and a reader takes a row group at once.
SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 10}
LONG_PIECE = 1_000              # characters; such a piece is encoded alone
PIECE = re.compile(r" [^ ]*(?:(?<=\s) +[^ ]*)*")
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SUMS = ["n_a", "n_b", "n_groups", "n_links"]
NO_LINKS = pd.DataFrame({"piece": np.empty(0, np.int64), "pair": np.empty(0, np.int64)})


class Aligner:
    """Tokens, groups and overlaps of pieces that start with a space."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        letters = byte_of_letter()
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i) if c in letters) for i in range(self.a.get_vocab_size())]
        special = self.a.get_added_tokens_decoder()
        self.quick = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            raw: i for i, raw in enumerate(self.a_bytes) if i not in special})
        self.b_bytes = [self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        for i in filter(self.b.is_byte, range(len(self.b_bytes))):
            self.b_bytes[i] = bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes)]
        # A group is written a1,a2|b1,b2 and followed by a semicolon.
        self.written = [f"{i}{end}" for side, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(side)) for end in ends]

    def encode(self, text: str, quick: bool) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of both sides for a text that starts with a space, and whether both spell it.

        ``quick`` merges A's vocabulary by its ids, with the same result in a
        quarter of the time, but cannot take very long runs of white space.
        """
        raw = text.encode("utf-8")
        if quick:  # merged from the text's own bytes, so that only their number can differ
            a = self.quick.encode_to_numpy(text).astype(np.int64)
            spelled = self.sizes[0][a].sum() == len(raw)
        else:
            a = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
            spelled = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == raw
        b = self.b.encode(text[1:]) if len(text) > 1 else [self.b.piece_to_id("▁")]
        return a, np.array(b, np.int64), bool(spelled) and b"".join(map(self.b_bytes.__getitem__, b)) == raw

    def align(self, pieces: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Counts, written groups and whether both sides spell it, for each piece; and the overlapping ids by piece."""
        alone = [p[-1].isspace() or len(p) > LONG_PIECE for p in pieces]  # white space at the end would join the next piece's space
        closed = [i for i, is_alone in enumerate(alone) if not is_alone]
        calls = [closed[i:i + PIECES_PER_CALL] for i in range(0, len(closed), PIECES_PER_CALL)]
        calls += [[i] for i, is_alone in enumerate(alone) if is_alone]
        rows, links = [], []
        while calls:
            call = calls.pop()
            texts = [pieces[i] for i in call]
            a, b, spelled = self.encode("".join(texts), not alone[call[0]])
            if spelled:
                counts, pairs = self._aligned(texts, a, b)
                rows.append(counts.set_index(np.array(call)))
                links.append(pairs.assign(piece=np.array(call)[pairs["piece"]]))
            elif len(call) > 1:
                calls += [call[:len(call) // 2], call[len(call) // 2:]]
            else:
                rows.append(pd.DataFrame({"spelled": False, "groups": "", **dict.fromkeys(SUMS, 0)}, index=call))
        return pd.concat(rows).sort_index(), pd.concat([NO_LINKS, *links]).sort_values("piece", kind="stable")

    def _aligned(self, texts: list[str], a: np.ndarray, b: np.ndarray) -> tuple[pd.DataFrame, pd.DataFrame]:
        borders = np.cumsum([len(t.encode("utf-8")) for t in texts])
        tokens = []
        for ids, sizes in zip((a, b), self.sizes):
            ends = np.cumsum(sizes[ids])
            starts = ends - sizes[ids]
            tokens.append(pd.DataFrame({"piece": np.searchsorted(borders, starts, "right"), "at": starts, "id": ids, "end": ends}))
        a, b = tokens
        # Each start lies in one token of the other side; starts that both share would be found twice.
        # Both sides start a token with each piece, so offsets alone tell the piece.
        from_a = pd.merge_asof(a, b[["at", "id"]], on="at", suffixes=("_a", "_b"))
        only_b = b[~np.isin(b["at"], a["at"], assume_unique=True)]
        from_b = pd.merge_asof(only_b, a[["at", "id"]], on="at", suffixes=("_b", "_a"))
        links = pd.concat([from_a[["piece", "id_a", "id_b"]], from_b[["piece", "id_a", "id_b"]]])
        pairs = pd.DataFrame({"piece": links["piece"], "pair": links["id_a"] * len(self.b_bytes) + links["id_b"]})

        shared_ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
        parts, keys = [], []
        for side, token in enumerate((a, b)):
            last = np.isin(token["end"], shared_ends)
            parts.append(2 * (token["id"].to_numpy() + side * len(self.a_bytes)) + last)
            keys.append(2 * np.searchsorted(shared_ends, token["end"]) + side)
        order = np.argsort(np.concatenate(keys), kind="stable")
        written = list(map(self.written.__getitem__, np.concatenate(parts)[order].tolist()))
        per_piece = lambda piece: np.bincount(piece, minlength=len(texts))
        n_a, n_b = per_piece(a["piece"]), per_piece(b["piece"])
        ends = np.cumsum(n_a + n_b).tolist()
        return pd.DataFrame({
            "spelled": True, "groups": ["".join(written[s:e])[:-1] for s, e in zip([0, *ends], ends)],
            "n_a": n_a, "n_b": n_b, "n_groups": per_piece(np.searchsorted(borders, shared_ends)), "n_links": per_piece(links["piece"])}), pairs


def aligned_block(aligner: Aligner, texts: list[str | None], keep_groups: bool) -> dict[str, list]:
    """Counts and digests of each text, and what the corpus-wide counts need of the block."""
    places: dict[str, int] = defaultdict(count().__next__)  # numbers pieces as they come
    cut = [np.array(list(map(places.__getitem__, PIECE.findall(f" {text}"))) if text else [], np.int32) for text in texts]
    out = {name: [] for name in (*SUMS, "digest", "groups")}
    if not places:
        none = {**dict.fromkeys(SUMS, 0), "digest": "", "groups": "" if keep_groups else None}
        return {name: [value] * len(texts) for name, value in none.items()} | {
            "pieces": b"", "sizes": [0] * len(texts), "links": b"", "link_sizes": b"", "pairs": [], "pair_counts": []}
    table, links = aligner.align(list(places))
    spelled, written, counts, kept = table["spelled"].to_numpy(), table["groups"].to_list(), table[SUMS].to_numpy(), []
    for pieces in cut:
        kept.append(pieces if spelled[pieces].all() else pieces[:0])
        groups = ";".join(map(written.__getitem__, kept[-1].tolist()))
        for name, value in zip(SUMS, counts[kept[-1]].sum(axis=0).tolist()):
            out[name].append(value)
        out["digest"].append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        out["groups"].append(groups if keep_groups else None)
    used, n_links = np.concatenate(kept), table["n_links"].to_numpy()
    pairs, of_link = np.unique(links["pair"].to_numpy(), return_inverse=True)
    times = np.repeat(np.bincount(used, minlength=len(table)), n_links)
    pack = lambda values: values.astype("<u4").tobytes()
    return out | {"pieces": pack(used), "sizes": list(map(len, kept)), "links": pack(of_link), "link_sizes": pack(n_links),
                  "pairs": pairs.tolist(), "pair_counts": np.bincount(of_link, times, len(pairs)).astype(np.int64).tolist()}


def _blocks(byte_tokenizer: str, piece_model: str, keep_groups: bool, names: list[str]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, ids, texts, held = Aligner(byte_tokenizer, piece_model), [], [], 0

        def block() -> pa.RecordBatch:
            found = aligned_block(aligner, texts, keep_groups) | {"id": pa.concat_arrays(ids)}
            return pa.RecordBatch.from_arrays([_one_list(found[n]) if isinstance(found[n], pa.Array) else pa.array([found[n]], TYPES[n]) for n in names], names)

        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                ids.append(batch.column("id").slice(row, 1))
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BLOCK_CHARACTERS:
                    yield block()
                    ids, texts, held = [], [], 0
        if texts:
            yield block()
    return align


TYPES = {**{n: pa.list_(pa.int64()) for n in (*SUMS, "sizes", "pairs", "pair_counts")},
         **{n: pa.list_(pa.string()) for n in ("digest", "groups")}, **{n: pa.binary() for n in ("pieces", "links", "link_sizes")}}


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _summed(known):
    """Adds up, for each document of a block, the counts of the pairs that the broadcast slice holds."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                own, sizes = row["pairs"].values.to_numpy(), row["sizes"].values.to_numpy()
                values = np.zeros((2, len(own) + 1), np.int64)
                if len(own) and len(pairs):
                    at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                    values[:, :-1] = np.where(pairs[at] == own, [counts[at], best[at]], 0)
                unpack = lambda name: np.frombuffer(row[name].as_py(), "<u4").astype(np.int64)
                by_piece = _sums_of_runs(values[:, unpack("links")], unpack("link_sizes"))
                by_document = _sums_of_runs(by_piece[:, unpack("pieces")], sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"].as_py()] * len(sizes), pa.int64()), pa.array(np.arange(len(sizes))), *map(pa.array, by_document)],
                    ["block", "place", "count_sum", "n_best"])
    return add


def _sums_of_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of columns; a run may be empty."""
    before = np.concatenate([np.zeros((len(values), 1), np.int64), np.cumsum(values, axis=1)], axis=1)
    ends = np.cumsum(sizes)
    return before[:, ends] - before[:, ends - sizes]


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id",
                 text_column: str = "text", keep_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a piece model (B) cover each whole text.

    ``byte_tokenizer`` and ``piece_model`` are paths of a byte-level BPE file
    whose ids follow its merges and of a sentencepiece model. Both read the text with one space before it; strings
    of special tokens are plain text. Returns one row per input row:

    * the id, ``n_a`` and ``n_b``: tokens of either side;
    * ``n_groups``: parts between neighbouring offsets where both sides end a token;
    * ``n_links``: pairs of an A and a B token that share bytes;
    * ``n_best``: links whose two ids overlap as often in all documents as any
      A id does with that B id; ``count_sum``: how often, summed over the links;
    * ``groups_sha256``: digest of the groups, written ``a1,a2|b1;a3|b2,b3``; with
      ``keep_groups``, ``groups`` holds them as text.

    Null and empty texts, and those that a side cannot spell exactly, have no
    tokens: zeros and an empty digest. Repeated rows count as often as they
    occur. Null ids are kept; other columns are ignored; an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", *TYPES]
    lists = {"digest": "array<string>", "groups": "array<string>", "pieces": "binary", "links": "binary", "link_sizes": "binary"}
    schema = ", ".join(f"{n} {lists.get(n, 'array<long>')}" for n in TYPES)
    id_type = documents.schema["id"].dataType.simpleString()
    aligned = documents.mapInArrow(_blocks(byte_tokenizer, piece_model, keep_groups, names), f"id array<{id_type}>, {schema}")
    blocks = stored(aligned.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks", SMALL_ROW_GROUPS)

    in_blocks = blocks.select(F.explode(F.arrays_zip("pairs", "pair_counts")).alias("p")).select("p.pairs", "p.pair_counts")
    totals = stored(in_blocks.groupBy("pairs").agg(F.sum("pair_counts").alias("count")).where("count > 0")
                    .withColumn("b", F.col("pairs") % _pieces_of(piece_model)), "pair-counts")
    highest = F.broadcast(totals.groupBy("b").agg(F.max("count").alias("highest")))  # at most one row per id of B's vocabulary
    judged = totals.join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))

    slices, sums = max(1, -(-totals.count() // PAIRS_PER_SLICE)), None
    for number in range(slices):
        part = judged.where(F.pmod(F.xxhash64("pairs"), F.lit(slices)) == number).toArrow()
        known = np.array([part.column(c).to_numpy() for c in ("pairs", "count", "best")]).reshape(3, -1)
        known = spark.sparkContext.broadcast(known[:, np.argsort(known[0])])
        found = blocks.select("block", "pairs", "sizes", "pieces", "links", "link_sizes").mapInArrow(
            _summed(known), "block long, place long, count_sum long, n_best long")
        sums = found if sums is None else sums.union(found)
    sums = sums.groupBy("block", "place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    rows = blocks.select("block", F.posexplode(F.arrays_zip("id", *SUMS, "digest", "groups")).alias("place", "d"))
    return rows.join(sums, ["block", "place"]).select(
        F.col("d.id").alias(id_column), *(f"d.{n}" for n in SUMS), "n_best", "count_sum", F.col("d.digest").alias("groups_sha256"),
        *([F.col("d.groups")] if keep_groups else []))


def _pieces_of(piece_model: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
