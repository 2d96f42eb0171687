"""Token alignment, prefix tries and repeated passages against brute force.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonlens.llm import prefix_trie as trie
from carbonlens.llm import repeated_spans, token_alignment
from carbonlens.llm.repeated_spans import without_repeats
from carbonlens.llm.tokens import tokenizer_path

BITS = ["a", "the", " ", "  ", "\n", "\t", "<|endoftext|>", "</s>", "é", "日本", "▁", "'s", "1", "23", ".", "☃", "😀", "́", "\x1c",
        "\x85", "foo", " x", "　", "\r\n", "<0x0A>", "\x00", "ﬁ"]


@pytest.mark.parametrize("slice_pairs", [8_000_000, 300])
def test_alignment_matches_brute_force(spark, monkeypatch, slice_pairs):
    """Ids come from the two libraries on whole texts; overlaps from comparing all tokens of a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "PAIRS_PER_SLICE", slice_pairs)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    one, other = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    tables = token_alignment.Aligner(*paths)
    chance = random.Random(3)
    texts = ["".join(chance.choices(BITS, k=chance.randint(0, 25))) for _ in range(600)] + [None, "", " ", "a ", " " * 5000, "the cat " * 300]
    expected, linked, counts = [], [], Counter()
    for text in texts:
        spans = []
        for ids, table in ((one.encode(f" {text}", add_special_tokens=False).ids, tables.a_bytes), (other.encode(text or ""), tables.b_bytes)):
            at, own = 0, []
            for i in ids if text else ():
                own.append((at, at + len(table[i]), i))
                at = own[-1][1]
            spans.append(own if b"".join(table[i] for i in ids) == f" {text}".encode() else None)
        a, b = spans if None not in spans else ([], [])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, at = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(x[2]) for x in side if at < x[1] <= end) for side in (a, b)))
            at = end
        counts.update(links)
        linked.append(links)
        expected.append((len(a), len(b), len(groups), len(links), ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    found = token_alignment.align_tokens(rows, *paths, keep_groups=True).orderBy("doc_id").collect()
    for row, want, links in zip(found, expected, linked, strict=True):
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"]) == want
        assert row["groups_sha256"] == (hashlib.sha256(want[4].encode()).hexdigest() if want[4] else "")
        assert (row["n_best"], row["count_sum"]) == (sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))


def test_aligned_blocks_are_stored_in_small_row_groups(spark, monkeypatch):
    """Blocks are large rows, so a file of many must not be buffered, or read, as one."""
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", 100_000)
    monkeypatch.setitem(token_alignment.SMALL_ROW_GROUPS, "parquet.block.size", 1 << 20)
    folders, stored = [], token_alignment.stored

    def watched(*arguments):
        folders.append(stored(*arguments))
        return folders[-1]

    monkeypatch.setattr(token_alignment, "stored", watched)
    chance = random.Random(6)
    rows = [(i, " ".join("".join(chance.choices("etaoinsh", k=6)) for _ in range(15_000))) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = token_alignment.align_tokens(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert found.where("n_links > 0").count() == 40
    sizes = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in folders[0].inputFiles()]
    groups = [meta.row_group(i) for meta in sizes for i in range(meta.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 40 and max(group.num_rows for group in groups) <= 12


@pytest.mark.parametrize("shard_paths", [100_000, 7])
def test_trie_matches_brute_force(spark, monkeypatch, shard_paths):
    monkeypatch.setattr(trie, "SHARD_PATHS", shard_paths)
    chance = random.Random(4)
    turns = lambda: [(chance.choice(["user", None, ""]), chance.choice(["one two", "three", None, "", " \n"])) for _ in range(chance.choice([0, 1, 2, 3, 6]))]
    rows = [(i, turns(), "x") for i in range(300)] + [(i, [("user", "same for all")] * 3, "x") for i in range(300, 500)]
    rows += [(7, rows[7][1], "y"), (600, None, "x"), (601, [("user", "long")] * 80, "x"), (602, [("user", "long")] * 90, "x"), (None, [], "x")]
    nodes: dict[tuple, list[int]] = {}
    whole = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns, _ in rows if i is not None]
    for i, path in whole:
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(i)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(nodes[path]) - 1) * len(path[-1][1].split())
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    ends = {path: ",".join(map(str, sorted(i for i, own in whole if own == path))) for path in nodes}
    expected = [(min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
                for p, m in nodes.items()]
    found = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, first string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("window", [5, 12, 50])
def test_repeated_passages_match_brute_force(spark, window):
    chance = random.Random(window)
    letters = "ab" if window == 50 else "abcdefgh"
    sources = [[chance.choice(letters) for _ in range(300)] for _ in range(6)]
    rows: list[tuple] = []
    for i in range(250):
        words = []
        for _ in range(chance.randint(0, 5)):
            start = chance.randrange(300)
            words += chance.choice(sources)[start:start + chance.randint(1, 3 * window)] + [str(chance.random())] * chance.randint(0, 2)
        rows.append((chance.choice([None, i, i, i, i // 2]), "\x0b ".join(words) if chance.random() < 0.97 else None))
    rows += rows[:5]
    first: dict[tuple, int] = {}
    for i, text in rows:
        words = (text or "").split()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start:start + window])
            if i is not None:
                first[passage] = min(first.get(passage, i), i)
    expected = []
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for start in range(len(words) - window + 1):
            earliest = first.get(tuple(words[start:start + window]))
            if earliest is not None and (i is None or earliest < i):
                gone.update(range(start, start + window))
        expected.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    found = without_repeats(spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, spans long"), window)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert any(row[2] for row in expected)


def test_rows_of_many_texts_are_returned_together(monkeypatch):
    """Small and large chunks hold the same rows; short, null and repeated texts are among them."""
    texts = [None, "", "a b", *[" ".join("abcdefgh"[i % 3:i % 8 + 1]) for i in range(60)]]
    batch = pa.RecordBatch.from_pydict({"id": [None, *range(1, len(texts))], "content": [*range(len(texts))], "text": pa.array(texts, pa.string())})
    whole = list(repeated_spans._blocks(3)(iter([batch])))
    blocks = whole[0].to_pylist()
    starts = {b["content"]: [c["start"] for c in blocks if c["content"] == b["content"]] for b in blocks}
    listed = batch.take(pa.array(list(starts))).append_column("starts", pa.array(list(starts.values()), pa.list_(pa.int64())))
    windows = list(repeated_spans._windows(3)(iter([listed])))
    assert len(whole) == len(windows) == 1
    assert [(w["content"], w["start"]) for w in windows[0].to_pylist()] == [(i, at) for i, t in enumerate(texts) for at in range(len((t or "").split()) - 2)]
    monkeypatch.setattr(repeated_spans, "CHUNK", 7)
    for found, made, given in ((whole, repeated_spans._blocks(3), batch), (windows, repeated_spans._windows(3), listed)):
        parts = list(made(iter([given])))
        assert len(parts) > 1 and pa.Table.from_batches(parts).to_pylist() == found[0].to_pylist()


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    conversations = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    aligned = token_alignment.align_tokens(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert [df.count() for df in (aligned, trie.prefix_trie(conversations), without_repeats(documents))] == [0, 0, 0]
