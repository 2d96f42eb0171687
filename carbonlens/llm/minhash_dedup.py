"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles. Each set gets 384
minima: the first 96 form 24 bands that propose candidates, and the lowest
two bits of all of them are packed into twelve 64-bit integers. The agreement
of two packed signatures, corrected for the bits that agree by chance,
estimates their similarity; candidates above the estimate's floor are then
confirmed on the full sets.

Groups of copies are linked without listing their pairs:

* documents with equal sets are one node from the start;
* in each band bucket the most central member is the hub, and every node
  first confirms only its most similar hub, which joins most of a group;
* after that, only nodes outside their hub's component are compared with the
  other members of their buckets, each pair in one bucket only. A bucket is
  compared in cells of two blocks of bounded size, and a cell returns at most
  one link per node: those that join groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carbonlens.llm.components import connected_components
from carbonlens.llm.shared import runs, stored
from carbonlens.llm.vector_dedup import local_roots

BANDS, BAND_ROWS, MINIMA = 24, 4, 384
LANES = 32                      # two-bit lanes in a 64-bit integer
BLOCK_BYTES = 16_000_000        # full sets that a comparing task holds from either of its two blocks
_random = np.random.default_rng(20_240)
POSITION_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
MINIMUM_FACTORS = _random.integers(1, 2**31, MINIMA, dtype=np.uint32) | np.uint32(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A to Z count as lower case. A text with fewer than ``width`` words is one
    shingle; null or a text without words gives an empty set.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array(list(map(xxh3_64_intdigest, words)), np.uint64)
    count = max(1, len(words) - width + 1)
    total = np.full(count, min(width, len(words)), np.uint64)
    for place in range(min(width, len(words))):
        total += mixed(hashes[place:place + count]) * POSITION_FACTORS[place]
    return np.unique(mixed(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(low, (MINIMUM_FACTORS[:, None] * short[start:start + 512]).min(axis=1), out=low)
    return low


def signature(shingles: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Digest of the whole set, band keys, packed two-bit lanes."""
    from xxhash import xxh3_64_intdigest

    low = minima(shingles)
    rows = mixed(low[:BANDS * BAND_ROWS].astype(np.uint64)).reshape(BANDS, BAND_ROWS)
    keys = mixed((rows * POSITION_FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    bits = mixed(low.astype(np.uint64)).reshape(-1, LANES) & np.uint64(3)
    packed = np.bitwise_or.reduce(bits << (np.uint64(2) * np.arange(LANES, dtype=np.uint64)), axis=1)
    digest = np.array([xxh3_64_intdigest(shingles.tobytes())], np.uint64).view(np.int64)[0]
    return int(digest), keys.view(np.int64), packed.view(np.int64)


def _signed(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, lanes = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                digest, key, lane = signature(shingles) if len(shingles) else (None, None, None)
                sizes.append(len(shingles))
                digests.append(digest)
                keys.append(key)
                lanes.append(lane)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(lanes, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "bands", "lanes"])
    return sign


def _full_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            digests = [signature_digest(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["node", "shingles"])
    return sets


def signature_digest(shingles: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return int(np.array([xxh3_64_intdigest(shingles.tobytes())], np.uint64).view(np.int64)[0])


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity from two arrays of packed lanes; a quarter of unequal lanes agree by chance."""
    unequal = F.lit(0)
    for i in range(MINIMA // LANES):
        differ = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        unequal = unequal + F.bit_count(differ.bitwiseOR(F.shiftright(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return F.lit(1.0) - unequal / F.lit(MINIMA * 0.75)


def estimate_floor(threshold: float) -> float:
    """Five standard deviations below the threshold, which hardly any pair at the threshold misses; full sets decide on the rest."""
    agree = threshold + (1 - threshold) / 4
    return threshold - 5 * (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75


def _confirm(percent: int):
    def confirm(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        known = {node: np.frombuffer(raw, np.uint64) for node, raw in zip(sets["node"], sets["shingles"])}
        linked = []
        for a, b in zip(pairs["a"], pairs["b"]):
            left, right = known[a], known[b]
            if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
                linked.append(False)
                continue
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * both >= percent * (len(left) + len(right) - both))
        return pairs.loc[linked, ["a", "b"]]
    return confirm


def confirmed(pairs: DataFrame, sets: DataFrame, blocks: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity.

    Nodes fall into blocks, and a task confirms the pairs between two blocks:
    a set travels once per block pair in which it has a candidate, not once
    per candidate.
    """
    pairs = stored(pairs.select("a", "b", F.pmod("a", F.lit(blocks)).alias("i"), F.pmod("b", F.lit(blocks)).alias("j")), "pairs")
    sides = [pairs.select(F.col("i").alias("k"), F.col("j").alias("l"), F.col(side).alias("node")).distinct() for side in "ab"]
    needed = sides[0].union(sides[1]).distinct().join(sets, "node")
    return pairs.groupBy("i", "j").cogroup(needed.groupBy("k", "l")).applyInPandas(_confirm(percent), "a long, b long")


def _cells(rows: DataFrame) -> DataFrame:
    """Each row in every cell of its bucket that its block takes part in, sorted by cell."""
    blocks = rows.groupBy("bucket").agg(F.ceil(F.sum(8 * F.col("n_shingles")) / BLOCK_BYTES).alias("blocks"))
    dealt = (rows.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    cells = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "node", "block", "component", "outside", "bands", "lanes")
    return cells.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in runs(batches, ["bucket", "i", "j"]):
        cell = np.column_stack([table.column(c).to_numpy() for c in ("bucket", "i", "j")])
        cuts = np.flatnonzero(np.any(cell[1:] != cell[:-1], axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(cell)]):
            if end - start > 1:
                yield table.slice(start, end - start).combine_chunks()


def candidates(cell: pa.Table, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a cell whose estimated similarity calls for a comparison of the full sets.

    One of the two is outside its hub's component, the two are in different
    components and in the cell's two blocks, and this is their first bucket.
    """
    bucket, i, j = (cell.column(c)[0].as_py() for c in ("bucket", "i", "j"))
    component, outside, block = (cell.column(c).to_numpy() for c in ("component", "outside", "block"))
    lists = lambda name: cell.column(name).combine_chunks().flatten().to_numpy().reshape(len(component), -1)
    lanes, bands, low = lists("lanes").view(np.uint64), lists("bands"), np.uint64(0x5555555555555555)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for row in np.flatnonzero(outside):
        differ = lanes[row] ^ lanes
        unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & low).sum(axis=1, dtype=np.int64)
        open_ = (unequal <= (1 - floor) * MINIMA * 0.75) & (component != component[row]) & (~outside | (np.arange(len(outside)) > row))
        others = np.flatnonzero(open_ & (True if i == j else block != block[row]))
        first = np.where(bands[others] == bands[row], bands[others], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        others = others[first == bucket]
        found.append((np.full(len(others), row), others))
    return tuple(map(np.concatenate, zip(*found)))


def _with_candidates(floor: float):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            rows = np.unique(np.concatenate(candidates(cell, floor)))
            if len(rows):
                yield from cell.take(pa.array(rows)).combine_chunks().to_batches()
    return pick


def _joined(floor: float, percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            left, right = candidates(cell, floor)
            sets = [np.frombuffer(raw.as_buffer(), np.uint64) for raw in cell.column("shingles")]
            sizes = np.array(list(map(len, sets)))
            starts, (known, places) = np.cumsum(sizes) - sizes, np.unique(np.concatenate(sets), return_inverse=True)
            own, linked = np.zeros(len(known), bool), np.zeros(len(left), bool)
            for row in np.unique(left):
                mine = places[starts[row]:starts[row] + sizes[row]]
                own[mine] = True
                both = np.add.reduceat(own[places], starts, dtype=np.int64)
                own[mine] = False
                pairs = np.flatnonzero(left == row)
                common = both[right[pairs]]
                linked[pairs] = 100 * common >= percent * (sizes[row] + sizes[right[pairs]] - common)
            roots = local_roots(len(sets), left[linked], right[linked])
            nodes, rows = cell.column("node").to_numpy(), np.flatnonzero(roots != np.arange(len(sets)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(nodes[roots[rows]])], ["a", "b"])
    return join


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Returns one row per input
    row: the id, ``n_shingles``, ``component_id`` (smallest id reachable by
    links, itself included), ``kept`` (the id is the component's) and
    ``content`` (digest of the set; null without words).

    Null or wordless texts have an empty set, link with nothing and are kept.
    Repeated rows are documents of their own with equal results. A null id
    links like any other and is kept only where its whole component has no id.
    Other columns are ignored; an empty table gives an empty result.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(documents.mapInArrow(
        _signed(width), f"id {documents.schema['id'].dataType.simpleString()}, n_shingles long, node long, bands array<long>, lanes array<long>"), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.first("lanes").alias("lanes"), F.first("n_shingles").alias("n_shingles"))

    in_bands = signed.where("node is not null").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(in_bands.join(shared, "bucket"), "band-members")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    active = stored(nodes.join(central, "node"), "candidates")
    blocks = 1 + (active.agg(F.sum("n_shingles")).first()[0] or 0) * 8 // BLOCK_BYTES
    texts = documents.join(active.select(F.col("first_id")).distinct(), F.col("id").eqNullSafe(F.col("first_id"))).select("text")
    sets = stored(texts.mapInArrow(_full_sets(width), "node long, shingles binary").join(active.select("node"), "node", "left_semi")
                  .dropDuplicates(["node"]), "shingles")

    floor = estimate_floor(percent / 100)
    ranked = members.join(active.select("node", "weight"), "node")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    lanes = active.select("node", "lanes")
    spokes = (members.join(hubs, "bucket").where("node <> hub").select("node", "hub").distinct()
              .join(lanes, "node").join(lanes.select(F.col("node").alias("hub"), F.col("lanes").alias("hub_lanes")), "hub")
              .withColumn("similar", estimated_similarity(F.col("lanes"), F.col("hub_lanes"))).where(F.col("similar") >= floor))
    nearest = spokes.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("similar", "hub"))["hub"].alias("b"))
    first_links = stored(confirmed(nearest, sets, blocks, percent), "links")

    joined = connected_components(first_links)
    placed = stored(active.join(joined, "node", "left").select(
        "node", "bands", "lanes", "n_shingles", F.coalesce("component", "node").alias("component")), "placed")
    places = placed.select("node", "component")
    outside = (members.join(hubs, "bucket").join(places, "node")
               .join(places.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub")
               .select("bucket", "node", (F.col("component") != F.col("hub_component")).alias("outside")))
    open_buckets = outside.where("outside").select("bucket").distinct()
    rest = _cells(outside.join(open_buckets, "bucket", "left_semi").join(placed, "node"))
    cell = "bucket long, i long, j long, node long, block long, component long, outside boolean, bands array<long>, lanes array<long>"
    close = stored(rest.mapInArrow(_with_candidates(floor), cell), "open-cells")
    full = close.join(sets, "node").select(*close.columns, "shingles").repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    links = first_links.union(full.mapInArrow(_joined(floor, percent), "a long, b long"))

    component = connected_components(links).join(nodes.select("node", "first_id"), "node")
    smallest = component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = (nodes.select("node", "first_id").join(component.select("node", "component"), "node", "left")
               .join(smallest, "component", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id")))
    result = signed.select("id", "n_shingles", "node").join(by_node, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", own.alias("component_id"),
                         F.col("id").eqNullSafe(own).alias("kept"), F.col("node").alias("content"))
