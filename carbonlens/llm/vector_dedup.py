"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of sign flips and a fast Hadamard
transform) and hashed to its nearest signed axis. Three such hashes form a
bucket key, and each of the tables has rotations of its own. A vector also
enters the buckets in which one hash is replaced by its second-nearest axis.
Vectors that share a bucket are compared by their exact cosine.

A bucket is worked on in cells of two blocks of bounded size, so its size never
decides how much a task holds, and a pair counts in the first bucket it shares
only. Tasks return each vector's number of links and a spanning set of links
for the components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carbonlens.llm.components import connected_components
from carbonlens.llm.shared import runs, stored

TABLES, HASHES = 12, 3
BUCKETS_PER_TABLE = 1 + HASHES      # the nearest axes, and one second-nearest at a time
BLOCK = 1_000                       # vectors that a cell takes from either of its two blocks


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    length, step = rows.shape[1], 1
    while step < length:
        rows = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([rows[:, :, 0] + rows[:, :, 1], rows[:, :, 0] - rows[:, :, 1]], axis=2).reshape(len(rows), length)
        step *= 2
    return rows / np.sqrt(length)


def bucket_keys(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Keys of shape (vectors, tables, buckets per table)."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, keys = np.random.default_rng(seed), np.empty((len(vectors), TABLES, BUCKETS_PER_TABLE), np.int64)
    for table in range(TABLES):
        nearest, second = [], []
        for _ in range(HASHES):
            rotated = padded
            for _ in range(3):
                rotated = hadamard(rotated * random.choice([-1.0, 1.0], size))
            order = np.argpartition(-np.abs(rotated), 1, axis=1)[:, :2]
            strength = np.take_along_axis(np.abs(rotated), order, axis=1)
            order = np.where(strength[:, :1] >= strength[:, 1:], order, order[:, ::-1])
            axes = 2 * order + (np.take_along_axis(rotated, order, axis=1) < 0)
            nearest.append(axes[:, 0])
            second.append(axes[:, 1])
        for probe in range(BUCKETS_PER_TABLE):
            key = np.full(len(vectors), table, np.int64)
            for h in range(HASHES):
                key = key * (2 * size) + (second if probe == h + 1 else nearest)[h]
            keys[:, table, probe] = key
    return keys


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column("embedding").to_pylist()
        keys = np.empty((len(vectors), TABLES * BUCKETS_PER_TABLE), np.int64)
        lengths = np.array([len(v) for v in vectors])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys[rows] = bucket_keys(np.array([vectors[i] for i in rows], float)).reshape(len(rows), -1)
        offsets = pa.array(np.arange(len(vectors) + 1) * keys.shape[1], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["node", "keys"])


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions reaches by the given links."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        roots = roots[roots]
        if np.array_equal(before, roots):
            return roots


def _linked(least_cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["bucket", "i", "j"]):
            table = table.combine_chunks()
            cell = np.column_stack([table.column(c).to_numpy() for c in ("bucket", "i", "j")])
            cuts = np.flatnonzero(np.any(cell[1:] != cell[:-1], axis=1)) + 1
            nodes, copies, blocks = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(cell)]):
                if end - start > 1:
                    rows = table.slice(start, end - start)
                    found += cell_links(cell[start], nodes[start:end], copies[start:end], blocks[start:end],
                                        rows.column("embedding").to_pylist(), rows.column("keys").to_pylist(), least_cosine)
            if found:
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "n_links", "root"])
    return link


def cell_links(cell: np.ndarray, nodes: np.ndarray, copies: np.ndarray, blocks: np.ndarray,
               embeddings: list, keys: list, least_cosine: float) -> list[tuple[int, int, int]]:
    """(node, links first found here, smallest node reached here) of every linked node of one cell."""
    lengths, (bucket, i, j) = np.array([len(v) for v in embeddings]), cell
    counts, left, right = np.zeros(len(nodes), np.int64), [], []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        unit = np.array([embeddings[r] for r in rows], float)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        a, b = np.nonzero(np.triu(unit @ unit.T >= least_cosine, 1))
        across = np.ones(len(a), bool) if i == j else blocks[rows[a]] != blocks[rows[b]]
        left.append(rows[a[across]])
        right.append(rows[b[across]])
    left, right = np.concatenate(left), np.concatenate(right)
    if not len(left):
        return []
    own = np.array(keys).reshape(len(nodes), TABLES, BUCKETS_PER_TABLE)
    mine = int(np.argwhere(own[left[0]] == bucket)[0][0])
    new = np.ones(len(left), bool)
    for t in range(mine + 1):
        open_ = np.flatnonzero(new)
        one, other = own[left[open_], t], own[right[open_], t]
        common = np.where((one[:, :, None] == other[:, None, :]).any(axis=2), one, np.iinfo(np.int64).max).min(axis=1)
        new[open_] = common == (bucket if t == mine else np.iinfo(np.int64).max)
    left, right = left[new], right[new]
    np.add.at(counts, left, copies[right])
    np.add.at(counts, right, copies[left])
    order = np.argsort(nodes)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    roots = nodes[order][local_roots(len(nodes), place[left], place[right])][place]
    return [(int(nodes[r]), int(counts[r]), int(roots[r])) for r in np.flatnonzero(counts)]


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links and component of every vector.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``. Returns one row per input row: the id, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable
    by links, itself included) and ``kept`` (the id is the component's).

    Null, empty and zero vectors and those with null, NaN or infinite parts
    link with nothing; so do vectors of different lengths. Equal vectors, also
    rows that repeat an id, are linked with each other. Null ids link like any
    other. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.transform(vector_column, lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"))
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = stored(rows.select("id", F.when(sound, F.xxhash64("embedding")).alias("node"), "embedding"), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    keyed = stored(nodes.select("node", "embedding").mapInArrow(_keyed, "node long, keys array<long>"), "vector-keys")

    places = keyed.select("node", F.explode(F.array_distinct("keys")).alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    members = (places.join(shared, "bucket").withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "block"))
    cells = (members.join(keyed, "node").join(nodes.select("node", "embedding", "copies"), "node")
             .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j"))
    found = stored(cells.mapInArrow(_linked(least_cosine), "node long, n_links long, root long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = nodes.select("node", "first_id", "copies").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = placed.join(smallest, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(by_node, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"))
