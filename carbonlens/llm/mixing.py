"""Mixing document sources to target weights.

Documents are grouped by the set of sources they belong to. A minimum-cost
flow decides how many words each group gives to each source: every further
pass over a group costs more than the one before, so words are repeated only
where a source needs it. Seeded hashes then decide which documents supply
them. Sources, targets and groups stay in Spark tables, so there may be as many
of them as a corpus has web hosts. Only sources that share documents need the
flow; each set of such sources is routed in a task of its own.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from carbonlens.llm.components import connected_components
from carbonlens.llm.shared import stored, word_count
from carbonlens.operators.scan import number_within


def weighted_targets(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Add ``target``: ``share`` of all words split by ``weight``, no source above ``most_passes`` times its ``size``.

    What a full source cannot take is shared again by weight among the others,
    until no target is above its limit. Each round is one aggregate of the
    table; it raises the words per unit of weight that the open sources get.
    """
    limit, level, full_before = F.col("size") * most_passes, 0.0, None
    while True:
        full = limit < F.lit(level) * F.col("weight")
        found = sources.agg(F.count_if(full).alias("full"), F.sum("size").alias("size"), F.sum(F.when(full, limit)).alias("filled"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if found["full"] == full_before:
            return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))
        full_before = found["full"]
        level = (share * found["size"] - (found["filled"] or 0)) / found["open"] if found["open"] else math.inf


def route(groups: list[tuple[tuple[str, ...], int]], targets: dict[str, float], most_passes: int) -> list[int]:
    """Words that each group supplies in the cheapest flow that fills the targets as far as possible.

    ``groups`` has each group's sources and size. Pass p over a group costs p
    per word. Augments along cheapest paths from the sources' open demand,
    which may move words of a shared group from one source to another. A path
    is found in a time that depends on the number of sources, not of groups.
    """
    demand = {s: round(t) for s, t in sorted(targets.items())}
    taken = [0] * len(groups)
    given: dict[tuple[int, str], int] = defaultdict(int)
    # Per source: its groups by their next pass, and the groups of it that serve another source.
    room: dict[str, list[tuple[int, int]]] = {s: [] for s in demand}
    lent: dict[str, dict[str, dict[int, None]]] = {s: defaultdict(dict) for s in demand}
    for g, (sources, size) in enumerate(groups):
        for source in sources if size else ():
            room[source].append((1, g))  # in order, so already a heap

    def next_pass(source: str) -> tuple[int, int] | None:
        """The source's group with the cheapest next pass; passes noted earlier may have been used since."""
        heap = room[source]
        while heap:
            noted, g = heap[0]
            current = taken[g] // groups[g][1] + 1
            if current > most_passes:
                heapq.heappop(heap)
            elif current > noted:
                heapq.heapreplace(heap, (current, g))
            else:
                return heap[0]
        return None

    def cheapest(start: str) -> tuple[int, list[tuple[int, str]]] | None:
        """A group with room, and the (group, source) steps that lead to it."""
        came: dict[str, list[tuple[int, str]]] = {start: []}
        queue, best = deque([start]), None
        while queue:
            source = queue.popleft()
            if free := next_pass(source):
                found = (free[0], len(came[source]), free[1])
                if best is None or found < best[0]:
                    best = found, [*came[source], (free[1], source)]
            for other, through in lent[source].items():
                if through and other not in came:
                    came[other] = [*came[source], (next(iter(through)), source)]
                    queue.append(other)
        return best and (best[0][2], best[1])

    def give(g: int, receiver: str, amount: int) -> None:
        given[g, receiver] += amount
        for source in groups[g][0]:
            if source != receiver and given[g, receiver]:
                lent[source][receiver][g] = None
            elif source != receiver:
                lent[source][receiver].pop(g, None)

    for source in demand:
        while demand[source] and (found := cheapest(source)):
            last, steps = found
            size = groups[last][1]
            amount = min(demand[source], size - taken[last] % size)
            for (g, _), (_, follower) in zip(steps, steps[1:]):
                amount = min(amount, given[g, follower])
            for i, (g, receiver) in enumerate(steps):
                give(g, receiver, amount)
                if i + 1 < len(steps):
                    give(g, steps[i + 1][1], -amount)
            taken[last] += amount
            demand[source] -= amount
    return taken


def supplies(groups: DataFrame, weight_cycle: tuple[float, ...], share: float, most_passes: int) -> DataFrame:
    """What each group of documents supplies, from its ``sources`` and ``size``.

    Adds ``source_size`` and ``target``, summed over the group's sources, and
    ``given``. A source that shares no document with another one fills its own
    target. The others are routed by ``route``, one task for each set of
    sources that documents connect; it holds one row for each combination of
    these sources that occurs.
    """
    member = groups.select("group", F.explode("sources").alias("source"), F.col("size").alias("words"))
    sizes = number_within(member.groupBy("source").agg(F.sum("words").alias("size")), [], ["source"], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    weighted = stored(sizes.withColumn("weight", F.get(cycle, (F.col("place") - 1) % len(weight_cycle))), "sources")
    links = groups.where(F.size("sources") > 1).select(F.get("sources", F.lit(0)).alias("a"), F.explode("sources").alias("b"))
    sets = connected_components(links).withColumnRenamed("node", "source")
    targets = weighted_targets(weighted, share, most_passes).join(sets, "source", "left")
    of_group = member.join(targets, "source").groupBy("group").agg(
        F.sum("size").alias("source_size"), F.sum("target").alias("target"), F.min("component").alias("component"),
        F.collect_list(F.struct("source", "target")).alias("targets"))
    planned = stored(groups.join(of_group, "group", "left"), "groups")

    def routed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group", ignore_index=True)
        wanted = {t["source"]: t["target"] for targets in rows["targets"] for t in targets}
        rows["given"] = route([(tuple(s), int(n)) for s, n in zip(rows["sources"], rows["size"])], wanted, most_passes)
        return rows[["group", "size", "source_size", "target", "given"]]

    alone = planned.where("component is null").select(
        "group", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(F.round("target").cast("long"), F.lit(0)).alias("given"))
    shared = planned.where("component is not null").groupBy("component").applyInPandas(
        routed, "group string, size long, source_size long, target double, given long")
    return alone.unionByName(shared)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as keep it apart from the columns of ``df``."""
    longest = max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]


def mix_sources(documents: DataFrame, sources: Column, weight_cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most_passes: int = 2, seed: int = 11, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add to each document how many of its words the mix takes.

    ``sources`` gives the array of sources that a document belongs to; a null
    element is a source of its own. Sources in code-point order, null last,
    have the weights of ``weight_cycle`` in turn and share ``share`` times all
    words; a source's target is at most ``most_passes`` times its size.

    Adds ``size`` (words), ``source_size`` and ``target`` (sums over the
    document's sources) and ``taken``: whole passes, and for the one document
    of a group on which the group's supply ends, the words still missing.
    Documents are taken in the order of a seeded hash of their id and text, so
    reruns agree and documents that share an id, or have none, are taken one by
    one; only exact copies share what falls to them, by size.

    Null or wordless texts have size 0 and are never taken. A document without
    any source is not taken. Input columns with the names of the new ones are
    replaced, all others stay; an empty table gives an empty result.
    """
    mix, key, plan = unused_names(documents, "mix", "key", "plan")
    named = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))))
    documents = documents.withColumn(mix, F.struct(
        F.coalesce(F.to_json(named), F.lit("[]")).alias("group"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.col(id_column).cast("string"), F.col(text_column), F.lit(seed)).alias("order")))
    slim = stored(documents.select(named.alias("sources"), f"{mix}.*"), "sizes")
    groups = stored(slim.groupBy("group").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "groups")
    supply = stored(supplies(groups, weight_cycle, share, most_passes).selectExpr(
        "group", "source_size", "target", "given div greatest(size, 1) as passes", "given % greatest(size, 1) as rest"), "supplies")

    # The order at which a group's last, partial pass ends: first the slice of hashes, then the hash in it.
    # The small tables are stored, so that Spark knows their sizes and broadcasts those that are small enough.
    slice_ = F.shiftright("order", 48)
    ends_here = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    slices = slim.groupBy("group", slice_.alias("slice")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("group").orderBy("slice")) - F.col("words")
    cut = stored(slices.withColumn("before", before).join(supply, "group").where(ends_here).select("group", "slice", "before", "rest"), "cuts")
    before = F.col("before") + F.sum("words").over(Window.partitionBy("group").orderBy("order")) - F.col("words")
    last = (slim.join(cut, "group").where(slice_ == F.col("slice")).groupBy("group", "order", "before", "rest").agg(F.sum("size").alias("words"))
            .withColumn("before", before).where(ends_here)
            .select("group", F.col("order").alias("last"), (F.col("rest") - F.col("before")).alias("last_words"), F.col("words").alias("last_size")))
    ends = stored(supply.join(last, "group", "left"), "ends").select(F.col("group").alias(key), F.struct("*").alias(plan))

    size, order = F.col(f"{mix}.size"), F.col(f"{mix}.order")
    partial = (F.when(order < F.col(f"{plan}.last"), size)
               .when(order == F.col(f"{plan}.last"), F.expr(f"{mix}.size * {plan}.last_words div {plan}.last_size")).otherwise(0))
    return documents.join(ends, F.col(f"{mix}.group") == F.col(key)).withColumns({
        "size": size, "source_size": F.col(f"{plan}.source_size"), "target": F.col(f"{plan}.target"),
        "taken": (F.col(f"{plan}.passes") * size + F.coalesce(partial, F.lit(0))).cast("long")}).drop(mix, key, plan)
