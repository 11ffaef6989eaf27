"""Mixing document sources to target weights.

Documents that belong to the same sources form one supply. A minimum-cost flow
sends words from these supplies to the sources' targets; taking a supply once
is free and every repetition costs more than the one before, so documents repeat
only where fresh ones run out. Seeded document choice then takes what the flow
asks of each supply.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored

SLICES = 65536        # of each supply's seeded order; only one of them is sorted by document


def source_targets(sizes: dict, weights: dict, total: float, most: int = 3) -> dict:
    """Words that each source should give. Sources share ``total`` by weight; none
    gives more than ``most`` times its size, and the others share the excess."""
    targets, open_ = {}, {s for s in sizes if weights[s] > 0}
    while open_:
        share = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_} | {s: 0.0 for s in sizes if weights[s] <= 0}
        targets |= {s: float(most * sizes[s]) for s in full}
        open_ -= full
    return targets | {s: 0.0 for s in sizes if s not in targets}


def flow(supplies: dict[tuple, int], targets: dict, most: int = 3) -> dict[tuple, float]:
    """Words to take of each supply (keyed by its sources), at most ``most`` times
    its size, so that targets are met with the least repetition.

    Successive cheapest paths: the k-th pass over a supply costs k, and a path may
    move words that a source already has to another source.
    """
    taken, sent = dict.fromkeys(supplies, 0.0), defaultdict(float)
    need = {s: round(t) for s, t in targets.items()}
    by_source = defaultdict(list)
    for p in supplies:
        for s in p:
            by_source[s].append(p)
    while True:
        best = None
        # From supplies with room, cheapest pass first, over rerouted words to a source in need.
        room = {p: (int(taken[p] // n), n - taken[p] % n) for p, n in supplies.items()
                if n and taken[p] < most * n}
        cost_of = {k for k, _ in room.values()}
        for cost in sorted(cost_of):
            start = [p for p in room if room[p][0] == cost]
            came, queue = {("p", p): None for p in start}, [("p", p) for p in start]
            for kind, x in queue:
                steps = ([("s", s) for s in x] if kind == "p" else
                         [("p", p) for p in by_source[x] if sent[p, x] > 0])
                for step in steps:
                    if step not in came:
                        came[step] = (kind, x)
                        queue.append(step)
                if kind == "s" and need[x] > 0:
                    best = (kind, x)
                    break
            if best:
                break
        if not best:
            return taken
        path = [best]
        while came[path[-1]]:
            path.append(came[path[-1]])
        path.reverse()
        amount = min(room[path[0][1]][1], need[best[1]],
                     *(sent[path[i + 1][1], path[i][1]] for i in range(1, len(path) - 1, 2)))
        taken[path[0][1]] += amount
        need[best[1]] -= amount
        for i in range(0, len(path) - 1, 2):
            sent[path[i][1], path[i + 1][1]] += amount
            if i:
                sent[path[i][1], path[i - 1][1]] -= amount


def word_count(text: str = "text"):
    """Words of a text column: runs of anything but space and ``\\x09-\\x0D``."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: dict | None = None, most: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, size, sources, source_size, target, copies, taken`` for each row of
    ``docs(doc_id, size, sources)``, where ``sources`` lists the document's sources.

    ``weights`` by source; without them sources weigh 1, 2, 3, repeating, in code
    point order with null last. Together the targets equal the size of all
    documents. ``source_size`` and ``target`` are those of the first source. The
    number of different source lists must fit the driver. A row is taken whole,
    ``copies`` times; the choice depends on the seed and the rows alone.
    """
    docs = stored(docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                              F.array_distinct(F.coalesce("sources", F.array())).alias("sources")), "sizes")
    supplies = {tuple(r["sources"]): r["n"] for r in docs.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    order = sorted({s for p in supplies for s in p}, key=lambda s: (s is None, s or ""))
    weights = weights or {s: i % 3 + 1 for i, s in enumerate(order)}
    sizes = {s: sum(n for p, n in supplies.items() if s in p) for s in order}
    targets = source_targets(sizes, defaultdict(int, weights), sum(supplies.values()), most)
    taken = flow(supplies, targets, most)
    plan = docs.sparkSession.createDataFrame(
        [(list(p), sizes[p[0]] if p else 0, float(targets[p[0]]) if p else 0.0,
          int(taken[p] // n) if n else 0, float(taken[p] % n) if n else 0.0) for p, n in supplies.items()],
        "supply array<string>, source_size long, target double, full int, part double")
    rows = (docs.join(F.broadcast(plan), F.expr("sources <=> supply"))
            .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("slice", F.pmod("place", F.lit(SLICES))))
    # Words before each slice of a supply's seeded order, from sums by slice.
    before = Window.partitionBy("supply").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.where("part > 0").groupBy("supply", "part", "slice").agg(F.sum("size").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .where("before < part and before + n >= part")
              .groupBy("supply").agg(F.min(F.struct("slice", "before")).alias("edge")))
    rows = rows.join(F.broadcast(slices.withColumnRenamed("supply", "s")), F.expr("supply <=> s"), "left")
    inside = Window.partitionBy("supply").orderBy("place", "doc_id", "size")
    edge = (rows.where("slice = edge.slice")
            .withColumn("at", F.col("edge.before") + F.sum("size").over(
                inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
            .withColumn("extra", (F.col("at") <= F.col("part")).cast("int")).drop("at"))
    rest = (rows.where("edge is null or slice <> edge.slice")
            .withColumn("extra", F.coalesce(F.col("slice") < F.col("edge.slice"), F.lit(False)).cast("int")))
    return (rest.union(edge).withColumn("copies", F.col("full") + F.col("extra"))
            .select("doc_id", "size", "sources", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))
