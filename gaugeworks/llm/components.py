"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; the component id is
    the smallest id reachable.

    Local contraction: every vertex joins the neighbour that a seeded hash ranks
    first, links are rewritten to the joined vertices, and those inside one
    vertex disappear. The links left shrink by a constant factor a round, also on
    long chains. No vertex's links are gathered in one place.
    """
    links = stored(links.where("a is not null and b is not null and a <> b")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    steps = []
    # The seed is data, not a constant, so that every round has the same plan and
    # the driver compiles it once.
    left = links.withColumn("seed", F.xxhash64("a").bitwiseAND(F.lit(0)))
    while not left.isEmpty():
        both = left.select("a", "b", "seed").union(left.select("b", "a", "seed"))
        ranked = lambda c: F.struct(F.xxhash64(c, "seed").alias("h"), F.col(c).alias("v"))
        step = stored(both.groupBy("a", "seed").agg(F.min(ranked("b")).alias("n"))
                      .select(F.col("a").alias("id"), F.least("n", ranked("a"))["v"].alias("to")), "contraction")
        steps.append(step)
        left = stored(left.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                      .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
                      .where("x <> y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                              F.xxhash64("seed").alias("seed"))
                      .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    labels = steps.pop()
    while steps:        # from the few vertices left at the end back to all of them
        after = labels.select(F.col("id").alias("to"), F.col("to").alias("next"))
        labels = stored(steps.pop().join(after, "to", "left").select("id", F.coalesce("next", "to").alias("to")), "labels")
    smallest = labels.groupBy("to").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "to").select("id", "component_id")
