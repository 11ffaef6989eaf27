"""How long the ingest step takes per message, with exact percentiles of any number of timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTS = (50, 95, 99)
_STEPS = (10.0, 0.01)        # widths of the value ranges that are narrowed down to


def percentiles(values: DataFrame, percents=PERCENTS) -> DataFrame:
    """``group, percent, value``: the smallest ``value`` of each group that at least
    that percentage of its values does not exceed.

    ``values`` holds ``group`` and ``value`` (no nulls). Counts by range of values
    show which range holds each percentile, first with wide ranges, then with narrow
    ones inside these; only the values of that last range are compared with each other.
    """
    sizes = values.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select("group", F.explode(F.array(*map(F.lit, percents))).alias("percent"),
                          F.expr("(n * percent + 99) div 100").alias("rank"))
    rows, keys = values, ["group"]
    for step in (*_STEPS, None):
        place = F.col("value") if step is None else F.floor(F.col("value") / step)
        upto = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        counts = (rows.groupBy(*keys, place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
                  .select(*keys, "place", "n", F.sum("n").over(upto).alias("upto")))
        found = counts.join(wanted, keys).where("rank <= upto and rank > upto - n")
        if step is None:
            return found.select("group", "percent", F.col("place").alias("value"))
        wanted = found.select("group", "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        rows = (rows.withColumn("place", place).join(found.select("group", "percent", "place"), [*keys, "place"])
                .select("group", "percent", "value"))
        keys = ["group", "percent"]


def ingest_latency(timings: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages and their processing times by hour of arrival, and in a total row
    whose ``hour`` is null.

    Rows of ``messages`` with the same ``seq`` are one message. Timings of unknown
    messages are left out; null and NaN durations count as not timed. An empty table
    of messages gives the total row alone.
    """
    hour = messages.groupBy("seq").agg(F.date_trunc("hour", F.min("arrival_ts")).cast("timestamp_ntz").alias("hour"))
    timed = (timings.where("duration_ms is not null and not isnan(duration_ms)").join(hour, "seq")
             .select("hour", F.col("duration_ms").alias("value")))
    # The total is the group without an hour.
    both = lambda df, *more: df.select(
        F.explode(F.array(F.struct("hour"), F.struct(F.lit(None).cast("timestamp_ntz").alias("hour")))).alias("group"), *more)
    values = both(timed, "value")
    counts = hour.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.lit(None).cast("timestamp_ntz").alias("hour"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    counts = counts.unionByName(total).select(F.struct("hour").alias("group"), F.col("n").alias("message_count"))
    means = values.groupBy("group").agg(F.count("value").alias("timing_count"), F.avg("value").alias("avg_ms"),
                                        F.max("value").alias("max_ms"))
    ranks = percentiles(values).groupBy("group").agg(
        *[F.max(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}_ms") for p in PERCENTS])
    return (counts.join(means, "group", "left").join(ranks, "group", "left")
            .select("group.hour", "message_count", F.coalesce("timing_count", F.lit(0)).alias("timing_count"),
                    "avg_ms", *[f"p{p}_ms" for p in PERCENTS], "max_ms"))
