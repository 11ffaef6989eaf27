"""Per-device daily statistics and trailing-window statistics.

All of these are one scan of ``logs`` with a partial (map-side) aggregation
followed by one shuffle on the group key, so a hot device costs one small
partial row per map task rather than a hot reduce partition.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_mean_decimal, exact_mean_double, ts_literal

# Measures of a reading with the precision of their stored decimal type.
MEASURES = (("temperature", 5), ("humidity", 5), ("pressure", 7), ("battery_level", 5))

DAILY_STATS_COLUMNS = (
    ["stat_id", "device_id", "date"]
    + [f"{fn}_{m}" for m, _ in MEASURES for fn in ("avg", "min", "max")]
    + ["record_count", "created_at", "updated_at"]
)


def stat_id_expr(device_id: Column, day: Column) -> Column:
    """A stable bigint per (device_id, date): 60 bits of an MD5 of the key."""
    key = F.concat(device_id, F.lit("|"), day.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def daily_stats(logs: DataFrame, dates=None, run_ts=None) -> DataFrame:
    """Per device and calendar day of ``timestamp``: avg/min/max of each measure
    and the row count.

    ``dates`` optionally restricts the days (a list of dates); the filter is on
    ``timestamp`` ranges so that it reaches the Parquet scan. ``run_ts`` is the
    time written to ``created_at``/``updated_at`` (default: now).
    """
    src = logs
    if dates is not None:
        days = sorted(set(dates))
        if not days:
            return daily_stats(logs.limit(0), None, run_ts)
        # Consecutive days become one timestamp range, pushed to the scan.
        ranges = []
        for d in days:
            if ranges and ranges[-1][1] == d:
                ranges[-1][1] = d + timedelta(days=1)
            else:
                ranges.append([d, d + timedelta(days=1)])
        cond = None
        for lo, hi in ranges:
            term = ((F.col("timestamp") >= ts_literal(lo.isoformat() + " 00:00:00"))
                    & (F.col("timestamp") < ts_literal(hi.isoformat() + " 00:00:00")))
            cond = term if cond is None else cond | term
        src = src.where(cond)
    aggs = []
    for m, p in MEASURES:
        aggs += [exact_mean_decimal(m, p).alias(f"avg_{m}"),
                 F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    aggs.append(F.count(F.lit(1)).cast("int").alias("record_count"))
    out = (src.groupBy("device_id", F.to_date("timestamp").alias("date")).agg(*aggs))
    ts = ts_literal(run_ts) if run_ts is not None else F.localtimestamp()
    out = (out.withColumn("stat_id", stat_id_expr(F.col("device_id"), F.col("date")))
              .withColumn("created_at", ts).withColumn("updated_at", ts))
    return out.select(*DAILY_STATS_COLUMNS)


def device_stats_24h(logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Temperature and humidity statistics per device over ``timestamp >=
    as_of - hours`` (inclusive, no upper bound)."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (logs.where(F.col("timestamp") >= since)
            .groupBy("device_id")
            .agg(exact_mean_double("temperature").alias("avg_temperature_24h"),
                 F.min("temperature").alias("min_temperature_24h"),
                 F.max("temperature").alias("max_temperature_24h"),
                 exact_mean_double("humidity").alias("avg_humidity_24h"),
                 F.count(F.lit(1)).alias("reading_count")))


HOUR_SUMS = ("device_id string, hour timestamp_ntz, readings long, temperatures long, temperature_sum decimal(15,2), "
             "temperature_min decimal(5,2), temperature_max decimal(5,2), humidities long, humidity_sum decimal(15,2)")


def hour_sums(logs: DataFrame) -> DataFrame:
    """Mergeable sums of the readings of each device and clock hour, as :data:`HOUR_SUMS`."""
    return (logs.groupBy("device_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temperatures"),
                 F.sum("temperature").alias("temperature_sum"), F.min("temperature").alias("temperature_min"),
                 F.max("temperature").alias("temperature_max"), F.count("humidity").alias("humidities"),
                 F.sum("humidity").alias("humidity_sum")))


def stats_from_hours(sums: DataFrame, logs: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """The result of :func:`device_stats_24h` from :func:`hour_sums`, of which an hour may
    have several rows with its ``date``. Of ``logs`` only the readings between the start
    of the window and the next full hour are read."""
    since = as_of - timedelta(hours=hours)
    full = since.replace(minute=0, second=0, microsecond=0)
    full += timedelta(hours=full < since)
    edge = logs.where((F.col("timestamp") >= ts_literal(since)) & (F.col("timestamp") < ts_literal(full)))
    whole = sums.where((F.col("date") >= F.lit(full.date())) & (F.col("hour") >= ts_literal(full)))
    names = [c.split()[0] for c in HOUR_SUMS.split(", ")]
    mean = lambda total, n: F.when(F.sum(n) > 0, (F.sum(total).cast("decimal(15,2)") / F.sum(n)).cast("double"))
    return (whole.select(*names).unionByName(hour_sums(edge)).groupBy("device_id")
            .agg(mean("temperature_sum", "temperatures").alias("avg_temperature_24h"),
                 F.min("temperature_min").alias("min_temperature_24h"),
                 F.max("temperature_max").alias("max_temperature_24h"),
                 mean("humidity_sum", "humidities").alias("avg_humidity_24h"), F.sum("readings").alias("reading_count")))


def missing_dates(logs: DataFrame, stats: DataFrame) -> DataFrame:
    """Dates with readings and no statistics row for any device, ascending."""
    have = stats.select("date").distinct()
    days = logs.select(F.to_date("timestamp").alias("date")).distinct()
    return days.join(have, "date", "left_anti").orderBy("date")
