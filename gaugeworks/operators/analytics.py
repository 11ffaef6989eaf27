"""Read-only reports over the registry and the stored readings.

Each report is a declarative plan: filters and projections reach the Parquet
scan, aggregations run partially on the map side, per-device "latest" rows use
``max_by`` aggregates instead of a window over a device (a hot device would
otherwise land in one task), and top-k uses ``orderBy().limit()``, which Spark
runs as a distributed take-ordered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from ..functions.columns import exact_mean_double, plain_ts_text, ts_literal

LOG_COLUMNS = ("log_id", "device_id", "timestamp", "temperature", "humidity", "pressure",
               "battery_level", "signal_strength", "status", "metadata", "created_at")


def list_devices(devices: DataFrame, status=None, device_type=None, limit: int = 50) -> DataFrame:
    """Devices filtered by exact status and type, first ``limit`` (at most 200) by id."""
    out = devices
    if status is not None:
        out = out.where(F.col("status") == F.lit(status))
    if device_type is not None:
        out = out.where(F.col("device_type") == F.lit(device_type))
    n = max(0, min(int(limit), 200))
    return (out.select("device_id", "device_name", "device_type", "location", "status")
            .orderBy("device_id").limit(n))


def device_type_summary(devices: DataFrame) -> DataFrame:
    """Devices and active devices per stored device_type, largest first."""
    return (devices.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == F.lit("active")).alias("active"))
            .orderBy(F.desc("total"), F.asc("device_type")))


def profiled_columns(df: DataFrame) -> list[str]:
    """Columns whose type has a natural order: numbers, text, dates and times."""
    kinds = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return plain_ts_text
    return lambda col: col.cast("string")


def column_range(df: DataFrame, table_name: str, columns=None) -> DataFrame:
    """Min and max (as text), non-null count and row count of columns of one
    table, all computed in a single scan."""
    cols = list(columns) if columns is not None else profiled_columns(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}"),
                 F.count(c).alias(f"__nn{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        to_text = _as_text(df, c)
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             to_text(F.col(f"__min{i}")).alias("min_value"),
                             to_text(F.col(f"__max{i}")).alias("max_value"),
                             F.col(f"__nn{i}").alias("non_null_count")))
    return (wide.select(F.explode(F.array(*rows)).alias("r"), "__rows")
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.min_value",
                    "r.max_value", "r.non_null_count", F.col("__rows").alias("total_rows")))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count per table, ordered by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sorted(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def readings_since(logs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Readings with ``timestamp > as_of - hours``; no upper bound."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    return logs.where(F.col("timestamp") > since)


def readings_on_date(logs: DataFrame, day) -> DataFrame:
    """Readings whose timestamp falls on ``day`` (a date)."""
    start = ts_literal(day.isoformat() + " 00:00:00")
    end = ts_literal((day + timedelta(days=1)).isoformat() + " 00:00:00")
    return logs.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def low_battery(logs: DataFrame, threshold: float = 20) -> DataFrame:
    """Readings with ``battery_level`` strictly below ``threshold``."""
    return (logs.where(F.col("battery_level") < F.lit(threshold))
            .select("log_id", "device_id", "timestamp", "battery_level"))


def top_devices(logs: DataFrame, k: int = 5, day=None) -> DataFrame:
    """The ``k`` devices with the highest mean temperature (nulls last, ties by id)."""
    src = readings_on_date(logs, day) if day is not None else logs
    ranked = (src.groupBy("device_id")
              .agg(exact_mean_double("temperature").alias("avg_temperature"))
              .orderBy(F.desc_nulls_last("avg_temperature"), F.asc("device_id"))
              .limit(int(k)))
    w = Window.orderBy(F.desc_nulls_last("avg_temperature"), F.asc("device_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "device_id", "avg_temperature")


def device_series(logs: DataFrame, device_id: str, as_of=None, hours=None) -> DataFrame:
    """One device's readings in (timestamp, log_id) order, optionally only the
    last ``hours`` before ``as_of``."""
    out = logs.where(F.col("device_id") == F.lit(device_id))
    if as_of is not None and hours is not None:
        out = readings_since(out, as_of, hours)
    return out.orderBy("timestamp", "log_id")


def sample_rows(df: DataFrame, limit: int = 3, seed: int = 0) -> DataFrame:
    """``limit`` (clamped to 1..10) rows chosen uniformly by a seeded hash.

    Every row gets a hash of its own values and the seed; the smallest hashes
    win. This is a distributed top-k, so no table is shuffled or collected.
    """
    n = max(1, min(int(limit), 10))
    cols = [F.col(c) for c in df.columns]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return df.withColumn("__h", h).orderBy("__h", *df.columns).limit(n).drop("__h")


def _latest_struct(logs: DataFrame, columns) -> DataFrame:
    row = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("timestamp"), F.col("log_id"))
    return logs.groupBy("device_id").agg(F.max_by(row, order).alias("latest"))


def latest_reading(logs: DataFrame) -> DataFrame:
    """Each device's newest row by (timestamp, log_id), whole."""
    others = [c for c in logs.columns if c != "device_id"]
    return (_latest_struct(logs, others)
            .select("device_id", *[F.col(f"latest.{c}").alias(c) for c in others])
            .select(*logs.columns))


def devices_with_latest(devices: DataFrame, logs: DataFrame) -> DataFrame:
    """Every device with the time and temperature of its newest reading."""
    latest = _latest_struct(logs, ["timestamp", "temperature"]).select(
        "device_id", F.col("latest.timestamp").alias("last_reading_time"),
        F.col("latest.temperature").alias("last_temperature"))
    return (devices.select("device_id", "device_name", "device_type", "location", "status")
            .join(latest, "device_id", "left"))


def _per_device_and_total(logs: DataFrame, *measures) -> DataFrame:
    """One row per device and one for all. A rollup of no rows has no total, so
    an empty table gets its total row beside it."""
    total = (logs.limit(1).agg(F.count(F.lit(1)).alias("__n"), *measures).where("__n = 0").drop("__n")
             .select(F.lit(None).cast("string").alias("device_id"), "*"))
    return logs.rollup("device_id").agg(*measures).unionByName(total)


def log_counts(logs: DataFrame) -> DataFrame:
    """Readings per device plus a total row with a null device_id."""
    return _per_device_and_total(logs, F.count(F.lit(1)).alias("reading_count"))


def temperature_stats(logs: DataFrame) -> DataFrame:
    """Min, max and mean temperature per device plus one fleet-wide row."""
    return _per_device_and_total(
        logs,
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean_double("temperature").alias("avg_temperature"))


def daily_volume(logs: DataFrame) -> DataFrame:
    """Readings per calendar day, newest first."""
    return (logs.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.desc("date")))


TIME_UNITS = ("minute", "hour", "day", "week", "month")


def bucket_start(ts, unit: str):
    if unit not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}")
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(unit, c).cast("timestamp_ntz")


def time_buckets(logs: DataFrame, unit: str = "hour") -> DataFrame:
    """Counts and mean temperature and humidity per device and calendar bucket."""
    return (logs.groupBy("device_id", bucket_start("timestamp", unit).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 exact_mean_double("temperature").alias("avg_temperature"),
                 exact_mean_double("humidity").alias("avg_humidity")))


def metric_correlation(logs: DataFrame, device_id=None) -> DataFrame:
    """Temperature and humidity pairs of readings that have both."""
    out = logs.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    if device_id is not None:
        out = out.where(F.col("device_id") == F.lit(device_id))
    return out.select("log_id", "device_id", "timestamp", "temperature", "humidity")


def metric_correlation_summary(logs: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and humidity per device, null where either
    never changes. Sums of whole hundredths are exact, so row order does not matter."""
    cents = lambda m: (F.col(m) * 100).cast("decimal(10,0)")
    sums = (metric_correlation(logs).select("device_id", cents("temperature").alias("t"), cents("humidity").alias("h"))
            .groupBy("device_id").agg(
                F.count(F.lit(1)).alias("pair_count"),
                *[F.sum(F.expr(e)).alias(name) for name, e in
                  (("t", "t"), ("h", "h"), ("tt", "t * t"), ("hh", "h * h"), ("th", "t * h"))]))
    spread = lambda product, x, y: F.expr(
        f"cast(pair_count as decimal(18,0)) * {product} - {x} * {y}").cast("double")
    moves = F.sqrt(spread("tt", "t", "t")) * F.sqrt(spread("hh", "h", "h"))
    return sums.select("device_id", "pair_count",
                       F.when(moves > 0, spread("th", "t", "h") / moves).alias("correlation"))


def recent_daily_stats(stats: DataFrame, as_of=None, n: int = 7, k=None) -> DataFrame:
    """Daily statistics since ``date(as_of) - n`` days, newest first; or, with
    ``k``, the newest ``k`` rows with no date bound."""
    ordered = [F.desc("date"), F.asc("device_id")]
    if k is not None:
        return stats.orderBy(*ordered).limit(int(k))
    since = F.date_sub(ts_literal(as_of).cast("date"), int(n))
    return stats.where(F.col("date") >= since).orderBy(*ordered)


def avg_temperature_24h(logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Mean temperature per device over readings newer than ``as_of - hours``."""
    return (readings_since(logs, as_of, hours).groupBy("device_id")
            .agg(exact_mean_double("temperature").alias("avg_temperature")))
