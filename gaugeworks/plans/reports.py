"""Report jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``,
with a DuckDB statement restating the same result over views of the tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.columns import ts_literal
from ..operators import analytics as A
from ..operators import rollups as R
from .defaults import AS_OF, AS_OF_DATE, AS_OF_TEXT, FOCUS_DEVICE, RUN_TS_TEXT
from .oracle_sql import (exact_mean_decimal_sql, exact_mean_double_sql, plain_ts_text_sql,
                         stat_id_sql)


def _logs(spark, root):
    return catalog.load(spark, root, "logs")


def _devices(spark, root):
    return catalog.load(spark, root, "devices")


# ---------------------------------------------------------------- daily stats

def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_stats(_logs(spark, root), run_ts=RUN_TS_TEXT)


def _daily_stats_select() -> str:
    cols = []
    for m, p in R.MEASURES:
        cols += [f"{exact_mean_decimal_sql(m, p)} AS avg_{m}", f"min({m}) AS min_{m}",
                 f"max({m}) AS max_{m}"]
    return ", ".join(cols)


DAILY_STATS_SQL = f"""
SELECT {stat_id_sql('device_id', 'date')} AS stat_id, device_id, date, * EXCLUDE (device_id, date)
FROM (
  SELECT device_id, CAST(timestamp AS DATE) AS date, {_daily_stats_select()},
         CAST(count(*) AS INTEGER) AS record_count,
         TIMESTAMP '{RUN_TS_TEXT}' AS created_at, TIMESTAMP '{RUN_TS_TEXT}' AS updated_at
  FROM logs GROUP BY device_id, CAST(timestamp AS DATE)
)
"""


def device_stats_24h(spark, root):
    return R.device_stats_24h(_logs(spark, root), AS_OF)


DEVICE_STATS_24H_SQL = f"""
SELECT device_id, {exact_mean_double_sql('temperature')} AS avg_temperature_24h,
       min(temperature) AS min_temperature_24h, max(temperature) AS max_temperature_24h,
       {exact_mean_double_sql('humidity')} AS avg_humidity_24h, count(*) AS reading_count
FROM logs WHERE timestamp >= TIMESTAMP '{AS_OF_TEXT}' - INTERVAL 24 HOURS
GROUP BY device_id
"""


# ---------------------------------------------------------------- registry

def list_devices(spark, root):
    return A.list_devices(_devices(spark, root), status="active")


LIST_DEVICES_SQL = """
SELECT device_id, device_name, device_type, location, status FROM devices
WHERE status = 'active' ORDER BY device_id LIMIT 50
"""


def device_type_summary(spark, root):
    return A.device_type_summary(_devices(spark, root))


DEVICE_TYPE_SUMMARY_SQL = """
SELECT device_type, count(*) AS total, count(*) FILTER (WHERE status = 'active') AS active
FROM devices GROUP BY device_type ORDER BY total DESC, device_type
"""


# ---------------------------------------------------------------- profiling

# The columns profiled by the column_range job, per table, in table order.
PROFILED = {
    "devices": ["device_id", "device_name", "device_type", "location", "status", "metadata",
                "created_at", "updated_at"],
    "logs": ["log_id", "device_id", "timestamp", "temperature", "humidity", "pressure",
             "battery_level", "signal_strength", "status", "metadata", "created_at"],
    "sensor_messages": ["seq", "topic", "arrival_ts"],
    "csv_readings": ["source_file", "line_no", "device_id", "timestamp", "temperature",
                     "humidity", "pressure", "battery_level", "signal_strength", "status"],
    "domain_events": ["event_id", "event_type", "aggregate_type", "aggregate_id", "event_ts",
                      "service", "data", "seq"],
    "outbox_events": ["event_id", "event_type", "aggregate_type", "aggregate_id", "payload",
                      "metadata", "created_at"],
    "publish_attempts": ["attempt_id", "event_id", "attempt", "attempted_at", "error"],
    "alerts": ["alert_id", "device_id", "alert_type", "severity", "message", "threshold_value",
               "actual_value", "timestamp", "acknowledged_at", "acknowledged_by", "resolved_at",
               "metadata", "created_at"],
    "subscription_actions": ["seq", "connection_id", "device_id", "action", "action_ts"],
    "chat_log": ["entry_id", "session_id", "user_id", "action", "role", "content", "sql_text",
                 "logged_at"],
    "query_log": ["request_id", "session_id", "received_at", "channel", "prompt",
                  "response_text", "sql_text", "latency_s", "error", "bench_name", "run_no"],
}
_TS_COLUMNS = {"created_at", "updated_at", "timestamp", "arrival_ts", "event_ts", "attempted_at",
               "acknowledged_at", "resolved_at", "action_ts", "logged_at", "received_at"}


def column_range(spark, root):
    out = None
    for table, cols in PROFILED.items():
        part = A.column_range(catalog.load(spark, root, table), table, cols)
        out = part if out is None else out.unionByName(part)
    return out


def _column_range_sql() -> str:
    parts = []
    for table, cols in PROFILED.items():
        for c in cols:
            if c in _TS_COLUMNS and not (table == "csv_readings"):
                lo, hi = plain_ts_text_sql(f"min({c})"), plain_ts_text_sql(f"max({c})")
            else:
                lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {lo} AS min_value, "
                         f"{hi} AS max_value, count({c}) AS non_null_count, count(*) AS total_rows "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_RANGE_SQL = _column_range_sql()


def table_counts(spark, root):
    return A.table_counts(catalog.load_all(spark, root))


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in sorted(catalog.TABLES)
) + "\nORDER BY table_name"


# ---------------------------------------------------------------- readings

def readings_since(spark, root):
    return A.readings_since(_logs(spark, root), AS_OF, 24)


READINGS_SINCE_SQL = f"SELECT * FROM logs WHERE timestamp > TIMESTAMP '{AS_OF_TEXT}' - INTERVAL 24 HOURS"


def readings_on_date(spark, root):
    return A.readings_on_date(_logs(spark, root), AS_OF_DATE)


READINGS_ON_DATE_SQL = f"SELECT * FROM logs WHERE CAST(timestamp AS DATE) = DATE '{AS_OF_DATE.isoformat()}'"


def low_battery(spark, root):
    return A.low_battery(_logs(spark, root), 20)


LOW_BATTERY_SQL = "SELECT log_id, device_id, timestamp, battery_level FROM logs WHERE battery_level < 20"


def top_devices(spark, root):
    return A.top_devices(_logs(spark, root), 5)


TOP_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_temperature DESC NULLS LAST, device_id) AS INTEGER) AS rank,
       device_id, avg_temperature
FROM (SELECT device_id, {exact_mean_double_sql('temperature')} AS avg_temperature FROM logs GROUP BY device_id)
ORDER BY avg_temperature DESC NULLS LAST, device_id LIMIT 5
"""


def device_series(spark, root):
    return A.device_series(_logs(spark, root), FOCUS_DEVICE)


DEVICE_SERIES_SQL = f"SELECT * FROM logs WHERE device_id = '{FOCUS_DEVICE}' ORDER BY timestamp, log_id"


def sample_rows(spark, root):
    return A.sample_rows(_logs(spark, root), 3, seed=7)


def devices_with_latest(spark, root):
    return A.devices_with_latest(_devices(spark, root), _logs(spark, root))


DEVICES_WITH_LATEST_SQL = """
SELECT d.device_id, d.device_name, d.device_type, d.location, d.status,
       l.timestamp AS last_reading_time, l.temperature AS last_temperature
FROM devices d LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, log_id DESC) rn FROM logs)
  WHERE rn = 1) l ON d.device_id = l.device_id
"""


def latest_reading(spark, root):
    return A.latest_reading(_logs(spark, root))


LATEST_READING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, log_id DESC) rn FROM logs)
WHERE rn = 1
"""


def log_counts(spark, root):
    return A.log_counts(_logs(spark, root))


LOG_COUNTS_SQL = """
SELECT device_id, count(*) AS reading_count FROM logs GROUP BY device_id
UNION ALL SELECT NULL, count(*) FROM logs
"""


def temperature_stats(spark, root):
    return A.temperature_stats(_logs(spark, root))


TEMPERATURE_STATS_SQL = f"""
SELECT device_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {exact_mean_double_sql('temperature')} AS avg_temperature FROM logs GROUP BY device_id
UNION ALL
SELECT NULL, min(temperature), max(temperature), {exact_mean_double_sql('temperature')} FROM logs
"""


def daily_volume(spark, root):
    return A.daily_volume(_logs(spark, root))


DAILY_VOLUME_SQL = """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS reading_count FROM logs
GROUP BY 1 ORDER BY 1 DESC
"""


def time_buckets(spark, root):
    return A.time_buckets(_logs(spark, root), "hour")


TIME_BUCKETS_SQL = f"""
SELECT device_id, date_trunc('hour', timestamp) AS bucket_start, count(*) AS reading_count,
       {exact_mean_double_sql('temperature')} AS avg_temperature,
       {exact_mean_double_sql('humidity')} AS avg_humidity
FROM logs GROUP BY 1, 2
"""


def metric_correlation(spark, root):
    return A.metric_correlation(_logs(spark, root))


METRIC_CORRELATION_SQL = """
SELECT log_id, device_id, timestamp, temperature, humidity FROM logs
WHERE temperature IS NOT NULL AND humidity IS NOT NULL
"""


def avg_temperature_24h(spark, root):
    return A.avg_temperature_24h(_logs(spark, root), AS_OF)


AVG_TEMPERATURE_24H_SQL = f"""
SELECT device_id, {exact_mean_double_sql('temperature')} AS avg_temperature FROM logs
WHERE timestamp > TIMESTAMP '{AS_OF_TEXT}' - INTERVAL 24 HOURS GROUP BY device_id
"""


def recent_daily_stats(spark, root):
    # Older readings are left out in the scan.
    since = ts_literal(f"{AS_OF_DATE - timedelta(days=7)} 00:00:00")
    stats = R.daily_stats(_logs(spark, root).where(F.col("timestamp") >= since), run_ts=RUN_TS_TEXT)
    return A.recent_daily_stats(stats, AS_OF, 7)


RECENT_DAILY_STATS_SQL = f"""
SELECT * FROM ({DAILY_STATS_SQL}) WHERE date >= DATE '{AS_OF_DATE.isoformat()}' - INTERVAL 7 DAYS
ORDER BY date DESC, device_id
"""
