"""Read-model and table-maintenance jobs over a folder of stored tables, each
``(spark, root) -> DataFrame``. Jobs that write tables put them in a fresh
folder under the session's shared work folder and return what they wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import merge as M
from ..operators import read_models as RM
from ..operators import rollups as R
from ..operators.versioned import merge_versioned, read_versioned, replace_versioned
from ..session import durable, work_dir
from .defaults import AS_OF, AS_OF_TEXT, RUN_TS_TEXT
from .oracle_sql import exact_mean_double_sql
from .reports import DAILY_STATS_SQL


#: What identifies a row of each written table.
KEYS = {"devices": ["device_id"], "log_summary": ["log_id"], "device_summary": ["device_id"],
        "daily_stats_view": ["device_id", "date"]}


def _t(spark, root, name):
    return catalog.load(spark, root, name)


def unprocessed_events(spark: SparkSession, root: str) -> DataFrame:
    return RM.unprocessed_events(_t(spark, root, "domain_events"))


UNPROCESSED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM domain_events) WHERE rn = 1
"""


def apply_device_events(spark, root):
    return RM.apply_device_events(_t(spark, root, "domain_events"))


def device_history(spark, root):
    return RM.device_history(_t(spark, root, "domain_events"))


def enrich_log_events(spark, root):
    return RM.enrich_log_events(_t(spark, root, "domain_events"))


def running_device_state(spark, root):
    return RM.running_device_state(_t(spark, root, "domain_events"), "event")


def _written(df, name, path):
    """``df`` as the newest version of the table at ``path`` (a fresh work folder if
    None). The version before stays readable."""
    return replace_versioned(df, path or os.path.join(work_dir(df.sparkSession, name), name), KEYS[name])


def log_summary(spark, root, table=None):
    return _written(RM.log_summary(_t(spark, root, "logs"), _t(spark, root, "devices")), "log_summary", table)


LOG_SUMMARY_SQL = """
SELECT l.log_id, l.device_id, d.device_name, d.device_type, d.location AS device_location, l.timestamp,
       l.temperature, l.humidity, l.pressure, l.battery_level, l.signal_strength, l.status, l.created_at
FROM logs l JOIN devices d USING (device_id)
"""


def _stats(spark, root):
    return R.daily_stats(_t(spark, root, "logs"), run_ts=RUN_TS_TEXT)


def upsert_daily_stats_view(stats: DataFrame, devices: DataFrame, table: str) -> DataFrame:
    """Bring the view at ``table`` up to date with ``stats`` and return it.

    Days whose measures changed take the new ones but keep their id, device name and
    type, and creation time. Only the buckets that hold such days, or new ones, are
    written again; without any, nothing is."""
    spark, day = stats.sparkSession, KEYS["daily_stats_view"]
    rows = RM.daily_stats_view(stats, devices)
    measures = [c for c in rows.columns if c.startswith(("avg_", "min_", "max_")) or c == "record_count"]
    known = read_versioned(spark, table)
    if known is not None:
        before = known.select(*day, F.struct(*measures).alias("before"))
        rows = rows.join(before, day, "left").where(~F.struct(*measures).eqNullSafe(F.col("before"))).select(*rows.columns)
    upsert = lambda view, changes: M.merge_by_key(view, changes, day, update_cols=[*measures, "updated_at"])
    return merge_versioned(spark, table, durable(rows), day, upsert)


def daily_stats_view(spark, root, table=None):
    """Upsert the daily statistics of registered devices into the view at ``table``
    (a fresh work folder if None)."""
    table = table or os.path.join(work_dir(spark, "daily_stats_view"), "daily_stats_view")
    return upsert_daily_stats_view(_stats(spark, root), _t(spark, root, "devices"), table)


DAILY_STATS_VIEW_SQL = f"""
SELECT s.stat_id, s.device_id, s.date, d.device_name, d.device_type,
       s.avg_temperature, s.min_temperature, s.max_temperature, s.avg_humidity, s.min_humidity,
       s.max_humidity, s.avg_pressure, s.min_pressure, s.max_pressure, s.avg_battery_level,
       s.record_count, s.created_at, s.updated_at
FROM ({DAILY_STATS_SQL}) s JOIN devices d USING (device_id)
"""


def device_summary(spark, root, table=None):
    return _written(RM.device_summary(_t(spark, root, "devices"), _t(spark, root, "logs"), AS_OF),
                    "device_summary", table)


DEVICE_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, log_id DESC) rn FROM logs)
  WHERE rn = 1),
cnt AS (SELECT device_id, count(*) AS n FROM logs GROUP BY device_id),
w AS (SELECT device_id, {exact_mean_double_sql('temperature')} AS avg_temperature_24h,
             {exact_mean_double_sql('humidity')} AS avg_humidity_24h,
             min(temperature) AS min_temperature_24h, max(temperature) AS max_temperature_24h
      FROM logs WHERE timestamp >= TIMESTAMP '{AS_OF_TEXT}' - INTERVAL 24 HOURS GROUP BY device_id)
SELECT d.device_id, d.device_name, d.device_type, d.location, d.status, d.created_at, d.updated_at,
       latest.timestamp AS last_reading_time, latest.temperature AS last_temperature,
       latest.humidity AS last_humidity, latest.pressure AS last_pressure,
       latest.battery_level AS last_battery_level, coalesce(cnt.n, 0) AS total_logs_count,
       w.avg_temperature_24h, w.avg_humidity_24h, w.min_temperature_24h, w.max_temperature_24h
FROM devices d LEFT JOIN latest USING (device_id) LEFT JOIN cnt USING (device_id) LEFT JOIN w USING (device_id)
"""


def initial_sync_tables(devices: DataFrame, logs: DataFrame, stats: DataFrame, as_of,
                        out_dir: str) -> DataFrame:
    """Write device_summary, log_summary and daily_stats_view under
    ``out_dir`` (each replaced whole) and return their row counts."""
    built = {
        "device_summary": RM.device_summary(devices, logs, as_of),
        "log_summary": RM.log_summary(logs, devices),
        "daily_stats_view": RM.daily_stats_view(stats, devices),
    }
    parts = []
    for name, df in built.items():
        parts.append(replace_versioned(df, os.path.join(out_dir, name), KEYS[name]).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def initial_sync(spark, root):
    return initial_sync_tables(_t(spark, root, "devices"), _t(spark, root, "logs"), _stats(spark, root),
                               AS_OF, work_dir(spark, "initial_sync"))


INITIAL_SYNC_SQL = f"""
SELECT 'device_summary' AS table_name, count(*) AS row_count FROM devices
UNION ALL SELECT 'log_summary', count(*) FROM logs JOIN devices USING (device_id)
UNION ALL SELECT 'daily_stats_view', count(*) FROM ({DAILY_STATS_SQL}) s JOIN devices USING (device_id)
"""


def copy_table(spark, root, table=None):
    """Copy the readings that the table at ``table`` lacks into it and return it.
    Without a path, a new table in a work folder receives them all."""
    return M.append_missing(_t(spark, root, "logs"), table or work_dir(spark, "copy_table"), "log_id")


COPY_TABLE_SQL = "SELECT * FROM logs"


def append_logs(spark, root):
    """Append the readings ingested from the raw messages to the stored ones, as one
    batch with new ids."""
    from .ingest import ingest_messages
    table = os.path.join(work_dir(spark, "append_logs"), "logs")
    (_t(spark, root, "logs").withColumn("log_date", F.to_date("timestamp")).withColumn("batch_id", F.lit(0))
     .write.partitionBy("log_date", "batch_id").parquet(table))
    batch = ingest_messages(_t(spark, root, "sensor_messages"), _t(spark, root, "devices")).stored
    M.append_numbered(table, batch, batch_id=1)
    return spark.read.parquet(table).drop("log_date", "batch_id")


def merge_by_key(spark, root):
    """Update-only merge: overwrite the attributes of registered devices from
    the latest device record of the domain events; unknown ids are ignored."""
    devices = _t(spark, root, "devices")
    records = M.device_records(_t(spark, root, "domain_events"))
    return M.merge_by_key(devices, records, ["device_id"], "update_only",
                          update_cols=["device_name", "device_type", "location", "status"],
                          order_col="seq")


def upsert_devices(spark, root, out_dir=None):
    """Apply the device records of the domain events: write the registry afterwards to
    ``out_dir``/devices and one change event per applied record to ``out_dir``/outbox."""
    out_dir = out_dir or work_dir(spark, "upsert_devices")
    devices, records = _t(spark, root, "devices"), M.device_records(_t(spark, root, "domain_events"))
    M.append_missing(M.device_change_events(devices, records), os.path.join(out_dir, "outbox"), "event_id")
    return _written(M.upsert_devices(devices, records), "devices", os.path.join(out_dir, "devices"))


def purge_devices(spark, root):
    """Remove the devices whose status is 'inactive', with their readings,
    daily statistics and alerts; rewrite the four tables."""
    tables = {"devices": _t(spark, root, "devices"), "logs": _t(spark, root, "logs"),
              "daily_stats": _stats(spark, root), "alerts": _t(spark, root, "alerts")}
    ids = tables["devices"].where(F.col("status") == "inactive").select("device_id")
    out_dir = work_dir(spark, "purge_devices")
    for name, df in M.purge(tables, ids).items():
        M.write_table(df, os.path.join(out_dir, name))
    return M.purge_counts(tables, ids)


PURGE_DEVICES_SQL = f"""
WITH ids AS (SELECT DISTINCT device_id FROM devices WHERE status = 'inactive'),
t AS (SELECT 'devices' AS table_name, device_id FROM devices
      UNION ALL SELECT 'logs', device_id FROM logs
      UNION ALL SELECT 'daily_stats', device_id FROM ({DAILY_STATS_SQL})
      UNION ALL SELECT 'alerts', device_id FROM alerts)
SELECT table_name, count(*) FILTER (WHERE device_id IN (SELECT device_id FROM ids)) AS removed,
       count(*) FILTER (WHERE device_id NOT IN (SELECT device_id FROM ids)) AS remaining
FROM t GROUP BY table_name
"""
