"""Jobs that watch over the stored readings, each ``(spark, root) -> DataFrame``.

Those that write take the folder of their tables; without one they use a fresh
work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.columns import stable_id, ts_literal, uuid_text
from ..operators import analytics as A
from ..operators import events as E
from ..operators import latency as L
from ..operators import monitoring as MO
from ..operators.merge import append_missing, table_exists, write_table
from ..session import durable, work_dir
from ..streaming.sinks import newest_batch, write_batch
from .defaults import AS_OF, AS_OF_TEXT, RUN_TS_TEXT
from .event_jobs import OUTBOX_STATUS_SQL


def _t(spark, root, name):
    return catalog.load(spark, root, name)


def corr_summary(spark: SparkSession, root: str) -> DataFrame:
    """How strongly temperature and humidity move together, per device."""
    return A.metric_correlation_summary(_t(spark, root, "logs"))


CORR_SUMMARY_SQL = """
SELECT device_id, count(*) AS pair_count,
       CASE WHEN min(temperature) < max(temperature) AND min(humidity) < max(humidity)
            THEN corr(CAST(temperature AS DOUBLE), CAST(humidity AS DOUBLE)) END AS correlation
FROM logs WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY device_id
"""


def clean_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Separate plausible, unrepeated readings from the others.

    All columns and the verdict are written once to ``table``, in two parts:
    ``clean=true`` holds the clean readings, ``clean=false`` the quarantine."""
    checked = MO.check_readings(_t(spark, root, "logs"))
    table = table or work_dir(spark, "clean_readings")
    write_table(checked, table, ["clean"])
    return spark.read.schema(checked.schema).parquet(table).select("log_id", "range_faults", "duplicate_of", "clean")


CLEAN_READINGS_SQL = """
SELECT log_id, range_faults, duplicate_of, range_faults = '' AND duplicate_of IS NULL AS clean FROM (
  SELECT log_id,
         concat_ws(',', CASE WHEN temperature NOT BETWEEN -50 AND 100 THEN 'temperature' END,
                   CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
                   CASE WHEN pressure NOT BETWEEN 900 AND 1100 THEN 'pressure' END,
                   CASE WHEN battery_level NOT BETWEEN 0 AND 100 THEN 'battery_level' END) AS range_faults,
         nullif(min(log_id) OVER (PARTITION BY device_id, timestamp, temperature, humidity, pressure, battery_level,
                                  signal_strength, status), log_id) AS duplicate_of
  FROM logs)
"""


def raise_alerts(spark: SparkSession, root: str, out_dir: str | None = None, rules=MO.DEFAULT_RULES) -> DataFrame:
    """Apply alert rules to all readings and keep the alerts table current.

    ``out_dir``/alerts gets a new version with every run: new alerts join it and
    resolved ones are marked. An alert that late readings have replaced by an
    earlier one stays as resolved and ``superseded``. ``out_dir``/outbox gets one
    ``alert.created`` event per new alert."""
    out_dir = out_dir or work_dir(spark, "raise_alerts")
    table = f"{out_dir}/alerts"
    alerts = durable(MO.raise_alerts(_t(spark, root, "logs"), rules))
    rows = (alerts.withColumn("alert_id", stable_id("alert_type", "log_id"))
            .withColumn("superseded", F.lit(False)))
    version = 0
    if table_exists(spark, table):
        version = spark.read.parquet(table).agg(F.max("batch_id")).first()[0] + 1
        old = newest_batch(spark, table).join(rows.select("alert_id"), "alert_id", "left_anti")
        rows = rows.unionByName(old.withColumn("superseded", F.lit(True)).withColumn("resolved", F.lit(True))
                                .withColumn("resolved_at", F.coalesce("resolved_at", "timestamp")))
    write_batch(rows, table, version)
    events = rows.select(
        F.lit("alert.created").alias("event_type"), F.lit("alert").alias("aggregate_type"),
        F.col("alert_id").cast("string").alias("aggregate_id"),
        F.to_json(F.struct("alert_id", "alert_type", "log_id", "device_id", "timestamp", "threshold_value",
                           "actual_value")).alias("payload"),
        ts_literal(RUN_TS_TEXT).alias("created_at"))
    append_missing(events.select(uuid_text("event_type", "aggregate_id").alias("event_id"), "*"),
                   f"{out_dir}/outbox", "event_id")
    return alerts


RAISE_ALERTS_SQL = """
WITH r AS (
  SELECT *, battery_level < 20 AS breach,
         lag(battery_level < 20, 1, false) OVER (PARTITION BY device_id ORDER BY timestamp, log_id) AS before,
         min(CASE WHEN battery_level >= 20 THEN timestamp END) OVER (
             PARTITION BY device_id ORDER BY timestamp, log_id
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS resolved_at
  FROM logs WHERE battery_level IS NOT NULL)
SELECT 'low_battery' AS alert_type, log_id, device_id, timestamp, CAST(20 AS DECIMAL(10,2)) AS threshold_value,
       CAST(battery_level AS DECIMAL(10,2)) AS actual_value, resolved_at IS NOT NULL AS resolved, resolved_at
FROM r WHERE breach AND NOT before
"""


def reconcile_events(spark: SparkSession, root: str, reissued: str | None = None) -> DataFrame:
    """Trace every reading's change event and issue the missing ones again.

    New outbox events go to the table at ``reissued``, which a later run counts as
    part of the outbox. The rows show the state before that."""
    reissued = reissued or work_dir(spark, "reconcile_events")
    logs, outbox = _t(spark, root, "logs"), _t(spark, root, "outbox_events")
    if table_exists(spark, reissued):
        outbox = outbox.unionByName(spark.read.parquet(reissued), allowMissingColumns=True)
    traced = durable(MO.trace_events(logs, outbox, _t(spark, root, "publish_attempts"), _t(spark, root, "domain_events")))
    missing = logs.join(traced.where("state = 'missing'").select("log_id"), "log_id", "left_semi")
    append_missing(E.derive_outbox_events(missing, _t(spark, root, "devices").limit(0)), reissued, "event_id")
    return traced


RECONCILE_EVENTS_SQL = f"""
WITH o AS (
  SELECT aggregate_id, count(*) AS n, bool_or(published) AS sent, bool_or(NOT dead) AS waiting
  FROM outbox_events JOIN ({OUTBOX_STATUS_SQL}) USING (event_id) WHERE event_type = 'log.created' GROUP BY 1),
c AS (SELECT DISTINCT aggregate_id FROM domain_events WHERE event_type = 'log.created')
SELECT log_id, device_id, coalesce(n, 0) AS outbox_count,
       CASE WHEN c.aggregate_id IS NOT NULL THEN 'consumed' WHEN sent THEN 'published' WHEN waiting THEN 'pending'
            WHEN n > 0 THEN 'dead' ELSE 'missing' END AS state
FROM logs LEFT JOIN o ON o.aggregate_id = CAST(log_id AS VARCHAR)
          LEFT JOIN c ON c.aggregate_id = CAST(log_id AS VARCHAR)
"""


def find_silent_devices(spark: SparkSession, root: str, hours: float = 24) -> DataFrame:
    """When registered devices sent nothing for over ``hours``: whom to check, and what data is missing."""
    return MO.silent_devices(_t(spark, root, "devices"), _t(spark, root, "logs"), AS_OF, hours)


FIND_SILENT_DEVICES_SQL = f"""
WITH r AS (
  SELECT device_id, timestamp AS silent_from, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS silent_until
  FROM logs WHERE timestamp <= TIMESTAMP '{AS_OF_TEXT}'),
p AS (SELECT *, epoch_us(coalesce(silent_until, TIMESTAMP '{AS_OF_TEXT}')) - epoch_us(silent_from) AS length FROM r)
SELECT device_id, status, silent_from, silent_until, length / 3.6e9 AS silent_hours
FROM devices JOIN p USING (device_id) WHERE length > 24 * 3600000000
UNION ALL
SELECT device_id, status, NULL, NULL, NULL FROM devices WHERE device_id NOT IN (SELECT device_id FROM r)
"""


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Processing times of device messages by hour of arrival and overall: does ingest keep up?"""
    return L.ingest_latency(_t(spark, root, "message_timings"), _t(spark, root, "sensor_messages"))


INGEST_LATENCY_SQL = """
WITH m AS (SELECT seq, date_trunc('hour', min(arrival_ts)) AS hour FROM sensor_messages GROUP BY seq),
j AS (SELECT m.seq, m.hour, t.duration_ms AS d
      FROM m LEFT JOIN (FROM message_timings WHERE duration_ms IS NOT NULL AND NOT isnan(duration_ms)) t USING (seq))
SELECT CAST(hour AS TIMESTAMP) AS hour, count(DISTINCT seq) AS message_count, count(d) AS timing_count, avg(d) AS avg_ms,
       quantile_disc(d, 0.5) AS p50_ms, quantile_disc(d, 0.95) AS p95_ms, quantile_disc(d, 0.99) AS p99_ms, max(d) AS max_ms
FROM j GROUP BY GROUPING SETS ((hour), ())
"""
