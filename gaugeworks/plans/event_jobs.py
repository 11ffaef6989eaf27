"""Change-event jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``,
with DuckDB statements where the result is plain columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import events as E
from ..operators.merge import append_missing, table_exists
from ..session import durable, work_dir
from ..sources.records import decode_records as decode
from .defaults import RUN_TS_TEXT


def _t(spark, root, name):
    return catalog.load(spark, root, name)


def derive_outbox_events(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Append the change events of all readings and devices to the table at ``outbox``
    (a fresh work folder if not given) and return it. A rerun adds only new events."""
    events = E.derive_outbox_events(_t(spark, root, "logs"), _t(spark, root, "devices"))
    return append_missing(events, outbox or work_dir(spark, "outbox"), "event_id")


def event_payload(spark, root):
    return E.event_payload(_t(spark, root, "logs"))


def event_envelopes(spark, root):
    return E.event_envelopes(_t(spark, root, "outbox_events"), RUN_TS_TEXT)


def route_events(spark, root):
    return E.route_events(_t(spark, root, "outbox_events"))


ROUTE_EVENTS_SQL = """
SELECT event_id, 'processing.' || event_type AS topic, aggregate_id AS key FROM outbox_events
"""


def outbox_status(spark, root):
    return E.outbox_status(_t(spark, root, "outbox_events"), _t(spark, root, "publish_attempts"))


_ATTEMPT_SUMMARY_SQL = """
SELECT event_id,
       bool_or(ok) AS published,
       min(attempted_at) FILTER (WHERE ok) AS published_at,
       CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS retry_count,
       arg_max(error, attempt * 1e12 + epoch(attempted_at)) FILTER (WHERE NOT ok) AS last_error,
       arg_max(attempted_at, attempt * 1e12 + epoch(attempted_at)) FILTER (WHERE NOT ok) AS last_failure_at
FROM publish_attempts GROUP BY event_id
"""

OUTBOX_STATUS_SQL = f"""
SELECT o.event_id, coalesce(s.published, false) AS published, s.published_at,
       CAST(coalesce(s.retry_count, 0) AS INTEGER) AS retry_count, s.last_error,
       (NOT coalesce(s.published, false)) AND coalesce(s.retry_count, 0) >= 3 AS dead
FROM outbox_events o LEFT JOIN ({_ATTEMPT_SUMMARY_SQL}) s USING (event_id)
"""


def pending_events(spark, root):
    return E.pending_events(_t(spark, root, "outbox_events"), _t(spark, root, "publish_attempts"), 100)


PENDING_EVENTS_SQL = f"""
SELECT o.event_id, o.event_type, o.aggregate_id, o.created_at, st.retry_count
FROM outbox_events o JOIN ({OUTBOX_STATUS_SQL}) st USING (event_id)
WHERE NOT st.published AND st.retry_count < 3
ORDER BY o.created_at, o.event_id LIMIT 100
"""


def retry_dead_letter(spark, root):
    return E.retry_dead_letter(_t(spark, root, "publish_attempts"))


RETRY_DEAD_LETTER_SQL = f"""
SELECT event_id,
       CASE WHEN published THEN 'delivered' WHEN retry_count >= 3 THEN 'dead_letter' ELSE 'retry' END AS state,
       retry_count AS failures,
       CASE WHEN NOT published AND retry_count < 3
            THEN last_failure_at + to_seconds(CAST(5 * pow(2, retry_count - 1) AS BIGINT)) END AS next_attempt_at,
       last_error
FROM ({_ATTEMPT_SUMMARY_SQL})
"""


def publish_outbox(spark, root, out_dir=None):
    """Write a record for each pending event to ``out_dir``/records, and the attempt
    that delivered it to ``out_dir``/attempts; return the records sent by this run.

    ``out_dir`` is a fresh work folder if not given. Recorded attempts count, so the
    next run sends only what is pending then. After a stop between the two writes, a
    rerun records the missing attempts and sends no record twice."""
    out_dir = out_dir or work_dir(spark, "publish_outbox")
    outbox, attempts = _t(spark, root, "outbox_events"), _t(spark, root, "publish_attempts")

    def record(sent):
        delivered = sent.select("event_id", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))
        return append_missing(E.attempts_of(sent, delivered, attempts, RUN_TS_TEXT), f"{out_dir}/attempts", "event_id")
    tried = attempts
    if table_exists(spark, f"{out_dir}/records"):
        earlier = record(spark.read.parquet(f"{out_dir}/records"))
        tried = attempts.unionByName(earlier, allowMissingColumns=True)
    records = durable(E.publish_records(outbox, tried, RUN_TS_TEXT))
    append_missing(records, f"{out_dir}/records", "event_id")
    record(records)
    return records


def encode_records(spark, root):
    return E.encode_records(_t(spark, root, "logs"))


def live_feed(spark, root):
    return E.live_feed(_t(spark, root, "logs"))


def decode_records(spark, root):
    return decode(_t(spark, root, "sensor_messages"))
