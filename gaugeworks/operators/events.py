"""Change events: derivation from stored rows, envelopes, routing, delivery
state and retries.

Event ids are derived from ``(event_type, aggregate_id)``, so deriving the
events of the same rows again reproduces them and a replay repairs a gap
instead of duplicating events. Delivery state is an aggregation of the
attempts table per event (map-side partial aggregation), joined to the
events on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import iso_text, stable_id, ts_literal, uuid_text

SERVICE = "processing-service"
ENVELOPE_VERSION = "1.0"
SCHEMA_VERSION = "1.0.0"
TOPIC_PREFIX = "processing."
MAX_FAILURES = 3
BACKOFF_SECONDS = 5
LIVE_FEED_CHANNEL = "new_log_event"
JSON_KEEP_NULLS = {"ignoreNullFields": "false"}

MEASURES = ("temperature", "humidity", "pressure", "battery_level")


def reading_payload_struct(logs: DataFrame | None = None) -> Column:
    """The stored reading as a struct: ISO times, decimals as doubles, nulls
    kept, metadata left out."""
    return F.struct(
        F.col("log_id"), F.col("device_id"), iso_text("timestamp").alias("timestamp"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.col("signal_strength"), F.col("status"), iso_text("created_at").alias("created_at"))


def event_payload(logs: DataFrame) -> DataFrame:
    """``log_id`` and the JSON payload of each stored reading."""
    return logs.select("log_id", F.to_json(reading_payload_struct(), JSON_KEEP_NULLS).alias("payload"))


def derive_outbox_events(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """One ``log.created`` event per reading and one ``device.created`` event
    per device, with ids fixed by ``(event_type, aggregate_id)``."""
    log_events = logs.select(
        F.lit("log.created").alias("event_type"), F.lit("log").alias("aggregate_type"),
        F.col("log_id").cast("string").alias("aggregate_id"),
        F.to_json(reading_payload_struct(), JSON_KEEP_NULLS).alias("payload"),
        F.col("created_at"))
    device_payload = F.struct(
        "device_id", "device_name", "device_type", "location", "status",
        F.try_parse_json("metadata").alias("metadata"))
    device_events = devices.select(
        F.lit("device.created").alias("event_type"), F.lit("device").alias("aggregate_type"),
        F.col("device_id").alias("aggregate_id"),
        F.to_json(device_payload, JSON_KEEP_NULLS).alias("payload"), F.col("created_at"))
    both = log_events.unionByName(device_events)
    return both.select(uuid_text("event_type", "aggregate_id").alias("event_id"),
                       "event_type", "aggregate_type", "aggregate_id", "payload", "created_at")


def _envelope_struct(publish_ts: Column) -> Column:
    supplied = F.get_json_object(F.col("metadata"), "$.correlation_id")
    correlation = F.coalesce(supplied, uuid_text(F.col("event_id"), F.lit("correlation")))
    return F.struct(
        F.col("event_id"), F.col("event_type"), F.col("aggregate_type"), F.col("aggregate_id"),
        publish_ts.alias("envelope_ts"), F.lit(SERVICE).alias("service"),
        F.col("payload").alias("data"),
        F.struct(F.lit(ENVELOPE_VERSION).alias("version"), correlation.alias("correlation_id"),
                 F.lit(SCHEMA_VERSION).alias("schema_version")).alias("metadata"))


def event_envelopes(outbox: DataFrame, publish_ts=None) -> DataFrame:
    """The published envelope of each outbox event; the event keeps its id."""
    ts = ts_literal(publish_ts) if publish_ts is not None else F.localtimestamp()
    return outbox.select(_envelope_struct(ts).alias("e")).select("e.*")


def envelope_json(outbox: DataFrame, publish_ts=None) -> Column:
    ts = ts_literal(publish_ts) if publish_ts is not None else F.localtimestamp()
    e = _envelope_struct(ts)
    # data goes out as the payload object, not as a quoted string
    return F.to_json(e.withField("data", F.try_parse_json(F.col("payload"))), JSON_KEEP_NULLS)


def route_events(outbox: DataFrame) -> DataFrame:
    """Topic (prefix plus type) and partition key (the aggregate id)."""
    return outbox.select("event_id", F.concat(F.lit(TOPIC_PREFIX), F.col("event_type")).alias("topic"),
                         F.col("aggregate_id").alias("key"))


def _attempt_order() -> Column:
    return F.struct(F.col("attempt"), F.col("attempted_at"))


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per event: published flag and time, failures, latest failure."""
    failed = ~F.col("ok")
    return attempts.groupBy("event_id").agg(
        F.bool_or("ok").alias("published"),
        F.min_by(F.when(F.col("ok"), F.col("attempted_at")),
                 F.when(F.col("ok"), _attempt_order())).alias("published_at"),
        F.count_if(failed).cast("int").alias("retry_count"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, _attempt_order())).alias("last_error"),
        F.max_by(F.when(failed, F.col("attempted_at")), F.when(failed, _attempt_order())).alias("last_failure_at"))


def outbox_status(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Delivery state of every outbox event."""
    summary = attempt_summary(attempts)
    joined = outbox.select("event_id").join(summary, "event_id", "left")
    published = F.coalesce(F.col("published"), F.lit(False))
    retries = F.coalesce(F.col("retry_count"), F.lit(0)).cast("int")
    return joined.select(
        "event_id", published.alias("published"), "published_at", retries.alias("retry_count"),
        "last_error", ((~published) & (retries >= MAX_FAILURES)).alias("dead"))


def pending_events(outbox: DataFrame, attempts: DataFrame, limit: int | None = 100) -> DataFrame:
    """Unpublished events with fewer than three failures, oldest first."""
    state = attempt_summary(attempts).select("event_id", "published", "retry_count")
    retries = F.coalesce("retry_count", F.lit(0)).cast("int")
    out = (outbox.select("event_id", "event_type", "aggregate_id", "created_at")
           .join(state, "event_id", "left")
           .where(~F.coalesce("published", F.lit(False)) & (retries < MAX_FAILURES))
           .select("event_id", "event_type", "aggregate_id", "created_at", retries.alias("retry_count"))
           .orderBy("created_at", "event_id"))
    return out.limit(int(limit)) if limit is not None else out


def retry_dead_letter(attempts: DataFrame) -> DataFrame:
    """Retry state per attempted event: delivered, retry (with the next
    attempt time after exponential backoff) or dead_letter."""
    s = attempt_summary(attempts)
    f = F.col("retry_count")
    state = (F.when(F.col("published"), F.lit("delivered"))
             .when(f >= MAX_FAILURES, F.lit("dead_letter")).otherwise(F.lit("retry")))
    backoff = (F.lit(BACKOFF_SECONDS) * F.pow(F.lit(2), f - 1)).cast("long")
    next_at = F.when(state == "retry", F.timestamp_add("SECOND", backoff, F.col("last_failure_at")))
    return s.select("event_id", state.alias("state"), f.alias("failures"),
                    next_at.alias("next_attempt_at"), "last_error")


def publish_records(outbox: DataFrame, attempts: DataFrame, publish_ts=None) -> DataFrame:
    """Keyed records of every pending event (no limit): topic, key and the
    envelope as JSON."""
    pend = pending_events(outbox, attempts, limit=None).select("event_id")
    ev = outbox.join(pend, "event_id", "left_semi")
    return ev.select("event_id", F.concat(F.lit(TOPIC_PREFIX), F.col("event_type")).alias("topic"),
                     F.col("aggregate_id").alias("key"), envelope_json(ev, publish_ts).alias("value"))


def attempts_of(records: DataFrame, outcomes: DataFrame, attempts: DataFrame,
                attempted_at=None) -> DataFrame:
    """New attempt rows for sent records.

    ``outcomes`` holds ``event_id``, ``ok`` and ``error`` of each send. The
    attempt number continues each event's attempts; ``attempt_id`` is a
    stable id of ``(event_id, attempt)``, so recording the same sends again
    gives the same rows.
    """
    ts = ts_literal(attempted_at) if attempted_at is not None else F.localtimestamp()
    last = attempts.groupBy("event_id").agg(F.max("attempt").alias("__last"))
    sent = (records.select("event_id").join(outcomes, "event_id", "inner")
            .join(last, "event_id", "left")
            .withColumn("attempt", (F.coalesce(F.col("__last"), F.lit(0)) + 1).cast("int")))
    return sent.select(stable_id("event_id", "attempt").alias("attempt_id"), "event_id", "attempt",
                       ts.alias("attempted_at"), "ok", "error")


def encode_records(logs: DataFrame) -> DataFrame:
    """Keyed JSON records of stored readings; the key is the device id, so a
    device's records share one partition of a keyed log."""
    value = F.struct(
        F.col("log_id"), F.col("device_id"), iso_text("timestamp").alias("timestamp"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.col("signal_strength"), F.col("status"), F.col("metadata"),
        iso_text("created_at").alias("created_at"))
    return logs.select("log_id", F.col("device_id").alias("key"),
                       F.to_json(value, JSON_KEEP_NULLS).alias("value"))


def live_feed_message() -> Column:
    """The live-feed message of a stored reading."""
    message = F.struct(F.lit("iot_event").alias("type"), F.lit(LIVE_FEED_CHANNEL).alias("channel"),
                       reading_payload_struct().alias("data"))
    return F.to_json(message, JSON_KEEP_NULLS).alias("message")


def live_feed(logs: DataFrame) -> DataFrame:
    """One live-feed message per stored reading on the new-reading channel."""
    return logs.select("log_id", F.lit(LIVE_FEED_CHANNEL).alias("channel"), live_feed_message())


def recent_timings(timings: DataFrame, keep: int = 1000) -> DataFrame:
    """The ``keep`` timings recorded last (a distributed take-ordered)."""
    return timings.orderBy(F.desc("timing_id")).limit(int(keep))
