"""Ingest jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.lenient_json import MEASURE_KEYS
from ..functions.loose_values import safe_float as safe_float_expr
from ..functions.loose_values import safe_int as safe_int_expr
from ..operators import events as E
from ..operators import ingest as I
from ..operators import rate_limits as RL
from ..operators.merge import append_missing, write_table
from ..session import durable, ensure_checkpoint_dir, work_dir
from ..sources.records import append_log_records, decode_log_records
from .ingest import ingest_messages, limit_messages
from .ingest import ingestion_metrics as metrics_of


def _messages(spark, root):
    return catalog.load(spark, root, "sensor_messages")


def _run(spark, root):
    return ingest_messages(_messages(spark, root), catalog.load(spark, root, "devices"))


def ingest_sensor_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all messages and return the stored readings.

    Written under ``out_dir`` (a fresh work folder if not given): ``logs``,
    ``quarantine``, an ``outbox`` event and a ``live_feed`` message for each reading,
    and ``metrics`` by device. A rerun adds only what is missing."""
    out_dir = out_dir or work_dir(spark, "ingest")
    done = _run(spark, root)
    logs = append_missing(done.stored, f"{out_dir}/logs", "log_id")
    append_missing(done.quarantined, f"{out_dir}/quarantine", "seq")
    no_devices = catalog.load(spark, root, "devices").limit(0)
    append_missing(E.derive_outbox_events(logs, no_devices), f"{out_dir}/outbox", "event_id")
    append_missing(E.live_feed(logs), f"{out_dir}/live_feed", "log_id")
    write_table(metrics_of(done.parsed, done.device_limits, done.global_limits), f"{out_dir}/metrics")
    return logs


def quarantined_messages(spark, root, table=None):
    """Append the rejected messages to the table at ``table`` (a fresh work folder if
    not given) and return it."""
    return append_missing(_run(spark, root).quarantined, table or work_dir(spark, "quarantine"), "seq")


def forward_messages(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Append every message that both rate limits admit to the message log at ``log`` (a
    fresh work folder if not given), and return the log's records. A rerun adds only new ones."""
    ensure_checkpoint_dir(spark)
    accepted = durable(I.parse_messages(I.filter_topic(_messages(spark, root)), ["device_key", *I.VALIDATED_FIELDS])
                       .where("accepted").drop("body", "accepted", "reason"))
    _, both = limit_messages(accepted)
    records = I.forwarded_records(accepted.join(both.where("admitted").select("seq"), "seq", "left_semi"))
    written = append_log_records(records.withColumnsRenamed({"seq": "offset", "arrival_ts": "timestamp"}),
                                 log or work_dir(spark, "message_log"))
    return decode_log_records(written).select(F.col("offset").alias("seq"), "topic", "key", "value")


def filter_topic(spark, root):
    return I.filter_topic(_messages(spark, root))


def parse_payloads(spark, root):
    return I.parse_payloads(_messages(spark, root))


def _accepted(spark, root, fields):
    msgs = I.distinct_messages(_messages(spark, root))
    return I.parse_messages(msgs, fields).where("accepted")


def device_rate_limit(spark, root):
    ensure_checkpoint_dir(spark)
    acc = durable(_accepted(spark, root, ["device_key"]).select("seq", "device_key", "arrival_ts"))
    return RL.device_rate_limit(acc).select("seq", "device_key", "window_start", "position", "admitted")


def global_rate_limit(spark, root):
    ensure_checkpoint_dir(spark)
    acc = durable(_accepted(spark, root, ["device_key"]).select("seq", "device_key", "arrival_ts"))
    dev = RL.device_rate_limit(acc)
    admitted = acc.join(dev.where("admitted").select("seq"), "seq", "left_semi")
    return RL.global_rate_limit(admitted)


def validate_readings(spark, root):
    return I.validate_readings(_accepted(spark, root, I.VALIDATED_FIELDS))


def _valid(spark, root, fields=I.NORMALIZED_FIELDS):
    return I.validate(_accepted(spark, root, [*I.VALIDATED_FIELDS, *fields])).where("valid")


def normalize_readings(spark, root):
    return I.normalize_readings(_valid(spark, root))


def enforce_schema(spark, root):
    return I.enforce_schema(I.normalize(_valid(spark, root)).where("ok"))


def split_registered(spark, root):
    enforced = I.enforce(I.normalize(_valid(spark, root)).where("ok")).where("accepted")
    return I.split_registered(enforced, catalog.load(spark, root, "devices"))


def ingestion_metrics(spark, root):
    r = _run(spark, root)
    return metrics_of(r.parsed, r.device_limits, r.global_limits)


def _value_json(kind, text):
    """JSON text of a described value: strings quoted and escaped (through
    ``to_json`` of a one-element array), ``null`` for JSON null, other values
    as their JSON text."""
    as_json = F.to_json(F.array(text))
    quoted = F.substring(as_json, F.lit(2), F.length(as_json) - 2)
    return (F.when(kind == "null", F.lit("null"))
            .when(kind == "string", quoted)
            .otherwise(text))


def safe_float(spark, root):
    fields = []
    for k in MEASURE_KEYS:
        kind, text, num = F.col(f"{k}_kind"), F.col(f"{k}_text"), F.col(f"{k}_num")
        fields.append(F.struct(F.lit(k).alias("field"), _value_json(kind, text).alias("value_json"),
                               safe_float_expr(kind, text, num).alias("result"), (kind != "absent").alias("present")))
    described = [f"{k}_{part}" for k in MEASURE_KEYS for part in ("kind", "text", "num")]
    return (_accepted(spark, root, described).select("seq", F.inline(F.array(*fields)))
            .where("present").drop("present"))


def safe_int(spark, root):
    acc = _accepted(spark, root, [f"signal_strength_{part}" for part in ("kind", "text", "int")])
    kind, text = F.col("signal_strength_kind"), F.col("signal_strength_text")
    return acc.where(kind != "absent").select(
        "seq", _value_json(kind, text).alias("value_json"),
        safe_int_expr(kind, text, F.col("signal_strength_int")).alias("result"))


def merge_metadata(spark, root):
    return _valid(spark, root, ["metadata_merged"]).select(
        "seq", F.col("metadata_merged").alias("result"),
        F.col("metadata_merged").isNotNull().alias("ok"))


def recent_timings(spark, root):
    """The thousand ingest durations recorded last."""
    return E.recent_timings(catalog.load(spark, root, "message_timings"), 1000)


RECENT_TIMINGS_SQL = "SELECT * FROM message_timings ORDER BY timing_id DESC LIMIT 1000"
