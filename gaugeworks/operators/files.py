"""Reading files: typing text rows, file-level defaults, foreign datasets and
device messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import iso_text, ts_literal
from ..functions.loose_values import FLOAT_TEXT, INT_TEXT
from .events import JSON_KEEP_NULLS

MEASURES = ("temperature", "humidity", "pressure", "battery_level")
TOPIC_ROOT = "iot/sensors/"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def read_readings_csv(rows: DataFrame, as_of) -> DataFrame:
    """Typed rows of reading files (text cells, one row per line).

    An empty cell is null; a measure must be a number and signal_strength an
    integer. The first unreadable row of a file gets ``bad_value`` and every
    later row of that file ``after_bad_value``; neither is loaded. The first
    bad line per file is an aggregation, so files are never gathered into one
    task.
    """
    typed = rows
    bad = F.lit(False)
    for m in MEASURES:
        cell = F.col(m)
        ok = cell.isNull() | (cell == "") | cell.rlike(FLOAT_TEXT)
        typed = typed.withColumn(f"__{m}", F.when(cell != "", _trim(cell).try_cast("double")))
        bad = bad | ~ok
    sig = F.col("signal_strength")
    sig_val = F.when(sig.rlike(INT_TEXT), _trim(sig).try_cast("int"))
    typed = typed.withColumn("__sig", F.when(sig != "", sig_val))
    bad = bad | ((sig.isNotNull() & (sig != "")) & sig_val.isNull())
    typed = typed.withColumn("__bad", bad)
    first_bad = (typed.where("__bad").groupBy("source_file").agg(F.min("line_no").alias("__first_bad")))
    j = typed.join(first_bad, "source_file", "left")
    reason = (F.when(F.col("line_no") == F.col("__first_bad"), F.lit("bad_value"))
              .when(F.col("line_no") > F.col("__first_bad"), F.lit("after_bad_value")))
    j = j.withColumn("reason", reason).withColumn("loaded", reason.isNull())
    ld = F.col("loaded")
    ts_text = F.when(F.col("timestamp").isNull(), iso_text(ts_literal(as_of))).otherwise(F.col("timestamp"))
    status = F.when(F.col("status").isNull(), F.lit("normal")).otherwise(F.col("status"))
    return j.select(
        "source_file", "line_no", "device_id", F.when(ld, ts_text).alias("timestamp_text"),
        *[F.when(ld, F.col(f"__{m}")).alias(m) for m in MEASURES],
        F.when(ld, F.col("__sig")).alias("signal_strength"), F.when(ld, status).alias("status"),
        "loaded", "reason")


def message_payload(timestamp_col: str = "timestamp_text") -> Column:
    return F.to_json(F.struct(
        F.col("device_id"), F.col(timestamp_col).alias("timestamp"), *[F.col(m) for m in MEASURES],
        F.col("signal_strength"), F.col("status")), JSON_KEEP_NULLS)


def device_topic(device_id: Column) -> Column:
    return F.concat(F.lit(TOPIC_ROOT), F.coalesce(device_id, F.lit("unknown")))


def to_device_messages(loaded: DataFrame) -> DataFrame:
    """One JSON message per loaded row on the device's own topic."""
    return loaded.select("source_file", "line_no", device_topic(F.col("device_id")).alias("topic"),
                         message_payload().alias("payload"))


def import_messages(loaded: DataFrame) -> DataFrame:
    """Keyed messages of loaded rows: topic, key (device_id) and value."""
    return loaded.select("source_file", "line_no", device_topic(F.col("device_id")).alias("topic"),
                         F.col("device_id").alias("key"), message_payload().alias("value"))


ID_COLUMNS = ("device_id", "device", "sensor_id", "id")


def map_foreign_dataset(df: DataFrame, as_of, time_col: str | None = None) -> DataFrame:
    """Device messages from a dataset whose column roles come from names."""
    cols = df.columns
    id_col = next((c for c in ID_COLUMNS if c in cols), None)
    if id_col is not None:
        device_id = F.col(id_col).cast("string")
    else:
        device_id = F.concat(F.lit("device_"),
                             F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(10000)).cast("string"))
    if time_col is None:
        time_col = next((c for c in cols if "time" in c.lower() or "date" in c.lower()), None)
    ts_text = F.col(time_col).cast("string") if time_col is not None else iso_text(ts_literal(as_of))
    metric_cols = [c for c in cols if c not in ("device_id", "timestamp")]
    entries = []
    for c in metric_cols:
        text = F.col(c).cast("string")
        num = F.when(text.rlike(FLOAT_TEXT), _trim(text).try_cast("double"))
        val = F.when(num.isNotNull(), num.cast("variant")).otherwise(text.cast("variant"))
        entries += [F.lit(c), F.when(F.col(c).isNotNull(), val)]
    metrics = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    out = df.select(*[F.col(c) for c in ("source_file", "line_no") if c in cols],
                    device_id.alias("device_id"), ts_text.alias("timestamp_text"),
                    F.to_json(metrics).alias("metrics"))
    return out
