"""Applying domain events to the query-side read models, once per event.

Events are de-duplicated by id, however late a copy comes, applied in seq
order, and recorded in the ledger. Device events take their place by seq also when
they land late: the versions of their devices are written again, and the log
summaries that they change are replaced. Each micro-batch depends only on earlier
ones; outputs are written per batch id, so a replayed batch rewrites the same rows.

Read models kept: the device model (first create wins, later updates replace
all attributes), log summaries (first event per log id, with the device
attributes in force before it), running device state, the daily statistics
view (upserts from ``stats.updated``) and alerts (appends from
``alert.created``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..operators import read_models as RM
from ..operators.asof import asof_lookup
from ..operators.merge import merge_by_key
from ..operators.versioned import merge_versioned, read_versioned
from ..session import durable, ensure_checkpoint_dir
from .sinks import newest_batch, read_batch, read_batches, standing, write_batch

ATTRS = list(RM.DEVICE_ATTRS)
MODEL_SCHEMA = ("device_id string, device_name string, device_type string, location string, "
                "status string, created_at timestamp_ntz, updated_at timestamp_ntz, seq bigint")
STATE_SCHEMA = ("device_id string, last_reading_time timestamp_ntz, last_temperature double, "
                "last_humidity double, last_pressure double, last_battery_level double, "
                "reading_count bigint, last_seq bigint")


class ApplyEventBatches:
    def __init__(self, out_dir: str, processed_at=None, as_of=None):
        self.out = out_dir
        self.processed_at = processed_at
        self.as_of = as_of if as_of is not None else processed_at

    def path(self, name):
        return os.path.join(self.out, name)

    def _prev(self, spark, name, batch_id, schema):
        df = read_batch(spark, self.path(name), batch_id - 1)
        return df if df is not None else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        ledger = read_batches(spark, self.path("processed_events"), before=batch_id)
        events = RM.unprocessed_events(batch, ledger)
        events = durable(events.where(F.col("event_type").isin(*RM.KNOWN_EVENT_TYPES)))
        news = events.where(F.col("event_type").isin("device.created", "device.updated"))
        write_batch(news, self.path("device_events"), batch_id)
        kept = (spark.read.schema(events.schema.add("batch_id", "long")).parquet(self.path("device_events"))
                .where(F.col("batch_id") <= batch_id).drop("batch_id"))
        touched = durable(RM.with_device_id(news).groupBy("device_id").agg(F.min("seq").alias("first_seq")))
        versions = durable(RM.device_versions(kept))
        new_model = (versions.join(touched, "device_id", "left_semi").groupBy("device_id")
                     .agg(F.max_by(F.struct(*ATTRS, "created_at", "updated_at", "seq"), F.col("seq")).alias("v"))
                     .select("device_id", "v.*")
                     .unionByName(self._prev(spark, "device_model", batch_id, MODEL_SCHEMA)
                                  .join(touched, "device_id", "left_anti")))
        write_batch(new_model, self.path("device_model"), batch_id)
        self._history(spark, kept, touched)
        self._log_summaries(spark, events, versions, touched, batch_id)
        self._running_state(spark, events, batch_id)
        self._stats_24h(spark, events, batch_id)
        self._stats_view(spark, events, new_model, batch_id)
        write_batch(self._alerts(events), self.path("alerts"), batch_id)
        write_batch(RM.processed_ledger(events, self.processed_at), self.path("processed_events"), batch_id)

    def _history(self, spark, device_events, touched):
        """Write again the versions of the devices that had events."""
        fresh = durable(RM.device_history(RM.with_device_id(device_events).join(touched, "device_id", "left_semi")))
        merge_versioned(spark, self.path("device_history"), fresh, ["device_id"],
                        lambda old, new: old.join(new, "device_id", "left_anti").unionByName(new))

    def _log_summaries(self, spark, events, versions, touched, batch_id):
        """Summaries of new readings, and of earlier ones for which a late event has
        changed the device's attributes or the reading itself."""
        def first_of(rows):
            return (rows.groupBy("log_id").agg(F.min_by(F.struct(*rows.columns), F.col("seq")).alias("r")).select("r.*"))
        reads = first_of(RM.reading_events(events))
        write_batch(reads, self.path("reading_events"), batch_id)
        replaced = spark.createDataFrame([], "log_id long, since long")
        known = self.summaries(spark, batch_id)
        if known is not None:
            seen = (spark.read.schema(reads.schema.add("batch_id", "long")).parquet(self.path("reading_events"))
                    .where(F.col("batch_id") < batch_id).drop("batch_id"))
            again = seen.join(touched, "device_id").where("seq > first_seq").drop("first_seq")
            repeated = seen.join(reads.select("log_id"), "log_id", "left_semi")
            reads = first_of(reads.unionByName(again).unionByName(repeated).unionByName(
                seen.join(again.select("log_id"), "log_id", "left_semi")))
        enriched = asof_lookup(reads, versions, "device_id", "seq", ["device_name", "device_type", "location"],
                               prefix="__dev_")
        rows = enriched.select(
            "log_id", "device_id", F.col("__dev_device_name").alias("device_name"),
            F.col("__dev_device_type").alias("device_type"),
            F.col("__dev_location").alias("device_location"), "timestamp", "temperature", "humidity",
            "pressure", "battery_level", "signal_strength", "status", F.col("event_ts").alias("created_at"))
        if known is not None:
            before = known.select("log_id", F.struct(*rows.columns).alias("before"), F.col("batch_id").cast("long").alias("since"))
            rows = durable(rows.join(before, "log_id", "left")
                           .where(~F.struct(*rows.columns).eqNullSafe(F.col("before"))).drop("before"))
            replaced, rows = rows.where("since is not null").select("log_id", "since"), rows.drop("since")
        write_batch(rows, self.path("log_summary"), batch_id)
        write_batch(replaced, self.path("replaced_summaries"), batch_id)

    def summaries(self, spark, before=None):
        """The log summaries that hold, with the ``batch_id`` that wrote each."""
        if before == 0:
            return None
        replaced = spark.read.schema("log_id long, since long, batch_id long").parquet(self.path("replaced_summaries"))
        return standing(spark, self.path("log_summary"), replaced, ["log_id"], before)

    def _running_state(self, spark, events, batch_id):
        prev = self._prev(spark, "device_state", batch_id, STATE_SCHEMA)
        reads = RM.reading_events(events).select(
            "device_id", F.col("timestamp").alias("last_reading_time"),
            F.col("temperature").alias("last_temperature"), F.col("humidity").alias("last_humidity"),
            F.col("pressure").alias("last_pressure"), F.col("battery_level").alias("last_battery_level"),
            F.lit(1).cast("long").alias("reading_count"), F.col("seq").alias("last_seq"))
        both = prev.unionByName(reads)
        vals = F.struct("last_reading_time", "last_temperature", "last_humidity", "last_pressure",
                        "last_battery_level", "last_seq")
        state = (both.groupBy("device_id")
                 .agg(F.max_by(vals, F.struct("last_reading_time", "last_seq")).alias("v"),
                      F.sum("reading_count").alias("reading_count"))
                 .select("device_id", "v.last_reading_time", "v.last_temperature", "v.last_humidity",
                         "v.last_pressure", "v.last_battery_level", "reading_count", "v.last_seq"))
        write_batch(state, self.path("device_state"), batch_id)

    def _stats_24h(self, spark, events, batch_id):
        """Trailing 24-hour statistics of the devices this batch touched,
        from all log summaries so far; other devices keep their rows."""
        if self.as_of is None:
            return
        from ..operators.rollups import device_stats_24h
        touched = RM.reading_events(events).select("device_id").distinct()
        summaries = self.summaries(spark, batch_id + 1)
        fresh = device_stats_24h(summaries.join(touched, "device_id", "left_semi"), self.as_of)
        prev = read_batch(spark, self.path("device_stats_24h"), batch_id - 1)
        if prev is not None:
            fresh = fresh.unionByName(prev.join(touched, "device_id", "left_anti"))
        write_batch(fresh, self.path("device_stats_24h"), batch_id)

    def _stats_view(self, spark, events, model, batch_id):
        stats = RM._with_fields(events.where(F.col("event_type") == "stats.updated"),
                                ["stat_id", "device_id", "date", "avg_temperature", "min_temperature",
                                 "max_temperature", "record_count"])
        dec = lambda c: F.col(f"__{c}").try_cast("decimal(5,2)")
        ts = ts_literal(self.processed_at) if self.processed_at is not None else F.localtimestamp()
        rows = (stats.select(F.col("__stat_id").try_cast("bigint").alias("stat_id"),
                             F.col("__device_id").alias("device_id"),
                             F.col("__date").try_cast("date").alias("date"),
                             dec("avg_temperature").alias("avg_temperature"),
                             dec("min_temperature").alias("min_temperature"),
                             dec("max_temperature").alias("max_temperature"),
                             F.col("__record_count").try_cast("int").alias("record_count"), "seq")
                .join(model.select("device_id", "device_name", "device_type"), "device_id", "inner")
                .withColumn("created_at", ts).withColumn("updated_at", ts))
        prev = read_batch(spark, self.path("daily_stats_view"), batch_id - 1)
        if prev is None:
            prev = rows.drop("seq").limit(0)
        merged = merge_by_key(prev, rows, ["device_id", "date"], "upsert",
                              update_cols=["avg_temperature", "min_temperature", "max_temperature",
                                           "record_count", "updated_at"], order_col="seq")
        write_batch(merged, self.path("daily_stats_view"), batch_id)

    @staticmethod
    def _alerts(events):
        a = RM._with_fields(events.where(F.col("event_type") == "alert.created"),
                            ["alert_id", "device_id", "alert_type", "severity", "message"])
        return a.select(F.col("__alert_id").try_cast("bigint").alias("alert_id"),
                        F.col("__device_id").alias("device_id"), F.col("__alert_type").alias("alert_type"),
                        F.col("__severity").alias("severity"), F.col("__message").alias("message"),
                        F.col("event_ts").alias("timestamp"), F.col("event_ts").alias("created_at"))


def run_apply_events_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = 1, processed_at=None, as_of=None):
    from .feeds_stream import domain_event_stream
    return (domain_event_stream(spark, source_dir, files_per_batch).writeStream
            .foreachBatch(ApplyEventBatches(out_dir, processed_at, as_of))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "processed_events"))


def latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The newest version of a snapshot read model (device_model,
    device_state, daily_stats_view)."""
    return newest_batch(spark, os.path.join(out_dir, name))


def log_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log summaries after all corrections."""
    return ApplyEventBatches(out_dir).summaries(spark).drop("batch_id")


def device_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All versions of the devices' attributes."""
    return read_versioned(spark, os.path.join(out_dir, "device_history"))
