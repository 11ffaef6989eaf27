"""Query-side read models kept from domain events and from the stored tables.

Domain events carry their fields in a JSON ``data`` text; fields are read
through Variant so that an absent key and an explicit null stay different.
Per-device "first" and "last" choices are ``min_by``/``max_by`` aggregates
(partial on the map side, so a hot device does not make a hot task); the
device attributes known when a reading event was processed come from the
chunked as-of lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_mean_double, ts_literal
from ..operators.ingest import parse_iso_wall_clock
from .asof import asof_lookup, ordinal_within

KNOWN_EVENT_TYPES = ("device.created", "device.updated", "log.created", "stats.updated", "alert.created")
DEVICE_ATTRS = ("device_name", "device_type", "location", "status")


def distinct_events(domain_events: DataFrame) -> DataFrame:
    """One row per event_id: its first delivery by seq (copies are identical)."""
    first = F.min_by(F.struct(*[F.col(c) for c in domain_events.columns]), F.col("seq"))
    return (domain_events.groupBy("event_id").agg(first.alias("__e"))
            .select(*[F.col(f"__e.{c}").alias(c) for c in domain_events.columns]))


def unprocessed_events(domain_events: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Distinct events whose id is not in the ledger."""
    events = distinct_events(domain_events)
    if ledger is None:
        return events
    return events.join(ledger.select("event_id").distinct(), "event_id", "left_anti")


def _data_field(name: str) -> tuple[Column, Column]:
    """(present, string value) of a top-level key of ``data``."""
    v = F.try_parse_json(F.col("data"))
    e = F.variant_get(v, f"$.{name}", "variant")
    present = e.isNotNull()
    text = F.when(F.schema_of_variant(e) == "STRING", F.variant_get(v, f"$.{name}", "string")) \
        .when(present & ~F.is_variant_null(e), F.to_json(e))
    return present, text


def _with_fields(df: DataFrame, names) -> DataFrame:
    for n in names:
        present, text = _data_field(n)
        df = df.withColumn(f"__has_{n}", present).withColumn(f"__{n}", text)
    return df


def with_device_id(device_events: DataFrame) -> DataFrame:
    """Device events with the ``device_id`` that their data names."""
    return device_events.withColumn("device_id", _data_field("device_id")[1])


def device_versions(domain_events: DataFrame) -> DataFrame:
    """Every state of each device's read-model row, with the seq it starts at.

    The first create makes the row (status 'active' when absent); each later
    update replaces all four attributes, omitted ones with null. Updates
    before the create, later creates and devices never created change
    nothing.
    """
    ev = distinct_events(domain_events.where(F.col("event_type").isin("device.created", "device.updated")))
    ev = _with_fields(ev, ("device_id",) + DEVICE_ATTRS)
    ev = ev.withColumn("device_id", F.col("__device_id"))
    creates = (ev.where(F.col("event_type") == "device.created")
               .groupBy("device_id")
               .agg(F.min_by(F.struct("seq", "event_ts", *[F.col(f"__{a}") for a in DEVICE_ATTRS],
                                      F.col("__has_status")), F.col("seq")).alias("c"))
               .select("device_id", F.col("c.seq").alias("seq"), F.col("c.event_ts").alias("created_at"),
                       F.col("c.__device_name").alias("device_name"),
                       F.col("c.__device_type").alias("device_type"),
                       F.col("c.__location").alias("location"),
                       F.when(F.col("c.__has_status"), F.col("c.__status"))
                       .otherwise(F.lit("active")).alias("status")))
    updates = (ev.where(F.col("event_type") == "device.updated")
               .join(creates.select("device_id", F.col("seq").alias("__cseq"), "created_at"), "device_id")
               .where(F.col("seq") > F.col("__cseq"))
               .select("device_id", "seq", "created_at", F.col("event_ts").alias("updated_at"),
                       *[F.col(f"__{a}").alias(a) for a in DEVICE_ATTRS]))
    return creates.withColumn("updated_at", F.col("created_at")).unionByName(updates)


def apply_device_events(domain_events: DataFrame) -> DataFrame:
    """The device read model: the last version of each created device."""
    versions = device_versions(domain_events)
    last = F.max_by(F.struct(*DEVICE_ATTRS, "created_at", "updated_at"), F.col("seq"))
    return (versions.groupBy("device_id").agg(last.alias("v"))
            .select("device_id", *[F.col(f"v.{a}").alias(a) for a in DEVICE_ATTRS],
                    F.col("v.created_at").alias("created_at"), F.col("v.updated_at").alias("updated_at")))


def device_history(domain_events: DataFrame) -> DataFrame:
    """Every version of each device's attributes with the span of ``seq`` it holds for.

    Only events that change an attribute open a version. ``to_seq`` is where the next
    one starts, null for the newest.
    """
    states = device_versions(domain_events)
    # Odd and even places let each state look up the one before it, not itself.
    place = lambda shift: (F.col("seq") * 2 + shift).alias("place")
    held = ["seq", *DEVICE_ATTRS]
    found = asof_lookup(states.select("*", place(0)), states.select("*", place(1)), "device_id", "place", held,
                        prefix="before_")
    same = [F.col(a).eqNullSafe(F.col(f"before_{a}")) for a in DEVICE_ATTRS]
    opened = found.where(F.col("before_seq").isNull() | F.array_contains(F.array(*same), False)).select(
        "device_id", *DEVICE_ATTRS, F.col("seq").alias("from_seq"), F.col("updated_at").alias("valid_from"))
    opened = ordinal_within(opened, "device_id", "from_seq", name="version").withColumn("version", F.col("version").cast("int"))
    following = opened.select("device_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    return opened.join(following, ["device_id", "version"], "left").select(
        "device_id", "version", *DEVICE_ATTRS, "from_seq", "valid_from", "to_seq")


LOG_FIELDS = ("log_id", "device_id", "timestamp", "temperature", "humidity", "pressure",
              "battery_level", "signal_strength", "status")


def reading_events(domain_events: DataFrame) -> DataFrame:
    """Distinct ``log.created`` events with their typed data fields."""
    ev = distinct_events(domain_events.where(F.col("event_type") == "log.created"))
    ev = _with_fields(ev, LOG_FIELDS)
    num = lambda n: F.col(f"__{n}").try_cast("double")
    return ev.select(
        "event_id", "seq", "event_ts",
        F.col("__log_id").try_cast("bigint").alias("log_id"),
        F.col("__device_id").alias("device_id"),
        parse_iso_wall_clock(F.col("__timestamp")).alias("timestamp"),
        *[num(m).alias(m) for m in ("temperature", "humidity", "pressure", "battery_level")],
        F.col("__signal_strength").try_cast("double").cast("int").alias("signal_strength"),
        F.when(F.col("__has_status"), F.col("__status")).otherwise(F.lit("normal")).alias("status"))


def enrich_log_events(domain_events: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    """One summary row per ``log_id`` (first event by seq) with the device
    attributes in force before that event."""
    reads = reading_events(domain_events)
    first = (reads.groupBy("log_id")
             .agg(F.min_by(F.struct(*[F.col(c) for c in reads.columns]), F.col("seq")).alias("r"))
             .select("r.*"))
    versions = device_versions(domain_events)
    enriched = asof_lookup(first, versions, "device_id", "seq",
                           ["device_name", "device_type", "location"], chunk_size, prefix="__dev_")
    return enriched.select(
        "log_id", "device_id", F.col("__dev_device_name").alias("device_name"),
        F.col("__dev_device_type").alias("device_type"), F.col("__dev_location").alias("device_location"),
        "timestamp", "temperature", "humidity", "pressure", "battery_level", "signal_strength",
        "status", F.col("event_ts").alias("created_at"))


def running_device_state(domain_events: DataFrame, order: str = "event") -> DataFrame:
    """Last reading values and reading count per device; ``order`` is
    ``event`` (data timestamp, then seq) or ``arrival`` (seq)."""
    reads = reading_events(domain_events)
    return running_state_of(reads, order)


def running_state_of(reads: DataFrame, order: str = "event") -> DataFrame:
    if order not in ("event", "arrival"):
        raise ValueError("order must be 'event' or 'arrival'")
    key = F.struct("timestamp", "seq") if order == "event" else F.struct("seq")
    vals = F.struct("timestamp", "temperature", "humidity", "pressure", "battery_level")
    return (reads.groupBy("device_id")
            .agg(F.max_by(vals, key).alias("v"), F.count(F.lit(1)).alias("reading_count"))
            .select("device_id", F.col("v.timestamp").alias("last_reading_time"),
                    F.col("v.temperature").alias("last_temperature"),
                    F.col("v.humidity").alias("last_humidity"),
                    F.col("v.pressure").alias("last_pressure"),
                    F.col("v.battery_level").alias("last_battery_level"), "reading_count"))


def processed_ledger(events: DataFrame, processed_at=None) -> DataFrame:
    """Ledger rows for applied events of the known types."""
    ts = ts_literal(processed_at) if processed_at is not None else F.localtimestamp()
    return (events.where(F.col("event_type").isin(*KNOWN_EVENT_TYPES))
            .select("event_id", "event_type", "aggregate_id", ts.alias("processed_at"),
                    F.lit(0).cast("int").alias("processing_time_ms")))


# ------------------------------------------------------------ from stored tables

def log_summary(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings of registered devices with name, type and location."""
    dev = devices.select("device_id", "device_name", "device_type",
                         F.col("location").alias("device_location"))
    return logs.join(dev, "device_id", "inner").select(
        "log_id", "device_id", "device_name", "device_type", "device_location", "timestamp",
        "temperature", "humidity", "pressure", "battery_level", "signal_strength", "status",
        "created_at")


DAILY_STATS_VIEW_COLUMNS = [
    "stat_id", "device_id", "date", "device_name", "device_type",
    "avg_temperature", "min_temperature", "max_temperature", "avg_humidity", "min_humidity",
    "max_humidity", "avg_pressure", "min_pressure", "max_pressure", "avg_battery_level",
    "record_count", "created_at", "updated_at"]


def daily_stats_view(stats: DataFrame, devices: DataFrame) -> DataFrame:
    """Daily statistics of registered devices with name and type, without the
    battery minimum and maximum."""
    dev = devices.select("device_id", "device_name", "device_type")
    return stats.join(dev, "device_id", "inner").select(*DAILY_STATS_VIEW_COLUMNS)


def device_summary(devices: DataFrame, logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Registry plus latest reading, reading count and trailing statistics,
    all from one aggregation over ``logs``."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = F.col("timestamp") >= since
    t24 = F.when(recent, F.col("temperature"))
    h24 = F.when(recent, F.col("humidity"))
    latest = F.max_by(F.struct("timestamp", "temperature", "humidity", "pressure", "battery_level"),
                      F.struct("timestamp", "log_id"))
    per_device = logs.groupBy("device_id").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("total_logs_count"),
        exact_mean_double(t24).alias("avg_temperature_24h"),
        exact_mean_double(h24).alias("avg_humidity_24h"),
        F.min(t24).alias("min_temperature_24h"), F.max(t24).alias("max_temperature_24h"))
    return (devices.select("device_id", "device_name", "device_type", "location", "status",
                           "created_at", "updated_at")
            .join(per_device, "device_id", "left")
            .select("device_id", "device_name", "device_type", "location", "status", "created_at",
                    "updated_at", F.col("l.timestamp").alias("last_reading_time"),
                    F.col("l.temperature").alias("last_temperature"),
                    F.col("l.humidity").alias("last_humidity"),
                    F.col("l.pressure").alias("last_pressure"),
                    F.col("l.battery_level").alias("last_battery_level"),
                    F.coalesce(F.col("total_logs_count"), F.lit(0)).alias("total_logs_count"),
                    "avg_temperature_24h", "avg_humidity_24h", "min_temperature_24h",
                    "max_temperature_24h"))
