"""Checks on stored readings: implausible values and repeats, alert rules, and
readings whose change events were lost, and devices that fell silent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from .events import MAX_FAILURES, attempt_summary

#: Plausible values of each measure, bounds included.
RANGES = {"temperature": (-50, 100), "humidity": (0, 100), "pressure": (900, 1100), "battery_level": (0, 100)}

#: What makes two readings the same, whatever their ids and store times.
READING = ("device_id", "timestamp", *RANGES, "signal_strength", "status")

#: alert_type, measure, 'below' or 'above', threshold
DEFAULT_RULES = (("low_battery", "battery_level", "below", 20),)


def check_readings(logs: DataFrame) -> DataFrame:
    """``logs`` with ``range_faults``, ``duplicate_of`` and ``clean``.

    ``range_faults`` names the measures out of range; a missing one is no fault.
    ``duplicate_of`` is the smallest log_id with the same reading, null for that row
    itself. Repeats are counted before the join, so only keys that do repeat are
    joined, and no group of them is gathered in one task.
    """
    faults = F.concat_ws(",", *[F.when(~F.col(m).between(*bounds), F.lit(m)) for m, bounds in RANGES.items()])
    first = (logs.groupBy(*[F.col(c).alias(f"__{c}") for c in READING])
             .agg(F.min("log_id").alias("__first"), F.count(F.lit(1)).alias("__n")).where("__n > 1"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in READING]
    return (logs.join(first, same, "left")
            .select(*[logs[c] for c in logs.columns], faults.alias("range_faults"),
                    F.when(F.col("__first") < F.col("log_id"), F.col("__first")).alias("duplicate_of"))
            .withColumn("clean", (F.col("range_faults") == "") & F.col("duplicate_of").isNull()))


def raise_alerts(logs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per alert: a reading past a rule's threshold opens one unless the
    device's reading before it was past it too; the next reading that is not
    resolves it. Readings count in order of timestamp and log_id.

    Windows span one hour of a device. What an hour inherits from those around it
    comes from a table with one row per device and hour, so a busy device's
    readings never meet in one task.
    """
    def judged(alert_type, measure, side, threshold):
        limit = F.lit(Decimal(str(threshold))).cast("decimal(10,2)")
        value = F.col(measure)
        return F.struct(F.lit(alert_type).alias("alert_type"), limit.alias("threshold_value"),
                        value.cast("decimal(10,2)").alias("actual_value"),
                        (value < limit if side == "below" else value > limit).alias("breach"))

    series, order = ["alert_type", "device_id"], ["timestamp", "log_id"]
    rows = (logs.select("log_id", "device_id", "timestamp", F.inline(F.array(*[judged(*r) for r in rules])))
            .where("actual_value is not null").withColumn("hour", F.date_trunc("hour", "timestamp")))
    clear = F.when(~F.col("breach"), F.col("timestamp"))
    by_hour = Window.partitionBy(*series)
    later = by_hour.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(*series, "hour")
             .agg(F.max_by("breach", F.struct(*order)).alias("last"), F.min(clear).alias("clear"))
             .select(*series, "hour", F.lag("last").over(by_hour.orderBy("hour")).alias("breach_before"),
                     F.last("clear", ignorenulls=True).over(later).alias("clear_later")))
    inside = Window.partitionBy(*series, "hour")
    rest = inside.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(hours, [*series, "hour"])
            .withColumn("before", F.coalesce(F.lag("breach").over(inside.orderBy(*order)), "breach_before", F.lit(False)))
            .withColumn("resolved_at", F.coalesce(F.last(clear, ignorenulls=True).over(rest), "clear_later"))
            .where("breach and not before")
            .select("alert_type", "log_id", "device_id", "timestamp", "threshold_value", "actual_value",
                    F.col("resolved_at").isNotNull().alias("resolved"), "resolved_at"))


def trace_events(logs: DataFrame, outbox: DataFrame, attempts: DataFrame, consumed: DataFrame) -> DataFrame:
    """How far the change event of each reading came: ``consumed``, ``published``,
    ``pending``, ``dead`` (given up) or ``missing``, and its number of outbox events."""
    sent = F.coalesce("published", F.lit(False))
    written = (outbox.where("event_type = 'log.created'").select("event_id", "aggregate_id")
               .join(attempt_summary(attempts).select("event_id", "published", "retry_count"), "event_id", "left")
               .select("aggregate_id", F.lit(1).alias("written"), F.lit(False).alias("consumed"), sent.alias("sent"),
                       (~sent & (F.coalesce("retry_count", F.lit(0)) < MAX_FAILURES)).alias("waiting")))
    read = (consumed.where("event_type = 'log.created'")
            .select("aggregate_id", F.lit(0).alias("written"), F.lit(True).alias("consumed"),
                    F.lit(False).alias("sent"), F.lit(False).alias("waiting")))
    known = (written.unionByName(read).groupBy("aggregate_id")
             .agg(F.sum("written").alias("written"), *[F.bool_or(c).alias(c) for c in ("consumed", "sent", "waiting")]))
    state = (F.when(F.col("consumed"), "consumed").when(F.col("sent"), "published")
             .when(F.col("waiting"), "pending").when(F.col("written") > 0, "dead").otherwise("missing"))
    return (logs.select("log_id", "device_id", F.col("log_id").cast("string").alias("aggregate_id"))
            .join(known, "aggregate_id", "left")
            .select("log_id", "device_id", F.coalesce("written", F.lit(0)).cast("long").alias("outbox_count"),
                    state.alias("state")))


def silent_devices(devices: DataFrame, logs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Periods of more than ``hours`` in which a registered device sent no reading up
    to ``as_of``; one that still lasts has no ``silent_until``. Devices never heard
    from have one row without times.

    Two readings in the same stretch of ``hours`` are never further apart than that,
    so the first and last reading of each stretch are enough to find every period.
    """
    width, now = int(hours * 3_600_000_000), ts_literal(as_of)
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    order = Window.partitionBy("device_id").orderBy("stretch")
    heard = (logs.where(F.col("timestamp") <= now)
             .groupBy("device_id", F.floor(micros("timestamp") / F.lit(width)).alias("stretch"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
             .select("device_id", "silent_from", F.lead("first").over(order).alias("silent_until")))
    periods = (heard.withColumn("until", F.coalesce("silent_until", now))
               .withColumn("length", micros("until") - micros("silent_from")))
    # The newest stretch of each device stays for now, to tell quiet devices from unknown ones.
    silent = F.col("length") > width
    return (devices.select("device_id", "status")
            .join(periods.where(silent | F.col("silent_until").isNull()), "device_id", "left")
            .where(F.col("length").isNull() | silent)
            .select("device_id", "status", "silent_from", "silent_until",
                    (F.col("length") / 3.6e9).alias("silent_hours")))
