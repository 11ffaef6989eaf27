"""Checks on stored readings, with small tables made up for the tests."""

import random
from decimal import Decimal

from gaugeworks.operators import monitoring as MO
from gaugeworks.operators.analytics import metric_correlation_summary
from gaugeworks.operators.latency import ingest_latency, percentiles


def _logs(spark, rows):
    """Readings from ``log_id, device, time, temperature, humidity, battery``."""
    rows = [(i, d, t, *[None if v is None else str(v) for v in m]) for i, d, t, *m in rows]
    return spark.createDataFrame(rows, "i long, d string, ts string, t string, h string, b string").selectExpr(
        "i log_id", "d device_id", "cast(ts as timestamp_ntz) timestamp", "cast(t as decimal(5,2)) temperature",
        "cast(h as decimal(5,2)) humidity", "cast(null as decimal(7,2)) pressure",
        "cast(b as decimal(5,2)) battery_level", "cast(null as int) signal_strength",
        "cast(null as string) status", "'{}' metadata", "cast(ts as timestamp_ntz) created_at")


def test_repeats_and_range_faults(spark):
    at = "2025-10-01 00:00:00"
    logs = _logs(spark, [(1, "a", at, 100, 0, None), (2, "a", at, 100, 0, None), (3, "a", at, 100.01, -1, 5),
                         (4, "b", at, 100, 0, None), (5, "a", at, 100, 0, None)])
    got = {r["log_id"]: (r["range_faults"], r["duplicate_of"], r["clean"]) for r in MO.check_readings(logs).collect()}
    assert got == {1: ("", None, True), 2: ("", 1, False), 3: ("temperature,humidity", None, False),
                   4: ("", None, True), 5: ("", 1, False)}
    assert MO.check_readings(logs.limit(0)).isEmpty()


def test_alerts_span_hours_and_ignore_arrival_order(spark):
    logs = _logs(spark, [
        (9, "a", "2025-10-01 00:10:00", 1, 1, 19.99),    # opens, though stored last
        (1, "a", "2025-10-01 00:50:00", 1, 1, 5),
        (2, "a", "2025-10-01 03:00:00", 1, 1, 5),        # still the same alert
        (3, "a", "2025-10-01 03:30:00", 1, 1, None),
        (4, "a", "2025-10-02 00:00:00", 1, 1, 20),       # resolves it
        (5, "a", "2025-10-02 00:00:00", 1, 1, 3),        # opens another
        (6, "b", "2025-10-02 00:00:01", 1, 1, 90)])
    got = [(r["log_id"], r["actual_value"], str(r["resolved_at"]), r["resolved"])
           for r in MO.raise_alerts(logs).orderBy("log_id").collect()]
    assert got == [(5, Decimal("3.00"), "None", False), (9, Decimal("19.99"), "2025-10-02 00:00:00", True)]
    hot = MO.raise_alerts(logs, [("hot", "battery_level", "above", 50), ("dry", "humidity", "below", 0)]).collect()
    assert [(r["alert_type"], r["log_id"]) for r in hot] == [("hot", 6)]


def test_correlation_is_null_without_change(spark):
    at = "2025-10-01 00:00:00"
    logs = _logs(spark, [(1, "up", at, 1, 2, 0), (2, "up", at, 2, 4, 0), (3, "up", at, 3, 6, 0), (4, "one", at, 1, 1, 0),
                         (5, "flat", at, 1, 1, 0), (6, "flat", at, 1, 2, 0), (7, "none", at, None, 1, 0)])
    got = {r["device_id"]: (r["pair_count"], r["correlation"]) for r in metric_correlation_summary(logs).collect()}
    assert got.keys() == {"up", "one", "flat"} and got["one"] == (1, None) and got["flat"] == (2, None)
    assert got["up"][0] == 3 and abs(got["up"][1] - 1) < 1e-12


def test_silence_is_longer_than_the_limit(spark):
    day = "2025-10-0{} {}".format
    logs = _logs(spark, [
        (1, "a", day(1, "00:00:00"), 1, 1, 1), (2, "a", day(1, "00:00:00"), 1, 1, 1),
        (3, "a", day(2, "00:00:00"), 1, 1, 1),                 # exactly a day later: no silence
        (4, "a", day(3, "00:00:01"), 1, 1, 1),                 # a second more
        (5, "a", day(9, "00:00:00"), 1, 1, 1),                 # after the time of the report
        (6, "b", day(3, "12:00:00"), 1, 1, 1), (7, "c", day(9, "00:00:00"), 1, 1, 1), (8, "x", day(1, "00:00:00"), 1, 1, 1)])
    devices = spark.createDataFrame([(d, None) for d in "abcd"], "device_id string, status string")
    found = lambda as_of, hours=24: sorted(
        (r["device_id"], *[t and str(t)[8:] for t in (r["silent_from"], r["silent_until"])], r["silent_hours"])
        for r in MO.silent_devices(devices, logs, as_of, hours).collect())
    quiet = [("c", None, None, None), ("d", None, None, None)]
    late = ("a", "02 00:00:00", "03 00:00:01", 24 + 1 / 3600)
    assert found(day(4, "00:00:01")) == [late, *quiet]
    assert found(day(4, "12:00:01")) == [late, ("a", "03 00:00:01", None, 36.0), ("b", "03 12:00:00", None, 24 + 1 / 3600), *quiet]
    assert len(found(day(4, "00:00:01"), 0.5)) == 6
    assert MO.silent_devices(devices.limit(0), logs, day(4, "00:00:01")).isEmpty()


def test_percentiles_of_close_repeated_and_extreme_values(spark):
    rng = random.Random(1)
    groups = {"close": [1 + rng.random() / 1e4 for _ in range(500)], "same": [7.5] * 40, "one": [0.0],
              "wide": [rng.choice([-5.0, 1e15, float("inf"), rng.random() * 1e5]) for _ in range(333)]}
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "group string, value double")
    got = {(r["group"], r["percent"]): r["value"] for r in percentiles(values).collect()}
    assert got == {(g, p): sorted(vs)[-(-len(vs) * p // 100) - 1] for g, vs in groups.items() for p in (50, 95, 99)}


def test_latency_without_messages_is_one_total(spark):
    timings = spark.createDataFrame([(1, 1, 2.0)], "timing_id long, seq long, duration_ms double")
    messages = spark.createDataFrame([], "seq long, arrival_ts timestamp_ntz")
    assert [tuple(r) for r in ingest_latency(timings, messages).collect()] == [(None, 0, 0, *[None] * 5)]
