"""Documented boundary cases, on small rows built here (made up for the test)."""

import datetime as dt
from decimal import Decimal

from gaugeworks.operators import analytics as A
from gaugeworks.operators import events as E
from gaugeworks.operators import rollups as R

LOG_SCHEMA = ("log_id long, device_id string, timestamp timestamp_ntz, temperature decimal(5,2), "
              "humidity decimal(5,2), pressure decimal(7,2), battery_level decimal(5,2), "
              "signal_strength int, status string, metadata string, created_at timestamp_ntz")
AS_OF = dt.datetime(2025, 12, 30, 12, 0, 0)


def _logs(spark, rows):
    full = [(i + 1, d, ts, t, None, None, None, None, "normal", "{}", ts) for i, (d, ts, t) in enumerate(rows)]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_mean_rounds_once_and_counts_null_rows(spark):
    ts = dt.datetime(2025, 10, 1, 8)
    logs = _logs(spark, [("a", ts, Decimal("1.00")), ("a", ts, Decimal("1.01")), ("a", ts, None)])
    r = R.daily_stats(logs, run_ts="2026-01-01 00:00:00").first()
    assert r["avg_temperature"] == Decimal("1.01") and r["record_count"] == 3
    assert r["min_temperature"] == Decimal("1.00") and r["avg_humidity"] is None


def test_negative_mean_rounds_away_from_zero(spark):
    ts = dt.datetime(2025, 10, 1, 8)
    logs = _logs(spark, [("a", ts, Decimal("-1.00")), ("a", ts, Decimal("-1.01"))])
    assert R.daily_stats(logs).first()["avg_temperature"] == Decimal("-1.01")


def test_exactly_24_hours_old(spark):
    logs = _logs(spark, [("a", AS_OF - dt.timedelta(hours=24), Decimal("5.00")),
                         ("b", AS_OF + dt.timedelta(hours=1), Decimal("6.00"))])
    assert {r["device_id"] for r in R.device_stats_24h(logs, AS_OF).collect()} == {"a", "b"}
    assert {r["device_id"] for r in A.readings_since(logs, AS_OF).collect()} == {"b"}
    assert {r["device_id"] for r in A.avg_temperature_24h(logs, AS_OF).collect()} == {"b"}


def test_partly_aggregated_day_is_not_missing(spark):
    day = dt.datetime(2025, 10, 2, 8)
    logs = _logs(spark, [("a", day, Decimal("1.00")), ("b", day, Decimal("2.00")),
                         ("a", day + dt.timedelta(days=1), Decimal("3.00"))])
    stats = R.daily_stats(logs.where("device_id = 'a' and timestamp < '2025-10-03'"))
    assert [r["date"] for r in R.missing_dates(logs, stats).collect()] == [dt.date(2025, 10, 3)]


def test_top_devices_rank_nulls_last(spark):
    ts = dt.datetime(2025, 10, 1)
    logs = _logs(spark, [("a", ts, Decimal("10.00")), ("b", ts, None), ("c", ts, Decimal("10.00")),
                         ("d", ts, Decimal("11.00"))])
    out = [(r["rank"], r["device_id"]) for r in A.top_devices(logs, 4).orderBy("rank").collect()]
    assert out == [(1, "d"), (2, "a"), (3, "c"), (4, "b")]


def test_retry_backoff_and_dead_letter(spark):
    t = dt.datetime(2025, 10, 1, 0, 0, 0)
    rows = [(1, "e1", 1, t, False, "x"),
            (2, "e2", 1, t, False, "x"), (3, "e2", 2, t + dt.timedelta(seconds=7), False, "y"),
            (4, "e3", 1, t, False, "a"), (5, "e3", 2, t, False, "b"), (6, "e3", 3, t, False, "c"),
            (7, "e4", 1, t, False, "a"), (8, "e4", 2, t, True, None)]
    attempts = spark.createDataFrame(rows, "attempt_id long, event_id string, attempt int, "
                                           "attempted_at timestamp_ntz, ok boolean, error string")
    out = {r["event_id"]: r for r in E.retry_dead_letter(attempts).collect()}
    assert out["e1"]["state"] == "retry" and out["e1"]["next_attempt_at"] == t + dt.timedelta(seconds=5)
    assert out["e2"]["next_attempt_at"] == t + dt.timedelta(seconds=17) and out["e2"]["last_error"] == "y"
    assert out["e3"]["state"] == "dead_letter" and out["e3"]["next_attempt_at"] is None
    assert out["e4"]["state"] == "delivered" and out["e4"]["failures"] == 1
    outbox = spark.createDataFrame([(e, "log.created", "log", "1", "{}", None, t) for e in ("e1", "e3", "e5")],
                                   "event_id string, event_type string, aggregate_type string, aggregate_id string, "
                                   "payload string, metadata string, created_at timestamp_ntz")
    pending = {r["event_id"] for r in E.pending_events(outbox, attempts).collect()}
    assert pending == {"e1", "e5"}


def test_empty_table_has_a_total(spark):
    logs = spark.createDataFrame([], LOG_SCHEMA)
    assert [tuple(r) for r in A.log_counts(logs).collect()] == [(None, 0)]
    assert [tuple(r) for r in A.temperature_stats(logs).collect()] == [(None, None, None, None)]
