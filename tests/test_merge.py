"""Keyed merges, idempotent appends, refreshes and purges."""

import datetime as dt
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import merge as M
from gaugeworks.operators import rollups as R
from gaugeworks.operators.refresh import choose_dates, refresh_daily_stats

SCHEMA = "k string, v string, w int"


def _t(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_modes(spark):
    target = _t(spark, [("a", "x", 1), ("b", "y", 2)])
    source = _t(spark, [("b", None, 5), ("c", "z", 3)])
    up = {r["k"]: (r["v"], r["w"]) for r in M.merge_by_key(target, source, ["k"], "upsert").collect()}
    assert up == {"a": ("x", 1), "b": (None, 5), "c": ("z", 3)}
    ins = {r["k"]: (r["v"], r["w"]) for r in M.merge_by_key(target, source, ["k"], "insert_only").collect()}
    assert ins == {"a": ("x", 1), "b": ("y", 2), "c": ("z", 3)}
    upd = {r["k"]: (r["v"], r["w"]) for r in M.merge_by_key(target, source, ["k"], "update_only").collect()}
    assert upd == {"a": ("x", 1), "b": (None, 5)}
    only_w = {r["k"]: (r["v"], r["w"]) for r in
              M.merge_by_key(target, source, ["k"], "upsert", update_cols=["w"]).collect()}
    assert only_w["b"] == ("y", 5)


def test_merge_picks_last_source_row(spark):
    target = _t(spark, [("a", "x", 1)])
    source = spark.createDataFrame([("a", "p", 1, 1), ("a", "q", 2, 2)], "k string, v string, w int, seq long")
    out = M.merge_by_key(target, source, ["k"], "upsert", order_col="seq").collect()
    assert [(r["v"], r["w"]) for r in out] == [("q", 2)]


def test_append_once_is_idempotent(spark, sf001):
    logs = catalog.load(spark, sf001, "logs")
    table = os.path.join(tempfile.mkdtemp(prefix="append-"), "logs")
    first = logs.where("log_id <= 5000")
    M.append_once(table, first, 1)
    M.append_once(table, first, 1)
    M.append_once(table, logs, 2)
    M.append_once(table, logs, 2)
    out = spark.read.parquet(table)
    assert out.count() == logs.count() == out.select("log_id").distinct().count()
    assert "log_date" in out.columns


def test_stored_key_on_another_date_is_not_appended_again(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="append-"), "logs")
    row = lambda day: spark.sql(f"select 1L log_id, timestamp_ntz'2025-01-0{day} 10:00:00' timestamp")
    M.append_once(table, row(1), 1)
    M.append_once(table, row(2), 2)
    assert spark.read.parquet(table).count() == 1


def test_append_numbered_continues_the_ids_once_per_batch(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="append-"), "logs")
    batch = spark.range(5, 1005, 1, 7).selectExpr(
        "id * 3 log_id", "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(id % 3) timestamp", "id was")
    M.append_numbered(table, batch, 1)
    for _ in range(2):
        M.append_numbered(table, batch.where("was < 105"), 2)
    got = [tuple(r) for r in spark.read.parquet(table).orderBy("log_id").select("log_id", "was").collect()]
    assert got == [(i + 1, i + 5) for i in range(1000)] + [(i + 1001, i + 5) for i in range(100)]


def test_appending_missing_rows_twice_is_once(spark, sf001, tmp_path):
    logs, table = catalog.load(spark, sf001, "logs"), str(tmp_path / "logs")
    M.append_missing(logs.where("log_id % 3 = 0"), table, "log_id")
    for _ in range(2):
        copied = M.append_missing(logs, table, "log_id")
        assert copied.count() == logs.count() and copied.exceptAll(logs).isEmpty()


def test_refresh_keeps_ids_and_corrects_late_rows(spark, sf001):
    logs = catalog.load(spark, sf001, "logs")
    early = logs.where(F.col("created_at") < F.lit("2025-12-20 00:00:00").cast("timestamp_ntz"))
    old = R.daily_stats(early, run_ts="2025-12-20 00:00:00")
    days = choose_dates(date(2025, 12, 30), "days", days=7)
    assert len(days) == 8
    new = refresh_daily_stats(logs, old, days, run_ts="2026-01-01 00:00:00")
    full = R.daily_stats(logs, run_ts="2026-01-01 00:00:00")
    key = ["device_id", "date"]
    refreshed = new.where(F.col("date").isin(days))
    want = full.where(F.col("date").isin(days))
    cols = [c for c in full.columns if c not in ("created_at", "updated_at")]
    assert refreshed.select(cols).exceptAll(want.select(cols)).count() == 0
    kept = new.join(old.select(*key, F.col("created_at").alias("old_created")), key).where(
        F.col("created_at") != F.col("old_created"))
    assert kept.count() == 0
    again = refresh_daily_stats(logs, new, days, run_ts="2026-01-02 00:00:00")
    assert again.drop("updated_at").exceptAll(new.drop("updated_at")).count() == 0
    missing_new = refresh_daily_stats(logs, old, None, missing=True, run_ts="2026-01-01 00:00:00")
    assert missing_new.count() >= old.count()


def test_purge_removes_exactly_the_devices(spark, sf001):
    tables = {"devices": catalog.load(spark, sf001, "devices"), "logs": catalog.load(spark, sf001, "logs"),
              "alerts": catalog.load(spark, sf001, "alerts")}
    ids = spark.createDataFrame([("SN-00-000001",), ("no-such-device",)], "device_id string")
    kept = M.purge(tables, ids)
    counts = {r["table_name"]: r for r in M.purge_counts(tables, ids).collect()}
    for name, df in tables.items():
        assert counts[name]["remaining"] == kept[name].count()
        assert counts[name]["removed"] == df.where("device_id = 'SN-00-000001'").count()
        assert kept[name].where("device_id = 'SN-00-000001'").count() == 0
