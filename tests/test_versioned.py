"""Versioned tables: what a change writes, and what readers see."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import versioned as V
from gaugeworks.operators.merge import merge_by_key
from gaugeworks.operators.rollups import daily_stats
from gaugeworks.plans import read_model_jobs as J


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_merge_writes_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path)
    upsert = lambda old, new: merge_by_key(old, new, ["k"])
    numbers = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v string")
    assert V.read_versioned(spark, table) is None
    first = V.merge_versioned(spark, table, numbers(*((k, "a") for k in range(40))), ["k"], upsert, buckets=8)
    before = V._newest(spark, table)["folders"]
    second = V.merge_versioned(spark, table, numbers((3, "b"), (99, "b")), ["k"], upsert)
    after = V._newest(spark, table)["folders"]
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2
    assert rows(second) == sorted([(k, "b" if k == 3 else "a") for k in range(40)] + [(99, "b")])
    assert rows(first) == [(k, "a") for k in range(40)]         # a reader of the version before goes on
    V.merge_versioned(spark, table, numbers(), ["k"], upsert)
    assert len([n for n in os.listdir(tmp_path / "versions") if n.isdigit()]) == 2


def test_a_stopped_change_leaves_the_table(spark, tmp_path, monkeypatch):
    table, df = str(tmp_path), spark.range(10)
    V.replace_versioned(df, table, ["id"])

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(V, "_publish", stop)
        with pytest.raises(RuntimeError):
            V.replace_versioned(df.where("id > 5"), table, ["id"])
    assert V.read_versioned(spark, table).count() == 10
    assert V.replace_versioned(df.where("id > 5"), table, ["id"]).count() == 4


def test_view_keeps_ids_and_creation_times(spark, sf0001, tmp_path):
    logs, devices = catalog.load(spark, sf0001, "logs"), catalog.load(spark, sf0001, "devices")
    stats = lambda part, at: daily_stats(part, run_ts=at)
    table = str(tmp_path)
    old = J.upsert_daily_stats_view(stats(logs.where("log_id % 3 > 0"), "2025-12-01 00:00:00"), devices, table)
    new = J.upsert_daily_stats_view(stats(logs, "2025-12-02 00:00:00"), devices.withColumn("device_name", F.lit("new")), table)
    whole = J.RM.daily_stats_view(stats(logs, "2025-12-02 00:00:00"), devices)
    run_columns = ["created_at", "updated_at", "device_name"]
    assert rows(new.drop(*run_columns).fillna(-1)) == rows(whole.drop(*run_columns).fillna(-1))
    both = new.alias("n").join(old.alias("o"), ["device_id", "date"])
    assert both.count() == old.count() > 0
    assert both.where("n.created_at != o.created_at or n.device_name != o.device_name or n.stat_id != o.stat_id").isEmpty()
    assert not both.where("n.updated_at > o.updated_at").isEmpty() and not both.where("n.updated_at = o.updated_at").isEmpty()
