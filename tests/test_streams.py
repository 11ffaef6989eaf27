"""Streams give the batch result, across several micro-batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import sessions as S
from gaugeworks.streaming import events_stream as ES
from gaugeworks.streaming import files_stream as FS
from gaugeworks.streaming import sessions_stream as SS


def land(df, folder, key, parts, order=None):
    """Write ``df`` as ``parts`` files split on ``key`` ranges, in order."""
    os.makedirs(folder, exist_ok=True)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    names = []
    for i in range(parts):
        tmp = tempfile.mkdtemp(dir=os.path.dirname(folder))
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
        f = [x for x in os.listdir(tmp + "/p") if x.endswith(".parquet")][0]
        name = os.path.join(folder, f"part-{i:04d}.parquet")
        os.rename(os.path.join(tmp, "p", f), name)
        names.append(name)
    return names


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-")


def oldest_last(names):
    """Give landed files times that make a stream read the first one last."""
    for i, name in enumerate(names[1:] + names[:1]):
        os.utime(name, (1_700_000_000 + 10 * i,) * 2)


def same(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sessionize_stream_equals_batch_with_oldest_entries_last(spark, sf001, run_dir):
    chat = catalog.load(spark, sf001, "chat_log")
    src = os.path.join(run_dir, "chat")
    oldest_last(land(chat, src, "entry_id", 3))
    out, ck = os.path.join(run_dir, "periods"), os.path.join(run_dir, "ck")
    SS.run_sessionize_stream(spark, src, out, ck).awaitTermination()
    same(SS.periods_table(spark, out), S.sessionize(chat))


def test_decode_stream_keeps_oldest_messages_landing_last(spark, sf001, run_dir):
    msgs = catalog.load(spark, sf001, "sensor_messages")
    src = os.path.join(run_dir, "messages")
    oldest_last(land(msgs, src, "seq", 3))
    out = os.path.join(run_dir, "decoded")
    FS.run_decode_stream(spark, src, out, os.path.join(run_dir, "ck")).awaitTermination()
    same(spark.read.parquet(out).select("seq"), msgs.select("seq").distinct())


def test_replayed_event_batch_changes_nothing(spark, sf001, run_dir):
    events = catalog.load(spark, sf001, "domain_events")
    apply = ES.ApplyEventBatches(run_dir, processed_at="2026-01-01 00:00:00")
    tables = ("device_model", "device_state", "log_summary", "daily_stats_view", "alerts", "processed_events")
    half = events.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    apply(events.where(F.col("seq") <= half), 0)
    apply(events.where(F.col("seq") > half), 1)
    rows = lambda: {t: sorted(map(str, spark.read.parquet(os.path.join(run_dir, t)).collect())) for t in tables}
    before = rows()
    apply(events.where(F.col("seq") > half), 1)
    assert rows() == before and before["processed_events"]


def test_replay_resumes_without_repeats(spark, sf001, run_dir):
    rows = catalog.load(spark, sf001, "csv_readings")
    staging, src = os.path.join(run_dir, "staging"), os.path.join(run_dir, "files")
    land(rows, staging, "line_no", 3)
    os.makedirs(src)
    out, ck = os.path.join(run_dir, "rows"), os.path.join(run_dir, "ck")
    files = sorted(os.listdir(staging))
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.rename(os.path.join(staging, f), os.path.join(src, f))
        FS.run_replay(spark, src, out, ck, fmt="parquet").awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == rows.count() and got.exceptAll(rows).count() == 0


def test_domain_events_applied_once_across_batches(spark, sf001, run_dir):
    events = catalog.load(spark, sf001, "domain_events")
    src = os.path.join(run_dir, "events")
    land(events, src, "seq", 3)
    out, ck = os.path.join(run_dir, "models"), os.path.join(run_dir, "ck")
    ES.run_apply_events_stream(spark, src, out, ck, processed_at="2026-01-01 00:00:00",
                               as_of="2025-12-29 00:00:00").awaitTermination()
    ledger = ES.ledger(spark, out)
    from gaugeworks.operators import read_models as RM
    want = RM.unprocessed_events(events).where(F.col("event_type").isin(*RM.KNOWN_EVENT_TYPES))
    assert ledger.count() == want.count() == ledger.select("event_id").distinct().count()
    model = ES.latest(spark, out, "device_model").drop("seq")
    batch_model = RM.apply_device_events(events)
    cols = ["device_id", "device_name", "device_type", "location", "status"]
    assert model.select(cols).exceptAll(batch_model.select(cols)).count() == 0
    assert batch_model.select(cols).exceptAll(model.select(cols)).count() == 0
    from gaugeworks.operators.rollups import device_stats_24h
    stats = ES.latest(spark, out, "device_stats_24h")
    want_stats = device_stats_24h(RM.enrich_log_events(events), "2025-12-29 00:00:00")
    assert want_stats.count() > 0
    assert stats.exceptAll(want_stats).count() == 0 and want_stats.exceptAll(stats).count() == 0
    summaries = ES.log_summaries(spark, out).drop("created_at")
    batch_summaries = RM.enrich_log_events(events).drop("created_at")
    assert summaries.exceptAll(batch_summaries).count() == 0
    assert batch_summaries.exceptAll(summaries).count() == 0
