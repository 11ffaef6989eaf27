"""Chat-session operators with small chunks, so every chunk boundary is used."""

import pytest

from gaugeworks import catalog
from gaugeworks.operators import sessions as S
from gaugeworks.plans.session_jobs import CONVERSATION_CONTEXT_SQL
from oracle import assert_same, duck


@pytest.mark.parametrize("chunk", [4, 37])
def test_context_with_small_chunks(spark, sf001, chunk):
    df = S.conversation_context(catalog.load(spark, sf001, "chat_log"), chunk_size=chunk)
    assert_same(df, duck(sf001), CONVERSATION_CONTEXT_SQL)


def test_exact_hour_gap_does_not_split(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 10, 1, 0, 0, 0)
    # Made-up chat entries: gaps of exactly one hour, then one hour and a microsecond.
    rows = [(1, "s", t0), (2, "s", t0 + dt.timedelta(hours=1)),
            (3, "s", t0 + dt.timedelta(hours=2, microseconds=1))]
    df = spark.createDataFrame(rows, "entry_id long, session_id string, logged_at timestamp_ntz")
    out = sorted((r["period_start"], r["entry_count"]) for r in S.sessionize(df).collect())
    assert out == [(t0, 2), (t0 + dt.timedelta(hours=2, microseconds=1), 1)]
