"""Failed sends are repeated when they are due, also after a restart."""

import os
import time

from gaugeworks import catalog
from gaugeworks.operators import events as E
from gaugeworks.streaming import publish_stream as PS


def test_retries_are_due_after_growing_waits(spark, sf0001, tmp_path):
    outbox = catalog.load(spark, sf0001, "outbox_events").orderBy("event_id").limit(6)
    keys = {r["aggregate_id"]: r["event_id"] for r in outbox.collect()}
    never, second, third = sorted(keys)[:3]
    source, out, checkpoint = (str(tmp_path / n) for n in ("outbox", "out", "checkpoint"))
    os.makedirs(source)
    outbox.coalesce(1).write.mode("append").parquet(source)

    def send(topic, key, value, attempt):       # a made-up broker
        assert topic.startswith("processing.") and f'"aggregate_id":"{key}"' in value
        if attempt < {never: 9, second: 2, third: 3}.get(key, 1):
            raise ConnectionError("broker away")

    def run_until(n):
        query = PS.run_publish_stream(spark, source, out, checkpoint, send, backoff_seconds=2)
        try:
            end = time.time() + 90
            while PS.publish_attempts(spark, out).count() < n and time.time() < end and query.isActive:
                time.sleep(0.5)
            assert query.exception() is None
        finally:
            query.stop()

    run_until(len(keys))
    outbox.coalesce(1).write.mode("append").parquet(source)      # the same events land again
    run_until(len(keys) + 5)
    attempts = PS.publish_attempts(spark, out)
    tried = {}
    for r in attempts.orderBy("attempt").collect():
        tried.setdefault(r["event_id"], []).append((r["attempt"], r["ok"], r["attempted_at"]))
    assert {k: [a[:2] for a in tried[e]] for k, e in keys.items()} == {
        k: [(1, True)] for k in keys} | {
        never: [(1, False), (2, False), (3, False)], second: [(1, False), (2, True)],
        third: [(1, False), (2, False), (3, True)]}
    waits = [(b[2] - a[2]).total_seconds() for a, b in zip(tried[keys[never]], tried[keys[never]][1:])]
    assert waits[0] >= 2 and waits[1] >= 4
    states = {r["event_id"]: r["state"] for r in E.retry_dead_letter(attempts).collect()}
    assert states == {e: "dead_letter" if k == never else "delivered" for k, e in keys.items()}
