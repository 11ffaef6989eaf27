"""JSON forms of stored readings and change events, against Python's json."""

import json

import pytest

from gaugeworks import catalog
from gaugeworks.operators import events as E

MEASURES = ("temperature", "humidity", "pressure", "battery_level")


def payload_of(r):
    out = {"log_id": r["log_id"], "device_id": r["device_id"], "timestamp": r["timestamp"].isoformat()}
    for m in MEASURES:
        out[m] = None if r[m] is None else float(r[m])
    out["signal_strength"] = r["signal_strength"]
    out["status"] = r["status"]
    out["created_at"] = r["created_at"].isoformat()
    return out


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return catalog.load(spark, sf001, "logs")


def test_event_payload(logs):
    rows = {r["log_id"]: r for r in logs.collect()}
    for r in E.event_payload(logs).collect():
        assert json.loads(r["payload"]) == payload_of(rows[r["log_id"]])


def test_live_feed(logs):
    rows = {r["log_id"]: r for r in logs.collect()}
    for r in E.live_feed(logs).collect():
        assert r["channel"] == "new_log_event"
        assert json.loads(r["message"]) == {"type": "iot_event", "channel": "new_log_event",
                                            "data": payload_of(rows[r["log_id"]])}


def test_encode_records(logs):
    rows = {r["log_id"]: r for r in logs.collect()}
    for r in E.encode_records(logs).collect():
        src = rows[r["log_id"]]
        want = payload_of(src)
        want["metadata"] = src["metadata"]
        assert r["key"] == src["device_id"] and json.loads(r["value"]) == want


def test_outbox_ids_are_stable_and_distinct(spark, sf001, logs):
    devices = catalog.load(spark, sf001, "devices")
    a = E.derive_outbox_events(logs, devices)
    b = E.derive_outbox_events(logs, devices)
    assert a.exceptAll(b).count() == 0
    assert a.select("event_id").distinct().count() == a.count() == logs.count() + devices.count()
    dev = {r["device_id"]: r for r in devices.collect()}
    for r in a.where("event_type = 'device.created'").collect():
        p = json.loads(r["payload"])
        d = dev[r["aggregate_id"]]
        assert p["device_name"] == d["device_name"] and p["status"] == d["status"]
        assert p["metadata"] == (json.loads(d["metadata"]) if d["metadata"] else None)


def test_publish_skips_delivered_and_dead(spark, sf001):
    outbox = catalog.load(spark, sf001, "outbox_events")
    attempts = catalog.load(spark, sf001, "publish_attempts")
    records = E.publish_records(outbox, attempts, "2026-01-01 00:00:00")
    status = {r["event_id"]: r for r in E.outbox_status(outbox, attempts).collect()}
    for r in records.collect():
        s = status[r["event_id"]]
        assert not s["published"] and s["retry_count"] < 3
        v = json.loads(r["value"])
        assert v["event_id"] == r["event_id"] and v["metadata"]["version"] == "1.0"
        assert r["topic"] == "processing." + v["event_type"] and r["key"] == v["aggregate_id"]
    # Recording the sends as delivered leaves nothing pending.
    from pyspark.sql import functions as F
    outcomes = records.select("event_id", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))
    new = E.attempts_of(records, outcomes, attempts, "2026-01-01 00:00:00")
    assert E.publish_records(outbox, attempts.unionByName(new), "2026-01-01 00:00:00").count() == 0
