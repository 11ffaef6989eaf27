"""Read models from domain events against a plain replay of the events."""

import datetime as dt
import json

import pytest

from gaugeworks import catalog
from gaugeworks.operators import merge as M
from gaugeworks.operators import read_models as RM

ATTRS = ("device_name", "device_type", "location", "status")


@pytest.fixture(scope="module")
def events(spark, sf001):
    return catalog.load(spark, sf001, "domain_events")


def _replay(rows):
    """Apply distinct events in seq order, one at a time."""
    seen, ordered = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        ordered.append(r)
    devices, summaries, history = {}, {}, []
    for r in ordered:
        data = json.loads(r["data"])
        if r["event_type"] == "device.created":
            d = data.get("device_id")
            if d not in devices:
                devices[d] = {a: data.get(a) for a in ATTRS}
                if "status" not in data:
                    devices[d]["status"] = "active"
        elif r["event_type"] == "device.updated":
            d = data.get("device_id")
            if d in devices:
                devices[d] = {a: data.get(a) for a in ATTRS}
        elif r["event_type"] == "log.created":
            lid = data.get("log_id")
            if lid not in summaries:
                dev = devices.get(data.get("device_id"))
                summaries[lid] = (data.get("device_id"), None if dev is None else dev["device_name"],
                                  None if dev is None else dev["device_type"],
                                  None if dev is None else dev["location"])
            history.append(r)
    return devices, summaries, ordered


def test_device_model(events):
    devices, _, _ = _replay(events.collect())
    got = {r["device_id"]: {a: r[a] for a in ATTRS} for r in RM.apply_device_events(events).collect()}
    assert got == devices


def test_log_summaries_use_attributes_known_then(events):
    _, summaries, _ = _replay(events.collect())
    got = {r["log_id"]: (r["device_id"], r["device_name"], r["device_type"], r["device_location"])
           for r in RM.enrich_log_events(events, chunk_size=64).collect()}
    assert got == summaries


def test_running_state_orders(events):
    _, _, ordered = _replay(events.collect())
    reads = [r for r in ordered if r["event_type"] == "log.created"]
    for order in ("event", "arrival"):
        want = {}
        for r in reads:
            d = json.loads(r["data"])
            ts = d.get("timestamp")
            key = (ts is not None, ts or "", r["seq"]) if order == "event" else (r["seq"],)
            cur = want.get(d["device_id"])
            if cur is None or key > cur[0]:
                want[d["device_id"]] = (key, d.get("temperature"), (cur[2] if cur else 0) + 1)
            else:
                want[d["device_id"]] = (cur[0], cur[1], cur[2] + 1)
        got = {r["device_id"]: (r["last_temperature"], r["reading_count"])
               for r in RM.running_device_state(events, order).collect()}
        assert got == {k: (v[1], v[2]) for k, v in want.items()}


def test_unprocessed_skips_ledger(spark, events):
    first = RM.unprocessed_events(events)
    ids = [r["event_id"] for r in first.limit(10).collect()]
    ledger = spark.createDataFrame([(i,) for i in ids], "event_id string")
    rest = RM.unprocessed_events(events, ledger)
    assert rest.count() == first.count() - 10
    assert first.count() == events.select("event_id").distinct().count()


# Made-up device events for the update rules.
def _device_events(spark, rows):
    out = []
    for seq, etype, data in rows:
        out.append((f"e{seq}", etype, "device", data.get("device_id"), dt.datetime(2025, 10, 1, 0, seq),
                    "svc", json.dumps(data), None, seq))
    return spark.createDataFrame(out, "event_id string, event_type string, aggregate_type string, "
                                      "aggregate_id string, event_ts timestamp_ntz, service string, data string, "
                                      "metadata struct<version:string,correlation_id:string,schema_version:string>, "
                                      "seq bigint")


def test_update_rules(spark):
    ev = _device_events(spark, [
        (1, "device.updated", {"device_id": "a", "device_name": "early"}),
        (2, "device.created", {"device_id": "a", "device_name": "A", "device_type": "t", "location": "L"}),
        (3, "device.created", {"device_id": "a", "device_name": "again", "device_type": "x"}),
        (4, "device.updated", {"device_id": "a", "device_name": "A2", "location": "M", "status": "inactive"}),
        (5, "device.updated", {"device_id": "ghost", "device_name": "g"}),
    ])
    out = {r["device_id"]: r for r in RM.apply_device_events(ev).collect()}
    assert set(out) == {"a"}
    assert (out["a"]["device_name"], out["a"]["device_type"], out["a"]["location"], out["a"]["status"]) == \
        ("A2", None, "M", "inactive")


def test_upsert_devices_defaults_and_created_at(spark):
    devices = spark.createDataFrame(
        [("a", "A", "t", "L", "active", "{}", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        "device_id string, device_name string, device_type string, location string, status string, "
        "metadata string, created_at timestamp_ntz, updated_at timestamp_ntz")
    ev = _device_events(spark, [
        (1, "device.updated", {"device_id": "a", "device_name": "A1", "device_type": "t2"}),
        (2, "device.created", {"device_id": "b"}),
        (3, "device.created", {"device_id": "c", "device_name": None, "device_type": "t"}),
    ])
    out = {r["device_id"]: r for r in M.upsert_devices(devices, M.device_records(ev)).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["device_name"] == "A1" and out["a"]["created_at"] == dt.datetime(2025, 1, 1)
    assert out["a"]["status"] == "active" and out["a"]["location"] is None
    assert (out["b"]["device_name"], out["b"]["device_type"], out["b"]["status"], out["b"]["metadata"]) == \
        ("Unknown", "unknown", "active", "{}")
    assert out["b"]["created_at"] == out["b"]["updated_at"] == dt.datetime(2025, 10, 1, 0, 2)
