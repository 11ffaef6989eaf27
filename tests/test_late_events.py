"""Device events and subscriptions that land late correct what was written before."""

import json
import os
import re
import tempfile
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F
from test_streams import land, same

from gaugeworks import catalog
from gaugeworks.operators import read_models as RM
from gaugeworks.streaming import events_stream as ES


def typed(columns):
    """Column definitions as the fields of a struct."""
    return re.sub(r"(^|, )(\w+) ", r"\1\2: ", columns)


def test_device_history_equals_plain_python(spark, sf0001):
    events = catalog.load(spark, sf0001, "domain_events")
    devices, seen = defaultdict(list), set()
    for e in events.where("event_type in ('device.created', 'device.updated')").orderBy("seq").collect():
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        data = json.loads(e["data"])
        versions = devices[data["device_id"]]
        created = e["event_type"] == "device.created"
        if created == bool(versions):
            continue
        values = [data.get(a) for a in ("device_name", "device_type", "location")]
        values.append(data.get("status", "active" if created else None))
        if not versions or versions[-1][0] != values:
            versions.append((values, e["seq"], e["event_ts"]))
    want = {(d, i + 1): (*values, seq, at, versions[i + 1][1] if i + 1 < len(versions) else None)
            for d, versions in devices.items() for i, (values, seq, at) in enumerate(versions)}
    got = {(r["device_id"], r["version"]): tuple(r)[2:] for r in RM.device_history(events).collect()}
    assert got == want and max(version for _, version in want) > 1


def test_late_device_events_correct_the_read_models(spark, sf0001):
    events, out = catalog.load(spark, sf0001, "domain_events"), tempfile.mkdtemp(prefix="events-")
    apply = ES.ApplyEventBatches(out, processed_at="2026-01-01 00:00:00")
    part = F.pmod(F.xxhash64("event_id"), F.lit(2))
    for batch_id in (0, 1, 1):          # the last batch is replayed after a stop
        apply(events.where(part == batch_id), batch_id)
    attributes = ["device_id", *RM.DEVICE_ATTRS]
    same(ES.latest(spark, out, "device_model").select(attributes), RM.apply_device_events(events).select(attributes))
    same(ES.log_summaries(spark, out), RM.enrich_log_events(events))
    same(ES.device_history(spark, out), RM.device_history(events))
    assert not spark.read.parquet(os.path.join(out, "replaced_summaries")).isEmpty()
