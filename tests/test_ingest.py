"""The message checks against their plain-Python statement, and the
documented edge cases."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import ingest as I
from message_rules import check

ARRIVAL = dt.datetime(2025, 10, 1, 12, 0, 0)


def _checked(messages):
    parsed = I.parse_messages(I.distinct_messages(messages))
    rej = parsed.where(~F.col("accepted")).select("seq", "reason")
    acc = I.validate(parsed.where("accepted"))
    bad_id = acc.where(~F.col("valid")).select("seq", F.col("valid_reason").alias("reason"))
    norm = I.normalize(acc.where("valid"))
    bad_meta = norm.where(~F.col("ok")).select("seq", F.col("normalize_reason").alias("reason"))
    enf = I.enforce(norm.where("ok"))
    out = {}
    for r in rej.unionByName(bad_id).unionByName(bad_meta).collect():
        out[r["seq"]] = {"seq": r["seq"], "reason": r["reason"]}
    for r in enf.collect():
        if not r["accepted"]:
            out[r["seq"]] = {"seq": r["seq"], "reason": r["schema_reason"]}
            continue
        out[r["seq"]] = {"seq": r["seq"], "reason": None, "device_id": r["device_id"],
                         "timestamp": r["timestamp"], "status": r["status"],
                         "metadata": json.loads(r["metadata"]),
                         **{k: r[k] for k in ("temperature", "humidity", "pressure", "battery_level",
                                              "signal_strength")}}
    return out


def test_sensor_messages_follow_the_plain_rules(spark, sf001):
    msgs = catalog.load(spark, sf001, "sensor_messages")
    got = _checked(msgs)
    rows = I.distinct_messages(msgs).collect()
    want = {r["seq"]: check(r["seq"], r["topic"], r["payload"], r["arrival_ts"]) for r in rows}
    assert set(got) == set(want)
    diffs = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert not diffs, diffs[:5]


def _frame(spark, payloads, topic="iot/sensors/SN-1"):
    rows = [(i + 1, topic, p if isinstance(p, (bytes, bytearray)) else p.encode("utf-8"), ARRIVAL)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, topic string, payload binary, arrival_ts timestamp_ntz")


# Payloads below are made up for the test.
def test_parse_rejections(spark):
    df = _frame(spark, ["{bad", "[1]", b"\xff\xfe", "", '"x"', "null",
                        '{"device_id": "a", "temperature": NaN}',
                        '{"device_id": "a", "temperature": 1, "temperature": 2}'])
    out = {r["seq"]: r for r in I.parse_payloads(df).collect()}
    assert out[1]["reason"] == "invalid_json" and out[2]["reason"] == "not_object"
    assert out[3]["reason"] == "invalid_utf8" and out[3]["body"] is None
    assert out[4]["reason"] == "invalid_json" and out[5]["reason"] == "not_object"
    assert out[6]["reason"] == "not_object"
    assert out[7]["accepted"] and out[7]["device_key"] == "a"
    assert out[8]["accepted"]


def test_text_after_the_payload_and_values_without_a_storable_form(spark):
    huge = "1" + "0" * 400
    df = _frame(spark, ['{"device_id": "a"} junk', '{"device_id": "a"} {"device_id": "b"}',
                        '{"device_id": "a"},{"device_id": "b"}', '{"device_id": "a"}]', '{"device_id": "a"}}',
                        '{"device_id": "a"},"end of payload"]', ' {"device_id": "a"} \n',
                        '{"device_id": 5.0}', '{"device_id": "a", "status": "end of payload"}',
                        '{"device_id": "a", "humidity": NaN, "temperature": %s}' % huge,
                        '{"device_id": "a\\ud800", "humidity": NaN}'])
    out = {r["seq"]: (r["accepted"], r["device_key"]) for r in I.parse_payloads(df).collect()}
    assert [out[i][0] for i in range(1, 12)] == [False] * 6 + [True] * 5
    assert [out[i][1] for i in range(7, 12)] == ["a", "5.0", "a", "a", "a?"]


def test_device_keys(spark):
    df = _frame(spark, ['{"x": 1}', '{"device_id": null}', '{"device_id": true}', '{"device_id": 5}',
                        '{"device_id": " a "}'])
    out = {r["seq"]: r["device_key"] for r in I.parse_payloads(df).collect()}
    assert out == {1: "unknown", 2: "None", 3: "True", 4: "5", 5: " a "}


def test_validation_reasons(spark):
    df = _frame(spark, ['{"x": 1}', '{"device_id": ""}', '{"device_id": 5}', '{"device_id": null}',
                        '{"device_id": "  "}'])
    parsed = I.parse_messages(df).where("accepted")
    out = {r["seq"]: r for r in I.validate_readings(parsed).collect()}
    assert out[1]["reason"] == "missing_device_id"
    assert out[2]["reason"] == out[3]["reason"] == out[4]["reason"] == "invalid_device_id"
    assert out[5]["valid"] and out[5]["device_id"] == "  "


def test_defaults_apply_only_when_absent(spark):
    df = _frame(spark, ['{"device_id": "a"}', '{"device_id": "a", "status": null, "timestamp": null}'])
    parsed = I.validate(I.parse_messages(df).where("accepted"))
    out = {r["seq"]: r for r in I.normalize_readings(parsed).collect()}
    assert out[1]["status"] == "normal" and out[1]["timestamp_text"] == "2025-10-01T12:00:00"
    assert out[2]["status"] is None and out[2]["timestamp_text"] is None


def test_loose_values(spark):
    payload = ('{"device_id": "a", "temperature": "21.5", "humidity": "warm", "pressure": true,'
               ' "battery_level": [1], "signal_strength": -65.7}')
    more = ['{"device_id": "a", "signal_strength": "-65.7"}', '{"device_id": "a", "signal_strength": "-65"}']
    parsed = I.validate(I.parse_messages(_frame(spark, [payload] + more)).where("accepted"))
    out = {r["seq"]: r for r in I.normalize(parsed).collect()}
    r = out[1]
    assert (r["temperature"], r["humidity"], r["pressure"], r["battery_level"]) == (21.5, None, 1.0, None)
    assert r["signal_strength"] == -65
    assert out[2]["signal_strength"] is None and out[3]["signal_strength"] == -65


def test_metadata_merge(spark):
    df = _frame(spark, ['{"device_id": "a"}', '{"device_id": "a", "metadata": {"k": [1], "mqtt_topic": "old"}}',
                        '{"device_id": "a", "metadata": null}', '{"device_id": "a", "metadata": 3}'])
    parsed = I.validate(I.parse_messages(df).where("accepted"))
    out = {r["seq"]: r for r in I.normalize(parsed).collect()}
    assert json.loads(out[1]["metadata"]) == {"mqtt_topic": "iot/sensors/SN-1"}
    assert json.loads(out[2]["metadata"]) == {"k": [1], "mqtt_topic": "iot/sensors/SN-1"}
    assert not out[3]["ok"] and not out[4]["ok"]


def test_storage_rules(spark):
    df = _frame(spark, [
        '{"device_id": "a", "timestamp": "2025-10-01T03:35:37+02:00", "temperature": 999.99}',
        '{"device_id": "a", "timestamp": "2025-10-01 03:35:37", "temperature": 999.995}',
        '{"device_id": "a", "timestamp": "n/a"}',
        '{"device_id": "a", "signal_strength": 3000000000}',
        '{"device_id": "' + "x" * 101 + '"}',
        '{"device_id": "a", "timestamp": "2025-10-01", "temperature": 1.005}'])
    parsed = I.normalize(I.validate(I.parse_messages(df).where("accepted")))
    out = {r["seq"]: r for r in I.enforce_schema(parsed.where("ok")).collect()}
    assert out[1]["accepted"] and out[1]["temperature"] == Decimal("999.99")
    assert out[1]["timestamp"] == dt.datetime(2025, 10, 1, 3, 35, 37)
    assert out[2]["reason"] == "out_of_range"
    assert out[3]["reason"] == "bad_timestamp"
    assert out[4]["reason"] == "out_of_range"
    assert out[5]["reason"] == "too_long"
    assert out[6]["temperature"] == Decimal("1.01") and out[6]["timestamp"] == dt.datetime(2025, 10, 1)


@pytest.mark.parametrize("topic,ok", [("iot/sensors", True), ("iot/sensors/a/b", True), ("iot/sensor", False),
                                      ("IOT/sensors/a", False), ("other/iot/sensors", False)])
def test_topic_filter(topic, ok):
    import re
    assert bool(re.match(I.topic_filter_regex("iot/sensors/#").replace("\\Q", "").replace("\\E", ""), topic)) == ok


def test_plus_wildcard():
    import re
    rx = I.topic_filter_regex("iot/+/x").replace("\\Q", "").replace("\\E", "")
    assert re.match(rx, "iot/a/x") and not re.match(rx, "iot/a/b/x")


def test_value_json_of_loose_values(spark, sf001):
    from gaugeworks.plans import ingest_jobs
    rows = ingest_jobs.safe_float(spark, sf001).collect()
    msgs = {r["seq"]: r for r in catalog.load(spark, sf001, "sensor_messages").collect()}
    for r in rows:
        obj = json.loads(bytes(msgs[r["seq"]]["payload"]).decode("utf-8"))
        value = obj[r["field"]]
        assert json.loads(r["value_json"]) == value or (value != value)


def test_each_payload_is_parsed_once_whatever_is_filtered(spark):
    # Made-up messages; the second is one that only the lenient parser reads.
    rows = [(1, "iot/sensors/a", b'{"device_id": "a", "temperature": 1.5}', None),
            (2, "iot/sensors/a", b'{"device_id": "a", "temperature": NaN}', None)]
    messages = spark.createDataFrame(rows, "seq long, topic string, payload binary, arrival_ts timestamp_ntz")
    found = I.parse_messages(messages).where("accepted and temperature_kind = 'number' and device_id_text = 'a'")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Once for the strict rows and once to find the others, which alone reach the lenient parser.
    assert plan.count("parseJson") == 2 and plan.count("_describe_lenient(") == 1
    assert plan.index("_describe_lenient(") < plan.rindex("parseJson")
    assert sorted(r["seq"] for r in found.collect()) == [1, 2]


def test_only_the_fields_asked_for_are_worked_out(spark, sf001):
    from gaugeworks.plans import ingest_jobs
    merged = ingest_jobs.merge_metadata(spark, sf001)
    assert "temperature_kind" not in merged._jdf.queryExecution().optimizedPlan().toString()
    parsed = I.parse_messages(I.distinct_messages(catalog.load(spark, sf001, "sensor_messages"))).where("accepted")
    want = I.validate(parsed).where("valid").select("seq", "metadata_merged").collect()
    assert sorted((r["seq"], r["result"]) for r in merged.collect()) == sorted(map(tuple, want))


def test_messages_are_shuffled_once_for_both_parsers(spark, sf001):
    from gaugeworks.plans import ingest_jobs
    rows = ingest_jobs.normalize_readings(spark, sf001)
    assert rows.collect()
    assert "ReusedExchange" in rows._jdf.queryExecution().executedPlan().toString()
