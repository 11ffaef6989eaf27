"""Jobs that write tables: what they store, and that a rerun adds nothing."""

import json

from gaugeworks.plans import event_jobs, ingest_jobs, read_model_jobs


def _rows(spark, path):
    return spark.read.parquet(str(path)).count()


def test_ingest_writes_every_output_once(spark, sf0001, tmp_path):
    for _ in range(2):
        logs = ingest_jobs.ingest_sensor_messages(spark, sf0001, str(tmp_path))
        stored = logs.count()
        messages = spark.read.parquet(f"{sf0001}/sensor_messages.parquet").select("seq").distinct().count()
        assert stored > 0 and stored + _rows(spark, tmp_path / "quarantine") == messages
        assert _rows(spark, tmp_path / "outbox") == _rows(spark, tmp_path / "live_feed") == stored
        total = spark.read.parquet(str(tmp_path / "metrics")).where("device_key is null").first()
        assert total["received"] >= total["sent"] >= stored


def test_outbox_gets_each_event_once(spark, sf0001, tmp_path):
    table = str(tmp_path / "outbox")
    first = event_jobs.derive_outbox_events(spark, sf0001, table).count()
    again = event_jobs.derive_outbox_events(spark, sf0001, table)
    assert again.count() == first == again.select("event_id").distinct().count()


def test_publishing_resumes_without_repeating(spark, sf0001, tmp_path):
    first = event_jobs.publish_outbox(spark, sf0001, str(tmp_path))
    sent = first.count()
    # Stopped after the records were written: the attempts are recorded by the rerun.
    event_jobs.append_missing(first, str(tmp_path / "stopped" / "records"), "event_id")
    for folder in (tmp_path, tmp_path / "stopped"):
        assert event_jobs.publish_outbox(spark, sf0001, str(folder)).isEmpty()
        assert _rows(spark, folder / "records") == sent > 0
        attempts = spark.read.parquet(str(folder / "attempts"))
        assert attempts.count() == attempts.select("event_id").distinct().count() == sent
        assert attempts.where("not ok").isEmpty()


def test_registry_write_adds_one_event_per_applied_record(spark, sf0001, tmp_path):
    for _ in range(2):
        devices = read_model_jobs.upsert_devices(spark, sf0001, str(tmp_path))
        events = spark.read.parquet(str(tmp_path / "outbox"))
        changed = events.select("aggregate_id").distinct()
        assert events.count() == changed.count() > 0
        assert changed.join(devices, changed["aggregate_id"] == devices["device_id"], "left_anti").isEmpty()
        assert events.where("payload is null or event_id is null").isEmpty()


def test_registry_write_inserts_new_devices_and_keeps_creation_times(spark, sf0001, tmp_path):
    # The device events are made up for the test.
    (spark.read.parquet(f"{sf0001}/devices.parquet").limit(3).write.parquet(str(tmp_path / "devices.parquet")))
    known = spark.read.parquet(str(tmp_path / "devices.parquet")).orderBy("device_id").collect()
    events = [(seq, json.dumps({"device_id": device, "device_name": name, "device_type": "co2"}))
              for seq, device, name in ((1, "new", "first"), (2, "new", "last"), (3, known[0]["device_id"], "renamed"))]
    (spark.createDataFrame(events, "seq long, data string").selectExpr(
        "concat('e', seq) event_id", "'device.updated' event_type", "'device' aggregate_type", "'x' aggregate_id",
        "timestamp_ntz'2025-11-01 00:00:00' event_ts", "'test' service", "data",
        "named_struct('version', '1', 'correlation_id', '', 'schema_version', '1') metadata", "seq")
     .write.parquet(str(tmp_path / "domain_events.parquet")))
    rows = {r["device_id"]: r for r in read_model_jobs.upsert_devices(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert len(rows) == 4 and rows["new"]["device_name"] == "last"
    assert rows[known[0]["device_id"]]["device_name"] == "renamed"
    assert all(rows[d["device_id"]]["created_at"] == d["created_at"] for d in known)
