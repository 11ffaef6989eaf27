"""The remaining stream drivers give their batch results."""

import json
import os
import tempfile

import pytest

from gaugeworks import catalog
from gaugeworks.operators import files as FL
from gaugeworks.operators import read_models as RM
from gaugeworks.sources.records import decode_records
from gaugeworks.streaming import files_stream as FILES
from test_streams import land

AS_OF = "2025-12-30 12:00:00"


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.fixture(scope="module")
def landed_logs(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="logs-"), "logs")
    land(catalog.load(spark, sf001, "logs"), folder, "log_id", 4)
    return folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_import_stream(spark, sf001, run_dir):
    rows = catalog.load(spark, sf001, "csv_readings")
    src = os.path.join(run_dir, "files")
    land(rows, src, "line_no", 1)
    out = os.path.join(run_dir, "import")
    FILES.run_import(spark, src, out, os.path.join(run_dir, "ck"), AS_OF).awaitTermination()
    got = spark.read.parquet(out + "/messages").drop("batch_id")
    want = FL.import_messages(FL.read_readings_csv(rows, AS_OF).where("loaded"))
    _same(got, want)
    quarantined = spark.read.parquet(out + "/quarantine").count()
    assert got.count() + quarantined == rows.count()


def test_decode_stream(spark, sf001, run_dir):
    msgs = catalog.load(spark, sf001, "sensor_messages")
    src = os.path.join(run_dir, "msgs")
    land(msgs, src, "seq", 3)
    out = os.path.join(run_dir, "decoded")
    FILES.run_decode_stream(spark, src, out, os.path.join(run_dir, "ck")).awaitTermination()
    # Compared as collected rows: exceptAll over the de-duplicated plan trips
    # a Spark planning error unrelated to the stream.
    cols = ["seq", "topic", "arrival_ts", "value"]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(cols).collect())
    want = sorted(tuple(r) for r in decode_records(msgs).select(cols).collect())
    assert got == want
