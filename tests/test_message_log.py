"""The message log: forwarded messages, order within keys, and reading on after a stop."""

import json

from pyspark.sql import functions as F
from gaugeworks.operators import ingest as I
from gaugeworks.sources import records as RC


def _records(spark, offsets):
    return spark.createDataFrame([(f"k{i % 5}" if i % 7 else None, f"v{i}", "t", i) for i in offsets],
                                 "key string, value string, topic string, offset long").withColumn(
        "timestamp", F.lit("2025-10-01").cast("timestamp_ntz"))


def test_log_keeps_order_and_streams_resume(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / n) for n in ("log", "out", "checkpoint"))

    def read_on():
        query = (RC.stream_log_records(spark, log, 10).writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted(r["offset"] for r in spark.read.parquet(out).collect())

    RC.append_log_records(_records(spark, range(0, 100, 2)), log)
    assert read_on() == list(range(10, 100, 2))
    both = RC.append_log_records(_records(spark, range(0, 200)), log)       # half of the first hundred is there
    assert both.count() == 200 and read_on() == list(range(10, 200))
    assert both.where("key is not null").groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()
    for file in both.select("_metadata.file_path").distinct().collect():
        rows = [(r["partition"], r["offset"]) for r in spark.read.parquet(file[0]).collect()]
        assert rows == sorted(rows)
