"""Keyed record sources and sinks in the shape of a message log.

Records are ``(key, value, topic, partition, offset, timestamp)``, the shape of
Spark's ``kafka`` source. With a broker connector on the classpath the same
functions read ``format("kafka")``; here they read and write landed files of
that shape, and the landed ``sensor_messages`` table (``seq`` as offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import distinct_messages
from ..operators.merge import table_exists
from ..streaming.sinks import stream_source

RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp_ntz")


def decode_records(messages: DataFrame) -> DataFrame:
    """Landed messages from the earliest onward, payload decoded as UTF-8
    (null when not valid UTF-8), one row per message."""
    return distinct_messages(messages).select(
        "seq", "topic", "arrival_ts", F.try_validate_utf8(F.col("payload").cast("string")).alias("value"))


def decode_log_records(records: DataFrame) -> DataFrame:
    """Records of the message-log shape with key and value as text."""
    return records.select(
        F.try_validate_utf8(F.col("key").cast("string")).alias("key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("value"),
        "topic", "partition", "offset", "timestamp")


def to_log_records(df: DataFrame, key_col: str, value_col: str, topic: str | None = None) -> DataFrame:
    """Rows as keyed records ready for a message-log sink: all records of one
    key share it, so a key's records stay in one ordered partition."""
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return df.select(F.col(key_col).cast("binary").alias("key"),
                     F.col(value_col).cast("binary").alias("value"), topic_col.alias("topic"))


def append_log_records(records: DataFrame, path: str, partitions: int = 64) -> DataFrame:
    """Append records with ``key, value, topic, offset, timestamp`` to the log at ``path``.

    All records of a key get one of the ``partitions``, where they lie in the order of
    their offsets. Offsets are unique in the log and may have gaps. Those that it
    already holds are left out, so an append can be repeated. Returns the log."""
    placed = records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.pmod(F.hash(F.col("key").cast("string")), F.lit(partitions)).cast("int").alias("partition"), "offset", "timestamp")
    spark = records.sparkSession
    if table_exists(spark, path):
        placed = placed.join(read_log_records(spark, path).select("offset"), "offset", "left_anti")
    (placed.select(*[f.split()[0] for f in RECORD_SCHEMA.split(", ")]).repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset").write.mode("append").parquet(path))
    return read_log_records(spark, path)


def read_log_records(spark: SparkSession, path: str, first_offset: int = 0) -> DataFrame:
    """The records of a log from ``first_offset`` onward."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).where(F.col("offset") >= first_offset)


def stream_log_records(spark: SparkSession, path: str, first_offset: int = 0, files_per_batch: int = 64) -> DataFrame:
    """The same as a stream that goes on with what is appended later, and after a stop
    with what its checkpoint has not seen."""
    return stream_source(spark, path, RECORD_SCHEMA, files_per_batch).where(F.col("offset") >= first_offset)
