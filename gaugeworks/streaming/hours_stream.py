"""Trailing statistics kept current: small mergeable sums by device and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollups as R
from ..session import ship_package
from .rollups_stream import readings_stream
from .sinks import write_batch


def _write_hours(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        hours = R.hour_sums(batch).withColumn("date", F.to_date("hour"))
        write_batch(hours, table, batch_id, ("date",))
    return write


def run_hours_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_batch: int | None = 1):
    """Add the sums of the readings landing in ``source_dir`` to ``table``. Each batch
    writes its own sums only; late readings add to the hours that they belong to."""
    ship_package(spark)
    return (readings_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(_write_hours(table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def trailing_stats(spark: SparkSession, table: str, logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """The statistics of :func:`~gaugeworks.operators.rollups.device_stats_24h` from the
    sums in ``table``; only the hour in which the window begins is read from ``logs``."""
    sums = spark.read.schema(f"{R.HOUR_SUMS}, batch_id long, date date").parquet(table)
    return R.stats_from_hours(sums, logs, as_of, hours)
