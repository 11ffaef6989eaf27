"""Chat activity periods from a stream of chat entries.

Every micro-batch's entries form periods by the batch rule; these are then
merged with the periods known so far, so that an entry counts however late it
lands, and may join two periods into one. The table is written whole with each
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.sessions import IDLE_SECONDS, sessionize
from ..session import ensure_checkpoint_dir
from .sinks import newest_batch, read_batch, stream_source, write_batch


def chat_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return stream_source(spark, source_dir, schemas.CHAT_LOG, files_per_batch)


def merge_periods(periods: DataFrame) -> DataFrame:
    """Periods of a session that touch or overlap, as one."""
    before = Window.partitionBy("session_id").orderBy("period_start", "expires_at")
    opens = F.coalesce(F.col("period_start") > F.max("expires_at").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (periods.withColumn("__opens", opens.cast("long"))
            .withColumn("__period", F.sum("__opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("session_id", "__period")
            .agg(F.min("period_start").alias("period_start"), F.max("expires_at").alias("expires_at"),
                 F.sum("entry_count").alias("entry_count"))
            .drop("__period"))


class PeriodBatches:
    def __init__(self, table: str, idle_seconds: int = IDLE_SECONDS):
        self.table = table
        self.idle_seconds = idle_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        periods = sessionize(batch, self.idle_seconds)
        known = read_batch(batch.sparkSession, self.table, batch_id - 1)
        if known is not None:
            periods = merge_periods(known.unionByName(periods))
        write_batch(periods, self.table, batch_id)


def run_sessionize_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                          files_per_batch: int = 1):
    return (chat_stream(spark, source_dir, files_per_batch).writeStream
            .foreachBatch(PeriodBatches(table)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def periods_table(spark: SparkSession, table: str) -> DataFrame:
    return newest_batch(spark, table)
