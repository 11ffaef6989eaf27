"""Replaying and importing reading files as restartable streams.

The file source records in its checkpoint which files were read, so a file
replayed in full is never replayed again, and ``maxFilesPerTrigger`` makes
progress file by file. The Parquet file sink commits each micro-batch once,
so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import files as FL
from ..session import durable, ensure_checkpoint_dir
from ..sources.reading_files import lines_of, rows_of_lines
from .sinks import stream_source, write_batch


def reading_file_stream(spark: SparkSession, source_dir: str, fmt: str = "csv",
                        files_per_batch: int = 1) -> DataFrame:
    """Reading files as a stream: landed Parquet rows as they are, CSV files as the
    lines that :func:`gaugeworks.sources.reading_files.rows_of_lines` takes."""
    if fmt == "parquet":
        return stream_source(spark, source_dir, schemas.CSV_READINGS, files_per_batch)
    return lines_of(spark.readStream.option("maxFilesPerTrigger", int(files_per_batch)).text(source_dir))


def run_replay(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
               fmt: str = "parquet", files_per_batch: int = 1):
    """Replay reading files file by file into a Parquet table, resumable."""
    files = reading_file_stream(spark, source_dir, fmt, files_per_batch).writeStream.option(
        "checkpointLocation", checkpoint).trigger(availableNow=True)
    if fmt == "parquet":
        return files.format("parquet").option("path", out_dir).start()
    return files.foreachBatch(lambda batch, batch_id: write_batch(rows_of_lines(batch), out_dir, batch_id)).start()


class ImportBatches:
    """Type each batch of file rows, write its messages and quarantine."""

    def __init__(self, out_dir: str, as_of, fmt: str = "parquet"):
        self.out = out_dir
        self.as_of = as_of
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        rows = batch if self.fmt == "parquet" else rows_of_lines(batch)
        typed = durable(FL.read_readings_csv(rows, self.as_of))
        write_batch(FL.import_messages(typed.where("loaded")), self.out + "/messages", batch_id)
        write_batch(typed.where(~F.col("loaded")).select("source_file", "line_no", "reason"),
                    self.out + "/quarantine", batch_id)


def run_import(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, as_of,
               files_per_batch: int = 1, fmt: str = "parquet"):
    """Import landed reading files, CSV or Parquet (one source file per landed file),
    whole files per micro-batch so the end-of-file rule sees every line."""
    return (reading_file_stream(spark, source_dir, fmt, files_per_batch).writeStream
            .foreachBatch(ImportBatches(out_dir, as_of, fmt)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_decode_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int = 1):
    """Landed message records decoded to text, each once however late it lands."""
    raw = stream_source(spark, source_dir, schemas.SENSOR_MESSAGES, files_per_batch)
    dec = (raw.dropDuplicates(["seq"])
           .select("seq", "topic", "arrival_ts",
                   F.try_validate_utf8(F.col("payload").cast("string")).alias("value")))
    return (dec.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
