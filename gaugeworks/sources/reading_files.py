"""CSV reading files as text rows with their file and line.

Large files are read in parallel, in splits. A split does not know how many lines
come before it, so the lines of each are counted first, and the counts of a file's
earlier splits added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import durable

CELLS = ("device_id", "timestamp", "temperature", "humidity", "pressure", "battery_level", "signal_strength", "status")


def lines_of(text: DataFrame) -> DataFrame:
    """Lines of a text source with their file and the place of their split in it."""
    return text.select("value", F.col("_metadata.file_name").alias("source_file"),
                       F.col("_metadata.file_block_start").alias("split"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, value`` of lines that are in order within each split."""
    at = durable(lines.withColumn("at", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (at.groupBy("source_file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("source_file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return at.join(splits, ["source_file", "split"]).select(
        "source_file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "value")


def rows_of_lines(lines: DataFrame) -> DataFrame:
    """Text rows of CSV files: ``source_file, line_no`` and a column for each known name.

    The header is line 1 and names the cells of its own file, in any order; a column
    that it lacks is null, and an empty or missing cell is ``""``. Blank lines are no
    rows but count as lines. A row ends with its line, also inside quotes.
    """
    numbered = durable(number_lines(lines))
    header = numbered.where("line_no = 1").withColumn("value", F.regexp_replace("value", "^\\ufeff", ""))
    width = header.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    cells = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)))
    as_list = F.array(*(F.trim(F.col(f"cells.c{i}")) for i in range(width)))
    names = header.withColumn("cells", cells).select("source_file", as_list.alias("names"))
    rows = (numbered.where("line_no > 1 and value != ''").withColumn("cells", cells)
            .join(names, "source_file"))
    values = F.array(*(F.coalesce(f"cells.c{i}", F.lit("")) for i in range(width)))
    place = {c: F.array_position("names", c).cast("int") for c in CELLS}
    return rows.select("source_file", "line_no", *(F.when(place[c] > 0, F.get(values, place[c] - 1)).alias(c) for c in CELLS))


def read_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the CSV files at ``path``, a file or a folder; see :func:`rows_of_lines`."""
    return rows_of_lines(lines_of(spark.read.text(path)))
