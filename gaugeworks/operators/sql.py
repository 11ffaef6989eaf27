"""Read-only SQL over the registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog


class RejectedQuery(ValueError):
    """A SQL text refused by the read-only word policy."""


def _policy_verdict(spark: SparkSession, sql: str) -> tuple[str | None, str | None]:
    from ..functions.sql_text import word_policy
    verdict, match = word_policy(F.lit(sql))
    row = spark.range(1).select(verdict.alias("v"), match.alias("m")).first()
    return row["v"], row["m"]


def strip_semicolons(sql: str) -> str:
    text = sql.strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def run_sql(spark: SparkSession, root: str, sql: str, tables=catalog.TABLES) -> DataFrame:
    """Run one read-only SELECT over the tables stored under ``root``.

    Trailing semicolons are stripped and the whole-word policy applied; the
    policy guards against accidents and is not a security boundary. The text
    is Spark SQL; it is planned and optimised by Catalyst like any query.
    """
    text = strip_semicolons(sql)
    verdict, match = _policy_verdict(spark, text)
    if verdict is not None:
        raise RejectedQuery(f"{verdict}: {match}" if match else verdict)
    catalog.register_views(spark, root, tables)
    return spark.sql(text)


def preview_query(spark: SparkSession, root: str, sql: str, rows: int = 20,
                  tables=catalog.TABLES) -> DataFrame:
    """The first ``rows`` rows of a SELECT with its full row count and a
    truncation flag. The count is one distributed aggregation."""
    df = run_sql(spark, root, sql, tables)
    total = df.count()
    return (df.limit(int(rows)).withColumn("row_count", F.lit(total).cast("long"))
            .withColumn("truncated", F.lit(total > int(rows))))
