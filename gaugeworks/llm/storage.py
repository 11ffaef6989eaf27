"""Work tables and package shipping shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import session


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` in the shared folder all executors reach."""
    return f"{session.shared_dir(spark).rstrip('/')}/gaugeworks-llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps, and reruns after a lost executor, start from the written rows."""
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    session.ship_package(spark)
