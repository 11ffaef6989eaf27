"""Loading the stored tables of a telemetry deployment from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of a deployment, one Parquet dataset each.
TABLES = (
    "devices", "logs", "sensor_messages", "csv_readings", "domain_events",
    "outbox_events", "publish_attempts", "alerts", "subscription_actions",
    "chat_log", "query_log",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def load_all(spark: SparkSession, root: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: load(spark, root, name) for name in names}


def register_views(spark: SparkSession, root: str, names=TABLES) -> None:
    """Register every table as a temporary view under its own name."""
    for name in names:
        load(spark, root, name).createOrReplaceTempView(name)
