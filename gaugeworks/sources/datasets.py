"""Foreign dataset files chosen by suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUFFIXES = {".csv": "csv", ".csv.gz": "csv", ".parquet": "parquet", ".pq": "parquet"}


def dataset_format(path: str) -> str:
    lower = path.lower().rstrip("/")
    for suffix in (".csv.gz", ".csv", ".parquet", ".pq"):
        if lower.endswith(suffix):
            return SUFFIXES[suffix]
    raise ValueError(f"unsupported dataset format: {path}")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """CSV (with header, inferred types; gzip is read transparently) or
    Parquet, by the file's suffix; other suffixes are rejected."""
    if dataset_format(path) == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.parquet(path)
