"""Tables that stay readable while they are changed.

Rows are divided into buckets by their key. A change writes new files for the
buckets that it touches, then a small file that lists the folders of the new
version; a reader takes the newest list. A job that stops halfway leaves the last
version as it was, and one writer at a time is assumed. Replaced folders are kept,
as readers may still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .merge import _jvm_fs

BUCKETS = 64


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _jvm_fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _newest(spark: SparkSession, table: str) -> dict:
    """The newest version: its number, schema, bucket count and folder of each bucket."""
    numbers = [int(n) for n in _names(spark, f"{table}/versions") if n.isdigit()]
    if not numbers:
        return {"version": 0, "folders": {}}
    fs, path = _jvm_fs(spark, f"{table}/versions/{max(numbers)}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, version: dict) -> None:
    fs, draft = _jvm_fs(spark, f"{table}/versions/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(version).encode())
    out.close()
    target = _jvm_fs(spark, f"{table}/versions/{version['version']}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job has changed {table}")


def _read(spark: SparkSession, version: dict, buckets: list[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(version["schema"])
    folders = {f for b, f in version["folders"].items() if buckets is None or int(b) in buckets}
    return spark.read.schema(schema).parquet(*sorted(folders)) if folders else spark.createDataFrame([], schema)


def read_versioned(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of ``table``; None where nothing was written yet."""
    version = _newest(spark, table)
    return _read(spark, version) if version["version"] else None


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, table: str, number: int, bucket: Column, buckets: int, kept: dict) -> DataFrame:
    """Write ``rows`` as version ``number`` beside the ``kept`` folders, and read it."""
    spark, data = rows.sparkSession, f"{table}/data/{number}-{uuid.uuid4().hex}"
    rows.withColumn("__bucket", bucket).hint("rebalance", "__bucket").write.partitionBy("__bucket").parquet(data)
    written = {n.split("=")[1]: f"{data}/{n}" for n in _names(spark, data) if n.startswith("__bucket=")}
    version = {"version": number, "buckets": buckets, "schema": rows.schema.jsonValue(), "folders": kept | written}
    _publish(spark, table, version)
    return _read(spark, version)


def merge_versioned(spark: SparkSession, table: str, changes: DataFrame, keys: list[str],
                    merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Replace the rows of the buckets that ``changes`` touch by ``merge(rows, changes)``.

    ``merge`` returns rows of one schema and keeps each row's ``keys``. The number of
    ``buckets`` is settled when the table is first written. Without changes there is
    no new version. Returns the table."""
    old = _newest(spark, table)
    buckets = old.get("buckets", buckets)
    bucket = _bucket(keys, buckets)
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]
    if old["version"] and not touched:
        return _read(spark, old)
    rows = _read(spark, old, touched) if old["version"] else spark.createDataFrame([], changes.schema)
    kept = {b: f for b, f in old["folders"].items() if int(b) not in touched}
    return _write(merge(rows, changes), table, old["version"] + 1, bucket, buckets, kept)


def replace_versioned(df: DataFrame, table: str, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Make ``df`` the next version of ``table``, whole; returns it."""
    old = _newest(df.sparkSession, table)
    buckets = old.get("buckets", buckets)
    return _write(df, table, old["version"] + 1, _bucket(keys, buckets), buckets, {})
