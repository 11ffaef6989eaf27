"""Keyed merges and table maintenance on Parquet.

Parquet tables have no MERGE or UPDATE, so a merge is a full outer join of
the target with the source (reduced to one row per key) that chooses per key
on a *matched* flag -- ``coalesce`` would hide an update to NULL. Writers
replace whole tables or the date partitions a batch touches, writing to a new
folder first so that a failed job leaves the old version readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ts_literal, uuid_text
from ..session import durable, ensure_checkpoint_dir

MODES = ("upsert", "insert_only", "update_only")


def merge_by_key(target: DataFrame, source: DataFrame, keys: list[str], mode: str = "upsert",
                 update_cols: list[str] | None = None, order_col: str | None = None,
                 touch_col: str | None = None, touch_ts=None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    ``upsert`` inserts new keys and updates matched ones; ``insert_only``
    keeps matched target rows; ``update_only`` ignores new keys. Only
    ``update_cols`` (default: every non-key column) are taken from the source
    on a match. When ``source`` has several rows per key, the one with the
    greatest ``order_col`` wins. ``touch_col`` is set to ``touch_ts`` on
    updated rows, as an ``updated_at`` trigger would.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    cols = target.columns
    src = source.select(*[c for c in source.columns if c in cols or c == order_col])
    if order_col is not None:
        others = [c for c in src.columns if c not in keys]
        src = (src.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__s"))
               .select(*keys, *[F.col(f"__s.{c}").alias(c) for c in others]))
    upd = update_cols if update_cols is not None else [c for c in cols if c not in keys]
    t = target.withColumn("__t", F.lit(True))
    s = src.withColumn("__s", F.lit(True))
    s_cols = {c: f"__src_{c}" for c in src.columns if c not in keys}
    for c, alias in s_cols.items():
        s = s.withColumnRenamed(c, alias)
    j = t.join(s, keys, "full_outer")
    in_t, in_s = F.col("__t").isNotNull(), F.col("__s").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
            continue
        src_c = F.col(s_cols[c]) if c in s_cols else F.lit(None).cast(target.schema[c].dataType)
        if c == touch_col and touch_ts is not None:
            on_update = ts_literal(touch_ts)
        else:
            on_update = src_c if c in upd else F.col(c)
        if mode == "insert_only":
            val = F.when(in_t, F.col(c)).otherwise(src_c)
        else:
            val = F.when(in_t & in_s, on_update).when(in_t, F.col(c)).otherwise(src_c)
        out.append(val.cast(target.schema[c].dataType).alias(c))
    keep = in_t if mode == "update_only" else (in_t | in_s)
    return j.where(keep).select(*out)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_missing(rows: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Append the ``rows`` whose ``key`` (a column or several) the table at ``path`` lacks; return the table.

    Nothing stored is rewritten, and appending the same rows again adds none.
    One writer at a time.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_once(table_path: str, batch: DataFrame, batch_id: int, key: str = "log_id",
                partition_by: tuple[str, ...] = ("log_date",)) -> None:
    """Append ``batch`` rows whose ``key`` is new, exactly once per batch id.

    A marker folder per committed batch id makes a replayed batch a no-op; the
    key filter protects against a batch that died after writing files but
    before its marker.
    """
    spark = batch.sparkSession
    marker = os.path.join(table_path, "_batches", str(int(batch_id)))
    if _exists(spark, marker):
        return
    rows = batch
    if "log_date" in partition_by and "log_date" not in rows.columns:
        rows = rows.withColumn("log_date", F.to_date("timestamp"))
    if _exists(spark, table_path) and _has_data(spark, table_path):
        # Keys are unique over the whole table; file statistics skip what lies
        # outside the batch's range of keys.
        low, high = rows.agg(F.min(key), F.max(key)).first()
        existing = spark.read.parquet(table_path).where(F.col(key).between(low, high))
        rows = rows.join(existing.select(key), key, "left_anti")
    rows.write.mode("append").partitionBy(*partition_by).parquet(table_path)
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("overwrite").parquet(marker)


def append_numbered(table_path: str, batch: DataFrame, batch_id: int, key: str = "log_id") -> None:
    """Append all rows of ``batch`` under new keys, exactly once per batch id.

    New keys follow the greatest stored one, in the order of the keys the rows
    have in the batch. Rows are partitioned by the date of ``timestamp`` and the
    batch id. Only the batch's own partitions are replaced, and its keys depend
    on earlier rows only, so that repeating a batch, also after a stop halfway,
    changes nothing; a later batch must not have been appended in between.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    done = os.path.join(table_path, "_batches", str(int(batch_id)))
    if _exists(spark, done):
        return
    last = 0
    if _exists(spark, table_path) and _has_data(spark, table_path):
        earlier = spark.read.parquet(table_path).where(F.col("batch_id") != int(batch_id))
        last = earlier.agg(F.max(key)).first()[0] or 0
    # Sorted partitions are numbered within themselves, then shifted by the rows before them.
    placed = durable(batch.orderBy(key).withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__at", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy("__part").agg(F.count("*").alias("__n"))
              .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    in_part = F.col("__at").bitwiseAND(F.lit(2 ** 33 - 1))
    rows = (placed.join(shifts, "__part")
            .withColumn(key, F.lit(int(last)) + F.col("__before") + in_part + 1)
            .withColumn("log_date", F.to_date("timestamp")).withColumn("batch_id", F.lit(int(batch_id)))
            .select(*batch.columns, "log_date", "batch_id"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date", "batch_id").parquet(table_path))
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("overwrite").parquet(done)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``."""
    return _exists(spark, path) and _has_data(spark, path)


def purge(tables: dict[str, DataFrame], device_ids: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows of the given devices (exact match)."""
    ids = device_ids.select("device_id").distinct()
    return {name: df.join(ids, "device_id", "left_anti") for name, df in tables.items()}


def purge_counts(tables: dict[str, DataFrame], device_ids: DataFrame) -> DataFrame:
    """Removed and remaining row counts per table, one pass over each table."""
    ids = device_ids.select("device_id").distinct().withColumn("__hit", F.lit(True))
    parts = []
    for name, df in tables.items():
        tagged = df.select("device_id").join(ids, "device_id", "left")
        parts.append(tagged.agg(F.count_if(F.col("__hit").isNotNull()).alias("removed"),
                                F.count_if(F.col("__hit").isNull()).alias("remaining"))
                     .select(F.lit(name).alias("table_name"), "removed", "remaining"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEVICE_DEFAULTS = {"device_name": "Unknown", "device_type": "unknown", "status": "active",
                   "metadata": "{}"}
DEVICE_COLUMNS = ["device_id", "device_name", "device_type", "location", "status", "metadata",
                  "created_at", "updated_at"]


def device_records(domain_events: DataFrame) -> DataFrame:
    """Device records from the data of device.created/updated events, with
    defaults for absent fields; records with a null name or type are
    skipped."""
    from .read_models import distinct_events
    ev = distinct_events(domain_events.where(F.col("event_type").isin("device.created", "device.updated")))
    v = F.try_parse_json(F.col("data"))
    cols = {}
    for name in ("device_id", "device_name", "device_type", "location", "status", "metadata"):
        e = F.variant_get(v, f"$.{name}", "variant")
        text = (F.when(F.schema_of_variant(e) == "STRING", F.variant_get(v, f"$.{name}", "string"))
                .when(e.isNotNull() & ~F.is_variant_null(e), F.to_json(e)))
        if name in DEVICE_DEFAULTS:
            text = F.when(e.isNull(), F.lit(DEVICE_DEFAULTS[name])).otherwise(text)
        cols[name] = text
    rec = ev.select(*[c.alias(n) for n, c in cols.items()], "seq", "event_ts")
    return rec.where(F.col("device_id").isNotNull() & F.col("device_name").isNotNull()
                     & F.col("device_type").isNotNull())


def upsert_devices(devices: DataFrame, records: DataFrame) -> DataFrame:
    """The registry after applying records: per device the greatest seq wins;
    new devices get created_at = updated_at = event_ts; known ones get their
    attributes overwritten and updated_at = event_ts, keeping created_at."""
    src = records.withColumn("created_at", F.col("event_ts")).withColumn("updated_at", F.col("event_ts"))
    return merge_by_key(devices.select(*DEVICE_COLUMNS), src, ["device_id"], "upsert",
                        update_cols=["device_name", "device_type", "location", "status", "metadata",
                                     "updated_at"], order_col="seq")


def device_change_events(devices: DataFrame, records: DataFrame) -> DataFrame:
    """One change event per applied record (the latest of each device): created
    for a new id, updated for a known one. Ids are fixed by the type, the device
    and the record's ``seq``."""
    known = devices.select("device_id").distinct().withColumn("__known", F.lit(True))
    last = (records.groupBy("device_id").agg(F.max_by(F.struct(*records.columns), F.col("seq")).alias("r"))
            .join(known, "device_id", "left"))
    payload = F.struct(*[f"r.{c}" for c in ("device_id", "device_name", "device_type", "location", "status")],
                       F.try_parse_json("r.metadata").alias("metadata"))
    events = last.select(
        F.when(F.col("__known"), F.lit("device.updated")).otherwise(F.lit("device.created")).alias("event_type"),
        F.lit("device").alias("aggregate_type"), F.col("device_id").alias("aggregate_id"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        F.col("r.event_ts").alias("created_at"), F.col("r.seq").cast("string").alias("__seq"))
    return events.select(uuid_text("event_type", "aggregate_id", "__seq").alias("event_id"),
                         *[c for c in events.columns if c != "__seq"])
