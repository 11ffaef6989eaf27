"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into blocks; every block of queries meets every shard of
candidates in one matrix product, of which each query keeps its best few. The
lists of tiles are merged in two steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import prepare, stored

BLOCK = 2048
_PACKED = "width int, ids binary, cells binary"


def usable_vectors(vectors: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id, x`` (doubles) of the rows with an id and only finite components.
    Where an id repeats, its first vector in array order counts."""
    x = F.col("embedding").cast("array<double>")
    good = F.col("vec_id").isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(good).groupBy("vec_id")
            .agg(F.min(F.struct(x.alias("x"), *extra)).alias("v")).select("vec_id", "v.*"))


def _pack(batches):
    """Blocks of vectors of one width, as raw 64-bit ids and 32-bit floats."""
    for batch in batches:
        x = batch.column("x")
        width = np.diff(x.offsets.to_numpy())
        cells = x.values.slice(x.offsets[0].as_py()).to_numpy()
        start, ids, out = np.cumsum(width) - width, batch.column("vec_id").to_numpy(), []
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            for i in range(0, len(rows), BLOCK):
                part = rows[i:i + BLOCK]
                block = cells[start[part][:, None] + np.arange(w)]
                out.append((int(w), ids[part].tobytes(), block.astype(np.float64).tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                ["width", "ids", "cells"])


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row; ties go to smaller ids."""
    k = min(k, scores.shape[1])
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    row, col = np.nonzero(scores >= least)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k]


def _tiles(k: int):
    def run(batches):
        for batch in batches:
            for t in batch.to_pylist():
                q, c = (np.frombuffer(t[n], np.float64).reshape(-1, t["width"]) for n in ("q_cells", "cells"))
                q_ids, ids = np.frombuffer(t["q_ids"], np.int64), np.frombuffer(t["ids"], np.int64)
                scores = q @ c.T
                row, col = np.nonzero(q_ids[:, None] == ids[None, :])
                scores[row, col] = -np.inf
                row, col = best(scores, ids, k)
                found = scores[row, col]
                real = found > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[row][real]), pa.array(ids[col][real]), pa.array(found[real])],
                    ["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each
    query with all vectors but those of its own id; ties go to the smaller id.

    Both tables have ``vec_id, x`` as :func:`usable_vectors` makes them. Vectors of
    different lengths are never compared. A query without candidates has no rows.
    """
    spark = vectors.sparkSession
    prepare(spark)
    shards = stored(vectors.select("vec_id", "x").mapInArrow(_pack, _PACKED)
                    .withColumn("shard", F.monotonically_increasing_id()), "shards")
    packed = stored(queries.select("vec_id", "x").mapInArrow(_pack, _PACKED), "queries")
    asked = packed.select("width", F.col("ids").alias("q_ids"), F.col("cells").alias("q_cells"))
    # Each query block is addressed to every shard of its width.
    tiles = (asked.join(shards.select("width", "shard"), "width").drop("width")
             .repartition("shard").join(shards, "shard"))
    found = tiles.mapInArrow(_tiles(k), "query_id long, vec_id long, score double")
    for part in (F.pmod(F.xxhash64("vec_id"), F.lit(16)), None):
        keys = ["query_id"] + ([part] if part is not None else [])
        found = (found.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k))
    return found.select("query_id", "rank", "vec_id", "score")
