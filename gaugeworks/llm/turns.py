"""Turns of conversations in order, and digests of ordered rows."""

from __future__ import annotations

import hashlib
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 4096        # turns of one conversation that a window may hold


def earlier(*keys: str):
    """A window over the rows before this one: the last key orders, the others group."""
    return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``position``, counted from 1 in each conversation.

    Turns without a number come first; equal ones are ordered by role and text.
    Rows without ``conv_id`` belong to no conversation and are left out. Long
    conversations are numbered in chunks of their turns, so none fills a task.
    """
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-2 ** 62)).alias("chunk")
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text", chunk)
    before = (turns.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
              .select("conv_id", "chunk", F.coalesce(F.sum("n").over(earlier("conv_id", "chunk")), F.lit(0)).alias("before")))
    nth = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text"))
    return (turns.withColumn("nth", nth).join(before, ["conv_id", "chunk"])
            .select("conv_id", "turn", "role", "text", (F.col("before") + F.col("nth")).alias("position")))


def joined_digests(rows: DataFrame, key: str, order: str, item: Column, separator: str) -> DataFrame:
    """``key, digest``: SHA-256 in hex of the ``item`` texts of each ``key`` in order,
    joined by ``separator``. Rows stream through the hash, so a large group needs no
    memory."""
    ordered = (rows.select(key, order, item.alias("item")).repartition(key)
               .sortWithinPartitions(key, order).select(key, "item"))

    def digests(batches, kind):
        last, state = None, None
        for batch in batches:
            kind[:] = [batch.schema.field(0).type]
            for group, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or group != last:
                    if state is not None:
                        yield last, state.hexdigest()
                    last, state = group, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
        if state is not None:
            yield last, state.hexdigest()

    def run(batches):
        kind = []
        for done in batched(digests(batches, kind), 10_000):
            groups, values = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(groups, kind[0]), pa.array(values, pa.string())],
                                             [key, "digest"])
    return ordered.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, digest string")
