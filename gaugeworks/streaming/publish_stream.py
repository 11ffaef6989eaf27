"""Publish outbox events as they are written, and retry failed sends when they are due."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.events import BACKOFF_SECONDS, MAX_FAILURES, TOPIC_PREFIX, envelope_json
from ..operators.merge import _exists
from ..session import ship_package
from .sinks import stream_source

OUTBOX = ("event_id string, event_type string, aggregate_type string, aggregate_id string, payload string, "
          "metadata string, created_at timestamp_ntz")
ATTEMPTS = "event_id string, attempt int, attempted_at timestamp_ntz, ok boolean, error string"

Send = Callable[[str, str, str, int], None]


def _attempts(send: Send, backoff_seconds: float):
    """The state of an event is its record until it is delivered or given up, and the
    number of failures. A timer in that state tells when to send it again."""
    def run(key, batches, state):
        if state.hasTimedOut:
            topic, record_key, value, failures, _ = state.get
        else:
            first = next(iter(batches)).iloc[0]
            if state.exists:            # the same event again, which cleared the timer
                if state.get[0] is not None:
                    state.setTimeoutDuration(max(1, state.get[4] - state.getCurrentProcessingTimeMs()))
                return
            topic, record_key, value, failures = first["topic"], first["key"], first["value"], 0
        at, error = datetime.now(timezone.utc).replace(tzinfo=None), None
        try:
            send(topic, record_key, value, failures + 1)
        except Exception as e:          # whatever the client raises is a failed attempt
            error = str(e) or type(e).__name__
            failures += 1
        if error is not None and failures < MAX_FAILURES:
            now, wait = int(time.time() * 1000), int(backoff_seconds * 2 ** (failures - 1) * 1000)
            state.update((topic, record_key, value, failures, now + wait))
            # Timers count from the start of the micro-batch.
            state.setTimeoutDuration(max(1, now + wait - state.getCurrentProcessingTimeMs()))
        else:
            state.update((None, None, None, failures, None))
        yield pd.DataFrame({"event_id": [key[0]], "attempt": [failures + (error is None)], "attempted_at": [at],
                            "ok": [error is None], "error": [error]})
    return run


def run_publish_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, send: Send,
                       backoff_seconds: float = BACKOFF_SECONDS, check_seconds: int = 1, files_per_batch: int = 1):
    """Send every outbox event landing in ``source_dir`` and record all attempts.

    ``send(topic, key, value, attempt)`` runs in Spark's tasks and raises an error
    where it fails. A failed event is sent again after ``backoff_seconds``, then after
    twice that time, and is given up after three failures. Waiting events and their
    timers are kept in the checkpoint, so they outlive a restart. Timers are looked at every
    ``check_seconds``. The stream runs until it is stopped. A task that Spark repeats sends its records again, with equal event ids.
    """
    ship_package(spark)
    outbox = stream_source(spark, source_dir, OUTBOX, files_per_batch)
    records = outbox.select("event_id", F.concat(F.lit(TOPIC_PREFIX), "event_type").alias("topic"),
                            F.col("aggregate_id").alias("key"), envelope_json(outbox).alias("value"))
    attempts = records.groupBy("event_id").applyInPandasWithState(
        _attempts(send, backoff_seconds), ATTEMPTS, "topic string, key string, value string, failures int, due long",
        "append", GroupStateTimeout.ProcessingTimeTimeout)
    return (attempts.writeStream.format("parquet").option("path", os.path.join(out_dir, "attempts"))
            .option("checkpointLocation", checkpoint).trigger(processingTime=f"{check_seconds} seconds").start())


def publish_attempts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All attempts so far, with the columns that the delivery state is computed from."""
    path = os.path.join(out_dir, "attempts")
    return spark.read.schema(ATTEMPTS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], ATTEMPTS)
