"""Chat sessions: summaries, history, model context and activity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .asof import asof_lookup, ordinal_within

IDLE_SECONDS = 3600
CONTEXT_MESSAGES = 6
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def session_summary(chat_log: DataFrame) -> DataFrame:
    """User and creation time from the earliest create entry, last activity and
    message count per session (one partial aggregation)."""
    create_order = F.when(F.col("action") == "create", F.col("entry_id"))
    return chat_log.groupBy("session_id").agg(
        F.min_by("user_id", create_order).alias("user_id"),
        F.min_by("logged_at", create_order).alias("created_at"),
        F.max("logged_at").alias("last_activity"),
        F.count_if(F.col("action") == "message").alias("message_count"))


def _since_last_clear(chat_log: DataFrame, session_id=None) -> DataFrame:
    log = chat_log if session_id is None else chat_log.where(F.col("session_id") == F.lit(session_id))
    clears = (log.where(F.col("action") == "clear").groupBy("session_id")
              .agg(F.max("entry_id").alias("__last_clear")))
    return (log.where(F.col("action") == "message").join(clears, "session_id", "left")
            .where(F.col("__last_clear").isNull() | (F.col("entry_id") > F.col("__last_clear")))
            .drop("__last_clear"))


def session_history(chat_log: DataFrame, limit: int = 10, session_id=None) -> DataFrame:
    """The last ``limit`` messages since the latest clear, oldest first.

    ``row_number() <= limit`` is planned as a window group limit, which keeps
    only the top rows per session on the map side before the shuffle.
    """
    msgs = _since_last_clear(chat_log, session_id)
    newest = Window.partitionBy("session_id").orderBy(F.desc("entry_id"))
    kept = msgs.withColumn("__rn", F.row_number().over(newest)).where(F.col("__rn") <= int(limit))
    oldest = Window.partitionBy("session_id").orderBy("entry_id")
    return kept.select("session_id", F.row_number().over(oldest).cast("int").alias("position"),
                       "entry_id", "role", "content", "sql_text", "logged_at")


def conversation_context(chat_log: DataFrame, size: int = CONTEXT_MESSAGES,
                         chunk_size: int = 1 << 20) -> DataFrame:
    """For each user message, the previous ``size`` messages since the last
    clear as newline-joined ``ROLE: content`` lines.

    Messages are numbered within their session (chunked, see
    :func:`ordinal_within`); each user message asks for the ``size`` ordinals
    before its own, an equi-join on (session, ordinal) fetches them, and the
    ones at or before the last clear (an as-of lookup) are dropped. No step
    gathers a whole session into one task.
    """
    msgs = chat_log.where(F.col("action") == "message").select(
        "session_id", "entry_id", "role",
        F.concat(F.upper(F.col("role")), F.lit(": "), F.coalesce(F.col("content"), F.lit("None"))).alias("line"))
    clears = chat_log.where(F.col("action") == "clear").select(
        "session_id", "entry_id", F.col("entry_id").alias("clear_id"))
    numbered = ordinal_within(msgs, "session_id", "entry_id", chunk_size)
    users = asof_lookup(numbered.where(F.col("role") == "user"), clears, "session_id", "entry_id",
                        ["clear_id"], chunk_size, prefix="__last_")
    asks = users.select("session_id", F.col("entry_id").alias("__target"), "__last_clear_id",
                        F.explode(F.sequence(F.col("ordinal") - int(size), F.col("ordinal") - 1)).alias("ordinal"))
    found = (asks.join(numbered.select("session_id", "ordinal", F.col("entry_id").alias("__h"), "line"),
                       ["session_id", "ordinal"], "inner")
             .where(F.col("__last_clear_id").isNull() | (F.col("__h") > F.col("__last_clear_id"))))
    lines = (found.groupBy("__target")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "line"))),
                                           lambda x: x["line"]), "\n").alias("context")))
    return (users.select("entry_id", "session_id")
            .join(lines.withColumnRenamed("__target", "entry_id"), "entry_id", "left")
            .select("entry_id", "session_id", F.coalesce(F.col("context"), F.lit("")).alias("context")))


def sessionize(chat_log: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Activity periods per session: a gap of more than ``idle_seconds``
    between consecutive entries starts a new period.

    Entries are grouped into buckets of ``idle_seconds`` per session. Only a
    bucket's first entry can start a period (any other entry has a
    predecessor less than one gap before it), and it does exactly when the
    previous bucket is empty or ended more than one gap earlier. So periods are
    unions of buckets, and the only window runs over the bucket table, whose
    size per session is bounded by the session's time span, not by its
    number of entries.
    """
    gap_us = int(idle_seconds) * 1_000_000
    us = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, logged_at)")
    e = chat_log.select("session_id", us.alias("__us"))
    buckets = (e.withColumn("__b", F.floor(F.col("__us") / F.lit(gap_us)).cast("long"))
               .groupBy("session_id", "__b")
               .agg(F.min("__us").alias("__first"), F.max("__us").alias("__last"),
                    F.count(F.lit(1)).alias("__n")))
    prev = buckets.select("session_id", (F.col("__b") + 1).alias("__b"), F.col("__last").alias("__prev_last"))
    flagged = buckets.join(prev, ["session_id", "__b"], "left").withColumn(
        "__start", F.col("__prev_last").isNull() | ((F.col("__first") - F.col("__prev_last")) > gap_us))
    run = Window.partitionBy("session_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    periods = flagged.withColumn("__period", F.max(F.when(F.col("__start"), F.col("__b"))).over(run))
    out = periods.groupBy("session_id", "__period").agg(
        F.min("__first").alias("__s"), F.max("__last").alias("__e"), F.sum("__n").alias("entry_count"))
    return out.select(
        "session_id",
        F.expr(f"timestampadd(MICROSECOND, __s, {_EPOCH})").alias("period_start"),
        F.expr(f"timestampadd(MICROSECOND, __e + {gap_us}, {_EPOCH})").alias("expires_at"),
        F.col("entry_count").cast("long").alias("entry_count"))
