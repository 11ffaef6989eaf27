"""Jobs over the log of submitted questions and SQL texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sql_text as S


def query_fingerprints(query_log: DataFrame) -> DataFrame:
    """Cache fingerprints of SQL texts with their request counts."""
    norm = S.normalize_sql(F.col("sql_text"))
    return (query_log.where(F.col("sql_text").isNotNull())
            .select(norm.alias("normalized_sql"), "received_at")
            .withColumn("fingerprint", S.fingerprint(F.col("normalized_sql")))
            .groupBy("fingerprint")
            .agg(F.first("normalized_sql").alias("normalized_sql"),
                 F.count(F.lit(1)).alias("request_count"),
                 F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))


def sanitize_prompts(query_log: DataFrame) -> DataFrame:
    stripped = S.strip_control(F.col("prompt"))
    sanitized = S.sanitize_prompt(F.col("prompt"))
    return (query_log.where(F.col("prompt").isNotNull())
            .select("request_id", sanitized.alias("sanitized"),
                    (F.length(stripped) > S.MAX_PROMPT_CHARS).alias("truncated"))
            .withColumn("cache_key", S.prompt_cache_key(F.col("sanitized"))))


def audit_queries(query_log: DataFrame) -> DataFrame:
    wv, wm = S.word_policy(F.col("sql_text"))
    sv, sm = S.substring_policy(F.col("sql_text"))
    return (query_log.where(F.col("sql_text").isNotNull())
            .select("request_id", wv.alias("word_verdict"), wm.alias("word_match"),
                    sv.alias("substring_verdict"), sm.alias("substring_match")))


def extract_sql(query_log: DataFrame) -> DataFrame:
    return (query_log.where(F.col("response_text").isNotNull())
            .select("request_id", S.extract_sql(F.col("response_text")).alias("sql")))


RATINGS = (("excellent", 2.0, 95.0), ("good", 3.0, 90.0), ("fair", 5.0, 80.0))


def latency_summary(query_log: DataFrame) -> DataFrame:
    """Per benchmark question: runs, success rate, latency statistics over
    successful runs, and one overall rating."""
    lat = F.when(F.col("success") & F.col("latency_s").isNotNull(), F.col("latency_s"))
    per = (query_log.where(F.col("channel") == "benchmark")
           .groupBy("bench_name")
           .agg(F.count(F.lit(1)).alias("runs"),
                (F.count_if("success") / F.count(F.lit(1)) * 100.0).alias("success_rate"),
                F.avg(lat).alias("avg_latency"), F.min(lat).alias("min_latency"),
                F.max(lat).alias("max_latency"), F.stddev_samp(lat).alias("__sd"),
                F.count(lat).alias("__n"))
           .where(F.col("__n") > 0))
    # The rating looks at every kept question: one small window over the
    # aggregated rows (one row per question).
    everyone = Window.partitionBy()
    a = F.avg("avg_latency").over(everyone)
    s = F.avg("success_rate").over(everyone)
    rating = F.lit("poor")
    for name, max_a, min_s in reversed(RATINGS):
        rating = F.when((a < max_a) & (s > min_s), F.lit(name)).otherwise(rating)
    return per.select("bench_name", "runs", "success_rate", "avg_latency", "min_latency",
                      "max_latency", F.when(F.col("__n") == 1, F.lit(0.0))
                      .otherwise(F.col("__sd")).alias("std_dev"), rating.alias("rating"))
