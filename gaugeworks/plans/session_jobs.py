"""Chat-session and query-log jobs over a folder of stored tables, each
``(spark, root) -> DataFrame``, with DuckDB statements restating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import catalog
from ..operators import query_log as Q
from ..operators import sessions as S


def _chat(spark, root):
    return catalog.load(spark, root, "chat_log")


def _qlog(spark, root):
    return catalog.load(spark, root, "query_log")


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.session_summary(_chat(spark, root))


SESSION_SUMMARY_SQL = """
SELECT session_id,
       arg_min(user_id, entry_id) FILTER (WHERE action = 'create') AS user_id,
       arg_min(logged_at, entry_id) FILTER (WHERE action = 'create') AS created_at,
       max(logged_at) AS last_activity,
       count(*) FILTER (WHERE action = 'message') AS message_count
FROM chat_log GROUP BY session_id
"""


def session_history(spark, root):
    return S.session_history(_chat(spark, root), 10)


SESSION_HISTORY_SQL = """
WITH lc AS (SELECT session_id, max(entry_id) AS last_clear FROM chat_log WHERE action = 'clear' GROUP BY session_id),
m AS (SELECT c.* FROM chat_log c LEFT JOIN lc USING (session_id)
      WHERE c.action = 'message' AND (lc.last_clear IS NULL OR c.entry_id > lc.last_clear)),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY entry_id DESC) AS rn FROM m)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY entry_id) AS INTEGER) AS position,
       entry_id, role, content, sql_text, logged_at
FROM r WHERE rn <= 10
"""


def conversation_context(spark, root):
    return S.conversation_context(_chat(spark, root))


CONVERSATION_CONTEXT_SQL = """
WITH s AS (SELECT *, sum(CASE WHEN action = 'clear' THEN 1 ELSE 0 END)
                 OVER (PARTITION BY session_id ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
           FROM chat_log),
m AS (SELECT * FROM s WHERE action = 'message'),
c AS (SELECT t.entry_id, t.session_id,
             coalesce(string_agg(upper(h.role) || ': ' || coalesce(h.content, 'None'), chr(10) ORDER BY h.entry_id), '') AS context
      FROM (SELECT *, row_number() OVER (PARTITION BY session_id, seg ORDER BY entry_id) AS o FROM m) t
      LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY session_id, seg ORDER BY entry_id) AS o FROM m) h
        ON h.session_id = t.session_id AND h.seg = t.seg AND h.o < t.o AND h.o >= t.o - 6
      WHERE t.role = 'user'
      GROUP BY t.entry_id, t.session_id)
SELECT * FROM c
"""


def sessionize(spark, root):
    return S.sessionize(_chat(spark, root))


SESSIONIZE_SQL = """
WITH o AS (SELECT session_id, logged_at,
                  lag(logged_at) OVER (PARTITION BY session_id ORDER BY logged_at, entry_id) AS prev
           FROM chat_log),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR logged_at - prev > INTERVAL 3600 SECONDS THEN 1 ELSE 0 END)
                OVER (PARTITION BY session_id ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
      FROM o)
SELECT session_id, min(logged_at) AS period_start, max(logged_at) + INTERVAL 3600 SECONDS AS expires_at,
       count(*) AS entry_count
FROM f GROUP BY session_id, p
"""


def query_fingerprints(spark, root):
    return Q.query_fingerprints(_qlog(spark, root))


_UWS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

QUERY_FINGERPRINTS_SQL = f"""
WITH n AS (SELECT trim(regexp_replace(lower(sql_text), '{_UWS}+', ' ', 'g')) AS normalized_sql, received_at
           FROM query_log WHERE sql_text IS NOT NULL)
SELECT 'query:' || sha256(normalized_sql) AS fingerprint, any_value(normalized_sql) AS normalized_sql,
       count(*) AS request_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM n GROUP BY 1
"""


def sanitize_prompts(spark, root):
    return Q.sanitize_prompts(_qlog(spark, root))


def audit_queries(spark, root):
    return Q.audit_queries(_qlog(spark, root))


def extract_sql(spark, root):
    return Q.extract_sql(_qlog(spark, root))


def latency_summary(spark, root):
    return Q.latency_summary(_qlog(spark, root))


LATENCY_SUMMARY_SQL = """
WITH p AS (
  SELECT bench_name, count(*) AS runs,
         count(*) FILTER (WHERE success) * 100.0 / count(*) AS success_rate,
         avg(latency_s) FILTER (WHERE success AND latency_s IS NOT NULL) AS avg_latency,
         min(latency_s) FILTER (WHERE success AND latency_s IS NOT NULL) AS min_latency,
         max(latency_s) FILTER (WHERE success AND latency_s IS NOT NULL) AS max_latency,
         CASE WHEN count(latency_s) FILTER (WHERE success) = 1 THEN 0.0
              ELSE stddev_samp(latency_s) FILTER (WHERE success AND latency_s IS NOT NULL) END AS std_dev,
         count(latency_s) FILTER (WHERE success) AS n
  FROM query_log WHERE channel = 'benchmark' GROUP BY bench_name),
k AS (SELECT * FROM p WHERE n > 0),
g AS (SELECT avg(avg_latency) AS a, avg(success_rate) AS s FROM k)
SELECT bench_name, runs, success_rate, avg_latency, min_latency, max_latency, std_dev,
       CASE WHEN a < 2 AND s > 95 THEN 'excellent' WHEN a < 3 AND s > 90 THEN 'good'
            WHEN a < 5 AND s > 80 THEN 'fair' ELSE 'poor' END AS rating
FROM k, g
"""
