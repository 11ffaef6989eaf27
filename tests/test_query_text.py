"""SQL-text, prompt and reply rules against plain-Python statements of them."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import query_log as Q

WS = "[\\s\x85\xa0  -     　]"
WORDS = "DELETE DROP UPDATE INSERT ALTER TRUNCATE GRANT REVOKE CREATE EXECUTE EXEC REPLACE MERGE CALL RENAME".split()
SUBS = "DROP DELETE INSERT UPDATE ALTER CREATE TRUNCATE EXEC EXECUTE".split()
PATTERNS = [("--", r"--"), ("/*", r"/\*"), ("*/", r"\*/"), (";", r";"), ("xp_", r"xp_"), ("sp_", r"sp_"),
            (None, r"0x[0-9a-f]")]


def strip_ws(s):
    return re.sub(f"^{WS}+|{WS}+$", "", s)


def word_policy(sql):
    t = strip_ws(sql)
    u = t.upper()
    if t == "":
        return "empty", None
    if not u.startswith("SELECT"):
        return "not_select", None
    m = re.search(r"(?<![^\W])(" + "|".join(sorted(WORDS, key=len, reverse=True)) + r")(?![^\W])", u)
    if m:
        return "keyword", m.group(1)
    for name, rx in PATTERNS:
        pm = re.search(rx, t, re.I)
        if pm:
            return "pattern", name or pm.group(0)
    if len(sql) > 5000:
        return "too_long", None
    return None, None


def substring_policy(sql):
    t = strip_ws(sql)
    u = t.upper()
    if t == "":
        return "empty", None
    if not u.startswith("SELECT"):
        return "not_select", None
    m = re.search("(" + "|".join(sorted(SUBS, key=len, reverse=True)) + ")", u)
    return ("keyword", m.group(1)) if m else (None, None)


def extract(text):
    m = re.search(r"```" + WS + r"*sql(.*?)(?:```|$)", text, re.I | re.S)
    if re.search(r"```" + WS + r"*sql", text, re.I):
        cand = strip_ws(m.group(1))
    else:
        s = re.search(r"(?<![^\W])select(?![^\W]).*", text, re.I | re.S)
        cand = strip_ws(re.sub(r"```.*$", "", s.group(0), flags=re.S)) if s else ""
    return strip_ws(re.sub(r"(?:;" + WS + "*)+$", "", cand))


def sanitize(p):
    s = re.sub("[\x00-\x1f\x7f-\x9f]", "", p)
    return strip_ws(s[:1000]), len(s) > 1000


@pytest.fixture(scope="module")
def qlog(spark, sf001):
    return catalog.load(spark, sf001, "query_log")


def test_audit_matches(qlog):
    rows = {r["request_id"]: r for r in qlog.collect()}
    for r in Q.audit_queries(qlog).collect():
        sql = rows[r["request_id"]]["sql_text"]
        assert (r["word_verdict"], r["word_match"]) == word_policy(sql), sql
        assert (r["substring_verdict"], r["substring_match"]) == substring_policy(sql), sql


def test_extract_matches(qlog):
    rows = {r["request_id"]: r for r in qlog.collect()}
    for r in Q.extract_sql(qlog).collect():
        assert r["sql"] == extract(rows[r["request_id"]]["response_text"])


def test_sanitize_matches(qlog):
    rows = {r["request_id"]: r for r in qlog.collect()}
    for r in Q.sanitize_prompts(qlog).collect():
        want, trunc = sanitize(rows[r["request_id"]]["prompt"])
        assert r["sanitized"] == want and r["truncated"] == trunc
        assert r["cache_key"] == "sql_cache:" + hashlib.md5(want.encode("utf-8")).hexdigest()


def test_fingerprint_ignores_case_and_space(spark):
    df = spark.createDataFrame([(1, "SELECT * FROM logs WHERE status = 'OK'"),
                                (2, "select *　from logs\twhere status = 'ok'  "),
                                (3, "")], "request_id long, sql_text string").withColumn(
        "received_at", F.lit("2025-10-01 00:00:00").cast("timestamp_ntz"))
    out = Q.query_fingerprints(df).collect()
    counts = sorted(r["request_count"] for r in out)
    assert counts == [1, 2]
    empty = [r for r in out if r["normalized_sql"] == ""][0]
    assert empty["fingerprint"] == "query:" + hashlib.sha256(b"").hexdigest()


def test_documented_policy_cases(spark):
    df = spark.createDataFrame([(1, "SELECT created_at FROM logs"), (2, "SELECT 1;"), (3, "SELECT 0XAB"), (4, " ")],
                               "request_id long, sql_text string")
    out = {r["request_id"]: r for r in Q.audit_queries(df).collect()}
    assert out[1]["word_verdict"] is None and out[1]["substring_verdict"] == "keyword"
    assert out[2]["word_verdict"] == "pattern" and out[2]["substring_verdict"] is None
    assert (out[3]["word_verdict"], out[3]["word_match"]) == ("pattern", "0XA")
    assert (out[4]["word_verdict"], out[4]["substring_verdict"]) == ("empty", "not_select")
