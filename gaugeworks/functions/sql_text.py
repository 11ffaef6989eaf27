"""Text rules for submitted SQL, prompts and model replies, as native column
expressions (Java regular expressions run inside generated code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Java's (?U)\s defines it: tab, newline, U+0085,
# U+00A0, U+3000 and the other White_Space characters, not U+200B.
WS = r"(?U)\s"

# Whole-word keywords of the word policy, in their documented order.
WORD_KEYWORDS = ("DELETE", "DROP", "UPDATE", "INSERT", "ALTER", "TRUNCATE", "GRANT", "REVOKE", "CREATE",
                 "EXECUTE", "EXEC", "REPLACE", "MERGE", "CALL", "RENAME")
# Patterns of the word policy, in their documented order (matched ignoring case).
WORD_PATTERNS = ("--", "/*", "*/", ";", "xp_", "sp_", "0x")
# Keywords of the substring policy, in their documented order.
SUBSTRING_KEYWORDS = ("DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "CREATE", "TRUNCATE", "EXEC", "EXECUTE")

MAX_SQL_CHARS = 5000
MAX_PROMPT_CHARS = 1000
_WORD_CHAR = r"[\p{L}\p{N}_]"


def trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_sql(c: Column) -> Column:
    """Lower case, runs of white space as one space, trimmed."""
    return trim_unicode(F.regexp_replace(F.lower(c), WS + "+", " "))


def fingerprint(normalized: Column) -> Column:
    return F.concat(F.lit("query:"), F.sha2(normalized, 256))


def strip_control(c: Column) -> Column:
    return F.regexp_replace(c, r"[\x{0}-\x{1F}\x{7F}-\x{9F}]", "")


def sanitize_prompt(c: Column) -> Column:
    return trim_unicode(F.substring(strip_control(c), 1, MAX_PROMPT_CHARS))


def prompt_cache_key(sanitized: Column) -> Column:
    return F.concat(F.lit("sql_cache:"), F.md5(sanitized))


def _alternation(words) -> str:
    # Longer words first where one is a prefix of another (EXECUTE before EXEC).
    ordered = sorted(words, key=lambda w: -len(w))
    return "|".join(ordered)


def _pattern_regex(p: str) -> str:
    if p == "0x":
        return "(?i)0x[0-9a-f]"
    return "(?i)\\Q" + p + "\\E"


def word_policy(sql: Column) -> tuple[Column, Column]:
    """(verdict, match) under the whole-word policy; nulls when it passes."""
    t = trim_unicode(sql)
    u = F.upper(t)
    kw = f"(?<!{_WORD_CHAR})({_alternation(WORD_KEYWORDS)})(?!{_WORD_CHAR})"
    kw_hit = F.regexp_extract(u, kw, 1)
    pattern_hit = None
    for p in reversed(WORD_PATTERNS):
        rx = _pattern_regex(p)
        hit = F.when(t.rlike(rx), F.regexp_extract(t, rx, 0)
                     if p == "0x" else F.lit(p))
        pattern_hit = hit if pattern_hit is None else F.when(t.rlike(rx), hit).otherwise(pattern_hit)
    verdict = (F.when(t == "", F.lit("empty"))
               .when(~u.startswith("SELECT"), F.lit("not_select"))
               .when(kw_hit != "", F.lit("keyword"))
               .when(pattern_hit.isNotNull(), F.lit("pattern"))
               .when(F.length(sql) > MAX_SQL_CHARS, F.lit("too_long")))
    match = (F.when(verdict == "keyword", kw_hit)
             .when(verdict == "pattern", pattern_hit))
    return verdict, match


def substring_policy(sql: Column) -> tuple[Column, Column]:
    t = trim_unicode(sql)
    u = F.upper(t)
    hit = F.regexp_extract(u, "(" + _alternation(SUBSTRING_KEYWORDS) + ")", 1)
    verdict = (F.when(sql == "", F.lit("empty"))
               .when(~u.startswith("SELECT"), F.lit("not_select"))
               .when(hit != "", F.lit("keyword")))
    return verdict, F.when(verdict == "keyword", hit)


_FENCED = r"(?is)```" + r"(?U)\s*" + r"sql(.*?)(?:```|$)"
_FROM_SELECT = r"(?is)((?<![\p{L}\p{N}_])select(?![\p{L}\p{N}_]).*)"


def extract_sql(text: Column) -> Column:
    """The SQL statement of a model reply: a fenced ``sql`` block, else from
    the first word ``select`` to the end without any later fence; trailing
    semicolons removed."""
    fenced = text.rlike(r"(?is)```(?U)\s*sql")
    block = trim_unicode(F.regexp_extract(text, _FENCED, 1))
    tail = F.regexp_extract(text, _FROM_SELECT, 1)
    tail = trim_unicode(F.regexp_replace(tail, r"(?s)```.*$", ""))
    candidate = F.when(fenced, block).otherwise(tail)
    return trim_unicode(F.regexp_replace(candidate, r"(?U)(?:;\s*)+$", ""))


def strip_trailing_semicolons(sql: Column) -> Column:
    return trim_unicode(F.regexp_replace(trim_unicode(sql), r"(?U)(?:;\s*)+$", ""))
