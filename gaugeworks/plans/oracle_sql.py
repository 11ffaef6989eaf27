"""Building blocks for the DuckDB statements that restate reports as SQL.

DuckDB's ``avg`` is a double and its decimal casts round differently, so the
statements spell the exact rules out: means are computed from integer cents
and rounded half away from zero.
"""


def exact_mean_decimal_sql(col: str, precision: int) -> str:
    """Exact mean of a two-place decimal column, rounded once, half away from zero."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2)) END")


def exact_mean_double_sql(col: str) -> str:
    return f"CASE WHEN count({col}) > 0 THEN CAST(sum({col}) AS DOUBLE) / count({col}) END"


def plain_ts_text_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN strftime({col}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN microsecond({col}) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END END")


def iso_ts_text_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN strftime({col}, '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN microsecond({col}) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END END")


def stat_id_sql(device_col: str, date_col: str) -> str:
    return f"CAST(('0x' || substr(md5({device_col} || '|' || CAST({date_col} AS VARCHAR)), 1, 15)) AS BIGINT)"
