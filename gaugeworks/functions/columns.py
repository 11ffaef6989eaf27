"""Column expressions shared by many operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean_decimal(col: str | Column, precision: int, scale: int = 2) -> Column:
    """Mean of the non-null values, rounded once, half away from zero.

    ``avg`` on decimals first rounds to six places, so a later cast would round
    twice; dividing the exact sum by the count keeps every digit until the one
    cast at the end.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, (F.sum(c) / n).cast(DecimalType(precision, scale)))


def exact_mean_double(col: str | Column) -> Column:
    """Mean of the non-null values as a double, from the exact decimal sum."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, (F.sum(c) / n).cast("double"))


def _fraction(ts: Column) -> Column:
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit(""))


def iso_text(ts: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` when the fraction is non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNotNull(),
                  F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(c)))


def plain_ts_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the fraction is non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNotNull(),
                  F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), _fraction(c)))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")


def stable_id(*cols: str | Column) -> Column:
    """A stable non-negative bigint from the given key columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uuid_text(*cols: str | Column) -> Column:
    """A UUID-form text fixed by the given columns (from their SHA-256)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    h = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
