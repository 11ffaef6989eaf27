"""Maintenance of the daily statistics table for chosen dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from .merge import merge_by_key
from .rollups import DAILY_STATS_COLUMNS, daily_stats, missing_dates


def choose_dates(as_of_date: date, mode: str = "yesterday", day: date | None = None,
                 start: date | None = None, end: date | None = None, days: int | None = None) -> list[date]:
    """Dates for a refresh: one ``date``, ``yesterday`` (default), ``today``,
    an inclusive ``range`` or the N+1 dates of ``days``."""
    if mode == "date":
        return [day]
    if mode == "yesterday":
        return [as_of_date - timedelta(days=1)]
    if mode == "today":
        return [as_of_date]
    if mode == "range":
        return [start + timedelta(days=i) for i in range((end - start).days + 1)]
    if mode == "days":
        return [as_of_date - timedelta(days=i) for i in range(int(days), -1, -1)]
    raise ValueError(f"unknown mode {mode}")


def refresh_daily_stats(logs: DataFrame, existing: DataFrame, dates=None, missing: bool = False,
                        run_ts=None) -> DataFrame:
    """Recompute the chosen dates and upsert them on (device_id, date).

    Existing rows keep ``stat_id`` and ``created_at`` and take the new
    measures, ``record_count`` and ``updated_at``; rows of other dates stay.
    With ``missing`` the dates are those of :func:`missing_dates`; they are
    then applied as a semi join, so no date list passes through the driver.
    """
    current = existing.select(*DAILY_STATS_COLUMNS)
    if missing:
        todo = missing_dates(logs, existing)
        fresh = daily_stats(logs.join(todo, F.to_date("timestamp") == todo["date"], "left_semi"),
                            None, run_ts)
        touched = current.join(todo, "date", "left_semi")
        untouched = current.join(todo, "date", "left_anti")
    else:
        days = sorted(set(dates))
        fresh = daily_stats(logs, days, run_ts)
        chosen = F.col("date").isin(days)
        touched, untouched = current.where(chosen), current.where(~chosen)
    measures = [c for c in DAILY_STATS_COLUMNS
                if c not in ("stat_id", "device_id", "date", "created_at")]
    # Only the rows of the chosen dates take part in the merge; the others
    # pass through unchanged.
    merged = merge_by_key(touched, fresh, ["device_id", "date"], "upsert", update_cols=measures)
    return merged.select(*DAILY_STATS_COLUMNS).unionByName(untouched)
