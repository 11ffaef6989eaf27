"""Trailing statistics from sums by hour equal those from all readings."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugeworks import catalog
from gaugeworks.operators import rollups as R
from gaugeworks.plans.defaults import AS_OF
from gaugeworks.streaming import hours_stream as HS


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def test_any_landing_order_and_any_time(spark, sf0001, tmp_path):
    logs = catalog.load(spark, sf0001, "logs")
    landing, table = str(tmp_path / "landing"), str(tmp_path / "hours")
    os.makedirs(landing)
    for k in (2, 0, 1):          # each file holds readings of all hours
        logs.where(F.col("log_id") % 3 == k).coalesce(1).write.mode("append").parquet(landing)
        HS.run_hours_stream(spark, landing, table, str(tmp_path / "ck")).awaitTermination()
    for as_of in (AS_OF, AS_OF + timedelta(minutes=17, microseconds=1), datetime(2025, 11, 3), datetime(2027, 1, 1)):
        assert rows(HS.trailing_stats(spark, table, logs, as_of)) == rows(R.device_stats_24h(logs, as_of))


@pytest.mark.parametrize("minute", [0, 30])
def test_only_the_first_hour_is_read_from_readings(spark, sf0001, minute):
    logs = catalog.load(spark, sf0001, "logs")
    sums = R.hour_sums(logs).withColumn("date", F.to_date("hour"))
    since = datetime(2025, 12, 1, 5, minute)
    early = logs.where((F.col("timestamp") < F.lit(datetime(2025, 12, 1, 6)).cast("timestamp_ntz")))
    assert rows(R.stats_from_hours(sums, early, since + timedelta(days=1))) == rows(
        R.device_stats_24h(logs, since + timedelta(days=1)))
