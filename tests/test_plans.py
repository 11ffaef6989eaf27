"""Physical plans: filters reach the scan, columns are pruned, the registry
side of joins is broadcast, and the stateless reports never call Python."""

from gaugeworks import catalog
from gaugeworks.operators import analytics as A
from gaugeworks.operators import read_models as RM
from gaugeworks.plans import reports
from gaugeworks.plans.defaults import AS_OF


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(A.readings_since(catalog.load(spark, sf001, "logs"), AS_OF))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in p


def test_columns_are_pruned(spark, sf001):
    p = plan(A.low_battery(catalog.load(spark, sf001, "logs")))
    assert "ReadSchema: struct<log_id:bigint,device_id:string,timestamp:timestamp_ntz,battery_level:decimal(5,2)>" in p


def test_registry_is_broadcast(spark, sf001):
    df = RM.log_summary(catalog.load(spark, sf001, "logs"), catalog.load(spark, sf001, "devices"))
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan(df)


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (reports.daily_stats, reports.device_stats_24h, reports.latest_reading,
                reports.time_buckets, reports.top_devices, reports.devices_with_latest):
        p = plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_daily_stats_aggregates_partially(spark, sf001):
    p = plan(reports.daily_stats(spark, sf001))
    assert p.count("HashAggregate") >= 2


def test_per_device_latest_needs_no_window(spark, sf001):
    p = plan(A.latest_reading(catalog.load(spark, sf001, "logs")))
    assert "Window" not in p
