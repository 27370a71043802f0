"""Physical plan properties that matter at scale."""

from loglens.plans import traffic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_endpoint_stats_stay_in_the_jvm(spark, sf001):
    plan = _plan(traffic.api_stats(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan and "partial_avg" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(traffic.api_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "value" in read_schema
    assert not any(c in read_schema for c in ("key:", "topic:", "timestamp:", "timestampType:"))


def test_country_lookup_is_a_broadcast_hash_join(spark, sf001):
    plan = _plan(traffic.country_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_shares_use_no_global_window(spark, sf001):
    plan = _plan(traffic.endpoint_call_share(spark, sf001))
    assert "Window" not in plan
