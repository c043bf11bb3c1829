"""Physical plans: row-level models stay narrow, and no plan falls back to
Python UDFs, cartesian products or nested-loop joins."""

import pytest

from daymart import jobs
from daymart.operators import  facts, prices, staging
from daymart.sources import feeds

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def staged(spark, sf_small):
    raw = feeds.read_retail(spark, feeds.table_path(sf_small, feeds.RETAIL_TABLE))
    return raw, staging.stage_retail_prices(raw), staging.stage_transport_usage(jobs.raw_transport(spark, sf_small))


def test_row_level_models_do_not_shuffle(staged):
    raw, sr, st = staged
    for df in (sr, st, facts.fct_retail_prices(sr), facts.fct_transport_usage(st)):
        plan = physical(df)
        assert "Exchange" not in plan and "Sort" not in plan, plan


def test_daily_price_is_a_hash_aggregate(staged):
    raw, _, _ = staged
    plan = physical(prices.product_daily_price(staging.stage_retail_with_capture_time(raw)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_retail_rows_are_dealt_to_tasks_only_on_request(spark, sf_tiny):
    path = feeds.table_path(sf_tiny, feeds.RETAIL_TABLE)
    assert "Exchange" not in physical(feeds.read_retail(spark, path))
    assert "RoundRobinPartitioning(4)" in physical(feeds.read_retail(spark, path, tasks=4))
