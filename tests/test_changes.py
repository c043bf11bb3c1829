"""Changes to a built warehouse against full builds, on rows made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from daymart.jobs import store_year
from daymart.plans.incremental import IncrementalWarehouse, latest_values, rows_on_dates
from daymart.plans.warehouse import MODELS, Warehouse
from daymart.sources import feeds

from .oracle import assert_same_frames

T, D = dt.datetime, dt.date

KEPT = [
    (T(2023, 3, 1, 5), "Lidl", "Milk", "Dairy", 1.0, 1.0, "l", True),
    (T(2023, 3, 1, 5), "Lidl", "Milk", "Dairy", 1.0, 1.0, "l", True),  # a repeated row
    (T(2022, 3, 1, 5), "Pennywise", "Milk", "Dairy", 1.2, 1.2, "l", True),  # another year
    (None, "Pennywise", "Rice", None, 2.0, 2.0, "kg", None),  # no date
    (T(2023, 3, 2), None, "Rice", None, 2.0, None, "kg", None),  # no store
]
FAULTY = [
    (T(2023, 3, 1, 6), "Pennywise", "Milk", "Dairy", 9.0, 9.0, "l", True),  # a product that others have
    (T(2023, 3, 1, 6), " PENNYWISE", "Soap", "Household", 9.0, 9.0, "each", True),  # a product and a spelling of its own
    (T(2023, 7, 9), "pennywise ", "Milk", "Dairy", 9.0, 9.0, "l", None),  # a day and a month of its own
]
USAGE = [(D(2023, 3, 1), "cars", 0.9), (D(2023, 3, 4), "cars", 1.0), (None, "tfl_tube", 0.5)]


def fresh(spark, kind=Warehouse):
    return kind(spark, tempfile.mkdtemp(prefix="daymart-changes-"))


def retail(spark, rows):
    return spark.createDataFrame(rows, feeds.RETAIL_RAW_SCHEMA)


def assert_same_warehouse(one, other):
    for model in MODELS:
        assert_same_frames(one.read(model), other.read(model))


def test_a_withdrawn_batch_leaves_no_trace(spark):
    usage = spark.createDataFrame(USAGE, feeds.TRANSPORT_RAW_SCHEMA)
    changed, full = fresh(spark, IncrementalWarehouse), fresh(spark)
    changed.build(retail(spark, KEPT + FAULTY), usage)
    before = changed.stored_months()
    changed.withdraw_retail(store_year("pennywise", 2023))
    full.build(retail(spark, KEPT), usage)
    assert_same_warehouse(changed, full)
    kept = before["fct_retail_prices"] & changed.stored_months()["fct_retail_prices"]
    assert len(kept) == 2  # March 2022 and the rows without a date were not written again
    number = changed.state.number
    changed.withdraw_retail(store_year("pennywise", 2023))
    assert changed.state.number == number


RELEASES = [
    (D(2023, 12, 6), D(2023, 12, 1), "cars", 0.8),
    (D(2023, 12, 6), D(2023, 12, 1), "cars", 0.7),  # listed twice: the higher value counts
    (D(2023, 12, 6), D(2023, 12, 2), "cars", 0.9),
    (D(2023, 12, 6), D(2023, 12, 3), "cars", None),
    (D(2023, 12, 6), D(2023, 11, 3), "tfl_bus", 0.6),
    (D(2024, 1, 3), D(2023, 12, 1), "cars", 0.5),  # revised, and once more below
    (D(2024, 2, 7), D(2023, 12, 1), "cars", 1.1),
    (D(2024, 1, 3), D(2023, 12, 2), "cars", None),  # withdrawn
    (D(2024, 1, 3), D(2023, 12, 3), "cars", 0.4),  # supplied later
    (D(2024, 1, 3), D(2024, 1, 1), "tfl_tube", 0.3),  # a new day and series
    (D(2024, 1, 3), D(2023, 11, 3), "tfl_bus", 0.6),  # unchanged
    (None, D(2023, 12, 1), "cars", 9.0),
    (D(2024, 3, 1), None, "cars", 9.0),
    (D(2024, 3, 1), D(2023, 12, 1), None, 9.0),
]


def test_releases_in_any_order_equal_a_full_build(spark):
    releases = spark.createDataFrame(RELEASES, feeds.RELEASES_RAW_SCHEMA)
    captures = retail(spark, [(T(2023, 12, 1), *KEPT[0][1:]), *KEPT])
    early, last = F.col("published_on") < "2024-01-01", F.col("published_on") >= "2024-02-01"
    changed, full = fresh(spark, IncrementalWarehouse), fresh(spark)
    changed.build_from_releases(captures, releases.where(early))
    before = changed.stored_months()["fct_transport_usage"]
    changed.apply_transport_releases(releases.where(last))
    changed.apply_transport_releases(releases.where(~early & ~last))
    assert [p for p in before if "2023-11" in p][0] in changed.stored_months()["fct_transport_usage"]
    files = dict(changed.state.files)
    changed.apply_transport_releases(releases)
    assert {k: v for k, v in changed.state.files.items() if not k.startswith("feeds/")} == {k: v for k, v in files.items() if not k.startswith("feeds/")}
    values = {(r["date"].day, r["transport_type"]): r["value"] for r in latest_values(releases).collect()}
    assert values == {(1, "cars"): 1.1, (2, "cars"): None, (3, "cars"): 0.4, (3, "tfl_bus"): 0.6, (1, "tfl_tube"): 0.3}
    full.build(captures, latest_values(releases).select("date", "transport_type", "value"))
    assert_same_warehouse(changed, full)


def test_a_period_is_read_from_its_months_only(spark):
    wh = fresh(spark)
    wh.build(retail(spark, KEPT + FAULTY), spark.createDataFrame(USAGE, feeds.TRANSPORT_RAW_SCHEMA), ["stage_retail_prices"])
    spring = wh.read_period("stage_retail_prices", D(2023, 3, 2), D(2023, 6, 30))
    assert spring.count() == 1 and {f.split("/")[-2] for f in spring.inputFiles()} == {"stored_month=2023-03-01"}
    assert wh.read_period("stage_retail_prices", D(2001, 1, 1), D(2001, 2, 1)).count() == 0


def test_changes_need_a_warehouse_built_from_releases(spark):
    wh = fresh(spark, IncrementalWarehouse)
    with pytest.raises(ValueError):
        wh.apply_transport_releases(spark.createDataFrame(RELEASES, feeds.RELEASES_RAW_SCHEMA))


def test_rows_of_some_days_are_found_without_shuffling_the_table(spark):
    table = spark.range(40).selectExpr("date_add(DATE'2022-12-01', int(id)) AS day", "id")
    days = spark.createDataFrame([(dt.date(2022, 12, 3),), (dt.date(2022, 12, 3),), (None,)], "d date")
    for nulls in (False, True):
        found = rows_on_dates(table, "day", days, nulls)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [r["id"] for r in found.collect()] == [2]
