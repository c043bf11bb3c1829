"""Fourteen hand-made raw rows with outputs worked out by hand: row counts,
NULL handling, keys, ordering and every daily summary measure."""

import datetime as dt
import decimal
import tempfile

import pytest

from daymart.plans.warehouse import Warehouse
from daymart.sources import feeds

D = dt.date
T = dt.datetime

# Made-up captures covering NULL stores, products, categories, flags and dates.
RETAIL = [
    (T(2020, 3, 23), "Aldi", "Milk 1L", "Dairy", 1.0, 1.0, "l", True),
    (T(2020, 3, 23), "Tesco Express", "Milk 1L", "Dairy", 2.0, 2.0, "ml", False),
    (T(2020, 3, 23), "Waitrose", "Cod", "Frozen Fish", 3.0, None, "kg", None),
    (T(2020, 3, 23), None, "Mystery", None, 6.0, 6.0, "bag", False),
    (T(2021, 1, 3), "Aldi", None, "drinks", 1.0001, None, "each", True),
    (T(2021, 1, 3), "Aldi", "Cola", "drinks", 1.0002, None, "each", True),
    (None, "Aldi", "Cola", "drinks", 9.0, None, "each", True),
]
# Made-up usage values, including NULL values, a NULL date and a series
# outside the known list.
TRANSPORT = [
    (D(2020, 3, 22), "cars", 1.0),
    (D(2020, 3, 23), "cars", 0.5),
    (D(2020, 3, 23), "tfl_tube", 0.25),
    (D(2020, 3, 23), "tfl_bus", None),
    (D(2020, 3, 23), "all_motor_vehicles", 1.5),
    (D(2020, 11, 5), "tfl_dlr", None),
    (None, "cars", 0.5),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="daymart-golden-"))
    counts = dict(wh.build(
        spark.createDataFrame(RETAIL, feeds.RETAIL_RAW_SCHEMA),
        spark.createDataFrame(TRANSPORT, feeds.TRANSPORT_RAW_SCHEMA),
    ))
    return wh, counts


def test_row_counts(warehouse):
    _, counts = warehouse
    assert counts == {
        "stage_retail_prices": 7, "stage_transport_usage": 7, "combined_daily_metrics": 6, "dim_date": 5,
        "dim_product": 5, "dim_supermarket": 3, "dim_transport_type": 5, "fct_retail_prices": 7,
        "fct_transport_usage": 7, "fct_daily_summary": 4,
    }


def test_keys(warehouse):
    wh, _ = warehouse
    stg = {(r["supermarket_name"], r["product_name"], r["capture_date"]): r["retail_price_key"]
           for r in wh.read("stage_retail_prices").collect()}
    assert stg[("Aldi", "Milk 1L", D(2020, 3, 23))] == "cfbb84b28d79d847efff1ee4211f1ed2"
    assert stg[(None, "Mystery", D(2020, 3, 23))] is None
    assert stg[("Aldi", None, D(2021, 1, 3))] is None
    assert stg[("Aldi", "Cola", None)] is None
    transport = {(r["usage_date"], r["transport_type"]): r["transport_usage_key"]
                 for r in wh.read("stage_transport_usage").collect()}
    assert transport[(D(2020, 3, 23), "cars")] == "6ad655567505a4658367811019051f26"
    assert transport[(None, "cars")] is None
    combined = {r["metric_date"]: r["combined_metrics_key"] for r in wh.read("combined_daily_metrics").collect()}
    assert combined[D(2020, 3, 23)] == "22247a1404527868fd9eaa0a990a9fc1"
    summary = {r["date_key"]: r["daily_summary_key"] for r in wh.read("fct_daily_summary").collect()}
    assert summary[D(2020, 3, 23)] == "cdd946c23c55970a36e93fffab0bacf1"
    products = {(r["product_name"], r["unit"]): r["product_key"] for r in wh.read("dim_product").collect()}
    assert products[("Milk 1L", "l")] == products[("Milk 1L", "ml")] == "9eb852c34c7df2240d5d08b1540a4d1d"
    assert products[("Mystery", "bag")] == "37afd7e3371138cd5e0e172427cb5232"
    stores = {r["supermarket_name"]: r["supermarket_key"] for r in wh.read("dim_supermarket").collect()}
    assert stores["Aldi"] == "745e83237cf6b17ebfb89d4619e5f35a"
    types = {r["transport_type"]: r["transport_type_key"] for r in wh.read("dim_transport_type").collect()}
    assert types["cars"] == "e66a124f9cabd3198d84dd68c8c87cf7"


def test_null_dates_and_calendar(warehouse):
    wh, _ = warehouse
    fct = [r for r in wh.read("fct_retail_prices").collect() if r["date_key"] is None][0]
    assert (fct["year"], fct["month"], fct["quarter"], fct["is_weekend"]) == (None, None, None, None)
    usage = {(r["date_key"], r["transport_type"]): r for r in wh.read("fct_transport_usage").collect()}
    for key in [(D(2020, 3, 23), "tfl_bus"), (D(2020, 11, 5), "tfl_dlr")]:
        assert usage[key]["usage_category"] == "Below Baseline" and usage[key]["percent_change_from_baseline"] is None
    combined = wh.read("combined_daily_metrics").collect()
    nulls = [r for r in combined if r["metric_date"] is None]
    assert len(nulls) == 2 and not any(r["has_retail_data"] or r["has_transport_data"] for r in nulls)
    day = [r for r in combined if r["metric_date"] == D(2020, 3, 23)][0]
    assert (day["unique_products"], day["own_brand_count"], day["motor_vehicles_usage"], day["tfl_tube_usage"]) == (3, 1, 1.5, 0.25)
    assert day["tfl_bus_usage"] is None and day["national_rail_usage"] is None
    calendar = wh.read("dim_date").orderBy("date_key").collect()
    sunday = [r for r in calendar if r["date_key"] == D(2021, 1, 3)][0]
    assert (sunday["day_of_week"], sunday["week_of_year"], sunday["year"]) == (0, 53, 2021)
    null_row = [r for r in calendar if r["date_key"] is None][0]
    assert null_row["is_weekend"] is False


def test_daily_summary_values(warehouse):
    wh, _ = warehouse
    s = {r["date_key"]: r for r in wh.read("fct_daily_summary").collect()}
    assert sorted(s) == [D(2020, 3, 22), D(2020, 3, 23), D(2020, 11, 5), D(2021, 1, 3)]
    a, b, c, e = s[D(2020, 3, 22)], s[D(2020, 3, 23)], s[D(2020, 11, 5)], s[D(2021, 1, 3)]
    assert [x["retail_observations"] for x in (a, b, c, e)] == [0, 4, 0, 2]
    assert (b["supermarket_count"], b["category_count"], e["supermarket_count"], e["category_count"]) == (3, 2, 1, 1)
    assert a["supermarket_count"] is None and a["avg_price_gbp"] is None
    assert b["avg_price_gbp"] == pytest.approx(3.0) and e["avg_price_gbp"] == pytest.approx(1.00015)
    assert b["median_price_gbp"] == decimal.Decimal("2.5000") and e["median_price_gbp"] == decimal.Decimal("1.0001")
    assert b["price_stddev_gbp"] == pytest.approx(2.160247, rel=1e-6)
    assert e["price_stddev_gbp"] == pytest.approx(0.00007071, rel=1e-3)
    assert b["avg_unit_price_gbp"] == pytest.approx(3.0) and e["avg_unit_price_gbp"] is None
    assert b["own_brand_ratio"] == pytest.approx(0.25) and e["own_brand_ratio"] == pytest.approx(1.0)
    assert [x["transport_observations"] for x in (a, b, c, e)] == [1, 4, 1, 0]
    assert (a["transport_type_count"], b["transport_type_count"], c["transport_type_count"]) == (1, 4, 1)
    assert e["transport_type_count"] is None
    assert (a["avg_transport_usage"], b["avg_transport_usage"], c["avg_transport_usage"]) == (1.0, 0.75, None)
    assert (a["avg_pct_change_from_baseline"], b["avg_pct_change_from_baseline"]) == (0.0, -25.0)
    assert [(x["above_baseline_count"], x["below_baseline_count"], x["at_baseline_count"]) for x in (a, b, c)] == [
        (0, 0, 1), (1, 3, 0), (0, 1, 0)]
    assert (a["avg_road_usage"], a["avg_rail_usage"], a["avg_bus_usage"]) == (1.0, None, None)
    assert (b["avg_road_usage"], b["avg_rail_usage"], b["avg_bus_usage"]) == (1.0, 0.25, None)
    assert [x["data_completeness"] for x in (a, b, c, e)] == ["Transport Only", "Complete", "Transport Only", "Retail Only"]
    assert [x["covid_period"] for x in (a, b, c, e)] == [
        "Pre-Pandemic", "First Lockdown", "Second Lockdown", "Between Restrictions"]
    assert [x["mobility_indicator"] for x in (a, b, c, e)] == ["Near Normal", "Moderately Reduced", None, None]
