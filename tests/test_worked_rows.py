"""Analyses on a few made-up rows with results worked out by hand: NULLs, repeats, ties and spelling variants."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daymart import jobs
from daymart.operators import approx, cleaning, facts, history, mobility, prices, quality, staging
from daymart.sources import feeds

T, D = dt.datetime, dt.date

RETAIL = [
    (T(2020, 1, 10), "Aldi", "Milk", "Dairy", 1.0, 1.0, "l", True),
    (T(2020, 1, 20), "Aldi", "Milk", "Dairy", 2.0, None, "l", True),
    (T(2020, 1, 20), "Waitrose", "Brie", "Cheese", 4.0, 8.0, "kg", False),
    (T(2020, 1, 20), "Waitrose", "Brie", "Cheese", 4.0, 8.0, "kg", False),
    (T(2020, 3, 23), "Aldi", "Milk", "Dairy", 3.0, 3.0, "l", True),
    (T(2020, 3, 23), "Aldi Local", "Cheddar", "Cheese", 6.0, 2.0, "kg", False),
    (T(2020, 3, 23), "Tesco", "Soap", None, 5.0, 1.0, "each", None),
    (None, "Aldi", "Brie", "Cheese", 9.0, 5.0, "kg", False),
    (T(2020, 3, 23), "Aldi", "Milk", "Dairy", None, None, "box", True),
    (T(2020, 3, 23), None, "Milk", "Dairy", 9.0, None, "l", True),
    (T(2020, 3, 23), "Aldi", None, "Dairy", 9.0, None, "l", True),
]
TRANSPORT = [
    (D(2020, 3, 22), "cars", 1.0),
    (D(2020, 3, 22), "cars", 1.2),
    (D(2020, 3, 22), "CARS", 0.4),
    (D(2020, 3, 23), "tfl_tube", 0.2),
    (D(2020, 3, 23), "national_rail", 0.4),
    (D(2020, 4, 1), "tfl_tube", 0.6),
    (D(2020, 4, 1), "tfl_tube", None),
    (None, "cars", 1.0),
    (D(2020, 4, 1), None, 1.0),
]
JAN, MAR, APR = D(2020, 1, 1), D(2020, 3, 1), D(2020, 4, 1)
BEFORE, LOCKDOWN, STANDARD = "Pre-Pandemic", "First Lockdown", "Standard Supermarket"

PRICE_CASES = {
    prices.category_group_daily_prices: [
        (D(2020, 1, 10), "Dairy", 1, 1, 1.0, 1.0), (D(2020, 1, 20), "Dairy", 3, 2, 10 / 3, 4.0),
        (D(2020, 3, 23), "Dairy", 2, 2, 4.5, 4.5), (D(2020, 3, 23), "Other", 1, 1, 5.0, 5.0),
    ],
    prices.monthly_category_inflation: [("Dairy", JAN, 4, 2.75, None), ("Dairy", MAR, 2, 4.5, (4.5 / 2.75 - 1) * 100), ("Other", MAR, 1, 5.0, None)],
    prices.covid_period_price_summary: [(BEFORE, "Dairy", 4, 2, 2.75, 17 / 3), (LOCKDOWN, "Dairy", 2, 1, 4.5, 2.5), (LOCKDOWN, "Other", 1, 1, 5.0, 1.0)],
    prices.segment_monthly_prices: [
        (JAN, "Discount", STANDARD, 2, 1, 1.5, 1.0), (JAN, "Premium", STANDARD, 2, 1, 4.0, 8.0), (MAR, "Discount", STANDARD, 1, 1, 3.0, 3.0),
        (MAR, "Mid-Market", "Express/Convenience", 1, 1, 6.0, 2.0), (MAR, "Mid-Market", STANDARD, 1, 1, 5.0, 1.0),
    ],
    prices.unit_price_by_unit_type: [("Volume (l)", "Dairy", 2, 2.0, 2.0), ("Weight (kg)", "Dairy", 4, 5.75, 6.5), ("Each", "Other", 1, 1.0, 1.0)],
    prices.chained_price_index: [("Dairy", JAN, 0, 100.0), ("Dairy", MAR, 1, 200.0), ("Other", MAR, 0, 100.0)],
}
MOBILITY_CASES = {
    mobility.mobility_by_mode_daily: [
        (D(2020, 3, 22), "Road", 2, 1, 1.1, 1.0, 1.2), (D(2020, 3, 22), "Other", 1, 1, 0.4, 0.4, 0.4),
        (D(2020, 3, 23), "Rail", 2, 2, 0.3, 0.2, 0.4), (APR, "Rail", 1, 1, 0.6, 0.6, 0.6),
    ],
    mobility.covid_period_mobility: [
        (BEFORE, "cars", 1, 2, 1.1, 1.0, 10.0), (BEFORE, "CARS", 1, 1, 0.4, 0.4, -60.0),
        (LOCKDOWN, "tfl_tube", 2, 2, 0.4, 0.2, -60.0), (LOCKDOWN, "national_rail", 1, 1, 0.4, 0.4, -60.0),
    ],
    lambda staged: mobility.baseline_band_counts_by_month(facts.fct_transport_usage(staged)): [
        (MAR, "Road", "At Baseline", 1), (MAR, "Road", "Above Baseline", 1), (MAR, "Other", "Below Baseline", 1),
        (MAR, "Rail", "Below Baseline", 2), (APR, "Rail", "Below Baseline", 2),
    ],
}


def same(found, expected):
    found, expected = (sorted((tuple(r) for r in rows), key=lambda r: [str(v) for v in r if not isinstance(v, float)]) for rows in (found, expected))
    assert len(found) == len(expected), found
    for f, e in zip(found, expected):
        assert all(math.isclose(a, b, abs_tol=1e-9) if isinstance(b, float) and a is not None else a == b for a, b in zip(f, e, strict=True)), (f, e)


@pytest.fixture(scope="module")
def retail(spark):
    return spark.createDataFrame(RETAIL, feeds.RETAIL_RAW_SCHEMA)


def captures(spark, rows):
    return staging.stage_retail_with_capture_time(spark.createDataFrame(rows, feeds.RETAIL_RAW_SCHEMA))


@pytest.mark.parametrize("analysis", PRICE_CASES, ids=lambda f: f.__name__)
def test_prices(retail, analysis):
    same(analysis(staging.stage_retail_prices(retail)).collect(), PRICE_CASES[analysis])


@pytest.mark.parametrize("analysis", MOBILITY_CASES, ids=["by mode", "by period", "by band"])
def test_mobility(spark, analysis):
    staged = staging.stage_transport_usage(spark.createDataFrame(TRANSPORT, feeds.TRANSPORT_RAW_SCHEMA))
    same(analysis(staged).collect(), MOBILITY_CASES[analysis])


def test_texts_without_a_class(retail):
    same(quality.unclassified_attribute_values(retail).collect(), [("category_name", None, 1), ("unit", "box", 1)])


def test_small_days_have_an_exact_approximate_median(retail):
    medians = {r[0]: (r[1], r[2]) for r in approx.approx_daily_median_price(staging.stage_retail_prices(retail)).collect()}
    assert medians[D(2020, 1, 10)] == (1, 1.0) and medians[D(2020, 1, 20)] == (3, 4.0)


def test_attribute_versions(spark):
    row = lambda day, category, unit="l", own=True, product="Milk": (T(2021, 5, day), "Aldi", product, category, 1.0, 1.0, unit, own)
    rows = [
        row(1, "B"), row(1, "B"), row(1, "A"),  # most rows decide
        row(3, "B"), row(3, "C"),  # a tie goes to the first text; no rows on the 2nd
        row(4, "A", own=True), row(4, "A", own=False),  # and to false
        row(6, "B"), row(6, None), row(6, None),  # a state returns; rows with gaps have no say
        row(6, "X", product="Rice"),
    ]
    same(history.product_attribute_history(captures(spark, rows)).collect(), [
        ("Milk", D(2021, 5, 1), D(2021, 5, 3), False, "B", "l", True),
        ("Milk", D(2021, 5, 4), D(2021, 5, 5), False, "A", "l", False),
        ("Milk", D(2021, 5, 6), None, True, "B", "l", True),
        ("Rice", D(2021, 5, 6), None, True, "X", "l", True),
    ])


def test_promotions(spark):
    row = lambda month, day, price: (T(2021, month, day), "Aldi", "Milk", "Dairy", price, 1.0, "l", True)
    rows = [
        row(5, 1, 1.0),  # nothing before it: no usual price
        row(5, 2, 3.0), row(5, 10, 1.7),  # 15 % below the median of 1 and 3
        row(5, 20, 1.44), row(5, 21, 1.0),  # usual prices 1.70 and 1.57: the run goes on
        row(5, 22, 1.39),  # usual price 1.44: not enough
        row(7, 1, 0.5),  # nothing in the 28 days before
        row(7, 29, 0.4), row(7, 30, 0.0),  # the 28th day counts; free is no price
    ]
    found = history.price_promotions(prices.product_daily_price(captures(spark, rows)))
    same(found.collect(), [
        ("Milk", "Aldi", D(2021, 5, 10), D(2021, 5, 21), 3, 2.0, Decimal("1.0000"), 50.0),
        ("Milk", "Aldi", D(2021, 7, 29), D(2021, 7, 29), 1, 0.5, Decimal("0.4000"), 20.0),
    ])


def test_cleaning_settles_spellings_and_attributes_once(spark):
    row = lambda store, product, category, own, price=1.0: (T(2021, 5, 1, 6), store, product, category, price, 1.0, "l", own)
    rows = [
        row("Lidl ", "Milk", "Dairy", True), row("LIDL", "Milk", "Dairy", None), row(" Lidl", "Milk", None, False),  # equal once cleaned
        row("lidl", "Rice", None, None), row("Aldi", "Rice", None, None, 2.0), row("ALDI", "Rice", None, None, 3.0),
        row("Lidl", "Milk", "Dairy", True, 0.0), row(None, "Milk", "Dairy", True),  # of no use
    ]
    cleaned = cleaning.cleaned_retail_prices(spark.createDataFrame(rows, feeds.RETAIL_RAW_SCHEMA))
    found = [tuple(r)[1:5] + (r["is_own_brand"],) for r in cleaned.collect()]
    same(found, [("Lidl", "Milk", "Dairy", Decimal(1), False), ("Lidl", "Rice", None, Decimal(1), None), ("ALDI", "Rice", None, Decimal(2), None), ("ALDI", "Rice", None, Decimal(3), None)])
    same(cleaning.cleaned_retail_prices(cleaned).collect(), cleaned.collect())


def test_periods_from_stored_days_are_close(spark, sf_small):
    staged = jobs.staged_retail(spark, sf_small).where("capture_date is not null").select("capture_date", "product_name", "price_gbp").toPandas()
    whole = next(r for r in jobs.period_metrics_from_stored_days(spark, sf_small).collect() if r["period_type"] == "all")
    known = staged["price_gbp"].dropna().astype(float).sort_values(ignore_index=True)
    assert (whole["period_start"], whole["captures"], whole["priced"]) == (staged["capture_date"].min(), len(staged), len(known))
    assert abs(whole["products"] / staged["product_name"].nunique() - 1) < 0.05
    assert known[int(len(known) * 0.49)] <= whole["median_price"] <= known[int(len(known) * 0.51)]


def test_a_common_product_is_cleaned_by_several_tasks(spark):
    made_up = [(dt.datetime(2024, 1, 1, 0, i), "Aldi", "Milk", "Dairy", 1.0, 1.0, "l", True) for i in range(50)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        cleaned = cleaning.cleaned_retail_prices(spark.createDataFrame(made_up, feeds.RETAIL_RAW_SCHEMA))
        assert cleaned.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(setting)


def test_only_repeated_keys_are_copied_to_count_their_distinct_values(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, None), ("b", 1, "x"), (None, 1, "x"), (None, 1, "x")]
    found = quality.retail_key_collisions(spark.createDataFrame(rows, "retail_price_key string, price_gbp int, category_name string"))
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan.split("Expand")[1]


def test_repeated_rows_are_dealt_out_before_they_are_counted(spark):
    day = T(2020, 1, 10)
    rows = [(day, "Aldi", "Milk", None, 0.0, None, "l", True), (day, "Aldi", "Milk", None, -0.0, None, "l", True), (day, "Aldi", "Milk", None, 1.0, None, "l", True)]
    found = quality.retail_repeated_rows(spark.createDataFrame(rows + 3 * [(None,) * 8], feeds.RETAIL_RAW_SCHEMA))
    assert sorted((r["product_name"] or "", r["copies"]) for r in found.collect()) == [("", 3), ("Milk", 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    prepared = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "HashAggregate" in plan and prepared.count("Exchange") == 1 and prepared.index("Exchange") > prepared.rindex("HashAggregate")
