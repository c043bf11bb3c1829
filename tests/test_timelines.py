"""Timelines on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from daymart.operators import prices, staging, timelines
from daymart.sources import feeds

D = dt.date


def raw(spark, rows):
    """Raw captures from (day, store, product, price)."""
    full = [(day and dt.datetime(day.year, day.month, day.day, 6), store, product, "Food", price, 1.0, "l", True) for day, store, product, price in rows]
    return spark.createDataFrame(full, feeds.RETAIL_RAW_SCHEMA)


def found(df):
    return sorted((tuple(float(v) if type(v).__name__ == "Decimal" else v for v in r) for r in df.collect()), key=lambda r: [str(v) for v in r])


def test_weekly_prices_bridge_short_gaps_only(spark):
    rows = [
        (D(2021, 5, 6), "Aldi", "Milk", 2.0), (D(2021, 5, 4), "Aldi", "Milk", 1.0),  # the latest day decides
        (D(2021, 5, 23), "Aldi", "Milk", 3.0),  # a Sunday
        (D(2021, 6, 28), "Aldi", "Milk", 4.0),  # five weeks without a price before
        (D(2021, 6, 21), "Aldi", "Rice", 9.0),  # carried on to the last week of any product
    ]
    weeks = timelines.weekly_prices(prices.product_daily_price(staging.stage_retail_with_capture_time(raw(spark, rows))))
    milk = [(5, 3, 2.0, 2, 0), (5, 10, 2.0, 0, 1), (5, 17, 3.0, 1, 0), (5, 24, 3.0, 0, 1), (5, 31, 3.0, 0, 2), (6, 7, 3.0, 0, 3), (6, 14, 3.0, 0, 4), (6, 28, 4.0, 1, 0)]
    rice = [(6, 21, 9.0, 1, 0), (6, 28, 9.0, 0, 1)]
    expected = [(product, "Aldi", D(2021, m, d), *rest) for product, some in (("Milk", milk), ("Rice", rice)) for m, d, *rest in some]
    assert found(timelines.weekly_price_panel(weeks)) == expected
    assert found(timelines.weekly_price_panel(weeks.limit(0))) == []


def test_price_changes_split_into_prices_and_mix(spark):
    jan, mar, apr = D(2021, 1, 9), D(2021, 3, 9), D(2021, 4, 9)
    rows = [
        (jan, "Aldi", "Milk", 1.0), (jan, "Aldi", "Rice", 2.0),
        *[(mar, "Aldi", "Milk", 2.0)] * 3, (mar, "Aldi", "Brie", 4.0),  # February has no captures
        (mar, "Aldi", "Milk", 100.0), (mar, None, "Milk", 2.0), (None, "Aldi", "Milk", 2.0),  # an outlier, and rows with gaps
        (apr, "Aldi", "Rice", 3.0), (apr, "Lidl", "Milk", 3.0),  # neither was there the month before
    ]
    assert found(timelines.price_change_decomposition(staging.stage_retail_prices(raw(spark, rows)))) == [
        (D(2021, 1, 1), 2, 1.5, None, None, None, 0),
        (D(2021, 3, 1), 4, 2.5, 1.0, 0.625, 0.375, 3),
        (D(2021, 4, 1), 2, 3.0, 0.5, 0.0, 0.5, 0),
    ]


def test_deliveries_are_judged_by_the_stores_own_days(spark):
    first = D(2021, 5, 1)
    day = lambda n: first + dt.timedelta(n)
    rows = [(day(n), "Aldi", "Milk", 1.0) for n in range(28) for _ in range(4)]
    rows += [(day(28), " ALDI", "Milk", 1.0), (day(29), "aldi", None, None), (day(29), "Aldi", "Milk", 1.0), (day(31), "Lidl", "Milk", 1.0), (day(31), None, "Milk", 1.0)]
    result = found(timelines.store_delivery_monitor(raw(spark, rows)))
    assert result[:28] == [("aldi", day(n), 4, None, "New") for n in range(28)]
    assert result[28:] == [
        ("aldi", day(28), 1, 4.0, "Partial"), ("aldi", day(29), 2, 4.0, "Complete"),
        ("aldi", day(30), 0, 4.0, "Missing"), ("aldi", day(31), 0, 4.0, "Missing"), ("lidl", day(31), 1, None, "New"),
    ]
    assert found(timelines.store_delivery_monitor(raw(spark, []))) == []


RELEASES = [
    (D(2021, 1, 6), D(2021, 1, 1), "cars", 0.83), (D(2021, 1, 6), D(2021, 1, 1), "tfl_tube", 0.97),
    (D(2021, 3, 3), D(2021, 1, 1), "cars", None),  # withdrawn
    (D(2021, 3, 3), D(2021, 1, 1), "tfl_tube", 0.7),  # replaced within the month
    (D(2021, 3, 10), D(2021, 1, 1), "tfl_tube", 0.1), (D(2021, 3, 10), D(2021, 1, 1), "tfl_tube", 0.2), (D(2021, 3, 10), D(2021, 1, 1), "tfl_tube", None),
    (D(2021, 4, 7), D(2021, 4, 1), "cars", None),
    (None, D(2021, 1, 1), "cars", 5.0), (D(2021, 5, 5), None, "cars", 5.0), (D(2021, 5, 5), D(2021, 1, 1), None, 5.0),
]


@pytest.mark.parametrize("rows", [RELEASES, RELEASES[::-1] * 2], ids=["in order", "reversed and repeated"])
def test_past_reports_keep_what_was_known(spark, rows):
    schema = "published_on date, date date, transport_type string, value double"
    low = "Severely Reduced"
    assert found(timelines.past_mobility_reports(spark.createDataFrame(rows, schema))) == [
        (D(2021, 1, 31), D(2021, 1, 1), 2, 0.9, "Near Normal", 0.2, low),
        (D(2021, 3, 31), D(2021, 1, 1), 2, 0.2, low, 0.2, low),
        (D(2021, 4, 30), D(2021, 1, 1), 2, 0.2, low, 0.2, low),
        (D(2021, 4, 30), D(2021, 4, 1), 1, None, None, None, None),
    ]
