"""Classifier branches, calendar parts, strict casts and exact statistics."""

import datetime as dt
import decimal
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from daymart.functions import calendar as cal
from daymart.functions import classify as C
from daymart.functions.casts import strict_cast
from daymart.functions.stats import exact_mean, grouped_median


def one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype)]))


def classify(spark, fn, values, dtype=StringType()):
    rows = one_col(spark, values, dtype).select("x", fn(F.col("x")).alias("y")).collect()
    return {r["x"]: r["y"] for r in rows}


def test_category_group_order_and_defaults(spark):
    # Made-up category texts, one or more per rule.
    got = classify(spark, C.category_group, [
        "Fresh Fruit", "Frozen Fish", "fruit drinks", "Milk & Cream", "Cheese", "In-Store Bakery",
        "Frozen Desserts", "Soft Drinks", "Crisps & Snacks", "Household Cleaning", "Personal Care",
        "health_products", "Pet Care", None,
    ])
    assert got["Fresh Fruit"] == "Fresh Produce"
    assert got["Frozen Fish"] == "Protein"
    assert got["fruit drinks"] == "Fresh Produce"
    assert got["Milk & Cream"] == "Dairy"
    assert got["Cheese"] == "Dairy"
    assert got["In-Store Bakery"] == "Bakery"
    assert got["Frozen Desserts"] == "Frozen Foods"
    assert got["Soft Drinks"] == "Beverages"
    assert got["Crisps & Snacks"] == "Snacks & Confectionery"
    assert got["Household Cleaning"] == "Household"
    assert got["Personal Care"] == "Health & Personal Care"
    assert got["health_products"] == "Health & Personal Care"
    assert got["Pet Care"] == "Other"
    assert got[None] == "Other"


def test_perishable_list_differs_from_groups(spark):
    got = classify(spark, C.is_perishable, ["Cheese", "Dairy", "fresh_food", "Chilled Meat", "Drinks", None])
    assert got == {"Cheese": False, "Dairy": True, "fresh_food": True, "Chilled Meat": True, "Drinks": False, None: False}


def test_unit_type_order(spark):
    got = classify(spark, C.unit_type, ["kg", "KG", "g", "100g", "bag", "l", "ml", "multipack", "each", "unit",
                                         "pack", "sheet", "75cl", None])
    assert got["kg"] == got["KG"] == "Weight (kg)"
    assert got["g"] == got["100g"] == got["bag"] == "Weight (g)"
    assert got["l"] == got["ml"] == got["multipack"] == got["75cl"] == "Volume (l)"
    assert got["each"] == got["unit"] == "Each"
    assert got["pack"] == "Pack"
    assert got["sheet"] == got[None] == "Other"


def test_store_rules(spark):
    names = ["Aldi", " aldi", "LIDL", "Waitrose", "M&S", "Marks & Spencer", "Aldi Local", "Valley Metro",
             "Brookfield Extra", "Northgate Superstore", "Harbourside Foods"]
    fmt = classify(spark, C.store_format, names)
    seg = classify(spark, C.market_segment, names)
    disc = classify(spark, C.is_discounter, names)
    assert seg["Aldi"] == seg["LIDL"] == "Discount" and disc["Aldi"] and disc["LIDL"]
    assert seg[" aldi"] == "Mid-Market" and not disc[" aldi"]
    assert seg["Waitrose"] == seg["M&S"] == seg["Marks & Spencer"] == "Premium"
    assert fmt["Aldi Local"] == fmt["Valley Metro"] == "Express/Convenience"
    assert fmt["Brookfield Extra"] == fmt["Northgate Superstore"] == "Hypermarket"
    assert fmt["Harbourside Foods"] == "Standard Supermarket"


def test_transport_rules_are_case_sensitive(spark):
    types = ["cars", "CARS", "tfl_tube", "tflx", "tfl", "national_rail_noCR", "tfl_dlr", " cars", "cycling"]
    mode = classify(spark, C.transport_mode, types)
    london = classify(spark, C.is_london_specific, types)
    name = classify(spark, C.transport_display_name, types)
    category = classify(spark, C.transport_category, types)
    assert mode["cars"] == "Road" and mode["CARS"] == "Other" and mode[" cars"] == "Other"
    assert mode["national_rail_noCR"] == "Rail" and category["national_rail_noCR"] == "Public"
    assert london["tfl_tube"] and london["tflx"] and not london["tfl"]
    assert name["tfl_dlr"] == "tfl dlr" and name["national_rail_noCR"] == "National Rail (excluding Crossrail)"
    assert category["cars"] == "Private/Commercial" and category["cycling"] == "Other"


def test_usage_category_counts_null_below(spark):
    got = classify(spark, C.usage_category, [1.2, 1.0, 0.5, None], DoubleType())
    assert got == {1.2: "Above Baseline", 1.0: "At Baseline", 0.5: "Below Baseline", None: "Below Baseline"}
    # NaN orders above every number, so it is above baseline.
    nan = one_col(spark, [float("nan")], DoubleType()).select(C.usage_category(F.col("x"))).first()[0]
    assert nan == "Above Baseline"


def test_covid_period_boundaries(spark):
    days = [dt.date(2020, 3, 22), dt.date(2020, 3, 23), dt.date(2020, 6, 15), dt.date(2020, 6, 16),
            dt.date(2020, 11, 5), dt.date(2020, 12, 2), dt.date(2021, 1, 6), dt.date(2021, 3, 8), dt.date(2021, 3, 9)]
    df = spark.createDataFrame([(d,) for d in days], "x date")
    got = {r["x"]: r["y"] for r in df.select("x", C.covid_period(F.col("x")).alias("y")).collect()}
    assert [got[d] for d in days] == [
        "Pre-Pandemic", "First Lockdown", "First Lockdown", "Between Restrictions", "Second Lockdown",
        "Second Lockdown", "Third Lockdown", "Third Lockdown", "Between Restrictions",
    ]


def test_mobility_indicator_thresholds(spark):
    got = classify(spark, C.mobility_indicator, [0.9, 0.8999, 0.7, 0.5, 0.49, None], DoubleType())
    assert got == {0.9: "Near Normal", 0.8999: "Moderately Reduced", 0.7: "Moderately Reduced",
                   0.5: "Significantly Reduced", 0.49: "Severely Reduced", None: None}


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 2, 29),), (None,)], "d date")
    rows = df.select(*cal.calendar_columns(F.col("d"))).collect()
    sunday = [r for r in rows if r["date_key"] == dt.date(2021, 1, 3)][0]
    assert (sunday["year"], sunday["week_of_year"], sunday["day_of_week"], sunday["is_weekend"]) == (2021, 53, 0, True)
    assert sunday["month_name"] == "January" and sunday["day_name"] == "Sunday"
    leap = [r for r in rows if r["date_key"] == dt.date(2024, 2, 29)][0]
    assert (leap["day_of_year"], leap["quarter"], leap["is_weekend"]) == (60, 1, False)
    null_row = [r for r in rows if r["date_key"] is None][0]
    assert null_row["is_weekend"] is False and null_row["year"] is None


def test_strict_cast_fails_instead_of_null(spark):
    ok = one_col(spark, [1.23456, None], DoubleType()).select(strict_cast(F.col("x"), "decimal(10,4)", "x").alias("y"))
    assert sorted((r["y"] for r in ok.collect()), key=lambda v: (v is None, v)) == [decimal.Decimal("1.2346"), None]
    # A made-up price too large for decimal(10,4).
    bad = one_col(spark, [1_000_000.0], DoubleType()).select(strict_cast(F.col("x"), "decimal(10,4)", "x"))
    with pytest.raises(Exception):
        bad.collect()


def test_grouped_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(30):
        n = rng.randint(1, 40)
        for _ in range(n):
            rows.append((g, decimal.Decimal(rng.randint(0, 500)) / 100))
    rows.append((99, None))
    schema = StructType([StructField("g", DoubleType()), StructField("v", DecimalType(10, 4))])
    df = spark.createDataFrame([(float(g), v) for g, v in rows], schema)
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    trunc = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v", mode="decimal_trunc").collect()}
    summary = {r["g"]: r for r in grouped_median(df, ["g"], "v", summary=True).collect()}
    for g in range(30):
        values = [v for gg, v in rows if gg == g]
        exact = statistics.median(values)
        row = summary[float(g)]
        assert (row["median"], row["n"], row["least"], row["most"]) == (got[float(g)], len(values), min(values), max(values))
        assert row["mean"] == pytest.approx(float(sum(values) / len(values)), abs=1e-12)
        assert got[float(g)] == pytest.approx(float(exact), abs=1e-12)
        assert trunc[float(g)] == exact.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_DOWN)
    assert 99.0 not in got


def test_exact_mean_is_order_independent(spark):
    # Nine values whose exact mean is 0.9: a double sum can land below it.
    values = [0.97, 0.93, 0.91, 0.85, 0.88, 0.9, 0.92, 0.84, 0.9]
    for order in (values, list(reversed(values)), sorted(values)):
        df = one_col(spark, order, DoubleType()).repartition(3)
        assert df.agg(exact_mean(F.col("x"))).first()[0] == 0.9
