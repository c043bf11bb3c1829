"""Values on the edge of a rule, on rows made up for the tests."""

import datetime as dt
import decimal
import math
import tempfile

from pyspark.sql import functions as F

from daymart.functions.stats import exact_mean
from daymart.operators import quality, staging
from daymart.sources import feeds, sinks

DAY = dt.datetime(2021, 5, 1, 6)


def captures(spark, *rows):
    """(product, price) rows as raw captures."""
    return spark.createDataFrame([(DAY, "Aldi", product, "Dairy", price, 1.0, "l", True) for product, price in rows], feeds.RETAIL_RAW_SCHEMA)


def test_ten_times_and_a_tenth_of_the_usual_price_are_no_outliers(spark):
    rows = []
    for cents in (11, 57, 110, 333, 1990):
        usual = cents / 100
        rows += [(f"high {cents}", usual)] * 3 + [(f"high {cents}", cents * 10 / 100), (f"high {cents}", (cents * 10 + 1) / 100)]
        rows += [(f"low {cents}", cents * 10 / 100)] * 3 + [(f"low {cents}", usual), (f"low {cents}", (cents - 1) / 100)]
    found = quality.price_outliers(staging.stage_retail_prices(captures(spark, *rows)))
    expected = {(f"high {c}", decimal.Decimal(c * 10 + 1) / 100) for c in (11, 57, 110, 333, 1990)} | {(f"low {c}", decimal.Decimal(c - 1) / 100) for c in (11, 57, 110, 333, 1990)}
    assert {(r["product_name"], r["price_gbp"]) for r in found.collect()} == expected


def test_the_mean_with_a_nan_is_nan(spark):
    rows = [("a", 1.0), ("a", math.nan), ("b", 1.0), ("b", None), ("b", 0.8), ("c", math.inf), ("c", 1.0), ("d", None)]
    means = dict(map(tuple, spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean(F.col("v"))).collect()))
    assert math.isnan(means["a"]) and means["b"] == 0.9 and means["c"] == math.inf and means["d"] is None


def test_csv_keeps_line_breaks_quotes_and_empty_texts(spark):
    texts = ["one\ntwo", "one\r\ntwo", 'say "hi", then\n', "", None, " spaces ", "\n", "a\\", "\\n", '"']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    path = sinks.write_csv(df, f"{tempfile.mkdtemp(prefix='daymart-csv-')}/t")
    assert dict(map(tuple, sinks.read_csv(spark, path, df.schema).collect())) == dict(enumerate(texts))


def test_prices_that_staging_would_round_out_of_range_are_set_aside(spark):
    bad, good = quality.split_retail_quarantine(captures(spark, ("a", 999999.99999), ("b", 999999.9999), ("c", 0.00001), ("d", 0.0001)))
    assert {r["product_name"]: r["reasons"] for r in bad.collect()} == {"a": ["price_out_of_range"], "c": ["zero_price"]}
    assert staging.stage_retail_prices(good).count() == 2
