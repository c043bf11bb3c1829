"""Tables for reporting tools, and summaries that answer questions about any period.

A day's stored summary has a limited size: counts, a HyperLogLog sketch of its products and a
quantile (KLL) sketch of its prices. Sketches of many days merge into that of a period without the captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANALYSIS_COLUMNS = [
    "retail_price_key", "date_key", "year", "month", "quarter", "is_weekend",
    "product_name", "category_name", "unit", "is_own_brand", "category_group", "is_perishable", "unit_type",
    "supermarket_name", "store_format", "market_segment", "is_discounter",
    "price_gbp", "price_unit_gbp", "covid_period", "avg_transport_usage",
]


#: From this many products on, their lookup is not sent whole to every task.
MANY_PRODUCTS = 300_000


def retail_analysis_table(fct_retail: DataFrame, dim_product: DataFrame, dim_supermarket: DataFrame, summary: DataFrame) -> DataFrame:
    """Every row of the retail fact with what the dimensions and the daily summary say about its product,
    store and day; NULL where these are unknown.

    Products are looked up by all four attributes, NULL equal to NULL. The lookups are left joins of unique rows, so no
    row is lost or doubled, and Spark splits the fact's rows of a very common product. Each task then keeps its
    share of many products in memory, which spares sorting the fact."""
    attributes = ["product_name", "category_name", "unit", "is_own_brand"]
    products = dim_product.select(*(F.col(c).alias(f"_{c}") for c in attributes), "category_group", "is_perishable", "unit_type")
    if products.count() >= MANY_PRODUCTS:
        products = products.hint("shuffle_hash")
    # A product always has a name: with "=" there, rows without one needn't be looked up.
    same = [F.col(c) == F.col(f"_{c}") if c == "product_name" else F.col(c).eqNullSafe(F.col(f"_{c}")) for c in attributes]
    stores = dim_supermarket.select("supermarket_name", "store_format", "market_segment", "is_discounter")
    days = summary.select("date_key", "covid_period", "avg_transport_usage")
    return fct_retail.join(products, same, "left").join(stores, "supermarket_name", "left").join(days, "date_key", "left").select(*ANALYSIS_COLUMNS)


#: Sketch sizes: about 1.6 % error for products, and 0.4 % of the rank for the median.
PRODUCT_BITS, PRICE_K = 12, 800


def day_summaries(stg_retail: DataFrame) -> DataFrame:
    """One row per capture day: captures, priced captures and the sketches of products and prices."""
    return stg_retail.where(F.col("capture_date").isNotNull()).groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count("price_gbp").alias("priced"),
        F.hll_sketch_agg("product_name", PRODUCT_BITS).alias("products"),
        F.kll_sketch_agg_double(F.col("price_gbp").cast("double"), PRICE_K).alias("prices"),
    )


def merged_sketches(sketches: Column) -> Column:
    """One quantile sketch of all in an array."""
    return F.aggregate(F.slice(sketches, 2, F.size(sketches)), F.get(sketches, F.lit(0)), F.kll_sketch_merge_double)


def period_metrics(days: DataFrame) -> DataFrame:
    """Captures, about how many products, and about the median price of every calendar month and year
    and of the whole feed, from :func:`day_summaries` alone.

    Months are merged first; years and the whole feed then merge months, so no task holds more than a few dozen sketches."""
    def merged(rows: DataFrame, start: Column) -> DataFrame:
        return rows.groupBy(start.alias("period_start")).agg(
            F.sum("captures").alias("captures"),
            F.sum("priced").alias("priced"),
            F.hll_union_agg("products").alias("products"),
            merged_sketches(F.collect_list(F.when(F.col("priced") > 0, F.col("prices")))).alias("prices"),
            F.min("first_day").alias("first_day"),
        )

    months = merged(days.withColumn("first_day", F.col("capture_date")), F.trunc("capture_date", "month"))
    years = merged(months, F.trunc("period_start", "year"))
    whole = merged(years, F.lit(None).cast("date")).withColumn("period_start", F.col("first_day"))
    periods = [df.withColumn("period_type", F.lit(kind)) for kind, df in (("month", months), ("year", years), ("all", whole))]
    return periods[0].unionByName(periods[1]).unionByName(periods[2]).select(
        "period_type",
        "period_start",
        "captures",
        "priced",
        F.hll_sketch_estimate("products").alias("products"),
        F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5).cast("double"))).alias("median_price"),
    )
