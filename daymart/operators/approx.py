"""Approximate aggregates for very large feeds.

These trade exactness for bounded memory per group: HyperLogLog++ sketches
for distinct counts and Greenwald-Khanna summaries for quantiles, both merged
across partitions by Spark's partial aggregation, so a day or store with
billions of captures costs a fixed-size sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_products(stg_retail: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and sketched distinct products, stores and categories per capture day."""
    return (
        stg_retail.where(F.col("capture_date").isNotNull())
        .groupBy("capture_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("product_name", rsd).alias("products"),
            F.approx_count_distinct("supermarket_name", rsd).alias("stores"),
            F.approx_count_distinct("category_name", rsd).alias("categories"),
        )
    )


def approx_daily_median_price(stg_retail: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Price count and sketched median price per capture day."""
    price = F.col("price_gbp").cast("double")
    return (
        stg_retail.where(F.col("capture_date").isNotNull() & F.col("price_gbp").isNotNull())
        .groupBy("capture_date")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(price, 0.5, accuracy).alias("approx_median"))
    )


def approx_store_price_quantiles(stg_retail: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Price count and sketched 10th, 50th and 90th percentile prices per store."""
    price = F.col("price_gbp").cast("double")
    q = F.percentile_approx(price, [0.1, 0.5, 0.9], accuracy)
    return (
        stg_retail.where(F.col("supermarket_name").isNotNull() & F.col("price_gbp").isNotNull())
        .groupBy("supermarket_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("supermarket_name", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def heavy_hitters(df: DataFrame, col: str, k: int = 20, min_share: float = 0.0075) -> DataFrame:
    """Up to ``k`` most frequent non-NULL values of ``col`` holding at least
    ``min_share`` of the non-NULL rows, with their counts.

    Counts are combined map-side, so the shuffle carries one partial count
    per (task, value); the top ``k`` are taken per partition and merged. The
    share threshold needs the total, which is one scalar action."""
    rows = df.where(F.col(col).isNotNull())
    total = rows.count()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("captures"))
    return (
        counts.where(F.col("captures") >= F.lit(min_share * total))
        .orderBy(F.desc("captures"), F.asc(col))
        .limit(k)
    )


def approx_top_captured_products(raw_retail: DataFrame, k: int = 20) -> DataFrame:
    """The most captured product names, counted exactly on the map side (well within the stated error)."""
    return heavy_hitters(raw_retail, "product_name", k)
