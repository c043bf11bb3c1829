"""One spelling per store, and one category and brand flag per product.

Votes are counted per distinct value before they are compared, so a store or product with a third of all rows
costs one row per value. What was chosen is then joined to the rows; Spark splits the join where one store
or product is very common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import DECIMAL_10_4, strict_cast
from .quality import split_retail_quarantine


def most_frequent(counts: DataFrame, group: str, value: str) -> DataFrame:
    """For each ``group`` the non-NULL ``value`` with the highest sum of ``n``; ties go to the first
    value in order. Groups without a value are absent."""
    votes = counts.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum("n").alias("n"))
    first: Column = F.min(F.struct((-F.col("n")).alias("n"), value))
    return votes.groupBy(group).agg(first.alias("first")).select(group, F.col(f"first.{value}").alias(value))


def cleaned_retail_prices(raw_retail: DataFrame) -> DataFrame:
    """The usable rows of the raw retail feed, each once.

    Store names lose spaces at both ends, and those equal but for case get their most frequent spelling. A
    product's rows all get its most frequent category and brand flag. Frequencies count repeated
    rows. Cleaning the result again changes nothing."""
    _, usable = split_retail_quarantine(raw_retail)
    name = F.btrim("supermarket_name", F.lit(" "))
    rows = usable.withColumns({"supermarket_name": name, "_store": F.lower(name)})
    stores = most_frequent(rows.groupBy("_store", "supermarket_name").agg(F.count(F.lit(1)).alias("n")), "_store", "supermarket_name")
    said = rows.groupBy("product_name", "category_name", "is_own_brand").agg(F.count(F.lit(1)).alias("n"))
    categories, brands = (most_frequent(said, "product_name", c) for c in ("category_name", "is_own_brand"))
    products = categories.join(brands, "product_name", "full")
    cleaned = rows.drop("supermarket_name", "category_name", "is_own_brand").join(stores, "_store").join(products, "product_name", "left")
    typed = cleaned.select(
        "capture_date",
        "supermarket_name",
        "product_name",
        "category_name",
        strict_cast(F.col("price_gbp"), DECIMAL_10_4, "price_gbp").alias("price_gbp"),
        strict_cast(F.col("price_unit_gbp"), DECIMAL_10_4, "price_unit_gbp").alias("price_unit_gbp"),
        "unit",
        "is_own_brand",
    )
    # Dealt by all columns: by product alone, one task would get all rows of a very common one.
    return typed.repartition(*typed.columns).distinct()


# Reference SQL (DuckDB dialect); see staging for the conventions.
CLEANED_RETAIL_PRICES_SQL = """
with usable as (
    select *, trim(supermarket_name, ' ') as store from retail_price_captures
    where capture_date is not null and supermarket_name is not null and product_name is not null
        and price_gbp > 0 and price_gbp < 1000000 and coalesce(price_unit_gbp >= 0 and price_unit_gbp < 1000000, true)
),
stores as (
    select lower(store) as folded, store as spelling from usable group by 1, 2
    qualify row_number() over (partition by folded order by count(*) desc, spelling) = 1
),
categories as (
    select product_name, category_name from usable where category_name is not null group by 1, 2
    qualify row_number() over (partition by product_name order by count(*) desc, category_name) = 1
),
brands as (
    select product_name, is_own_brand from usable where is_own_brand is not null group by 1, 2
    qualify row_number() over (partition by product_name order by count(*) desc, is_own_brand) = 1
)
select distinct u.capture_date, s.spelling as supermarket_name, u.product_name, c.category_name,
    cast(cast(u.price_gbp as varchar) as decimal(10,4)) as price_gbp,
    cast(cast(u.price_unit_gbp as varchar) as decimal(10,4)) as price_unit_gbp, u.unit, b.is_own_brand
from usable u join stores s on lower(u.store) = s.folded
left join categories c on u.product_name = c.product_name left join brands b on u.product_name = b.product_name
"""
