"""What changed over time: versions of product attributes, and temporary price cuts.

Both first reduce the captures to one row per product (and store) and day, so the windows that find
runs of equal days see at most one row per day, however many captures a product has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .dimensions import STAGED_CTES_SQL
from .prices import PRODUCT_DAILY_PRICE_SQL

ATTRIBUTES = ["category_name", "unit", "is_own_brand"]


def product_attribute_history(stg_retail: DataFrame) -> DataFrame:
    """One row per version of a product's category, unit and own-brand flag, with the days over which it held.

    A day's version is what most of the product's rows say that day; ties go to the first category, then
    the first unit, then to false. A version lasts until another one starts, also over days
    without rows, so every day from a product's first on has exactly one. Rows that lack a day, a name or an attribute have no say."""
    said = stg_retail.where(" and ".join(f"{c} is not null" for c in ("capture_date", "product_name", *ATTRIBUTES)))
    votes = said.groupBy("product_name", "capture_date", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("votes"))
    state = F.min(F.struct((-F.col("votes")).alias("votes"), *ATTRIBUTES))
    days = votes.groupBy("product_name", "capture_date").agg(state.alias("state")).withColumn("state", F.struct(*(f"state.{c}" for c in ATTRIBUTES)))
    by_day = Window.partitionBy("product_name").orderBy("capture_date")
    starts = days.withColumn("before", F.lag("state").over(by_day)).where(~F.col("state").eqNullSafe(F.col("before")))
    next_start = F.lead("capture_date").over(by_day)
    return starts.select(
        "product_name",
        F.col("capture_date").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
        next_start.isNull().alias("is_current"),
        "state.*",
    )


#: Calendar days before a day that set its usual price, and the least cut, in percent, that counts as a promotion.
USUAL_DAYS, LEAST_CUT = 28, 15


def price_promotions(daily_prices: DataFrame) -> DataFrame:
    """One row per temporary price cut of a product at a store.

    A day's usual price is the median of the daily prices in the :data:`USUAL_DAYS` days before it. A promotion is
    a run of observed days that are each at least :data:`LEAST_CUT` percent below their usual price, compared in exact
    decimals. Its usual price is that of its first day."""
    pair = ["product_name", "supermarket_name"]
    series = Window.partitionBy(*pair)
    before = series.orderBy(F.unix_date("price_date")).rangeBetween(-USUAL_DAYS, -1)
    prices = daily_prices.where("price_gbp > 0").select(*pair, "price_date", "price_gbp", F.sort_array(F.collect_list("price_gbp").over(before)).alias("earlier"))
    n = F.size("earlier")
    middle = lambda at: F.get("earlier", at.cast("int"))  # NULL in an empty array
    days = prices.withColumn("twice_usual", middle(F.floor((n - 1) / 2)) + middle(F.floor(n / 2)))
    cut = F.coalesce(200 * F.col("price_gbp") <= (100 - LEAST_CUT) * F.col("twice_usual"), F.lit(False))
    # Days of one run have seen the same number of days at full price.
    runs = days.withColumn("cut", cut).withColumn("run", F.count_if(~F.col("cut")).over(series.orderBy(F.unix_date("price_date")).rangeBetween(Window.unboundedPreceding, 0)))
    found = runs.where("cut").groupBy(*pair, "run").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        F.count(F.lit(1)).alias("observed_days"),
        (F.min_by("twice_usual", "price_date").cast("double") / 2).alias("usual_price"),
        F.min("price_gbp").alias("lowest_price"),
    )
    return found.drop("run").withColumn("cut_pct", (1 - F.col("lowest_price").cast("double") / F.col("usual_price")) * 100)


# Reference SQL (DuckDB dialect); see staging for the conventions.
PRODUCT_ATTRIBUTE_HISTORY_SQL = f"""
with {STAGED_CTES_SQL},
votes as (
    select product_name, capture_date as day, category_name, unit, is_own_brand, count(*) as votes
    from stg_retail_prices
    where capture_date is not null and product_name is not null and category_name is not null and unit is not null and is_own_brand is not null
    group by all
),
days as (
    select * from votes
    qualify row_number() over (partition by product_name, day order by votes desc, category_name, unit, is_own_brand) = 1
),
changes as (
    select *, lag((category_name, unit, is_own_brand)) over (partition by product_name order by day) as earlier from days
),
versions as (
    select *, lead(day) over (partition by product_name order by day) as next_day
    from changes where earlier is null or earlier <> (category_name, unit, is_own_brand)
)
select product_name, day as valid_from, next_day - 1 as valid_to, next_day is null as is_current, category_name, unit, is_own_brand
from versions
"""

PRICE_PROMOTIONS_SQL = f"""
with daily as ({PRODUCT_DAILY_PRICE_SQL}),
usual as (
    select a.product_name, a.supermarket_name, a.price_date, a.price_gbp,
        median(cast(b.price_gbp as decimal(18, 8))) as usual_price
    from daily a left join daily b
        on a.product_name = b.product_name and a.supermarket_name = b.supermarket_name and b.price_gbp > 0
        and b.price_date between a.price_date - 28 and a.price_date - 1
    where a.price_gbp > 0
    group by all
),
runs as (
    select *, coalesce(price_gbp * 100 <= usual_price * 85, false) as cut,
        row_number() over (partition by product_name, supermarket_name order by price_date)
        - row_number() over (partition by product_name, supermarket_name, cut order by price_date) as run
    from usual
)
select product_name, supermarket_name, min(price_date) as start_date, max(price_date) as end_date, count(*) as observed_days,
    cast(min_by(usual_price, price_date) as double) as usual_price, min(price_gbp) as lowest_price,
    (1 - cast(min(price_gbp) as double) / cast(min_by(usual_price, price_date) as double)) * 100 as cut_pct
from runs where cut group by product_name, supermarket_name, run
"""
