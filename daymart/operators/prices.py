"""Price analyses over the staged retail feed.

Shapes used throughout:

* Grouped statistics are one ``groupBy().agg()`` (map-side combined), with
  exact medians from :func:`daymart.functions.stats.grouped_median`.
* Per-product time series are first reduced to one row per product, store
  and day (:func:`product_daily_price`), so windows over a series see at most
  one row per day however many captures the raw feed holds; a product with a
  huge share of captures does not make a huge window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import classify as C
from ..functions.stats import decimal_mean, grouped_median
from .dimensions import STAGED_CTES_SQL


def priced_rows(stg_retail: DataFrame) -> DataFrame:
    """Staged rows usable for price analysis: date, price, store and product
    all present."""
    return stg_retail.where(
        F.col("capture_date").isNotNull()
        & F.col("price_gbp").isNotNull()
        & F.col("supermarket_name").isNotNull()
        & F.col("product_name").isNotNull()
    )


def store_daily_price_stats(stg_retail: DataFrame) -> DataFrame:
    """Per store and day: captures, mean, exact median, lowest and highest price."""
    keys = ["capture_date", "supermarket_name"]
    stats = grouped_median(priced_rows(stg_retail), keys, "price_gbp", alias="median_price", summary=True)
    return stats.select(
        *keys,
        F.col("n").alias("captures"),
        F.col("mean").alias("avg_price"),
        "median_price",
        F.col("least").alias("min_price"),
        F.col("most").alias("max_price"),
    )


def category_group_daily_prices(stg_retail: DataFrame) -> DataFrame:
    """Per day and category group: captures, distinct products, mean and exact median price."""
    rows = priced_rows(stg_retail).withColumn("category_group", C.category_group(F.col("category_name")))
    keys = ["capture_date", "category_group"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("product_name").alias("products"),
        decimal_mean(F.col("price_gbp")).alias("avg_price"),
    )
    median = grouped_median(rows, keys, "price_gbp", alias="median_price")
    return stats.join(median, keys).select(*keys, "captures", "products", "avg_price", "median_price")


# The day's last capture is chosen with one exact ordering key per row:
# time of day in microseconds, then the price shifted to be non-negative.
# A maximum over a decimal stays a hash aggregate; a maximum over a struct
# would make Spark sort every raw row before the shuffle.
_PRICE_SCALE = 10**4          # price_gbp is decimal(10,4)
_PRICE_SHIFT = 10**10         # |unscaled price| < 10^10
_PRICE_SLOT = 2 * _PRICE_SHIFT


def _last_capture_key(capture_time, capture_day, price):
    tod = F.timestamp_diff("MICROSECOND", capture_day.cast("timestamp_ntz"), capture_time.cast("timestamp_ntz"))
    unscaled = (price * F.lit(_PRICE_SCALE)).cast("decimal(38,0)") + F.lit(_PRICE_SHIFT).cast("decimal(38,0)")
    return tod.cast("decimal(38,0)") * F.lit(_PRICE_SLOT).cast("decimal(38,0)") + unscaled


def _price_from_key(key):
    unscaled = F.pmod(key, F.lit(_PRICE_SLOT).cast("decimal(38,0)")) - F.lit(_PRICE_SHIFT).cast("decimal(38,0)")
    return (unscaled / F.lit(_PRICE_SCALE)).cast("decimal(10,4)")


def product_daily_price(stg_retail_with_time: DataFrame) -> DataFrame:
    """One price per (product, store, day): the staged price of the latest
    raw capture time that day, the highest price among captures sharing that
    time; ``captures`` counts all rows of the day. Needs the staged rows with
    the raw ``capture_time``."""
    rows = priced_rows(stg_retail_with_time)
    key = _last_capture_key(F.col("capture_time"), F.col("capture_date"), F.col("price_gbp"))
    return rows.groupBy("product_name", "supermarket_name", F.col("capture_date").alias("price_date")).agg(
        _price_from_key(F.max(key)).alias("price_gbp"),
        F.count(F.lit(1)).alias("captures"),
    )


def price_change_events(daily_prices: DataFrame) -> DataFrame:
    """Each day whose price differs from the previous observed day of the
    same product and store."""
    w = Window.partitionBy("product_name", "supermarket_name").orderBy("price_date")
    prev_price = F.col("previous_price")
    change = (F.col("price_gbp") - prev_price) / prev_price * F.lit(100)
    return (
        daily_prices.select(
            "product_name",
            "supermarket_name",
            "price_date",
            "price_gbp",
            F.lag("price_date").over(w).alias("previous_date"),
            F.lag("price_gbp").over(w).alias("previous_price"),
        )
        .where(F.col("previous_date").isNotNull() & (F.col("price_gbp") != prev_price))
        .withColumn("change_pct", F.when(prev_price != 0, change.cast("double")))
    )


def cheapest_store_per_product_day(daily_prices: DataFrame) -> DataFrame:
    """Every store whose daily price equals the lowest for the product that day, with the number of stores compared."""
    w = Window.partitionBy("product_name", "price_date")
    return (
        daily_prices.select(
            "product_name",
            "price_date",
            "supermarket_name",
            "price_gbp",
            F.min("price_gbp").over(w).alias("_lowest"),
            F.count(F.lit(1)).over(w).alias("stores_compared"),
        )
        .where(F.col("price_gbp") == F.col("_lowest"))
        .drop("_lowest")
    )


def price_spread_across_stores(daily_prices: DataFrame) -> DataFrame:
    """Per product and day priced by two or more stores: lowest, highest, spread and ratio."""
    return (
        daily_prices.groupBy("product_name", "price_date")
        .agg(
            F.count(F.lit(1)).alias("n_stores"),
            F.min("price_gbp").alias("min_price"),
            F.max("price_gbp").alias("max_price"),
        )
        .where(F.col("n_stores") >= 2)
        .withColumn("spread", (F.col("max_price") - F.col("min_price")).cast("decimal(11,4)"))
        .withColumn(
            "spread_ratio",
            F.when(F.col("min_price") != 0, F.col("max_price").cast("double") / F.col("min_price").cast("double")),
        )
    )


def monthly_category_inflation(stg_retail: DataFrame) -> DataFrame:
    """Monthly mean price per category group and its percent change from the group's previous month present."""
    monthly = (
        priced_rows(stg_retail)
        .groupBy(
            C.category_group(F.col("category_name")).alias("category_group"),
            cal.month_start(F.col("capture_date")).alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("captures"), decimal_mean(F.col("price_gbp")).alias("avg_price"))
    )
    prev = F.lag("avg_price").over(Window.partitionBy("category_group").orderBy("month"))
    return monthly.withColumn("_prev", prev).select(
        "category_group",
        "month",
        "captures",
        "avg_price",
        F.when(F.col("_prev") != 0, (F.col("avg_price") / F.col("_prev") - F.lit(1.0)) * F.lit(100)).alias("pct_change"),
    )


def own_brand_share_by_store_month(stg_retail: DataFrame) -> DataFrame:
    """Captures, own-brand captures and their share per store and month (NULL flags count as not own-brand)."""
    return (
        stg_retail.where(F.col("capture_date").isNotNull() & F.col("supermarket_name").isNotNull())
        .groupBy("supermarket_name", cal.month_start(F.col("capture_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("captures"), F.count_if(F.col("is_own_brand")).alias("own_brand"))
        .withColumn("own_brand_share", F.col("own_brand") / F.col("captures"))
    )


def covid_period_price_summary(stg_retail: DataFrame) -> DataFrame:
    """Captures, days, mean price and mean unit price per covid period and category group."""
    return (
        priced_rows(stg_retail)
        .groupBy(
            C.covid_period(F.col("capture_date")).alias("covid_period"),
            C.category_group(F.col("category_name")).alias("category_group"),
        )
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct("capture_date").alias("days"),
            decimal_mean(F.col("price_gbp")).alias("avg_price"),
            decimal_mean(F.col("price_unit_gbp")).alias("avg_unit_price"),
        )
    )


def top_price_risers(stg_retail: DataFrame, n: int = 20) -> DataFrame:
    """Products whose mean price rose most from their first to their last
    capture month; the top ``n`` by rise, ties by name."""
    monthly = (
        priced_rows(stg_retail)
        .groupBy("product_name", cal.month_start(F.col("capture_date")).alias("month"))
        .agg(decimal_mean(F.col("price_gbp")).alias("avg_price"))
    )
    per_product = (
        monthly.groupBy("product_name")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.min_by("avg_price", "month").alias("first_avg"),
            F.max_by("avg_price", "month").alias("last_avg"),
        )
        .where((F.col("first_month") < F.col("last_month")) & (F.col("first_avg") != 0))
        .withColumn("rise_pct", (F.col("last_avg") / F.col("first_avg") - F.lit(1.0)) * F.lit(100))
    )
    # A top-n report: Spark takes the top rows per partition and merges them.
    top = per_product.orderBy(F.desc("rise_pct"), F.asc("product_name")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("rise_pct"), F.asc("product_name")))
    return top.select(
        rank.alias("rank"), "product_name", "first_month", "last_month", "first_avg", "last_avg", "rise_pct"
    )


def segment_monthly_prices(stg_retail: DataFrame) -> DataFrame:
    """Monthly captures, stores, mean price and mean unit price per market segment and store format."""
    store = F.col("supermarket_name")
    return (
        priced_rows(stg_retail)
        .groupBy(
            cal.month_start(F.col("capture_date")).alias("month"),
            C.market_segment(store).alias("market_segment"),
            C.store_format(store).alias("store_format"),
        )
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct(store).alias("stores"),
            decimal_mean(F.col("price_gbp")).alias("avg_price"),
            decimal_mean(F.col("price_unit_gbp")).alias("avg_unit_price"),
        )
    )


def unit_price_by_unit_type(stg_retail: DataFrame) -> DataFrame:
    """Captures, mean and exact median unit price per unit type and category group."""
    rows = stg_retail.where(F.col("price_unit_gbp").isNotNull()).select(
        C.unit_type(F.col("unit")).alias("unit_type"),
        C.category_group(F.col("category_name")).alias("category_group"),
        "price_unit_gbp",
    )
    keys = ["unit_type", "category_group"]
    stats = grouped_median(rows, keys, "price_unit_gbp", alias="median_unit_price", summary=True)
    return stats.select(*keys, F.col("n").alias("captures"), F.col("mean").alias("avg_unit_price"), "median_unit_price")


def chained_price_index(stg_retail: DataFrame) -> DataFrame:
    """Monthly chained index per category group. Each month links to the
    group's previous month present through the geometric mean of price
    relatives of products priced (above zero) in both; the index starts at
    100 and carries over when no product links.

    Built from per-(group, product, month) means, a join of each month to
    its predecessor on (group, product), and running sums of log-links over
    the (small) per-group month series."""
    product_month = (
        priced_rows(stg_retail)
        .groupBy(
            C.category_group(F.col("category_name")).alias("category_group"),
            "product_name",
            cal.month_start(F.col("capture_date")).alias("month"),
        )
        .agg(decimal_mean(F.col("price_gbp")).alias("price"))
    )
    months = product_month.select("category_group", "month").distinct()
    months = months.withColumn(
        "prev_month", F.lag("month").over(Window.partitionBy("category_group").orderBy("month"))
    )
    cur = product_month.join(months, ["category_group", "month"])
    prev = product_month.select(
        "category_group", "product_name", F.col("month").alias("prev_month"), F.col("price").alias("prev_price")
    )
    links = (
        cur.join(prev, ["category_group", "product_name", "prev_month"])
        .where((F.col("price") > 0) & (F.col("prev_price") > 0))
        .groupBy("category_group", "month")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum(F.log(F.col("price") / F.col("prev_price"))).alias("_log_sum"))
    )
    per_month = months.join(links, ["category_group", "month"], "left").select(
        "category_group",
        "month",
        F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.col("_log_sum") / F.col("matched"), F.lit(0.0)).alias("_log_link"),
    )
    running = Window.partitionBy("category_group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "category_group", "month", "matched", (F.lit(100.0) * F.exp(F.sum("_log_link").over(running))).alias("index")
    )


def store_price_index(stg_retail: DataFrame) -> DataFrame:
    """Like-for-like price level of each store per month: 100 times the
    geometric mean, over products that at least two stores priced that month,
    of the store's mean price relative to the product's median store price.
    100 means priced like the typical store for the same products.

    Store means are one row per (product, store, month); the cross-store
    median is exact over those rows; the join is on (product, month)."""
    month = cal.month_start(F.col("capture_date"))
    per_store = (
        priced_rows(stg_retail)
        .where(F.col("price_gbp") > 0)
        .groupBy("product_name", "supermarket_name", month.alias("month"))
        .agg(decimal_mean(F.col("price_gbp")).alias("store_price"))
    )
    keys = ["product_name", "month"]
    market = grouped_median(per_store, keys, "store_price", alias="market_price").join(
        per_store.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_stores")), keys
    )
    compared = per_store.join(market.where((F.col("n_stores") >= 2) & (F.col("market_price") > 0)), keys)
    return compared.groupBy("supermarket_name", "month").agg(
        F.count(F.lit(1)).alias("products"),
        (F.lit(100.0) * F.exp(F.avg(F.log(F.col("store_price") / F.col("market_price"))))).alias("price_index"),
    )


# Reference SQL (DuckDB dialect).
PRICED_ROWS_SQL = f"""
with {STAGED_CTES_SQL},
p as (select * from stg_retail_prices
      where capture_date is not null and price_gbp is not null and supermarket_name is not null and product_name is not null)
"""


STORE_DAILY_PRICE_STATS_SQL = f"""
{PRICED_ROWS_SQL}
select capture_date, supermarket_name, count(*) as captures, avg(price_gbp) as avg_price,
    quantile_cont(cast(price_gbp as double), 0.5) as median_price, min(price_gbp) as min_price, max(price_gbp) as max_price
from p group by 1, 2
"""


PRODUCT_DAILY_PRICE_BODY_SQL = """
pt as (
    select cast(capture_date as date) as price_date, capture_date as capture_time, supermarket_name, product_name,
        cast(price_gbp as decimal(10,4)) as price_gbp
    from retail_price_captures
    where capture_date is not null and price_gbp is not null and supermarket_name is not null and product_name is not null
),
product_daily_price as (
    select product_name, supermarket_name, price_date,
        max(price_gbp) filter (where capture_time = last_time) as price_gbp, count(*) as captures
    from (select *, max(capture_time) over (partition by product_name, supermarket_name, price_date) as last_time from pt)
    group by 1, 2, 3
)
"""

PRODUCT_DAILY_PRICE_SQL = f"with {PRODUCT_DAILY_PRICE_BODY_SQL} select * from product_daily_price"

PRICE_CHANGE_EVENTS_SQL = f"""
with {PRODUCT_DAILY_PRICE_BODY_SQL},
l as (
    select *, lag(price_date) over w as previous_date, lag(price_gbp) over w as previous_price
    from product_daily_price window w as (partition by product_name, supermarket_name order by price_date)
)
select product_name, supermarket_name, price_date, price_gbp, previous_date, previous_price,
    case when previous_price <> 0 then cast((price_gbp - previous_price) as double) / cast(previous_price as double) * 100 end as change_pct
from l where previous_date is not null and price_gbp <> previous_price
"""

CHEAPEST_STORE_PER_PRODUCT_DAY_SQL = f"""
with {PRODUCT_DAILY_PRICE_BODY_SQL},
w as (
    select *, min(price_gbp) over (partition by product_name, price_date) as lowest,
        count(*) over (partition by product_name, price_date) as stores_compared
    from product_daily_price
)
select product_name, price_date, supermarket_name, price_gbp, stores_compared from w where price_gbp = lowest
"""

PRICE_SPREAD_ACROSS_STORES_SQL = f"""
with {PRODUCT_DAILY_PRICE_BODY_SQL}
select product_name, price_date, count(*) as n_stores, min(price_gbp) as min_price, max(price_gbp) as max_price,
    cast(max(price_gbp) - min(price_gbp) as decimal(11,4)) as spread,
    case when min(price_gbp) <> 0 then cast(max(price_gbp) as double) / cast(min(price_gbp) as double) end as spread_ratio
from product_daily_price group by 1, 2 having count(*) >= 2
"""


OWN_BRAND_SHARE_BY_STORE_MONTH_SQL = f"""
with {STAGED_CTES_SQL}
select supermarket_name, cast(date_trunc('month', capture_date) as date) as month, count(*) as captures,
    count(*) filter (where is_own_brand) as own_brand,
    cast(count(*) filter (where is_own_brand) as double) / count(*) as own_brand_share
from stg_retail_prices where capture_date is not null and supermarket_name is not null
group by 1, 2
"""


TOP_PRICE_RISERS_SQL = f"""
{PRICED_ROWS_SQL},
m as (select product_name, cast(date_trunc('month', capture_date) as date) as month, avg(price_gbp) as avg_price
      from p group by 1, 2),
f as (
    select product_name, min(month) as first_month, max(month) as last_month,
        arg_min(avg_price, month) as first_avg, arg_max(avg_price, month) as last_avg
    from m group by 1
),
r as (select *, (last_avg / first_avg - 1) * 100 as rise_pct from f where first_month < last_month and first_avg <> 0)
select cast(row_number() over (order by rise_pct desc, product_name) as integer) as rank,
    product_name, first_month, last_month, first_avg, last_avg, rise_pct
from r order by rise_pct desc, product_name limit 20
"""


STORE_PRICE_INDEX_SQL = f"""
{PRICED_ROWS_SQL},
psm as (
    select product_name, supermarket_name, cast(date_trunc('month', capture_date) as date) as month,
        avg(price_gbp) as store_price
    from p where price_gbp > 0 group by 1, 2, 3
),
mk as (
    select product_name, month, quantile_cont(store_price, 0.5) as market_price, count(*) as n_stores
    from psm group by 1, 2
)
select supermarket_name, month, count(*) as products, 100 * exp(avg(ln(store_price / market_price))) as price_index
from psm join mk using (product_name, month)
where n_stores >= 2 and market_price > 0
group by 1, 2
"""
