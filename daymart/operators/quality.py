"""Data-quality reports over the raw and staged feeds.

All are aggregations that Spark partially combines on the map side before the
shuffle, so hot keys (one product holding a large share of rows) shrink to one
partial row per task. Classifiers run after aggregation, once per distinct
value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions import rules as R
from ..functions.stats import grouped_median
from .dimensions import STAGED_CTES_SQL

RAW_RETAIL_COLUMNS = [
    "capture_date", "supermarket_name", "product_name", "category_name",
    "price_gbp", "price_unit_gbp", "unit", "is_own_brand",
]


def retail_repeated_rows(raw_retail: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their copy count
    (NULL equals NULL; text compared exactly).

    Rows are dealt out before they are counted. Few are repeated, so a count per input
    file first would hold nearly all of its rows in memory."""
    exact = [name for name, kind in raw_retail.select(*RAW_RETAIL_COLUMNS).dtypes if kind not in ("double", "float")]
    return (
        raw_retail.repartition(*exact)
        .groupBy(*RAW_RETAIL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def retail_key_collisions(stg_retail: DataFrame) -> DataFrame:
    """Staged keys held by two or more rows, with how many distinct prices and
    categories hide behind each.

    Most keys have one row. They are dropped before distinct values are counted, which
    copies every row once per counted column."""
    key = "retail_price_key"
    combinations = stg_retail.where(F.col(key).isNotNull()).groupBy(key, "price_gbp", "category_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        combinations.withColumn("_rows", F.sum("_n").over(Window.partitionBy(key)))
        .where(F.col("_rows") >= 2)
        .groupBy(key)
        .agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("price_gbp").alias("distinct_prices"),
            F.count_distinct("category_name").alias("distinct_categories"),
        )
    )


def missing_days(days: DataFrame, feed_col: str = "feed", day_col: str = "day") -> DataFrame:
    """Calendar days strictly between each feed's first and last observed day
    on which it has no row. ``days`` holds (feed, day) observations."""
    observed = days.where(F.col(day_col).isNotNull()).select(feed_col, day_col).distinct()
    bounds = observed.groupBy(feed_col).agg(F.min(day_col).alias("_first"), F.max(day_col).alias("_last"))
    spine = bounds.where(F.datediff("_last", "_first") >= 2).select(
        feed_col,
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias(day_col),
    )
    return spine.join(observed, [feed_col, day_col], "left_anti")


def feed_date_gaps(raw_retail: DataFrame, raw_transport: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Days missing inside each feed's span: retail, transport and the added generic feed."""
    days = reduce(
        DataFrame.unionByName,
        [
            raw_retail.select(F.lit("retail").alias("feed"), F.to_date("capture_date").alias("day")),
            raw_transport.select(F.lit("transport").alias("feed"), F.col("date").alias("day")),
            raw_feed.select(F.lit("generic").alias("feed"), F.col("date_column").alias("day")),
        ],
    )
    return missing_days(days).select("feed", F.col("day").alias("missing_date"))


def feed_freshness_by_store(raw_retail: DataFrame) -> DataFrame:
    """Latest capture per store and its lag in days behind the newest capture
    day of the whole feed."""
    per_store = (
        raw_retail.where(F.col("capture_date").isNotNull() & F.col("supermarket_name").isNotNull())
        .groupBy("supermarket_name")
        .agg(F.max("capture_date").alias("last_capture"), F.count(F.lit(1)).alias("rows"))
        .withColumn("last_day", F.to_date("last_capture"))
    )
    # One row per store: the feed-wide maximum is a window over a small table.
    newest = F.max("last_day").over(Window.partitionBy())
    return per_store.select(
        "supermarket_name",
        "last_capture",
        "last_day",
        F.datediff(newest, F.col("last_day")).alias("lag_days"),
        "rows",
    )


def product_attribute_conflicts(raw_retail: DataFrame) -> DataFrame:
    """Products whose captures disagree on category, unit or own-brand flag, with the distinct counts."""
    return (
        raw_retail.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("category_name").alias("categories"),
            F.count_distinct("unit").alias("units"),
            F.count_distinct("is_own_brand").alias("brand_flags"),
        )
        .where((F.col("categories") > 1) | (F.col("units") > 1) | (F.col("brand_flags") > 1))
    )


def unclassified_attribute_values(raw_retail: DataFrame) -> DataFrame:
    """Category and unit texts (NULL included) that the product rules leave
    as Other, with their row counts. Rules run once per distinct text."""
    cats = (
        raw_retail.groupBy(F.col("category_name").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(C.category_group(F.col("value")) == F.lit(R.CATEGORY_GROUP_DEFAULT))
        .select(F.lit("category_name").alias("attribute"), "value", "rows")
    )
    units = (
        raw_retail.groupBy(F.col("unit").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(C.unit_type(F.col("value")) == F.lit(R.UNIT_TYPE_DEFAULT))
        .select(F.lit("unit").alias("attribute"), "value", "rows")
    )
    return cats.unionByName(units)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's rows, the column's NULL count and
    share. One pass over the table; the single result row is unpivoted."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("_c.null_count").alias("null_count"),
        F.when(F.col("_rows") > 0, F.col("_c.null_count") / F.col("_rows")).alias("null_share"),
    )


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts and shares of every column of the given tables (name -> DataFrame)."""
    return reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])


# Leading / trailing white space for store-name normalisation.
_EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"


def normalized_store_name(name: Column) -> Column:
    """A store name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(name, _EDGE_SPACE, ""))


def store_name_variants(raw_retail: DataFrame) -> DataFrame:
    """Stored store names that collapse to the same trimmed, lower-cased
    name as at least one other stored name."""
    per_name = (
        raw_retail.where(F.col("supermarket_name").isNotNull())
        .groupBy("supermarket_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_name", normalized_store_name(F.col("supermarket_name")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return (
        per_name.withColumn("_variants", variants)
        .where(F.col("_variants") >= 2)
        .select("normalized_name", "supermarket_name", "rows")
    )


def price_outliers(stg_retail: DataFrame, factor: int = 10) -> DataFrame:
    """Staged rows whose price is above ``factor`` times, or below
    1/``factor`` of, the product's exact median price over all its rows. Prices
    are compared as exact decimals: ten times 0.11 is 1.10 and no outlier.

    The median comes from per-(product, price) counts, so a product with a
    huge share of rows costs one row per distinct price. Joining the
    per-product medians back is a shuffle join that adaptive execution turns
    into a broadcast when the median table is small and splits when one
    product is skewed."""
    price, t = F.col("price_gbp").cast("double"), F.col("_typical").cast("double")
    return (
        _with_typical_price(stg_retail, stg_retail)
        .where(_is_outlier(factor))
        .select(
            "capture_date",
            "supermarket_name",
            "product_name",
            "price_gbp",
            t.alias("typical_price"),
            F.when(t != 0, price / t).alias("ratio"),
        )
    )


def without_price_outliers(stg_retail: DataFrame, typical_from: DataFrame, factor: int = 10) -> DataFrame:
    """The rows with a product and price that :func:`price_outliers` doesn't
    flag; ``typical_from`` has all the rows that set the products' median prices."""
    return _with_typical_price(stg_retail, typical_from).where(~_is_outlier(factor)).drop("_typical")


def _with_typical_price(stg_retail: DataFrame, typical_from: DataFrame) -> DataFrame:
    priced = "product_name is not null and price_gbp is not null"
    typical = grouped_median(typical_from.where(priced), ["product_name"], "price_gbp", alias="_typical", mode="decimal")
    return stg_retail.where(priced).join(typical, "product_name")


def _is_outlier(factor: int) -> Column:
    exact, usual = F.col("price_gbp"), F.col("_typical")
    return (exact > usual * F.lit(factor)) | (exact * F.lit(factor) < usual)


def late_rows(df: DataFrame, order_cols: list[str], day: Column, block_rows: int = 1_000_000) -> DataFrame:
    """Rows whose ``day`` is earlier than the latest day of any row that
    arrived before them, arrival order being ``order_cols``: what orders the
    files, such as their time and path, then the row index within a file.

    A distributed prefix maximum: rows are cut into arrival blocks of
    ``block_rows`` rows; each block's maximum day is computed in parallel;
    the running maximum over block maxima is a window over the (small) block
    table; inside a block the running maximum is a window over at most
    ``block_rows`` rows. No step gathers the whole feed in one task."""
    *file_cols, index_col = order_cols
    base = df.withColumn("_day", day).withColumn("_block", F.floor(F.col(index_col) / F.lit(block_rows)))
    block_max = base.groupBy(*file_cols, "_block").agg(F.max("_day").alias("_block_max"))
    ordered_blocks = Window.orderBy(*file_cols, "_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select(
        *file_cols, "_block", F.max("_block_max").over(ordered_blocks).alias("_max_before_block")
    )
    inside = Window.partitionBy(*file_cols, "_block").orderBy(index_col).rowsBetween(Window.unboundedPreceding, -1)
    with_prefix = base.withColumn("_max_in_block", F.max("_day").over(inside)).join(
        before_block, [*file_cols, "_block"], "left"
    )
    latest_before = F.greatest(F.col("_max_before_block"), F.col("_max_in_block"))
    return (
        with_prefix.withColumn("latest_day_before", latest_before)
        .where(F.col("_day") < F.col("latest_day_before"))
        .withColumn("days_late", F.datediff("latest_day_before", "_day"))
        .drop("_day", "_block", "_block_max", "_max_before_block", "_max_in_block")
    )


def late_retail_rows(raw_with_position: DataFrame) -> DataFrame:
    """Raw retail rows (with ``arrived_at``, ``source_file`` and ``row_index``
    giving their arrival order) captured on a day earlier than some row that arrived
    before them."""
    out = late_rows(raw_with_position, ["arrived_at", "source_file", "row_index"], F.to_date("capture_date"))
    return out.select(
        "arrived_at", "source_file", "row_index", "capture_date", "supermarket_name", "product_name", "price_gbp",
        "latest_day_before", "days_late",
    )


RETAIL_REASON_CODES = ["null_date", "null_store", "null_product", "null_price", "price_out_of_range", "zero_price"]
PRICE_UPPER_BOUND = 1_000_000


def retail_problems(raw_retail: DataFrame) -> Column:
    """Problem codes of a raw retail row, in a fixed order. Prices are judged as staging
    will round them, so 999999.99999 is out of range."""
    p = F.round("price_gbp", 4)
    u = F.round("price_unit_gbp", 4)
    out_of_range = (p < 0) | (p >= PRICE_UPPER_BOUND) | (u < 0) | (u >= PRICE_UPPER_BOUND)
    checks = [
        F.col("capture_date").isNull(),
        F.col("supermarket_name").isNull(),
        F.col("product_name").isNull(),
        p.isNull(),
        F.coalesce(out_of_range, F.lit(False)),
        F.coalesce(p == 0, F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, RETAIL_REASON_CODES)]))


def split_retail_quarantine(raw_retail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reasons, rows fit for staging)."""
    tagged = raw_retail.withColumn("reasons", retail_problems(raw_retail))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


TRANSPORT_REASON_CODES = ["null_date", "null_type", "unknown_type", "negative_value"]


def transport_problems() -> Column:
    """Problem codes of a raw transport row, in a fixed order."""
    t = F.col("transport_type")
    checks = [
        F.col("date").isNull(),
        t.isNull(),
        t.isNotNull() & ~t.isin(R.KNOWN_TRANSPORT_TYPES),
        F.coalesce(F.col("value") < 0, F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, TRANSPORT_REASON_CODES)]))


def split_transport_quarantine(raw_transport: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reasons, rows without problems)."""
    tagged = raw_transport.withColumn("reasons", transport_problems())
    return tagged.where(F.size("reasons") > 0), tagged.where(F.size("reasons") == 0).drop("reasons")


# Reference SQL (DuckDB dialect) for the exact reports.
RETAIL_REPEATED_ROWS_SQL = """
select capture_date, supermarket_name, product_name, category_name, price_gbp, price_unit_gbp, unit, is_own_brand,
    count(*) as copies
from retail_price_captures
group by all
having count(*) >= 2
"""

RETAIL_KEY_COLLISIONS_SQL = f"""
with {STAGED_CTES_SQL}
select retail_price_key, count(*) as rows, count(distinct price_gbp) as distinct_prices,
    count(distinct category_name) as distinct_categories
from stg_retail_prices where retail_price_key is not null
group by retail_price_key having count(*) >= 2
"""

FEED_DATE_GAPS_SQL = """
with days as (
    select distinct 'retail' as feed, cast(capture_date as date) as d from retail_price_captures where capture_date is not null
    union all
    select distinct 'transport', date from transport_use where date is not null
    union all
    select distinct 'generic', date_column from feed_observations where date_column is not null
),
bounds as (select feed, min(d) as lo, max(d) as hi from days group by feed),
spine as (
    select feed, cast(unnest(generate_series(lo + 1, hi - 1, interval 1 day)) as date) as d
    from bounds where hi - lo >= 2
)
select s.feed, s.d as missing_date from spine s
where not exists (select 1 from days x where x.feed = s.feed and x.d = s.d)
"""

FEED_FRESHNESS_BY_STORE_SQL = """
with per_store as (
    select supermarket_name, max(capture_date) as last_capture, count(*) as rows
    from retail_price_captures
    where capture_date is not null and supermarket_name is not null
    group by supermarket_name
)
select supermarket_name, last_capture, cast(last_capture as date) as last_day,
    cast(date_diff('day', cast(last_capture as date), max(cast(last_capture as date)) over ()) as integer) as lag_days,
    rows
from per_store
"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """
select product_name, count(*) as rows, count(distinct category_name) as categories,
    count(distinct unit) as units, count(distinct is_own_brand) as brand_flags
from retail_price_captures where product_name is not null
group by product_name
having count(distinct category_name) > 1 or count(distinct unit) > 1 or count(distinct is_own_brand) > 1
"""


RAW_NULL_PROFILE_SQL = """
with t as (
    select 'retail_price_captures' as table_name, c.column_name, c.null_count, r.rows from (
        unpivot (select count(*) - count(capture_date) as capture_date, count(*) - count(supermarket_name) as supermarket_name,
            count(*) - count(product_name) as product_name, count(*) - count(category_name) as category_name,
            count(*) - count(price_gbp) as price_gbp, count(*) - count(price_unit_gbp) as price_unit_gbp,
            count(*) - count(unit) as unit, count(*) - count(is_own_brand) as is_own_brand from retail_price_captures)
        on columns(*) into name column_name value null_count) c,
        (select count(*) as rows from retail_price_captures) r
    union all
    select 'transport_use', c.column_name, c.null_count, r.rows from (
        unpivot (select count(*) - count(date) as date, count(*) - count(transport_type) as transport_type,
            count(*) - count(value) as value from transport_use)
        on columns(*) into name column_name value null_count) c,
        (select count(*) as rows from transport_use) r
    union all
    select 'feed_observations', c.column_name, c.null_count, r.rows from (
        unpivot (select count(*) - count(date_column) as date_column, count(*) - count(category_column) as category_column,
            count(*) - count(value_column) as value_column from feed_observations)
        on columns(*) into name column_name value null_count) c,
        (select count(*) as rows from feed_observations) r
)
select table_name, column_name, rows, null_count,
    case when rows > 0 then cast(null_count as double) / rows end as null_share
from t
"""

STORE_NAME_VARIANTS_SQL = """
with per_name as (
    select supermarket_name, count(*) as rows,
        lower(regexp_replace(supermarket_name, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')) as normalized_name
    from retail_price_captures where supermarket_name is not null
    group by supermarket_name
)
select normalized_name, supermarket_name, rows from per_name
where normalized_name in (select normalized_name from per_name group by 1 having count(*) >= 2)
"""

PRICE_OUTLIERS_SQL = f"""
with {STAGED_CTES_SQL},
rows_ as (select * from stg_retail_prices where product_name is not null and price_gbp is not null),
typical as (
    select product_name, quantile_disc(price_gbp, 0.5) + quantile_disc(-price_gbp, 0.5) * -1 as twice
    from rows_ group by product_name
)
select r.capture_date, r.supermarket_name, r.product_name, r.price_gbp, cast(t.twice as double) / 2 as typical_price,
    case when t.twice <> 0 then cast(r.price_gbp as double) / (cast(t.twice as double) / 2) end as ratio
from rows_ r join typical t using (product_name)
where 2 * r.price_gbp > t.twice * 10 or 20 * r.price_gbp < t.twice
"""

QUARANTINE_BAD_RETAIL_ROWS_SQL = """
select *, list_filter([
        case when capture_date is null then 'null_date' end,
        case when supermarket_name is null then 'null_store' end,
        case when product_name is null then 'null_product' end,
        case when price_gbp is null then 'null_price' end,
        case when coalesce(price_gbp < 0 or price_gbp >= 1000000 or price_unit_gbp < 0 or price_unit_gbp >= 1000000, false)
            then 'price_out_of_range' end,
        case when coalesce(price_gbp = 0, false) then 'zero_price' end
    ], lambda x: x is not null) as reasons
from retail_price_captures
where capture_date is null or supermarket_name is null or product_name is null or price_gbp is null
    or coalesce(price_gbp < 0 or price_gbp >= 1000000 or price_unit_gbp < 0 or price_unit_gbp >= 1000000, false)
    or coalesce(price_gbp = 0, false)
"""

QUARANTINE_BAD_TRANSPORT_ROWS_SQL = """
select *, list_filter([
        case when date is null then 'null_date' end,
        case when transport_type is null then 'null_type' end,
        case when transport_type is not null and transport_type not in ('cars', 'light_commercial_vehicles',
            'heavy_goods_vehicles', 'all_motor_vehicles', 'tfl_tube', 'tfl_bus', 'national_rail', 'national_rail_noCR')
            then 'unknown_type' end,
        case when coalesce(value < 0, false) then 'negative_value' end
    ], lambda x: x is not null) as reasons
from transport_use
where date is null or transport_type is null
    or transport_type not in ('cars', 'light_commercial_vehicles', 'heavy_goods_vehicles', 'all_motor_vehicles',
        'tfl_tube', 'tfl_bus', 'national_rail', 'national_rail_noCR')
    or coalesce(value < 0, false)
"""
