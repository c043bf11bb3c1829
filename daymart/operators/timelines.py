"""Even timelines from uneven feeds: weekly prices, deliveries per store and day, monthly price changes and past reports.

Each first reduces the feed to one row per series and period. What is repeated or filled in
afterwards is bounded by the calendar, however many captures a product or store has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classify import mobility_indicator
from ..functions.stats import exact_mean
from .dimensions import STAGED_CTES_SQL
from .prices import PRODUCT_DAILY_PRICE_SQL
from .quality import PRICE_OUTLIERS_SQL, normalized_store_name, without_price_outliers

PAIR = ["product_name", "supermarket_name"]

#: Weeks over which a price is carried on when no new one is seen.
CARRIED_WEEKS = 4


def weekly_prices(daily_prices: DataFrame) -> DataFrame:
    """One row per product, store and week (from Monday) with a price: that of the week's latest day."""
    return daily_prices.groupBy(*PAIR, F.trunc("price_date", "week").alias("week_start")).agg(
        F.max_by("price_gbp", "price_date").alias("price_gbp"),
        F.count(F.lit(1)).alias("observed_days"),
    )


def weekly_price_panel(weeks: DataFrame) -> DataFrame:
    """:func:`weekly_prices` with short gaps filled: up to :data:`CARRIED_WEEKS` weeks after an observed one repeat
    its price, with ``weeks_old`` telling its age. Nothing is carried past the last week of the whole table.

    ``weeks`` is read twice, so it had better be a stored table."""
    last = weeks.agg(F.max("week_start")).scalar()
    next_week = F.lead("week_start").over(Window.partitionBy(*PAIR).orderBy("week_start"))
    until = F.coalesce(F.date_sub(next_week, 7), last)
    ages = F.sequence(F.lit(0), F.least(F.lit(CARRIED_WEEKS), F.floor(F.date_diff(until, "week_start") / 7).cast("int")))
    filled = weeks.withColumn("ages", ages).withColumn("weeks_old", F.explode("ages"))
    return filled.select(
        *PAIR,
        F.date_add("week_start", F.col("weeks_old") * 7).alias("week_start"),
        "price_gbp",
        F.when(F.col("weeks_old") == 0, F.col("observed_days")).otherwise(0).alias("observed_days"),
        "weeks_old",
    )


def price_change_decomposition(stg_retail: DataFrame) -> DataFrame:
    """Each month's change in mean shelf price, split into what prices did and what the choice of captures did.

    An item is a product at a store. ``price_effect`` adds up the price changes of items captured in this month and
    the month before (the latest one with captures), each times the mean of its two shares of captures. ``mix_effect`` is the
    rest: items that gained or lost share, came or went. Outliers and rows without a day, name or price are left out.

    Every item meets its own month before in one window over monthly sums; months then meet as one row each."""
    rows = without_price_outliers(stg_retail.where("capture_date is not null and supermarket_name is not null"), typical_from=stg_retail)
    items = rows.groupBy(*PAIR, F.trunc("capture_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_gbp").alias("total")
    )
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    before = {f"{c}_before": F.lag(c).over(by_month) for c in ("month", "n", "total")}
    moved = F.col("total").cast("double") / F.col("n") - F.col("total_before").cast("double") / F.col("n_before")
    steps = items.withColumns(before).groupBy("month", "month_before").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum(moved * F.col("n")).alias("by_new_share"),
        F.sum(moved * F.col("n_before")).alias("by_old_share"),
    )
    # One entry per earlier month in which items of this month were last seen.
    seen = F.when(F.col("month_before").isNotNull(), F.struct("month_before", F.struct("n", "by_new_share", "by_old_share")))
    months = steps.groupBy("month").agg(
        F.sum("n").alias("captures"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_price"),
        F.map_from_entries(F.collect_list(seen)).alias("seen"),
    )
    in_order = Window.orderBy("month")  # one row per calendar month
    earlier = lambda c: F.lag(c).over(in_order)
    linked = months.withColumns({"previous": earlier("month"), "old_captures": earlier("captures"), "change": F.col("avg_price") - earlier("avg_price")})
    linked = linked.withColumn("matched", F.try_element_at("seen", "previous"))
    effect = (F.col("matched.by_new_share") / F.col("captures") + F.col("matched.by_old_share") / F.col("old_captures")) / 2
    linked = linked.withColumn("price_effect", F.when(F.col("previous").isNotNull(), F.coalesce(effect, F.lit(0.0))))
    return linked.select(
        "month", "captures", "avg_price", "change", "price_effect",
        (F.col("change") - F.col("price_effect")).alias("mix_effect"),
        F.coalesce("matched.n", F.lit(0)).alias("matched_captures"),
    )


#: Days before a day that tell how many captures a store usually delivers.
USUAL_DAYS = 28


def store_delivery_monitor(raw_retail: DataFrame) -> DataFrame:
    """Every store's captures per calendar day, from its first day to the latest day of any store, with a status.

    ``expected`` is the median of the :data:`USUAL_DAYS` days before, days without captures included. A day is ``Missing``
    without captures, ``New`` while the store has no such history, ``Partial`` below half of what is expected, else ``Complete``.
    Spellings of a store that differ in case or surrounding spaces are one store."""
    rows = raw_retail.where("capture_date is not null and supermarket_name is not null").select(
        normalized_store_name(F.col("supermarket_name")).alias("store"), F.to_date("capture_date").alias("day")
    )
    counts = rows.groupBy("store", "day").agg(F.count(F.lit(1)).alias("captures"))
    last = rows.agg(F.max("day")).scalar()
    calendar = counts.groupBy("store").agg(F.min("day").alias("first")).select("store", F.explode(F.sequence("first", last)).alias("day"))
    days = calendar.join(counts, ["store", "day"], "left").withColumn("captures", F.coalesce("captures", F.lit(0)))
    before = Window.partitionBy("store").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    usual = F.when(F.count("captures").over(before) == USUAL_DAYS, F.percentile("captures", F.lit(0.5)).over(before))
    status = (
        F.when(F.col("captures") == 0, "Missing")
        .when(F.col("expected").isNull(), "New")
        .when(F.col("captures") * 2 < F.col("expected"), "Partial")
        .otherwise("Complete")
    )
    return days.withColumn("expected", usual).withColumn("status", status)


def past_mobility_reports(releases: DataFrame) -> DataFrame:
    """What the daily mobility figures were at the end of each month with a release, beside what they are now.

    A series' value for a day is that of the latest release so far that lists it; if it is listed twice there, the highest.
    A later release never changes an earlier report, only its two ``latest_`` columns."""
    listed = releases.where("published_on is not null and date is not null and transport_type is not null")
    months = listed.agg(F.array_sort(F.collect_set(F.last_day("published_on")))).scalar()  # at most one per calendar month
    series = ["date", "transport_type"]
    versions = listed.groupBy(*series, F.last_day("published_on").alias("since")).agg(F.max(F.struct("published_on", "value"))["value"].alias("value"))
    until = F.lead("since").over(Window.partitionBy(*series).orderBy("since"))
    valid = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    reports = (
        versions.withColumns({"until": until, "months": months})
        .select("date", "value", F.explode(valid).alias("as_of"))
        .groupBy("as_of", F.col("date").alias("date_key"))
        .agg(F.count(F.lit(1)).alias("transport_type_count"), exact_mean(F.col("value")).alias("avg_transport_usage"))
    )
    all_reports = Window.partitionBy("date_key").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return reports.withColumn("latest_usage", F.last("avg_transport_usage").over(all_reports)).select(
        "as_of", "date_key", "transport_type_count", "avg_transport_usage",
        mobility_indicator(F.col("avg_transport_usage")).alias("mobility_indicator"),
        "latest_usage",
        mobility_indicator(F.col("latest_usage")).alias("latest_indicator"),
    )


# Reference SQL (DuckDB dialect); see staging for the conventions.
WEEKLY_PRICE_PANEL_SQL = f"""
with daily as ({PRODUCT_DAILY_PRICE_SQL}),
weeks as (
    select product_name, supermarket_name, cast(date_trunc('week', price_date) as date) as week,
        arg_max(price_gbp, price_date) as price_gbp, count(*) as days
    from daily group by all
),
slots as (
    select distinct product_name, supermarket_name, week + age as week_start
    from weeks, (select cast(7 * range as int) as age from range(5))
    where week + age <= (select max(week) from weeks)
)
select s.product_name, s.supermarket_name, s.week_start, w.price_gbp,
    case when w.week = s.week_start then w.days else 0 end as observed_days,
    cast((s.week_start - w.week) // 7 as int) as weeks_old
from slots s asof join weeks w
    on s.product_name = w.product_name and s.supermarket_name = w.supermarket_name and s.week_start >= w.week
"""

PRICE_CHANGE_DECOMPOSITION_SQL = f"""
with {STAGED_CTES_SQL},
outliers as (select distinct product_name, price_gbp from ({PRICE_OUTLIERS_SQL})),
rows_ as (
    select r.*, date_trunc('month', capture_date) as m, dense_rank() over (order by date_trunc('month', capture_date)) as i
    from stg_retail_prices r anti join outliers o on r.product_name = o.product_name and r.price_gbp = o.price_gbp
    where capture_date is not null and supermarket_name is not null and r.product_name is not null and r.price_gbp is not null
),
months as (select i, m, count(*) as n, cast(sum(price_gbp) as double) / count(*) as price from rows_ group by all),
items as (
    select i, product_name, supermarket_name, count(*) as n, cast(sum(price_gbp) as double) / count(*) as price, count(*) / any_value(months.n) as share
    from rows_ join months using (i) group by all
),
effects as (
    select b.i, sum((b.price - a.price) * (a.share + b.share) / 2) as effect, sum(b.n) as n
    from items a join items b on a.product_name = b.product_name and a.supermarket_name = b.supermarket_name and a.i + 1 = b.i
    group by b.i
)
select cast(b.m as date) as month, b.n as captures, b.price as avg_price, b.price - a.price as change,
    case when a.i is not null then coalesce(effect, 0) end as price_effect,
    b.price - a.price - coalesce(effect, 0) as mix_effect, coalesce(e.n, 0) as matched_captures
from months b left join months a on a.i + 1 = b.i left join effects e on e.i = b.i
"""

STORE_DELIVERY_MONITOR_SQL = """
with rows_ as (
    select lower(regexp_replace(supermarket_name, '^\\s+|\\s+$', '', 'g')) as store, cast(capture_date as date) as day
    from retail_price_captures where capture_date is not null and supermarket_name is not null
),
firsts as (select store, min(day) as first from rows_ group by store),
calendar as (
    select store, first, cast(unnest(generate_series(first, (select max(day) from rows_), interval 1 day)) as date) as day from firsts
),
days as (
    select c.store, c.first, c.day, count(r.day) as captures
    from calendar c left join rows_ r on c.store = r.store and c.day = r.day group by all
),
judged as (
    select a.store, a.day, a.captures, case when a.day >= a.first + 28 then median(b.captures) end as expected
    from days a left join days b on a.store = b.store and b.day between a.day - 28 and a.day - 1
    group by a.store, a.first, a.day, a.captures
)
select *, case when captures = 0 then 'Missing' when expected is null then 'New' when captures < expected / 2 then 'Partial' else 'Complete' end as status
from judged
"""

PAST_MOBILITY_REPORTS_SQL = """
with listed as (
    select * from transport_releases where published_on is not null and date is not null and transport_type is not null
),
months as (select distinct last_day(published_on) as as_of from listed),
known as (
    select as_of, date, value from months join listed on published_on <= as_of
    qualify row_number() over (partition by as_of, date, transport_type order by published_on desc, value desc nulls last) = 1
),
days as (
    select as_of, date, count(*) as types, count(value) as n, sum(cast(value as decimal(12, 6))) as total from known group by all
),
judged as (
    select *, cast(total as double) / nullif(n, 0) as mean,
        case when n = 0 then null when total >= 0.9 * n then 'Near Normal' when total >= 0.7 * n then 'Moderately Reduced'
            when total >= 0.5 * n then 'Significantly Reduced' else 'Severely Reduced' end as label
    from days
)
select a.as_of, a.date as date_key, a.types as transport_type_count, a.mean as avg_transport_usage, a.label as mobility_indicator,
    b.mean as latest_usage, b.label as latest_indicator
from judged a join judged b on a.date = b.date and b.as_of = (select max(as_of) from months)
"""
