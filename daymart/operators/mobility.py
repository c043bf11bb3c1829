"""Mobility analyses over the staged transport feed.

The transport feed is small and fixed-size, but every analysis is written as
a grouped aggregation or a window over per-(type, day) partial sums, so the
same code holds for a feed of any length: windows see one row per type and
day, never the raw rows of a whole series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import classify as C
from ..functions import rules as R
from ..functions.stats import EXACT_MEAN_TYPE
from .dimensions import STAGED_CTES_SQL


def usable_usage(stg_transport: DataFrame) -> DataFrame:
    """Staged rows with a date, a type and a value; repeats and revisions
    all kept."""
    return stg_transport.where(
        F.col("usage_date").isNotNull() & F.col("transport_type").isNotNull() & F.col("usage_value").isNotNull()
    )


def mobility_by_mode_daily(stg_transport: DataFrame) -> DataFrame:
    """Per day and transport mode: rows, distinct series, mean, lowest and highest usage."""
    v = F.col("usage_value")
    return (
        usable_usage(stg_transport)
        .groupBy("usage_date", C.transport_mode(F.col("transport_type")).alias("transport_mode"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("transport_type").alias("types"),
            F.avg(v).alias("avg_usage"),
            F.min(v).alias("min_usage"),
            F.max(v).alias("max_usage"),
        )
    )


def covid_period_mobility(stg_transport: DataFrame) -> DataFrame:
    """Days, rows, mean and lowest usage per covid period and series, with the mean's percent change from baseline."""
    v = F.col("usage_value")
    return (
        usable_usage(stg_transport)
        .groupBy(C.covid_period(F.col("usage_date")).alias("covid_period"), "transport_type")
        .agg(
            F.count_distinct("usage_date").alias("days"),
            F.count(F.lit(1)).alias("observations"),
            F.avg(v).alias("avg_usage"),
            F.min(v).alias("min_usage"),
        )
        .withColumn("pct_change_from_baseline", (F.col("avg_usage") - F.lit(1.0)) * F.lit(100))
    )


def weekly_mobility_by_type(stg_transport: DataFrame) -> DataFrame:
    """Per series and Monday-starting week: days with values, mean, lowest and highest usage."""
    v = F.col("usage_value")
    return (
        usable_usage(stg_transport)
        .groupBy("transport_type", cal.week_start(F.col("usage_date")).alias("week_start"))
        .agg(
            F.count_distinct("usage_date").alias("days"),
            F.avg(v).alias("avg_usage"),
            F.min(v).alias("min_usage"),
            F.max(v).alias("max_usage"),
        )
    )


def weekend_weekday_mobility(stg_transport: DataFrame) -> DataFrame:
    """Rows and mean usage per series, calendar year and weekend flag."""
    d = F.col("usage_date")
    return (
        usable_usage(stg_transport)
        .groupBy("transport_type", F.year(d).alias("year"), cal.is_weekend_or_null(d).alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("usage_value").alias("avg_usage"))
    )


def rolling_7day_mobility(stg_transport: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean per type for each day the type has a value.

    Values are first summed per (type, day) in exact decimal arithmetic; the
    range window then adds at most ``days`` daily partial sums, so the mean
    is exact and independent of row order (it feeds a 0.9 threshold)."""
    daily = usable_usage(stg_transport).groupBy("transport_type", "usage_date").agg(
        F.sum(F.col("usage_value").cast(EXACT_MEAN_TYPE)).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    w = Window.partitionBy("transport_type").orderBy(F.unix_date("usage_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "transport_type",
        "usage_date",
        F.sum("_n").over(w).alias("window_rows"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).cast("double").alias("rolling_avg"),
    )


LOCKDOWN_END = _dt.date(2021, 3, 8)


def mobility_recovery_dates(rolling: DataFrame, after: _dt.date = LOCKDOWN_END, threshold: float = 0.9) -> DataFrame:
    """First day after ``after`` on which each type's rolling mean reached
    ``threshold`` (NULL when never)."""
    hit = (F.col("usage_date") > F.lit(after)) & (F.col("rolling_avg") >= F.lit(threshold))
    first = rolling.groupBy("transport_type").agg(
        F.min(F.when(hit, F.struct("usage_date", "rolling_avg"))).alias("_first")
    )
    return first.select(
        "transport_type",
        F.col("_first.usage_date").alias("recovery_date"),
        F.col("_first.rolling_avg").alias("rolling_avg"),
        F.datediff(F.col("_first.usage_date"), F.lit(after)).alias("days_after_lockdown"),
    )


def baseline_band_counts_by_month(fct_transport: DataFrame) -> DataFrame:
    """Monthly row counts per transport mode and baseline band, NULL usage counted as below."""
    return (
        fct_transport.where(F.col("date_key").isNotNull() & F.col("transport_type").isNotNull())
        .groupBy(
            cal.month_start(F.col("date_key")).alias("month"),
            C.transport_mode(F.col("transport_type")).alias("transport_mode"),
            "usage_category",
        )
        .agg(F.count(F.lit(1)).alias("observations"))
    )


BEFORE_LOCKDOWN = (_dt.date(2020, 3, 9), _dt.date(2020, 3, 22))
FIRST_LOCKDOWN = (_dt.date(2020, 3, 23), _dt.date(2020, 6, 15))


def lockdown_mobility_drop(stg_transport: DataFrame, before=BEFORE_LOCKDOWN, during=FIRST_LOCKDOWN) -> DataFrame:
    """Mean usage before and during the first lockdown per series, and the percentage drop."""
    d = F.col("usage_date")
    v = F.col("usage_value")
    agg = usable_usage(stg_transport).groupBy("transport_type").agg(
        F.avg(F.when(d.between(F.lit(before[0]), F.lit(before[1])), v)).alias("before_avg"),
        F.avg(F.when(d.between(F.lit(during[0]), F.lit(during[1])), v)).alias("lockdown_avg"),
    )
    return agg.where(F.col("before_avg").isNotNull() & F.col("lockdown_avg").isNotNull()).withColumn(
        "drop_pct",
        F.when(F.col("before_avg") != 0, (F.lit(1.0) - F.col("lockdown_avg") / F.col("before_avg")) * F.lit(100)),
    )


def transport_type_coverage(stg_transport: DataFrame) -> DataFrame:
    """Per series (NULL type included): rows, NULL values, first and last day, days with rows and missing days in between."""
    d = F.col("usage_date")
    agg = stg_transport.groupBy("transport_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("usage_value").isNull()).alias("null_values"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(d).alias("days"),
    )
    span = (F.datediff("last_date", "first_date") + F.lit(1)).cast("bigint")
    return agg.withColumn("missing_days", span - F.col("days"))


def transport_value_revisions(raw_transport: DataFrame) -> DataFrame:
    """(day, series) pairs published with at least two distinct values."""
    v = F.col("value")
    return (
        raw_transport.where(F.col("date").isNotNull() & F.col("transport_type").isNotNull())
        .groupBy("date", "transport_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(v).alias("distinct_values"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def price_mobility_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of daily mean price and mean usage over Complete
    days, per covid period and overall ('All'). Days without a price or usage
    mean are in their period but not in its count or correlation."""
    days = summary.where(F.col("data_completeness") == F.lit(R.COMPLETE))
    usable = F.col("avg_price_gbp").isNotNull() & F.col("avg_transport_usage").isNotNull()
    corr, n = F.corr("avg_price_gbp", "avg_transport_usage"), F.count_if(usable)
    stats = (n.alias("n_days"), F.when((n >= 2) & ~F.isnan(corr), corr).alias("correlation"))
    # Without grouping there is always a row, also when no day is complete.
    overall = days.agg(*stats).select(F.lit("All").alias("period"), "n_days", "correlation")
    return days.groupBy(F.col("covid_period").alias("period")).agg(*stats).unionByName(overall)


def _exact_avg_sql(col: str) -> str:
    return f"avg(cast({col} as {EXACT_MEAN_TYPE}))"


# Reference SQL (DuckDB dialect).
USABLE_USAGE_SQL = f"""
with {STAGED_CTES_SQL},
u as (select * from stg_transport_usage
      where usage_date is not null and transport_type is not null and usage_value is not null)
"""


WEEKLY_MOBILITY_BY_TYPE_SQL = f"""
{USABLE_USAGE_SQL}
select transport_type, cast(date_trunc('week', usage_date) as date) as week_start,
    count(distinct usage_date) as days, avg(usage_value) as avg_usage,
    min(usage_value) as min_usage, max(usage_value) as max_usage
from u group by 1, 2
"""

WEEKEND_WEEKDAY_MOBILITY_SQL = f"""
{USABLE_USAGE_SQL}
select transport_type, cast(year(usage_date) as integer) as year, dayofweek(usage_date) in (0, 6) as is_weekend,
    count(*) as observations, avg(usage_value) as avg_usage
from u group by 1, 2, 3
"""

ROLLING_7DAY_MOBILITY_BODY_SQL = f"""
{USABLE_USAGE_SQL},
daily as (
    select transport_type, usage_date, sum(cast(usage_value as {EXACT_MEAN_TYPE})) as s, count(*) as n
    from u group by 1, 2
),
rolling as (
    select transport_type, usage_date,
        sum(n) over w as window_rows,
        sum(s) over w as s7
    from daily
    window w as (partition by transport_type order by usage_date range between interval 6 day preceding and current row)
),
rolling_7day as (
    select transport_type, usage_date, cast(window_rows as bigint) as window_rows,
        cast(cast(s7 / window_rows as decimal(38,18)) as double) as rolling_avg
    from rolling
)
"""

ROLLING_7DAY_MOBILITY_SQL = f"{ROLLING_7DAY_MOBILITY_BODY_SQL} select * from rolling_7day"

MOBILITY_RECOVERY_DATES_SQL = f"""
{ROLLING_7DAY_MOBILITY_BODY_SQL},
hits as (
    select transport_type, min(usage_date) filter (where usage_date > date '2021-03-08' and rolling_avg >= 0.9) as recovery_date
    from rolling_7day group by 1
)
select h.transport_type, h.recovery_date, r.rolling_avg,
    cast(h.recovery_date - date '2021-03-08' as integer) as days_after_lockdown
from hits h left join rolling_7day r on r.transport_type = h.transport_type and r.usage_date = h.recovery_date
"""


LOCKDOWN_MOBILITY_DROP_SQL = f"""
{USABLE_USAGE_SQL},
a as (
    select transport_type,
        avg(usage_value) filter (where usage_date between '2020-03-09' and '2020-03-22') as before_avg,
        avg(usage_value) filter (where usage_date between '2020-03-23' and '2020-06-15') as lockdown_avg
    from u group by 1
)
select transport_type, before_avg, lockdown_avg,
    case when before_avg <> 0 then (1 - lockdown_avg / before_avg) * 100 end as drop_pct
from a where before_avg is not null and lockdown_avg is not null
"""

TRANSPORT_TYPE_COVERAGE_SQL = f"""
with {STAGED_CTES_SQL}
select transport_type, count(*) as rows, count(*) - count(usage_value) as null_values,
    min(usage_date) as first_date, max(usage_date) as last_date, count(distinct usage_date) as days,
    cast(max(usage_date) - min(usage_date) + 1 - count(distinct usage_date) as bigint) as missing_days
from stg_transport_usage group by transport_type
"""

TRANSPORT_VALUE_REVISIONS_SQL = """
select date, transport_type, count(*) as rows, count(distinct value) as distinct_values,
    min(value) as min_value, max(value) as max_value
from transport_use where date is not null and transport_type is not null
group by 1, 2 having count(distinct value) >= 2
"""
