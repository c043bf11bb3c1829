"""Checks over a built warehouse: the rules its column descriptions state,
and a date-by-date reconciliation of the two daily tables.

Each check is a global aggregate over one or two tables; row-level facts are
first reduced to one row per date before comparing with the calendar, so the
comparison is small whatever the fact size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R


class WarehouseCheckError(RuntimeError):
    """Raised when a warehouse check finds failing rows."""


def _check(name: str, df: DataFrame, failing: Column) -> DataFrame:
    return df.agg(F.coalesce(failing, F.lit(0)).cast("bigint").alias("failing_rows")).select(
        F.lit(name).alias("check_name"), "failing_rows"
    )


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def _dates_missing_from_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    per_date = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    return per_date.join(calendar.select("date_key").distinct(), "date_key", "left_anti")


def warehouse_output_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its count of failing rows (0 on a correct
    build). ``tables`` maps the ten model names to their DataFrames."""
    cal = tables["dim_date"]
    fr, ft = tables["fct_retail_prices"], tables["fct_transport_usage"]
    sr, st = tables["stage_retail_prices"], tables["stage_transport_usage"]
    summary = tables["fct_daily_summary"]
    n = F.col("n")

    def row_difference(fact: DataFrame, stg: DataFrame) -> DataFrame:
        # +1 per fact row and -1 per staged row: the sum is the difference.
        return fact.select(F.lit(1).alias("s")).unionByName(stg.select(F.lit(-1).alias("s")))

    checks = [
        _check("calendar_key_unique", _repeated_key_rows(cal, "date_key"), F.sum(n)),
        _check("retail_dates_in_calendar", _dates_missing_from_calendar(fr, cal), F.sum(n)),
        _check("transport_dates_in_calendar", _dates_missing_from_calendar(ft, cal), F.sum(n)),
        _check("retail_fact_rows", row_difference(fr, sr), F.abs(F.sum("s"))),
        _check("transport_fact_rows", row_difference(ft, st), F.abs(F.sum("s"))),
        _check("summary_date_unique", _repeated_key_rows(summary, "date_key"), F.sum(n)),
        _check(
            "baseline_counts_add_up",
            summary.where(F.col("transport_observations") > 0),
            F.count_if(
                ~(
                    (F.col("above_baseline_count") + F.col("below_baseline_count") + F.col("at_baseline_count"))
                    .eqNullSafe(F.col("transport_observations"))
                )
            ),
        ),
        _check(
            "own_brand_ratio_range",
            summary,
            F.count_if((F.col("own_brand_ratio") < 0) | (F.col("own_brand_ratio") > 1)),
        ),
        _check(
            "summary_labels",
            summary,
            F.count_if(
                ~F.coalesce(F.col("data_completeness").isin(R.COMPLETENESS_LABELS), F.lit(False))
                | ~F.coalesce(F.col("covid_period").isin(R.COVID_PERIOD_LABELS), F.lit(False))
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def assert_checks_pass(checks: DataFrame) -> DataFrame:
    """Fail the run when any check reports failing rows (the check table is
    a few rows, so it is read on the driver)."""
    failing = [(r["check_name"], r["failing_rows"]) for r in checks.collect() if r["failing_rows"]]
    if failing:
        raise WarehouseCheckError(f"warehouse checks failed: {failing}")
    return checks


def _agree(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(close, F.lit(False))


def daily_tables_reconciliation(combined: DataFrame, summary: DataFrame) -> DataFrame:
    """Per non-NULL combined metric date: both tables' retail and transport
    counts and whether counts and means agree."""
    c = combined.where(F.col("metric_date").isNotNull()).select(
        "metric_date",
        F.coalesce(F.col("retail_price_count"), F.lit(0)).cast("bigint").alias("retail_combined"),
        F.coalesce(F.col("transport_observation_count"), F.lit(0)).cast("bigint").alias("transport_combined"),
        F.col("avg_price_gbp").alias("_c_price"),
        F.col("avg_transport_usage").alias("_c_usage"),
    )
    s = summary.select(
        F.col("date_key").alias("metric_date"),
        F.col("retail_observations").alias("retail_summary"),
        F.col("transport_observations").alias("transport_summary"),
        F.col("avg_price_gbp").alias("_s_price"),
        F.col("avg_transport_usage").alias("_s_usage"),
    )
    j = c.join(s, "metric_date", "left")
    agrees = (
        F.coalesce(F.col("retail_combined") == F.col("retail_summary"), F.lit(False))
        & F.coalesce(F.col("transport_combined") == F.col("transport_summary"), F.lit(False))
        & _agree(F.col("_c_price"), F.col("_s_price"))
        & _agree(F.col("_c_usage"), F.col("_s_usage"))
    )
    return j.select(
        "metric_date", "retail_combined", "retail_summary", "transport_combined", "transport_summary",
        agrees.alias("agrees"),
    )
