"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the raw
feeds (``retail_price_captures.parquet``, ``transport_use.parquet``,
``feed_observations.parquet``) and returns a DataFrame.

Jobs whose table is part of the warehouse write it as Parquet under the
session's warehouse root (see :mod:`daymart.session`), replacing earlier
output, and return the table read back from where it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx, cleaning, daily, dimensions, facts, history, mobility, modelling, prices, quality, reporting, staging, timelines
from .plans import checks, comparison, onboarding, publishing
from .plans.incremental import IncrementalWarehouse
from .plans.warehouse import MODELS, Warehouse, counts_frame
from .session import dataset_root
from .sources import feeds, sinks


# Inputs ---------------------------------------------------------------------

def raw_retail(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw retail feed with its declared schema."""
    return feeds.read_retail(spark, feeds.table_path(input_dir, feeds.RETAIL_TABLE))


def raw_transport(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw transport feed with its declared schema."""
    return feeds.read_transport(spark, feeds.table_path(input_dir, feeds.TRANSPORT_TABLE))


def raw_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    """The released transport values with their declared schema."""
    return feeds.read_releases(spark, feeds.table_path(input_dir, feeds.RELEASES_TABLE))


def raw_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw added daily feed with its declared schema."""
    return feeds.read_generic_feed(spark, feeds.table_path(input_dir, feeds.FEED_TABLE))


def staged_retail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged retail rows as a plan over the raw feed (not written)."""
    return staging.stage_retail_prices(raw_retail(spark, input_dir))


def staged_transport(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged transport rows as a plan over the raw feed (not written)."""
    return staging.stage_transport_usage(raw_transport(spark, input_dir))


def staged_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows of the added feed as a plan (not written)."""
    return staging.stage_generic_feed(raw_feed(spark, input_dir))


def calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """The calendar of every date in either staged feed, as a plan."""
    return dimensions.dim_date(
        (staged_retail(spark, input_dir), "capture_date"),
        (staged_transport(spark, input_dir), "usage_date"),
    )


def _written(spark: SparkSession, df: DataFrame, input_dir: str, job: str, table: str, sort=None) -> DataFrame:
    """Write ``df`` as ``table`` under the job's folder (replacing earlier
    output) and return it read back, sorted when the table is sorted."""
    path = f"{dataset_root(spark, input_dir, job)}/{table}"
    sinks.write_parquet(df, path)
    out = sinks.read_table(spark, path)
    return out.orderBy(*sort) if sort else out


# Warehouse tables -------------------------------------------------------------

def stage_retail_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed retail feed with its hashed row key, written as a table."""
    return _written(spark, staged_retail(spark, input_dir), input_dir, "stage_retail_prices", "stg_retail_prices")


def stage_transport_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed transport feed with its hashed row key, written as a table."""
    return _written(spark, staged_transport(spark, input_dir), input_dir, "stage_transport_usage", "stg_transport_usage")


def combined_daily_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Both feeds rolled up by day and aligned on date."""
    df = daily.combined_daily_metrics(staged_retail(spark, input_dir), staged_transport(spark, input_dir))
    return _written(spark, df, input_dir, "combined_daily_metrics", "stg_combined_daily_metrics",
                    sort=[F.asc_nulls_last("metric_date")])


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar of every date seen in either feed."""
    return _written(spark, calendar(spark, input_dir), input_dir, "dim_date", "dim_date",
                    sort=[F.asc_nulls_last("date_key")])


def dim_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product dimension: distinct attribute combinations, keyed and classified, written as a table."""
    df = dimensions.dim_product(staged_retail(spark, input_dir))
    return _written(spark, df, input_dir, "dim_product", "dim_product",
                    sort=[F.asc_nulls_last("category_name"), F.asc_nulls_last("product_name")])


def dim_supermarket(spark: SparkSession, input_dir: str) -> DataFrame:
    """Supermarket dimension: distinct stored store names, keyed and classified, written as a table."""
    df = dimensions.dim_supermarket(staged_retail(spark, input_dir))
    return _written(spark, df, input_dir, "dim_supermarket", "dim_supermarket", sort=["supermarket_name"])


def dim_transport_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transport type dimension: distinct stored series, labelled and classified, written as a table."""
    df = dimensions.dim_transport_type(staged_transport(spark, input_dir))
    return _written(spark, df, input_dir, "dim_transport_type", "dim_transport_type",
                    sort=["transport_mode", "transport_type"])


def fct_retail_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retail fact: every staged price row with calendar attributes, written as a table."""
    df = facts.fct_retail_prices(staged_retail(spark, input_dir))
    return _written(spark, df, input_dir, "fct_retail_prices", "fct_retail_prices")


def fct_transport_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transport fact: every staged usage row with baseline band, percent change and calendar attributes, written as a table."""
    df = facts.fct_transport_usage(staged_transport(spark, input_dir))
    return _written(spark, df, input_dir, "fct_transport_usage", "fct_transport_usage")


def fct_daily_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily summary of prices and mobility on the calendar, written as a table."""
    df = daily_summary(spark, input_dir)
    return _written(spark, df, input_dir, "fct_daily_summary", "fct_daily_summary",
                    sort=[F.asc_nulls_last("date_key")])


def daily_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily summary as a plan over the raw feeds (not written); its
    calendar rows come from the days present in the two feeds."""
    return daily.fct_daily_summary(
        facts.fct_retail_prices(staged_retail(spark, input_dir)),
        facts.fct_transport_usage(staged_transport(spark, input_dir)),
    )


# Data-quality reports -----------------------------------------------------------

def retail_repeated_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw retail rows that arrive more than once, with their copy count."""
    return quality.retail_repeated_rows(raw_retail(spark, input_dir))


def retail_key_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged retail keys shared by several rows."""
    return quality.retail_key_collisions(staged_retail(spark, input_dir))


def feed_date_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days missing from each feed between its first and last day."""
    return quality.feed_date_gaps(raw_retail(spark, input_dir), raw_transport(spark, input_dir), raw_feed(spark, input_dir))


def feed_freshness_by_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest capture per store and its lag behind the newest capture."""
    return quality.feed_freshness_by_store(raw_retail(spark, input_dir))


def product_attribute_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Products whose category, unit or own-brand flag disagree."""
    return quality.product_attribute_conflicts(raw_retail(spark, input_dir))


def unclassified_attribute_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Category and unit texts the product rules leave as Other."""
    return quality.unclassified_attribute_values(raw_retail(spark, input_dir))


def raw_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL counts for every column of the three raw feeds."""
    return quality.raw_null_profile(
        {
            feeds.RETAIL_TABLE: raw_retail(spark, input_dir),
            feeds.TRANSPORT_TABLE: raw_transport(spark, input_dir),
            feeds.FEED_TABLE: raw_feed(spark, input_dir),
        }
    )


def store_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store names that differ only in case or surrounding spaces."""
    return quality.store_name_variants(raw_retail(spark, input_dir))


def price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Captures priced far from the product's median price."""
    return quality.price_outliers(staged_retail(spark, input_dir))


def raw_retail_with_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw retail rows with their arrival position: the source file's time and
    path and the row index within it (Parquet's hidden ``_metadata`` columns)."""
    df = raw_retail(spark, input_dir)
    return df.select(
        *df.columns,
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def late_retail_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retail rows that arrived after rows of a later capture day."""
    return quality.late_retail_rows(raw_retail_with_position(spark, input_dir))


def quarantine_bad_retail_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw retail rows that cannot be staged or used, with reasons; writes the
    quarantine table and stages only the clean rows."""
    bad, good = quality.split_retail_quarantine(raw_retail(spark, input_dir))
    root = dataset_root(spark, input_dir, "quarantine_bad_retail_rows")
    sinks.write_parquet(bad, f"{root}/quarantine_retail_prices")
    sinks.write_parquet(staging.stage_retail_prices(good), f"{root}/stg_retail_prices")
    return sinks.read_table(spark, f"{root}/quarantine_retail_prices")


def quarantine_bad_transport_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw transport rows with a missing date or type or an unknown series."""
    bad, _ = quality.split_transport_quarantine(raw_transport(spark, input_dir))
    root = dataset_root(spark, input_dir, "quarantine_bad_transport_rows")
    sinks.write_parquet(bad, f"{root}/quarantine_transport_use")
    return sinks.read_table(spark, f"{root}/quarantine_transport_use")


def cleaned_retail_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """The usable retail rows, each once, with one spelling per store and one category and brand flag per product, written as a table."""
    return _written(spark, cleaning.cleaned_retail_prices(raw_retail(spark, input_dir)), input_dir, "cleaned_retail_prices", "retail_prices_cleaned")


# Mobility -------------------------------------------------------------------------

def mobility_by_mode_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily usage per transport mode: observations, types, mean, lowest and highest value."""
    return mobility.mobility_by_mode_daily(staged_transport(spark, input_dir))


def covid_period_mobility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean and lowest usage of each series within each covid period."""
    return mobility.covid_period_mobility(staged_transport(spark, input_dir))


def weekly_mobility_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly (Monday to Sunday) usage statistics per series."""
    return mobility.weekly_mobility_by_type(staged_transport(spark, input_dir))


def weekend_weekday_mobility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekend against weekday usage per series and year."""
    return mobility.weekend_weekday_mobility(staged_transport(spark, input_dir))


def rolling_7day_mobility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trailing seven-day mean usage per series for each day it has a value."""
    return mobility.rolling_7day_mobility(staged_transport(spark, input_dir))


def mobility_recovery_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """First day after the third lockdown on which each series' seven-day mean reached 0.9."""
    return mobility.mobility_recovery_dates(mobility.rolling_7day_mobility(staged_transport(spark, input_dir)))


def baseline_band_counts_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly observations above, at and below baseline per transport mode."""
    return mobility.baseline_band_counts_by_month(facts.fct_transport_usage(staged_transport(spark, input_dir)))


def lockdown_mobility_drop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fall in each series' usage in the first lockdown against the two weeks before."""
    return mobility.lockdown_mobility_drop(staged_transport(spark, input_dir))


def transport_type_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coverage per series: first and last day, rows, missing values and missing days."""
    return mobility.transport_type_coverage(staged_transport(spark, input_dir))


def transport_value_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days of a series published more than once with different values."""
    return mobility.transport_value_revisions(raw_transport(spark, input_dir))


def price_mobility_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlation of daily mean price with daily mean usage, per covid period and overall."""
    return mobility.price_mobility_correlation(daily_summary(spark, input_dir))


# Prices ---------------------------------------------------------------------------

def store_daily_price_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per store and day: captures and mean, exact median, lowest and highest price."""
    return prices.store_daily_price_stats(staged_retail(spark, input_dir))


def category_group_daily_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and category group: captures, products, mean and exact median price."""
    return prices.category_group_daily_prices(staged_retail(spark, input_dir))


def daily_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """One price per product, store and day (the day's latest capture)."""
    return prices.product_daily_price(staging.stage_retail_with_capture_time(raw_retail(spark, input_dir)))


def product_daily_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """One price per product, store and day: the latest capture of the day."""
    return daily_prices(spark, input_dir)


def price_change_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every change of a product's daily price at a store between consecutive observed days."""
    return prices.price_change_events(daily_prices(spark, input_dir))


def cheapest_store_per_product_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """The store or stores with the lowest daily price of each product."""
    return prices.cheapest_store_per_product_day(daily_prices(spark, input_dir))


def price_spread_across_stores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spread between the cheapest and dearest store per product and day."""
    return prices.price_spread_across_stores(daily_prices(spark, input_dir))


def monthly_category_inflation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly mean price per category group and its change from the previous month present."""
    return prices.monthly_category_inflation(staged_retail(spark, input_dir))


def own_brand_share_by_store_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of own-brand captures per store and month."""
    return prices.own_brand_share_by_store_month(staged_retail(spark, input_dir))


def covid_period_price_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean shelf and unit prices per covid period and category group."""
    return prices.covid_period_price_summary(staged_retail(spark, input_dir))


def top_price_risers(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty products whose mean price rose most between their first and last month."""
    return prices.top_price_risers(staged_retail(spark, input_dir))


def segment_monthly_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly mean prices by market segment and store format."""
    return prices.segment_monthly_prices(staged_retail(spark, input_dir))


def unit_price_by_unit_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean and exact median unit price per unit type and category group."""
    return prices.unit_price_by_unit_type(staged_retail(spark, input_dir))


def chained_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly chained price index per category group over products present in both months."""
    return prices.chained_price_index(staged_retail(spark, input_dir))


def product_attribute_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Versions of each product's category, unit and own-brand flag, with the days over which they held."""
    return history.product_attribute_history(staged_retail(spark, input_dir))


def price_promotions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Temporary price cuts of each product at each store: when, how long and how deep."""
    return history.price_promotions(daily_prices(spark, input_dir))


def weekly_price_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly prices per product and store with short gaps filled, written as a table."""
    weeks = _written(spark, timelines.weekly_prices(daily_prices(spark, input_dir)), input_dir, "weekly_price_panel", "weekly_prices")
    return _written(spark, timelines.weekly_price_panel(weeks), input_dir, "weekly_price_panel", "weekly_price_panel")


def price_change_decomposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly changes in mean shelf price, split into price moves and shifts in what was captured."""
    return timelines.price_change_decomposition(staged_retail(spark, input_dir))


def store_delivery_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Captures of every store and day against its own recent days, to find late or partial deliveries."""
    return timelines.store_delivery_monitor(raw_retail(spark, input_dir))


def past_mobility_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily mobility figures as they stood at each month's end, beside the latest ones."""
    return timelines.past_mobility_reports(raw_releases(spark, input_dir))


def period_metrics_from_stored_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Captures, products and median price of every month, year and the whole feed, from one stored summary per day."""
    days = reporting.day_summaries(staged_retail(spark, input_dir))
    return reporting.period_metrics(_written(spark, days, input_dir, "period_metrics_from_stored_days", "retail_days"))


# Added daily feed -----------------------------------------------------------------

def stage_generic_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """The added feed typed and keyed, written as a table."""
    return _written(spark, staged_feed(spark, input_dir), input_dir, "stage_generic_feed", "stage_generic_feed")


def dim_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Category dimension of the added feed, written as a table."""
    df = dimensions.dim_category(staged_feed(spark, input_dir))
    return _written(spark, df, input_dir, "dim_category", "dim_category", sort=[F.asc_nulls_last("category_name")])


def fct_daily_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact of the added feed against the warehouse calendar, written as a table."""
    calendar_table = _written(spark, calendar(spark, input_dir), input_dir, "fct_daily_metrics", "dim_date")
    df = facts.fct_daily_metrics(staged_feed(spark, input_dir), calendar_table)
    return _written(spark, df, input_dir, "fct_daily_metrics", "fct_daily_metrics")


def onboard_generic_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the added feed, build its category dimension and fact table
    against the warehouse calendar, write all three; returns row counts."""
    wh = built_warehouse(spark, input_dir, "onboard_generic_feed")
    root = dataset_root(spark, input_dir, "onboard_generic_feed")
    counts = onboarding.onboard_feed(spark, raw_feed(spark, input_dir), wh.read("dim_date"), root)
    return counts_frame(spark, counts)


def onboard_feeds_by_column_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """One fact table over the transport and retail feeds, each with its own
    names for the date, category and value columns."""
    named = {
        feeds.TRANSPORT_TABLE: (raw_transport(spark, input_dir), "date", "transport_type", "value"),
        feeds.RETAIL_TABLE: (raw_retail(spark, input_dir), "capture_date", "category_name", "price_gbp"),
    }
    df = onboarding.combined_facts(named, calendar(spark, input_dir))
    return _written(spark, df, input_dir, "onboard_feeds_by_column_names", "fct_feed_metrics")


# Whole warehouse ------------------------------------------------------------------

def warehouse(spark: SparkSession, input_dir: str, job: str = "warehouse") -> Warehouse:
    """The warehouse a job keeps for an input folder, under the session's
    warehouse root."""
    return Warehouse(spark, dataset_root(spark, input_dir, job))


def built_warehouse(spark: SparkSession, input_dir: str, job: str) -> Warehouse:
    """A warehouse of the input folder's present rows, built for one job.

    Jobs may run side by side: each builds in its own place, writes only new files and commits them at the end."""
    wh = warehouse(spark, input_dir, job)
    wh.build(raw_retail(spark, input_dir), raw_transport(spark, input_dir))
    return wh


def warehouse_full_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write all ten warehouse tables; returns their row counts."""
    wh = warehouse(spark, input_dir, "warehouse_full_build")
    return counts_frame(spark, wh.build(raw_retail(spark, input_dir), raw_transport(spark, input_dir)))


def store_year(store: str, year: int) -> Column:
    """Staged retail rows of a store, however it is spelled, in a year."""
    name = F.lower(F.btrim("supermarket_name", F.lit(" ")))
    return (name == store) & (F.year("capture_date") == year)


def withdraw_faulty_captures(spark: SparkSession, input_dir: str, store: str = "pennywise", year: int = 2023) -> DataFrame:
    """Build the warehouse, then take back all that a store delivered in a year; returns the daily summary."""
    wh = IncrementalWarehouse(spark, dataset_root(spark, input_dir, "withdraw_faulty_captures"))
    wh.build(raw_retail(spark, input_dir), raw_transport(spark, input_dir))
    wh.withdraw_retail(store_year(store, year))
    return wh.read("fct_daily_summary").select(
        "date_key", "retail_observations", "supermarket_count", "category_count", "avg_price_gbp", "median_price_gbp",
        "avg_unit_price_gbp", "transport_observations", "data_completeness",
    )


def retail_analysis_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The retail fact joined to its dimensions and the day's mobility, written as one flat table."""
    wh = built_warehouse(spark, input_dir, "retail_analysis_table")
    df = reporting.retail_analysis_table(*(wh.read(m) for m in ("fct_retail_prices", "dim_product", "dim_supermarket", "fct_daily_summary")))
    return _written(spark, df, input_dir, "retail_analysis_table", "retail_analysis")


REBUILD_EXAMPLE_MODEL = "stage_transport_usage"


def warehouse_rebuild_from_model(spark: SparkSession, input_dir: str, model: str = REBUILD_EXAMPLE_MODEL) -> DataFrame:
    """Rebuild ``model`` and every table downstream of it in the shared
    warehouse, reading the other tables as last written."""
    wh = built_warehouse(spark, input_dir, "warehouse_rebuild_from_model")
    return counts_frame(spark, wh.rebuild_from(model, raw_retail(spark, input_dir), raw_transport(spark, input_dir)))


def warehouse_output_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the warehouse checks on the built tables; fails if any fails."""
    wh = built_warehouse(spark, input_dir, "warehouse_output_checks")
    return checks.assert_checks_pass(checks.warehouse_output_checks(wh.tables()))


def daily_tables_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staging's combined metrics against the daily summary, date by date."""
    wh = built_warehouse(spark, input_dir, "daily_tables_reconciliation")
    return checks.daily_tables_reconciliation(wh.read("combined_daily_metrics"), wh.read("fct_daily_summary"))


def publish_catalog_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish staging tables as lasting views and mart tables as stored tables."""
    wh = built_warehouse(spark, input_dir, "publish_catalog_tables")
    return publishing.publish_catalog(wh)


def warehouse_data_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the warehouse with its column descriptions and list these, with how many values each column lacks."""
    publishing.publish_catalog(built_warehouse(spark, input_dir, "warehouse_data_dictionary"))
    return publishing.data_dictionary(spark)


def builds_to_compare(spark: SparkSession, input_dir: str) -> tuple[Warehouse, Warehouse]:
    """The places of two builds: of all raw rows, and of those that pass the quarantine rules."""
    return tuple(warehouse(spark, input_dir, f"compare_warehouse_builds/{rows}") for rows in ("all_rows", "clean_rows"))


def compare_warehouse_builds(spark: SparkSession, input_dir: str) -> DataFrame:
    """What the quarantine rules would change in each warehouse table. Both builds have their own place; a published warehouse stays as it is."""
    whole, clean = builds_to_compare(spark, input_dir)
    retail, transport = raw_retail(spark, input_dir), raw_transport(spark, input_dir)
    whole.build(retail, transport)
    clean.build(quality.split_retail_quarantine(retail)[1], quality.split_transport_quarantine(transport)[1])
    return comparison.compare_builds(whole, clean)


EXPORT_EXAMPLE_MODEL = "dim_transport_type"


def export_table_csv(spark: SparkSession, input_dir: str, model: str = EXPORT_EXAMPLE_MODEL) -> DataFrame:
    """Export a warehouse table as CSV with a header; returns it read back."""
    wh = built_warehouse(spark, input_dir, "export_table_csv")
    path = f"{dataset_root(spark, input_dir, 'export_table_csv')}/{model}"
    return publishing.export_csv(spark, wh.read(model), path)


PREVIEW_EXAMPLE_MODEL = "fct_transport_usage"


def preview_table_rows(spark: SparkSession, input_dir: str, model: str = PREVIEW_EXAMPLE_MODEL, n: int = 10) -> DataFrame:
    """A few rows of a written warehouse table, read from its location."""
    wh = built_warehouse(spark, input_dir, "preview_table_rows")
    return wh.read(model).limit(n)


# Approximate aggregates -----------------------------------------------------------

def approx_daily_distinct_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch-based distinct products, stores and categories per day."""
    return approx.approx_daily_distinct_products(staged_retail(spark, input_dir))


def approx_daily_median_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch-based daily median price within a 1e-4 rank error."""
    return approx.approx_daily_median_price(staged_retail(spark, input_dir))


def approx_store_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentile prices per store."""
    return approx.approx_store_price_quantiles(staged_retail(spark, input_dir))


def approx_top_captured_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most captured products (up to twenty) with their counts."""
    return approx.approx_top_captured_products(raw_retail(spark, input_dir))


# Models ---------------------------------------------------------------------------

def mobility_price_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Least-squares line of daily mean price on daily mean usage."""
    return modelling.mobility_price_regression(daily_summary(spark, input_dir))


def mobility_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly usage forecast per series for the four weeks after its last week."""
    return modelling.mobility_forecast(staged_transport(spark, input_dir))


def mobility_forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out error of the weekly usage forecast per series against a naive forecast."""
    return modelling.mobility_forecast_backtest(staged_transport(spark, input_dir))


def product_price_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """K-means clusters of products by the shape of their monthly price paths."""
    return modelling.product_price_clusters(staged_retail(spark, input_dir))


def product_matching_across_stores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Titles at different stores that name the same product, grouped by a canonical key."""
    return modelling.product_matching_across_stores(raw_retail(spark, input_dir))


def price_anomaly_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """A score per capture of how unusual its price is for the product and store lately."""
    return modelling.price_anomaly_scoring(staged_retail(spark, input_dir))


def store_price_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like-for-like monthly price level of each store against the median store."""
    return prices.store_price_index(staged_retail(spark, input_dir))


def mobility_price_lag_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly price per category group against mobility lagged 0 to 8 weeks."""
    return modelling.mobility_price_lag_correlation(staged_retail(spark, input_dir), staged_transport(spark, input_dir))

