"""Add a new daily feed to the warehouse: stage it, build its category
dimension and its fact table against the existing calendar, and write the
three tables without touching the existing ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, facts, staging
from ..operators.staging import STAGE_GENERIC_FEED_SQL
from ..sources import sinks

FEED_TABLES = ["stage_generic_feed", "dim_category", "fct_daily_metrics"]


def onboard_feed(spark: SparkSession, raw_feed: DataFrame, calendar: DataFrame, root: str, *columns: str) -> list[tuple[str, int]]:
    """Write the staged feed, its category dimension and its fact table under
    ``root`` (each replacing earlier output) and return their row counts.
    The dimension and fact read the staged table back from where it was
    written, so the raw feed is scanned once. ``columns`` names the feed's date,
    category and value column where they differ from the usual ones."""
    root = root.rstrip("/")
    loc = {name: f"{root}/{name}" for name in FEED_TABLES}
    sinks.write_parquet(staging.stage_generic_feed(raw_feed, *columns), loc["stage_generic_feed"])
    staged = sinks.read_table(spark, loc["stage_generic_feed"])
    sinks.write_parquet(dimensions.dim_category(staged), loc["dim_category"])
    sinks.write_parquet(facts.fct_daily_metrics(staged, calendar), loc["fct_daily_metrics"])
    return [(name, sinks.row_count(spark, loc[name])) for name in FEED_TABLES]


def combined_facts(named_feeds: dict[str, tuple[DataFrame, str, str, str]], calendar: DataFrame) -> DataFrame:
    """One fact table over several feeds that keep their own column names:
    each feed's name maps to its rows and its date, category and value
    column. ``feed`` names the feed that a row comes from."""
    staged = [
        staging.stage_generic_feed(raw, *columns).withColumn("feed", F.lit(name))
        for name, (raw, *columns) in named_feeds.items()
    ]
    return facts.fct_daily_metrics(reduce(DataFrame.unionByName, staged), calendar, "feed")


# Reference SQL (DuckDB dialect): row counts of the three feed tables.
ONBOARD_GENERIC_FEED_SQL = f"""
with stg as ({STAGE_GENERIC_FEED_SQL})
select 'stage_generic_feed' as table_name, count(*) as row_count from stg
union all select 'dim_category', count(*) from (select distinct category from stg)
union all select 'fct_daily_metrics', count(*) from stg
"""
