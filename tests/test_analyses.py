"""Quality, mobility and price analyses against reference SQL."""

import pytest

from daymart import jobs
from daymart.operators import cleaning, history, mobility, prices, quality, timelines

from .oracle import assert_same_rows, duck_connection

CASES = [
    ("retail_repeated_rows", jobs.retail_repeated_rows, quality.RETAIL_REPEATED_ROWS_SQL),
    ("retail_key_collisions", jobs.retail_key_collisions, quality.RETAIL_KEY_COLLISIONS_SQL),
    ("feed_date_gaps", jobs.feed_date_gaps, quality.FEED_DATE_GAPS_SQL),
    ("feed_freshness_by_store", jobs.feed_freshness_by_store, quality.FEED_FRESHNESS_BY_STORE_SQL),
    ("product_attribute_conflicts", jobs.product_attribute_conflicts, quality.PRODUCT_ATTRIBUTE_CONFLICTS_SQL),
    ("raw_null_profile", jobs.raw_null_profile, quality.RAW_NULL_PROFILE_SQL),
    ("store_name_variants", jobs.store_name_variants, quality.STORE_NAME_VARIANTS_SQL),
    ("price_outliers", jobs.price_outliers, quality.PRICE_OUTLIERS_SQL),
    ("quarantine_bad_retail_rows", jobs.quarantine_bad_retail_rows, quality.QUARANTINE_BAD_RETAIL_ROWS_SQL),
    ("quarantine_bad_transport_rows", jobs.quarantine_bad_transport_rows, quality.QUARANTINE_BAD_TRANSPORT_ROWS_SQL),
    ("weekly_mobility_by_type", jobs.weekly_mobility_by_type, mobility.WEEKLY_MOBILITY_BY_TYPE_SQL),
    ("weekend_weekday_mobility", jobs.weekend_weekday_mobility, mobility.WEEKEND_WEEKDAY_MOBILITY_SQL),
    ("rolling_7day_mobility", jobs.rolling_7day_mobility, mobility.ROLLING_7DAY_MOBILITY_SQL),
    ("mobility_recovery_dates", jobs.mobility_recovery_dates, mobility.MOBILITY_RECOVERY_DATES_SQL),
    ("lockdown_mobility_drop", jobs.lockdown_mobility_drop, mobility.LOCKDOWN_MOBILITY_DROP_SQL),
    ("transport_type_coverage", jobs.transport_type_coverage, mobility.TRANSPORT_TYPE_COVERAGE_SQL),
    ("transport_value_revisions", jobs.transport_value_revisions, mobility.TRANSPORT_VALUE_REVISIONS_SQL),
    ("store_daily_price_stats", jobs.store_daily_price_stats, prices.STORE_DAILY_PRICE_STATS_SQL),
    ("product_daily_price", jobs.product_daily_price, prices.PRODUCT_DAILY_PRICE_SQL),
    ("price_change_events", jobs.price_change_events, prices.PRICE_CHANGE_EVENTS_SQL),
    ("cheapest_store_per_product_day", jobs.cheapest_store_per_product_day, prices.CHEAPEST_STORE_PER_PRODUCT_DAY_SQL),
    ("price_spread_across_stores", jobs.price_spread_across_stores, prices.PRICE_SPREAD_ACROSS_STORES_SQL),
    ("own_brand_share_by_store_month", jobs.own_brand_share_by_store_month, prices.OWN_BRAND_SHARE_BY_STORE_MONTH_SQL),
    ("top_price_risers", jobs.top_price_risers, prices.TOP_PRICE_RISERS_SQL),
    ("cleaned_retail_prices", jobs.cleaned_retail_prices, cleaning.CLEANED_RETAIL_PRICES_SQL),
    ("product_attribute_history", jobs.product_attribute_history, history.PRODUCT_ATTRIBUTE_HISTORY_SQL),
    ("price_promotions", jobs.price_promotions, history.PRICE_PROMOTIONS_SQL),
    ("store_price_index", jobs.store_price_index, prices.STORE_PRICE_INDEX_SQL),
    ("weekly_price_panel", jobs.weekly_price_panel, timelines.WEEKLY_PRICE_PANEL_SQL),
    ("price_change_decomposition", jobs.price_change_decomposition, timelines.PRICE_CHANGE_DECOMPOSITION_SQL),
    ("store_delivery_monitor", jobs.store_delivery_monitor, timelines.STORE_DELIVERY_MONITOR_SQL),
    ("past_mobility_reports", jobs.past_mobility_reports, timelines.PAST_MOBILITY_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    input_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, input_dir), duck_connection(input_dir), sql)
