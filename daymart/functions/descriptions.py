"""What every column of the warehouse tables holds, in plain words for SQL users.

A column means the same wherever it occurs, so there is one description per name."""

COLUMN_DESCRIPTIONS = {
    # Keys
    "retail_price_key": "Hash of capture time, store and product; captures that agree in these share it",
    "transport_usage_key": "Hash of the day and the transport series",
    "combined_metrics_key": "Hash that identifies the day in this table",
    "daily_summary_key": "Hash that identifies the day in this summary",
    "product_key": "Hash of the product's name and category",
    "supermarket_key": "Hash of the store's name",
    "transport_type_key": "Hash of the transport series' name",
    # Days
    "capture_date": "Day on which the price was seen",
    "usage_date": "Day to which the usage refers",
    "metric_date": "Day on which at least one of the two feeds has rows",
    "date_key": "The day; joins facts and the daily summary to the calendar",
    "date_value": "The same day, for display and date arithmetic",
    "year": "Calendar year",
    "month": "Month of the year, January being 1",
    "day": "Day of the month",
    "quarter": "Quarter of the year, 1 to 4",
    "day_of_week": "Day of the week, counted from Sunday as 0",
    "day_of_year": "Day of the year, counted from 1",
    "week_of_year": "ISO week, which starts on Monday",
    "is_weekend": "True on Saturdays and Sundays",
    "month_name": "English name of the month",
    "day_name": "English name of the weekday",
    # Products and stores
    "supermarket_name": "Store name as scraped, with its spelling and spaces",
    "product_name": "Product title as shown by the store",
    "category_name": "Shelf category as the store words it",
    "unit": "Measure to which the unit price refers, as scraped",
    "is_own_brand": "True if the product carries the retailer's own brand",
    "category_group": "Broad group of the shelf category, found by keywords",
    "is_perishable": "True if the category holds goods that spoil soon",
    "unit_type": "Kind of measure: weight, volume, single items, packs or other",
    "store_format": "Size of store that the name points to",
    "market_segment": "Price level at which the chain competes",
    "is_discounter": "True for discount chains",
    # Prices
    "price_gbp": "Shelf price in pounds",
    "price_unit_gbp": "Price per unit of measure in pounds",
    "avg_price_gbp": "Mean shelf price of the day's captures in pounds",
    "min_price_gbp": "Lowest shelf price of the day in pounds",
    "max_price_gbp": "Highest shelf price of the day in pounds",
    "median_price_gbp": "Median shelf price of the day in pounds",
    "price_stddev_gbp": "Sample standard deviation of the day's shelf prices in pounds",
    "avg_unit_price_gbp": "Mean unit price of the day's captures in pounds",
    "retail_price_count": "Price captures of the day",
    "retail_observations": "Price captures of the day, 0 if none",
    "unique_products": "Different product titles captured that day",
    "unique_supermarkets": "Different store names captured that day",
    "unique_categories": "Different shelf categories captured that day",
    "supermarket_count": "Different store names with captures that day",
    "category_count": "Different shelf categories with captures that day",
    "own_brand_count": "Captures of own-brand products that day",
    "own_brand_ratio": "Share of the day's captures that are own-brand products, 0 to 1",
    # Transport
    "transport_type": "Name of the transport series as published",
    "transport_type_display_name": "Name of the transport series for reports",
    "transport_mode": "Road, rail, bus or other",
    "transport_category": "Whether the series is about public or private and commercial traffic",
    "is_london_specific": "True for series that cover London only",
    "is_commercial_freight": "True for vans and lorries",
    "is_aggregate_metric": "True for series that sum up others",
    "usage_value": "Usage relative to the time before the pandemic, which is 1",
    "usage_category": "Whether usage is above, at or below the level before the pandemic",
    "percent_change_from_baseline": "Difference from the level before the pandemic in percent",
    "transport_observation_count": "Published usage values of the day",
    "transport_observations": "Published usage values of the day, 0 if none",
    "transport_types_tracked": "Different transport series with rows that day",
    "transport_type_count": "Different transport series with values that day",
    "avg_transport_usage": "Mean usage of the day over all series, 1 being the level before the pandemic",
    "min_transport_usage": "Lowest usage of the day among the series",
    "max_transport_usage": "Highest usage of the day among the series",
    "motor_vehicles_usage": "Usage of all motor vehicles together",
    "tfl_tube_usage": "Usage of the London Underground",
    "tfl_bus_usage": "Usage of London buses",
    "national_rail_usage": "Usage of national rail",
    "avg_pct_change_from_baseline": "Mean difference from the level before the pandemic in percent",
    "above_baseline_count": "Usage values of the day above the level before the pandemic",
    "below_baseline_count": "Usage values of the day below the level before the pandemic",
    "at_baseline_count": "Usage values of the day exactly at the level before the pandemic",
    "avg_road_usage": "Mean usage of the day's road series",
    "avg_rail_usage": "Mean usage of the day's rail series",
    "avg_bus_usage": "Mean usage of the day's bus series",
    # Labels of days
    "has_retail_data": "True if the retail feed has rows that day",
    "has_transport_data": "True if the transport feed has rows that day",
    "has_both_sources": "True if both feeds have rows that day",
    "data_completeness": "Which of the two feeds have data that day",
    "covid_period": "Lockdown or other phase of restrictions in which the day lies",
    "mobility_indicator": "How far the day's mean usage was reduced, in words",
}
