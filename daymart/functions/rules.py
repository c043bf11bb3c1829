"""Classification rule lists used by the dimensions and the daily summary.

Each list is plain data, evaluated in the order written: the first rule that
matches wins. The generic helpers in :mod:`daymart.functions.classify` turn
these lists into Spark ``CASE WHEN`` expressions, so a team can pass its own
lists to classify another feed.
"""

from __future__ import annotations

import datetime as _dt

# Product category groups: (label, keywords). A category matches when its
# lower-cased text contains any keyword. Order matters: "Frozen Fish" is
# Protein because the Protein rule comes before Frozen Foods.
CATEGORY_GROUP_RULES: list[tuple[str, list[str]]] = [
    ("Fresh Produce", ["fruit", "vegetable", "produce"]),
    ("Protein", ["meat", "poultry", "fish"]),
    ("Dairy", ["dairy", "milk", "cheese"]),
    ("Bakery", ["bread", "bakery"]),
    ("Frozen Foods", ["frozen"]),
    ("Beverages", ["drink", "beverage"]),
    ("Snacks & Confectionery", ["snack", "confection"]),
    ("Household", ["household", "cleaning"]),
    ("Health & Personal Care", ["personal", "health"]),
]
CATEGORY_GROUP_DEFAULT = "Other"

# Keywords that mark a category as perishable (a separate list from the
# groups above: "Cheese" is Dairy but not perishable).
PERISHABLE_KEYWORDS: list[str] = ["fresh", "fruit", "vegetable", "dairy", "meat", "bakery"]

# Unit-of-measure types: (label, keywords that must appear, keywords that must
# not appear). "ml" contains "l", so "Volume (ml)" can never be reached; the
# order is kept as published so results stay comparable.
UNIT_TYPE_RULES: list[tuple[str, list[str], list[str]]] = [
    ("Weight (kg)", ["kg", "kilo"], []),
    ("Weight (g)", ["g"], ["kg"]),
    ("Volume (l)", ["l", "litre"], []),
    ("Volume (ml)", ["ml"], []),
    ("Each", ["each", "unit"], []),
    ("Pack", ["pack"], []),
]
UNIT_TYPE_DEFAULT = "Other"

# Store formats from words in the lower-cased store name.
STORE_FORMAT_RULES: list[tuple[str, list[str]]] = [
    ("Express/Convenience", ["express", "local", "metro"]),
    ("Hypermarket", ["extra", "superstore"]),
]
STORE_FORMAT_DEFAULT = "Standard Supermarket"

# Market segments from the whole lower-cased store name (no trimming).
MARKET_SEGMENT_RULES: list[tuple[str, list[str]]] = [
    ("Discount", ["aldi", "lidl"]),
    ("Premium", ["waitrose", "marks & spencer", "m&s"]),
]
MARKET_SEGMENT_DEFAULT = "Mid-Market"
DISCOUNTER_NAMES: list[str] = ["aldi", "lidl"]

# Transport series: display names for the known types (case-sensitive).
TRANSPORT_DISPLAY_NAMES: dict[str, str] = {
    "cars": "Cars",
    "light_commercial_vehicles": "Light Commercial Vehicles",
    "heavy_goods_vehicles": "Heavy Goods Vehicles",
    "all_motor_vehicles": "All Motor Vehicles",
    "tfl_tube": "TfL Tube",
    "tfl_bus": "TfL Bus",
    "national_rail": "National Rail",
    "national_rail_noCR": "National Rail (excluding Crossrail)",
}

# Transport modes: the same lists drive transport_mode, transport_category and
# the Road / Rail / Bus means of the daily summary.
ROAD_TYPES: list[str] = ["cars", "light_commercial_vehicles", "heavy_goods_vehicles", "all_motor_vehicles"]
RAIL_TYPES: list[str] = ["tfl_tube", "national_rail", "national_rail_noCR"]
BUS_TYPES: list[str] = ["tfl_bus"]
TRANSPORT_MODE_RULES: list[tuple[str, list[str]]] = [
    ("Road", ROAD_TYPES),
    ("Rail", RAIL_TYPES),
    ("Bus", BUS_TYPES),
]
TRANSPORT_MODE_DEFAULT = "Other"
TRANSPORT_CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Public", RAIL_TYPES + BUS_TYPES),
    ("Private/Commercial", ROAD_TYPES),
]
TRANSPORT_CATEGORY_DEFAULT = "Other"
LONDON_TYPE_PATTERN = "tfl_%"  # SQL LIKE: the underscore matches any one character
COMMERCIAL_FREIGHT_TYPES: list[str] = ["light_commercial_vehicles", "heavy_goods_vehicles"]
AGGREGATE_METRIC_TYPES: list[str] = ["all_motor_vehicles"]

# The series a clean transport feed may carry; anything else is quarantined.
KNOWN_TRANSPORT_TYPES: list[str] = ROAD_TYPES + ["tfl_tube", "tfl_bus", "national_rail", "national_rail_noCR"]

# Usage relative to the pre-pandemic baseline (1.0).
BASELINE_VALUE = 1.0
ABOVE_BASELINE = "Above Baseline"
AT_BASELINE = "At Baseline"
BELOW_BASELINE = "Below Baseline"

# UK covid periods, inclusive date ranges checked in this order; dates before
# the first lockdown are Pre-Pandemic and every other date is Between
# Restrictions.
COVID_PERIODS: list[tuple[str, _dt.date, _dt.date]] = [
    ("First Lockdown", _dt.date(2020, 3, 23), _dt.date(2020, 6, 15)),
    ("Second Lockdown", _dt.date(2020, 11, 5), _dt.date(2020, 12, 2)),
    ("Third Lockdown", _dt.date(2021, 1, 6), _dt.date(2021, 3, 8)),
]
PRE_PANDEMIC = "Pre-Pandemic"
PANDEMIC_START = _dt.date(2020, 3, 23)
BETWEEN_RESTRICTIONS = "Between Restrictions"
COVID_PERIOD_LABELS: list[str] = [p[0] for p in COVID_PERIODS] + [PRE_PANDEMIC, BETWEEN_RESTRICTIONS]

# Mobility indicator thresholds on the mean daily usage, checked high to low.
MOBILITY_THRESHOLDS: list[tuple[float, str]] = [
    (0.9, "Near Normal"),
    (0.7, "Moderately Reduced"),
    (0.5, "Significantly Reduced"),
]
MOBILITY_DEFAULT = "Severely Reduced"

# Daily summary completeness labels.
COMPLETE = "Complete"
RETAIL_ONLY = "Retail Only"
TRANSPORT_ONLY = "Transport Only"
NO_DATA = "No Data"
COMPLETENESS_LABELS: list[str] = [COMPLETE, RETAIL_ONLY, TRANSPORT_ONLY]

# Category groups of an added generic feed: case-sensitive substrings.
FEED_CATEGORY_GROUP_RULES: list[tuple[str, list[str]]] = [
    ("Food & Beverage", ["food"]),
    ("Transportation", ["transport"]),
]
FEED_CATEGORY_GROUP_DEFAULT = "Other"
