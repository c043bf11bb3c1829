"""Rule-driven classifiers: each returns a Spark ``Column`` built from
``CASE WHEN`` branches, evaluated JVM-side inside whole-stage codegen.

Matching follows SQL semantics: a NULL input matches no rule and falls to the
default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules as R


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def keyword_case(text: Column, rule_list, default: str | None, lower: bool = True) -> Column:
    """First matching (label, keywords) rule on substring containment."""
    t = F.lower(text) if lower else text
    expr = None
    for label, words in rule_list:
        cond = _contains_any(t, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def lookup_case(value: Column, rule_list, default: str | None, lower: bool = False) -> Column:
    """First matching (label, members) rule on exact membership."""
    v = F.lower(value) if lower else value
    expr = None
    for label, members in rule_list:
        cond = v.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def flag(cond: Column) -> Column:
    """True when ``cond`` holds, false otherwise (including NULL)."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


# Retail products ----------------------------------------------------------

def category_group(category_name: Column) -> Column:
    return keyword_case(category_name, R.CATEGORY_GROUP_RULES, R.CATEGORY_GROUP_DEFAULT)


def is_perishable(category_name: Column) -> Column:
    return flag(_contains_any(F.lower(category_name), R.PERISHABLE_KEYWORDS))


def unit_type(unit: Column) -> Column:
    u = F.lower(unit)
    expr = None
    for label, must, must_not in R.UNIT_TYPE_RULES:
        cond = _contains_any(u, must)
        for w in must_not:
            cond = cond & ~u.contains(w)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(R.UNIT_TYPE_DEFAULT))


# Supermarkets -------------------------------------------------------------

def store_format(supermarket_name: Column) -> Column:
    return keyword_case(supermarket_name, R.STORE_FORMAT_RULES, R.STORE_FORMAT_DEFAULT)


def market_segment(supermarket_name: Column) -> Column:
    return lookup_case(supermarket_name, R.MARKET_SEGMENT_RULES, R.MARKET_SEGMENT_DEFAULT, lower=True)


def is_discounter(supermarket_name: Column) -> Column:
    return flag(F.lower(supermarket_name).isin(R.DISCOUNTER_NAMES))


# Transport series (all case-sensitive) -------------------------------------

def transport_display_name(transport_type: Column) -> Column:
    expr = None
    for raw, label in R.TRANSPORT_DISPLAY_NAMES.items():
        cond = transport_type == F.lit(raw)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.replace(transport_type, F.lit("_"), F.lit(" ")))


def transport_mode(transport_type: Column) -> Column:
    return lookup_case(transport_type, R.TRANSPORT_MODE_RULES, R.TRANSPORT_MODE_DEFAULT)


def transport_category(transport_type: Column) -> Column:
    return lookup_case(transport_type, R.TRANSPORT_CATEGORY_RULES, R.TRANSPORT_CATEGORY_DEFAULT)


def is_london_specific(transport_type: Column) -> Column:
    return flag(transport_type.like(R.LONDON_TYPE_PATTERN))


def is_commercial_freight(transport_type: Column) -> Column:
    return flag(transport_type.isin(R.COMMERCIAL_FREIGHT_TYPES))


def is_aggregate_metric(transport_type: Column) -> Column:
    return flag(transport_type.isin(R.AGGREGATE_METRIC_TYPES))


def usage_category(usage_value: Column) -> Column:
    """Above / At / Below baseline; NULL usage counts as Below Baseline."""
    return (
        F.when(usage_value > F.lit(R.BASELINE_VALUE), F.lit(R.ABOVE_BASELINE))
        .when(usage_value == F.lit(R.BASELINE_VALUE), F.lit(R.AT_BASELINE))
        .otherwise(F.lit(R.BELOW_BASELINE))
    )


def percent_change_from_baseline(usage_value: Column) -> Column:
    return (usage_value - F.lit(R.BASELINE_VALUE)) * F.lit(100)


# Daily summary labels -----------------------------------------------------

def covid_period(date_col: Column) -> Column:
    expr = None
    for label, start, end in R.COVID_PERIODS:
        cond = date_col.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(date_col < F.lit(R.PANDEMIC_START), F.lit(R.PRE_PANDEMIC)).otherwise(
        F.lit(R.BETWEEN_RESTRICTIONS)
    )


def mobility_indicator(avg_usage: Column) -> Column:
    expr = F.when(avg_usage.isNull(), F.lit(None).cast("string"))
    for threshold, label in R.MOBILITY_THRESHOLDS:
        expr = expr.when(avg_usage >= F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(R.MOBILITY_DEFAULT))


def data_completeness(retail_n: Column, transport_n: Column) -> Column:
    return (
        F.when((retail_n > 0) & (transport_n > 0), F.lit(R.COMPLETE))
        .when(retail_n > 0, F.lit(R.RETAIL_ONLY))
        .when(transport_n > 0, F.lit(R.TRANSPORT_ONLY))
        .otherwise(F.lit(R.NO_DATA))
    )


def feed_category_group(category: Column) -> Column:
    return keyword_case(category, R.FEED_CATEGORY_GROUP_RULES, R.FEED_CATEGORY_GROUP_DEFAULT, lower=False)
