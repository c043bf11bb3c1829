"""Comparing two builds: made-up rows, and a count of equal rows by hand over whole tables."""

from collections import Counter
from decimal import Decimal

from daymart import jobs
from daymart.plans.comparison import compare_builds, row_changes

SCHEMA = "name string, n int, mean double, spread double"


def changes(spark, before, after):
    return tuple(row_changes(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).first())


def test_rows_match_once_each(spark):
    nan = float("nan")
    before = [
        ("a", 1, 1.0, None), ("a", 1, 1.0, None), ("a", 1, 1.0, None),  # three of these, later two
        ("A", 1, 1.0, None), (None, None, None, None), ("b", 2, nan, 0.5),
        ("c", 3, 0.1 + 0.2, 7.0), ("c", 3, 0.30001, 7.0),  # one moves by a rounding error, one by more
        ("d", 4, 1.0, 5.0), ("d", 4, 1.0000001, 3.0),  # near in one column only
    ]
    after = [
        ("a", 1, 1.0, None), ("a", 1, 1.0, None), (None, None, None, None), ("b", 2, nan, 0.5),
        ("c", 3, 0.3, 7.0), ("c", 3, 0.30003, 7.0), ("d", 4, 1.0, 3.0), ("d", 4, 1.0000001, 5.0), ("e", 5, 1.0, 1.0),
    ]
    assert changes(spark, before, after) == (10, 9, 7, 3, 2)
    assert changes(spark, after, before) == (9, 10, 7, 2, 3)
    assert changes(spark, before, before) == (10, 10, 10, 0, 0)
    assert changes(spark, before, []) == (10, 0, 0, 10, 0)
    assert changes(spark, [], []) == (0, 0, 0, 0, 0)


def test_rows_without_floating_point_values_match_by_digest(spark):
    schema = "a string, b string, n decimal(10,4)"
    before = [("x", None, 1), ("x", None, 1), (None, None, None), ("y", "", 2), ("z", "w", 3)]
    after = [(None, "x", 1), ("x", None, 1), (None, None, None), ("y", None, 2), ("z", "w", 3)]
    before, after = (spark.createDataFrame([(a, b, None if n is None else Decimal(n)) for a, b, n in rows], schema) for rows in (before, after))
    found = row_changes(before, after)
    assert tuple(found.first()) == (5, 5, 3, 2, 2)
    # What is shuffled are digests, not the rows' texts.
    exchanges = [x for x in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x]
    assert exchanges and not any("(a#" in x for x in exchanges)


def test_what_bad_rows_change_in_the_warehouse(spark, odd_dir):
    found = {r["table_name"]: tuple(r)[1:] for r in jobs.compare_warehouse_builds(spark, odd_dir).collect()}
    whole, clean = jobs.builds_to_compare(spark, odd_dir)
    assert len(found) == 10 and found["stage_retail_prices"][3] > 0
    for model in ("stage_retail_prices", "dim_product", "dim_date", "dim_transport_type", "fct_retail_prices"):  # no floating-point columns
        old, new = (Counter(tuple(r) for r in build.read(model).collect()) for build in (whole, clean))
        same = (old & new).total()
        assert found[model] == (old.total(), new.total(), same, old.total() - same, new.total() - same)
    assert all(r["removed"] == r["added"] == 0 for r in compare_builds(whole, whole).collect())
