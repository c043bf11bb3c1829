"""Approximate aggregates within their stated error, models against brute
force or held-out expectations, and late-row detection against a scan."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymart import jobs
from daymart.operators import modelling, quality
from daymart.sources import feeds


def test_approx_distinct_within_bounds(spark, sf_small):
    got = jobs.approx_daily_distinct_products(spark, sf_small)
    exact = jobs.staged_retail(spark, sf_small).where(F.col("capture_date").isNotNull()).groupBy("capture_date").agg(
        F.count_distinct("product_name").alias("p"), F.count_distinct("supermarket_name").alias("s"),
        F.count_distinct("category_name").alias("c"))
    rows = got.join(exact, "capture_date").collect()
    assert rows
    for est, true in (("products", "p"), ("stores", "s"), ("categories", "c")):
        errs = [abs(r[est] - r[true]) / r[true] if r[true] else float(r[est] != 0) for r in rows]
        assert max(errs) <= 0.15
        assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _rank_ok(values, estimate, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_approx_quantiles_rank_error(spark, sf_small):
    per_store = {r["supermarket_name"]: r for r in jobs.approx_store_price_quantiles(spark, sf_small).collect()}
    prices = (jobs.staged_retail(spark, sf_small)
              .where(F.col("supermarket_name").isNotNull() & F.col("price_gbp").isNotNull())
              .groupBy("supermarket_name").agg(F.collect_list(F.col("price_gbp").cast("double")).alias("v")).collect())
    for r in prices:
        est = per_store[r["supermarket_name"]]
        assert est["n"] == len(r["v"])
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(r["v"], est[col], q)


def test_heavy_hitters_rules(spark, sf_small):
    got = {r["product_name"]: r["captures"] for r in jobs.approx_top_captured_products(spark, sf_small).collect()}
    raw = jobs.raw_retail(spark, sf_small).where(F.col("product_name").isNotNull())
    total = raw.count()
    true = {r["product_name"]: r["count"] for r in raw.groupBy("product_name").count().collect()}
    assert len(got) <= 20
    for name, n in true.items():
        if n >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert true[name] >= 0.005 * total
        assert true[name] <= est <= true[name] + 0.005 * total


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0.2, 1.2, 200)
    y = 3.0 - 1.5 * x + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    r = modelling.linear_fit(df, "y", "x").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r["n"] == 200
    assert r["slope"] == pytest.approx(slope, rel=1e-9)
    assert r["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert r["r2"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-9)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    f = modelling.linear_fit(flat, "y", "x").first()
    assert f["n"] == 2 and f["slope"] is None and f["r2"] is None


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up series: usage rising by 0.01 a week, one value per day.
    start = dt.date(2023, 1, 2)
    rows = [(start + dt.timedelta(days=d), "cars", 0.5 + 0.01 * (d // 7), "k") for d in range(7 * 20)]
    stg = spark.createDataFrame(rows, "usage_date date, transport_type string, usage_value double, transport_usage_key string")
    # Hold out the last four weeks and forecast them.
    cutoff = start + dt.timedelta(days=7 * 16)
    fc = modelling.mobility_forecast(stg.where(F.col("usage_date") < F.lit(cutoff)), horizon_weeks=4)
    got = {r["week_start"]: r["forecast_usage"] for r in fc.collect()}
    for h in range(4):
        week = cutoff + dt.timedelta(days=7 * h)
        assert got[week] == pytest.approx(0.5 + 0.01 * (16 + h), abs=1e-9)


def test_backtest_scores_trend_against_naive(spark):
    # Made-up series: steadily rising usage, so the trend is exact and the naive forecast lags.
    start = dt.date(2023, 1, 2)
    rows = [(start + dt.timedelta(days=d), "cars", 0.5 + 0.01 * (d // 7), "k") for d in range(7 * 20)]
    stg = spark.createDataFrame(rows, "usage_date date, transport_type string, usage_value double, transport_usage_key string")
    r = modelling.mobility_forecast_backtest(stg, holdout_weeks=4).first()
    assert r["weeks_scored"] == 4
    assert r["mae_trend"] == pytest.approx(0.0, abs=1e-9)
    assert r["mae_naive"] == pytest.approx(0.025, abs=1e-9)


def _captures(spark, rows):
    return spark.createDataFrame(rows, feeds.RETAIL_RAW_SCHEMA)


def test_price_path_clusters_separate_shapes(spark):
    # Made-up products: four rising, four falling, captured monthly for two years.
    rows = []
    for m in range(24):
        day = dt.datetime(2021 + m // 12, m % 12 + 1, 5, 6)
        for i in range(4):
            rows.append((day, "Aldi", f"Rising {i}", "Dairy", round(1.0 + 0.05 * m + 0.01 * i, 2), 1.0, "l", True))
            rows.append((day, "Aldi", f"Falling {i}", "Dairy", round(3.0 - 0.05 * m + 0.01 * i, 2), 1.0, "l", True))
    from daymart.operators import staging
    out = modelling.product_price_clusters(staging.stage_retail_prices(_captures(spark, rows)), k=2)
    clusters = {r["product_name"]: r["cluster"] for r in out.collect()}
    rising = {clusters[f"Rising {i}"] for i in range(4)}
    falling = {clusters[f"Falling {i}"] for i in range(4)}
    assert len(rising) == 1 and len(falling) == 1 and rising != falling


def test_title_matching_groups_variants_without_pairs(spark):
    # Made-up titles: a longer title, a case variant and unit spacing.
    names = [
        ("Aldi", "Meadowbrook Whole Milk 2.27L"),
        ("LIDL", "Meadowbrook Whole Milk 2.27L | offer while stocks last"),
        ("Waitrose", "MEADOWBROOK whole milk 2.27 L"),
        ("Aldi", "Highmoor Sourdough Loaf 400g"),
    ]
    rows = [(dt.datetime(2022, 1, 1, 6), s, p, "Dairy", 1.0, 1.0, "l", False) for s, p in names]
    out = modelling.product_matching_across_stores(_captures(spark, rows)).collect()
    # The longer title is compared whole, so it is a product of its own.
    assert {r["product_name"] for r in out} == {names[0][1], names[2][1]}
    assert {r["match_id"] for r in out} == {out[0]["match_id"]}
    assert out[0]["titles"] == 2 and out[0]["stores"] == 2


def test_anomaly_score_flags_a_spike(spark):
    # Made-up daily captures of one product: a steady price with one spike.
    rows = []
    for d in range(40):
        price = 2.0 + (0.01 if d % 2 else 0.0)
        if d == 30:
            price = 6.0
        rows.append((dt.datetime(2022, 3, 1, 6) + dt.timedelta(days=d), "Aldi", "Eggs 12 Pack", "Eggs", price, 1.0, "pack", True))
    from daymart.operators import staging
    scored = modelling.price_anomaly_scoring(staging.stage_retail_prices(_captures(spark, rows))).collect()
    flagged = {r["capture_date"] for r in scored if r["is_anomaly"]}
    assert flagged == {dt.date(2022, 3, 31)}
    assert all(r["anomaly_score"] is not None for r in scored) and {r["basis"] for r in scored} == {"store", "category"}


def test_late_rows_match_a_sequential_scan(spark, sf_small):
    df = jobs.raw_retail_with_position(spark, sf_small)
    got = quality.late_rows(df, ["source_file", "row_index"], F.to_date("capture_date"), block_rows=997)
    got_keys = {(r["source_file"], r["row_index"]) for r in got.collect()}
    rows = sorted(df.select("source_file", "row_index", F.to_date("capture_date").alias("d")).collect(),
                  key=lambda r: (r["source_file"], r["row_index"]))
    latest, expected = None, set()
    for r in rows:
        if r["d"] is not None and latest is not None and r["d"] < latest:
            expected.add((r["source_file"], r["row_index"]))
        if r["d"] is not None:
            latest = r["d"] if latest is None else max(latest, r["d"])
    assert got_keys == expected and expected


def test_forecast_counts_missing_weeks_and_starts_after_the_feed(spark):
    # Made-up series: one rising by 0.01 a week with a gap, one that ends early.
    start = dt.date(2023, 1, 2)
    rows = [(start + dt.timedelta(weeks=w), "cars", 0.5 + 0.01 * w) for w in range(21) if not 8 <= w < 14]
    rows += [(start + dt.timedelta(weeks=w), "dlr", 0.4) for w in range(2)]
    stg = spark.createDataFrame(rows, "usage_date date, transport_type string, usage_value double")
    got = {(r["transport_type"], r["week_start"]): r["forecast_usage"] for r in modelling.mobility_forecast(stg, horizon_weeks=1).collect()}
    after = start + dt.timedelta(weeks=21)
    assert got == {("cars", after): pytest.approx(0.71), ("dlr", after): pytest.approx(0.4)}
    scored = {r["transport_type"]: r["weeks_scored"] for r in modelling.mobility_forecast_backtest(stg).collect()}
    assert scored == {"cars": 4, "dlr": 0}


def test_correlation_keeps_periods_without_usable_days(spark):
    from daymart.operators import mobility
    days = [("Complete", "First Lockdown", 1.0, None), ("Complete", "First Lockdown", 2.0, None), ("Partial", "Other", 1.0, 1.0)]
    summary = spark.createDataFrame(days, "data_completeness string, covid_period string, avg_price_gbp double, avg_transport_usage double")
    complete = summary.replace("Complete", mobility.R.COMPLETE, "data_completeness")
    assert sorted(tuple(r) for r in mobility.price_mobility_correlation(complete).collect()) == [("All", 0, None), ("First Lockdown", 0, None)]
