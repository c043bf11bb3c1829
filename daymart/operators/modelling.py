"""Statistical models over the warehouse: regression, forecasting,
clustering of price paths, cross-store product matching and price anomaly
scores.

All fitting is done with Spark aggregates, windows or Spark ML on tables that
Spark has already reduced (one row per day, per week, per product or per
product-store-day), never by collecting data to the driver.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import classify as C
from ..functions.stats import decimal_mean, grouped_median
from ..session import ensure_checkpoint_dir
from .prices import priced_rows


# Regression -----------------------------------------------------------------

def linear_fit(df: DataFrame, y: str, x: str, group: list[str] | None = None) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` (per group), with
    n, slope, intercept and r2 (squared Pearson correlation). Rows with a
    NULL in either column are left out; slope, intercept and r2 are NULL when
    n < 2 or x has zero variance (r2 also when y has zero variance)."""
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    n = F.count(F.lit(1))
    var_x = F.var_pop(x)
    var_y = F.var_pop(y)
    cov = F.covar_pop(y, x)
    fitted = (n >= 2) & (var_x > 0)
    slope = F.when(fitted, cov / var_x)
    aggs = [
        n.alias("n"),
        slope.alias("slope"),
        F.when(fitted, F.avg(y) - cov / var_x * F.avg(x)).alias("intercept"),
        F.when(fitted & (var_y > 0), (cov * cov) / (var_x * var_y)).alias("r2"),
    ]
    return rows.groupBy(*(group or [])).agg(*aggs)


def mobility_price_regression(summary: DataFrame) -> DataFrame:
    """Daily mean shelf price regressed on daily mean transport usage."""
    return linear_fit(summary, "avg_price_gbp", "avg_transport_usage")


# Forecasting ----------------------------------------------------------------

def weekly_usage(stg_transport: DataFrame) -> DataFrame:
    """Mean usage and row count per series and Monday-starting week."""
    usable = stg_transport.where(
        F.col("usage_date").isNotNull() & F.col("transport_type").isNotNull() & F.col("usage_value").isNotNull()
    )
    return usable.groupBy("transport_type", cal.week_start(F.col("usage_date")).alias("week_start")).agg(
        F.avg("usage_value").alias("avg_usage"), F.count(F.lit(1)).alias("observations")
    )


#: What a week counts for in a trend, relative to the week after it.
WEEK_WEIGHT = 0.85


def forecast_weekly(weekly: DataFrame, after: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    """Forecast each series' weekly mean usage for the ``horizon_weeks`` weeks
    after ``last_week`` of ``after`` (transport_type, last_week).

    A line is fitted to the series' whole history in ``weekly``
    (transport_type, week_start, avg_usage) at its real dates, so missing weeks count as
    time; older weeks weigh less. A series with one week stays at its level. A forecast is
    never negative, nor further outside the values seen than these lie apart."""
    newest = weekly.groupBy("transport_type").agg(F.max("week_start").alias("_newest"))
    aged = weekly.join(newest, "transport_type").withColumn("_x", F.datediff("week_start", "_newest") / 7)
    w, x, y = F.pow(F.lit(1 / WEEK_WEIGHT), F.col("_x")), F.col("_x"), F.col("avg_usage")
    sums = aged.groupBy("transport_type", "_newest").agg(
        F.count(F.lit(1)).alias("fitted_weeks"), F.min(y).alias("_lo"), F.max(y).alias("_hi"),
        F.sum(w).alias("_w"), F.sum(w * x).alias("_wx"), F.sum(w * y).alias("_wy"), F.sum(w * x * x).alias("_wxx"), F.sum(w * x * y).alias("_wxy"),
    )
    spread = F.col("_w") * F.col("_wxx") - F.col("_wx") * F.col("_wx")
    slope = F.when(F.col("fitted_weeks") >= 2, (F.col("_w") * F.col("_wxy") - F.col("_wx") * F.col("_wy")) / spread).otherwise(0.0)
    fit = sums.withColumn("trend_per_week", slope).withColumn("_level", (F.col("_wy") - F.col("trend_per_week") * F.col("_wx")) / F.col("_w"))
    ahead = fit.join(after, "transport_type").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("horizon"))
    ahead = ahead.withColumn("week_start", F.date_add("last_week", F.col("horizon") * 7))
    value = F.col("_level") + F.col("trend_per_week") * F.datediff("week_start", "_newest") / 7
    reach = F.col("_hi") - F.col("_lo")
    bounded = F.greatest(F.lit(0.0), F.col("_lo") - reach, F.least(value, F.col("_hi") + reach))
    bounded = F.when(F.col("fitted_weeks") > 2, bounded).otherwise(F.greatest(F.lit(0.0), value))
    return ahead.select("transport_type", "week_start", "horizon", bounded.alias("forecast_usage"), "fitted_weeks", "trend_per_week")


def mobility_forecast(stg_transport: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    """Forecast each transport type's weekly mean usage for the weeks after
    the feed ends, also for series that ended earlier (see :func:`forecast_weekly`)."""
    weekly = weekly_usage(stg_transport)
    end = weekly.agg(F.max("week_start").alias("last_week"))
    return forecast_weekly(weekly, weekly.select("transport_type").distinct().crossJoin(F.broadcast(end)), horizon_weeks)


def mobility_forecast_backtest(stg_transport: DataFrame, holdout_weeks: int = 4) -> DataFrame:
    """Held-out accuracy of the forecast: each series' last ``holdout_weeks``
    weeks are forecast from the weeks before them and
    compared with what was observed. mae_trend is the mean absolute error of
    the trend forecast, mae_naive that of repeating the last training week;
    weeks_scored counts the held-out weeks that have both. Every series is returned;
    one without earlier weeks has no scored weeks and NULL errors."""
    weekly = weekly_usage(stg_transport)
    cut = weekly.groupBy("transport_type").agg(F.date_sub(F.max("week_start"), 7 * holdout_weeks).alias("last_week"))
    marked = weekly.join(cut, "transport_type")
    train = marked.where(F.col("week_start") <= F.col("last_week")).select("transport_type", "week_start", "avg_usage")
    actual = marked.where(F.col("week_start") > F.col("last_week")).select("transport_type", "week_start", F.col("avg_usage").alias("actual_usage"))
    naive = train.groupBy("transport_type").agg(F.max_by("avg_usage", "week_start").alias("naive_usage"))
    forecast = forecast_weekly(train, cut, holdout_weeks).select("transport_type", "week_start", "forecast_usage")
    scored = actual.join(forecast, ["transport_type", "week_start"], "left").join(naive, "transport_type", "left")
    return scored.groupBy("transport_type").agg(
        F.count("forecast_usage").alias("weeks_scored"),
        F.avg(F.abs(F.col("forecast_usage") - F.col("actual_usage"))).alias("mae_trend"),
        F.avg(F.abs(F.col("naive_usage") - F.col("actual_usage"))).alias("mae_naive"),
    )


def log_price(price: Column) -> Column:
    """Log of a price plus one penny, so that free products have one too."""
    return F.log(F.greatest(price.cast("double"), F.lit(0.0)) + 0.01)


# Clustering of monthly price paths ------------------------------------------

def monthly_price_paths(stg_retail: DataFrame, min_months: int = 1) -> tuple[DataFrame, int]:
    """Per product seen in at least ``min_months`` months: its path of
    monthly median prices relative to its median month, on a log scale
    drawn towards +-1 by a hyperbolic tangent (so one implausible price
    doesn't outweigh a whole path), as a fixed-length
    array over the feed's month range; a month without captures counts as
    0 (the product's typical level). Returns the paths and their length.

    Monthly medians are exact and distributed; the per-product step sees at
    most one value per month."""
    rows = priced_rows(stg_retail).withColumn("month", cal.month_start(F.col("capture_date")))
    monthly = grouped_median(rows, ["product_name", "month"], "price_gbp", alias="month_price")
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return monthly.select("product_name").limit(0), 0
    lo = bounds["lo"]
    length = (bounds["hi"].year - lo.year) * 12 + bounds["hi"].month - lo.month + 1
    idx = F.months_between(F.col("month"), F.lit(lo)).cast("int")
    per_product = monthly.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.percentile(F.col("month_price"), 0.5).alias("_typical"),
        F.map_from_entries(F.collect_list(F.struct(idx, F.col("month_price")))).alias("_by_month"),
    )
    per_product = per_product.where(F.col("months_observed") >= min_months)

    def rel(i):
        v = log_price(F.try_element_at(F.col("_by_month"), i)) - log_price(F.col("_typical"))
        return F.coalesce(F.tanh(v), F.lit(0.0))

    path = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), rel)
    return per_product.select("product_name", "months_observed", path.alias("path")), length


def product_price_clusters(stg_retail: DataFrame, k: int = 6, min_months: int = 1, seed: int = 7) -> DataFrame:
    """K-means (Spark ML) on relative monthly price paths: products in the
    same cluster moved alike through the period. Returns each product's
    cluster and its distance to the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    paths, length = monthly_price_paths(stg_retail, min_months)
    if length == 0:
        return paths
    # K-means passes over its input many times: materialise the per-product
    # features once in the reliable checkpoint folder.
    ensure_checkpoint_dir(stg_retail.sparkSession)
    features = paths.withColumn("features", array_to_vector("path")).checkpoint(eager=True)
    n_products = features.count()
    model = KMeans(k=max(1, min(k, n_products)), seed=seed, maxIter=40, featuresCol="features").fit(features)
    assigned = model.transform(features)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_col = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])[F.col("prediction")]
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), centre_col, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return assigned.select(
        "product_name", F.col("prediction").alias("cluster"), "months_observed", dist.alias("distance_to_centre")
    )


# Cross-store product matching -------------------------------------------------

def canonical_title(title: Column) -> Column:
    """A matching key for a product title: the whole text
    lower-cased, '&' read as 'and', punctuation turned into spaces,
    numbers glued to their unit ('2.27 L' -> '2.27l'), tokens sorted."""
    t = F.lower(title)
    t = F.regexp_replace(t, "&", " and ")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}.]+", " ")
    t = F.regexp_replace(t, r"(?<!\d)\.|\.(?!\d)", " ")
    t = F.regexp_replace(t, r"(\d)\s+(kg|g|ml|cl|l|pack|x)\b", "$1$2")
    tokens = F.array_sort(F.array_compact(F.split(F.trim(t), r"\s+")))
    return F.array_join(tokens, " ")


def product_matching_across_stores(raw_retail: DataFrame) -> DataFrame:
    """Titles grouped by canonical key: one row per (key, store, stored
    title) for keys carried by at least two distinct titles and two stores, with how many
    titles and stores share the key. No candidate pairs are generated: each
    distinct (title, store) is assigned its key, and keys are grouped."""
    per_title = (
        raw_retail.where(F.col("product_name").isNotNull() & F.col("supermarket_name").isNotNull())
        .groupBy("product_name", "supermarket_name")
        .agg(F.count(F.lit(1)).alias("captures"))
        .withColumn("match_key", canonical_title(F.col("product_name")))
    )
    per_key = (
        per_title.groupBy("match_key")
        .agg(F.count_distinct("product_name").alias("titles"), F.count_distinct("supermarket_name").alias("stores"))
        .where((F.col("titles") >= 2) & (F.col("stores") >= 2))
    )
    return (
        per_title.join(per_key, "match_key")
        .select(
            F.md5("match_key").alias("match_id"), "match_key", "supermarket_name", "product_name", "captures",
            "titles", "stores",
        )
    )


# Price anomaly scores --------------------------------------------------------

def _earlier_days(days: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each day of a group, how many earlier days it has and the mean and deviation of their ``_day``."""
    earlier = Window.partitionBy(*keys).orderBy("capture_date").rowsBetween(Window.unboundedPreceding, -1)
    history = F.struct(
        F.lit(name).alias("basis"), F.count("_day").over(earlier).alias("days"),
        F.avg("_day").over(earlier).alias("mean"), F.stddev_pop("_day").over(earlier).alias("std"),
    )
    return days.select(*keys, "capture_date", history.alias(f"_{name}"))


def price_anomaly_scoring(stg_retail: DataFrame, min_history: int = 5, min_log_std: float = 0.02, threshold: float = 4.0) -> DataFrame:
    """Score each capture by how far its log price lies from what is usual:
    score = |log(price) - mean| / max(std, ``min_log_std``) over daily mean log prices.

    Usual is the product at the store on all earlier days; with fewer than
    ``min_history`` of these, the product at any store on all earlier days; failing that
    too, its category group over the whole feed. ``basis`` names the one used, so every
    capture with a price, product, store and day has a score. Both histories meet as one row per
    product, store and day, and the captures join them once; adaptive execution splits a skewed product there."""
    rows = priced_rows(stg_retail).withColumns({"_log": log_price(F.col("price_gbp")), "_group": C.category_group(F.col("category_name"))})
    rows = rows.where(F.col("product_name").isNotNull() & F.col("supermarket_name").isNotNull())
    product, pair = ["product_name"], ["product_name", "supermarket_name"]
    store_days = rows.groupBy(*pair, "capture_date").agg(F.sum("_log").alias("_sum"), F.count("_log").alias("_n"))
    product_days = store_days.groupBy(*product, "capture_date").agg((F.sum("_sum") / F.sum("_n")).alias("_day"))
    histories = _earlier_days(store_days.withColumn("_day", F.col("_sum") / F.col("_n")), pair, "store").join(
        _earlier_days(product_days, product, "product"), [*product, "capture_date"]
    )
    out = rows.join(histories, [*pair, "capture_date"])
    groups = rows.groupBy("_group", "capture_date").agg(F.avg("_log").alias("_day"), F.avg(F.col("_log") * F.col("_log")).alias("_square")).groupBy("_group").agg(F.struct(
        F.lit("category").alias("basis"), F.count("_day").alias("days"), F.avg("_day").alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.avg("_square") - F.avg("_day") * F.avg("_day"))).alias("std")).alias("_category"))
    out = out.join(groups, "_group")
    enough = lambda c: F.when(F.col(f"{c}.days") >= min_history, F.col(c))
    out = out.withColumn("_usual", F.coalesce(enough("_store"), enough("_product"), F.col("_category")))
    score = F.abs(F.col("_log") - F.col("_usual.mean")) / F.greatest(F.col("_usual.std"), F.lit(min_log_std))
    return out.select(
        "capture_date", "supermarket_name", "product_name", "price_gbp", (F.exp("_usual.mean") - 0.01).alias("baseline_price"),
        F.col("_usual.days").alias("history_days"), score.alias("anomaly_score"), (score > threshold).alias("is_anomaly"), F.col("_usual.basis").alias("basis"),
    )


def mobility_price_lag_correlation(stg_retail: DataFrame, stg_transport: DataFrame, max_lag_weeks: int = 8) -> DataFrame:
    """Per category group and lag k (0 to ``max_lag_weeks``): Pearson
    correlation of the weekly mean shelf price with the mean transport usage
    k weeks earlier, over the weeks where both exist (NULL below two weeks or
    for zero variance). Both series are one row per week; the lagged copies
    of the usage series are ``max_lag_weeks + 1`` rows per week."""
    week = cal.week_start(F.col("capture_date"))
    prices = (
        priced_rows(stg_retail)
        .groupBy(C.category_group(F.col("category_name")).alias("category_group"), week.alias("week_start"))
        .agg(decimal_mean(F.col("price_gbp")).alias("avg_price"))
    )
    usage = weekly_usage(stg_transport).groupBy("week_start").agg(
        (F.sum(F.col("avg_usage") * F.col("observations")) / F.sum("observations")).alias("avg_usage")
    )
    lagged = usage.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag_weeks))).alias("lag_weeks"), "week_start", "avg_usage"
    ).select("lag_weeks", F.date_add("week_start", F.col("lag_weeks") * 7).alias("week_start"), "avg_usage")
    corr = F.corr("avg_price", "avg_usage")
    n = F.count(F.lit(1))
    return (
        prices.join(lagged, "week_start")
        .groupBy("category_group", "lag_weeks")
        .agg(n.alias("n_weeks"), F.when((n >= 2) & ~F.isnan(corr), corr).alias("correlation"))
    )
