"""Bring a built warehouse up to date without rebuilding it, with the same result as a full
build: new batches of retail rows, faulty ones taken back, and new releases of transport values.

Each change replaces or adds only the months of the row-level tables that it has rows in. The calendar and
the two daily tables keep the rows of all other days; those of touched days are computed again from
all rows of these days. One commit makes all of it visible, so a job that stops before it has changed
nothing, and running it again completes the change. Repeating a change that was made has no effect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import daily, dimensions, facts, staging
from ..sources.commits import OutdatedState, month_folder
from .warehouse import MODELS, Warehouse

#: Where a warehouse keeps the latest release of every transport value, beside its ten tables.
RELEASED = "feeds/transport_values"


def rows_on_dates(df: DataFrame, date_col: str, dates: DataFrame, nulls: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``date_col`` is one of ``dates`` (column ``d``), with ``nulls`` also those without a date if ``dates`` has NULL.
    The distinct dates, few however large the table, go to every task, so its rows aren't shuffled to find them."""
    touched = F.broadcast(dates.select(F.col("d").alias("_touched")).distinct())
    same = df[date_col].eqNullSafe(touched["_touched"]) if nulls else df[date_col] == touched["_touched"]
    return df.join(touched, same, "left_semi")


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``existing`` whose ``key`` is not in ``updates`` (NULL-safe),
    plus all of ``updates``."""
    keys = updates.select(F.col(key).alias("_k")).distinct()
    kept = existing.join(keys, existing[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.unionByName(updates)


def with_days_replaced(table: DataFrame, date_col: str, days: DataFrame, updates: DataFrame) -> DataFrame:
    """``table`` with ``updates`` in place of its rows on ``days`` (column ``d``), in order of the date."""
    touched = days.select(F.col("d").alias("_touched")).distinct()
    kept = table.join(touched, table[date_col].eqNullSafe(touched["_touched"]), "left_anti")
    return kept.unionByName(updates).orderBy(F.asc_nulls_last(date_col))


def latest_values(releases: DataFrame) -> DataFrame:
    """The value of each date and transport type in the latest release that lists them: the highest if
    it does so more than once, NULL only if all are. Rows without a release day, date or type are left out."""
    known = releases.where("published_on is not null and date is not null and transport_type is not null")
    latest = known.groupBy("date", "transport_type").agg(F.max(F.struct("published_on", "value")).alias("latest"))
    return latest.select("date", "transport_type", "latest.published_on", "latest.value")


class IncrementalWarehouse(Warehouse):
    """A :class:`Warehouse` that takes in changes of its feeds."""

    def applied_batches(self) -> set[str]:
        return set(self.state.batches)

    def _changed(self, change: Callable[[dict[str, list[str]]], bool], batches: frozenset[str] = frozenset()) -> list[tuple[str, int]]:
        """Let ``change`` replace folders in a copy of the present state and commit that, or nothing if it says
        so. It starts again if another job commits meanwhile. Returns the row count of every table."""
        while True:
            files = {name: list(paths) for name, paths in self.state.files.items()}
            if not change(files):
                break
            try:
                self.state.commit(files, self.state.batches | batches)
                break
            except OutdatedState:
                self.state.refresh()
        return [(m, self.row_count(m)) for m in MODELS]

    def _refresh_days(self, files: dict[str, list[str]], days: list[dt.date | None]) -> None:
        """Compute the calendar and both daily tables again on ``days``."""
        months = {month_folder(d) for d in days}
        touched = self.spark.createDataFrame([(d,) for d in days], "d date")
        retail, transport, fct_retail, fct_transport = (
            rows_on_dates(self.read_files(files, model, months), column, touched, nulls=True)
            for model, column in (("stage_retail_prices", "capture_date"), ("stage_transport_usage", "usage_date"), ("fct_retail_prices", "date_key"), ("fct_transport_usage", "date_key"))
        )
        for model, column, updates in (
            ("dim_date", "date_key", dimensions.dim_date((retail, "capture_date"), (transport, "usage_date"))),
            ("combined_daily_metrics", "metric_date", daily.combined_daily_metrics(retail, transport)),
            ("fct_daily_summary", "date_key", daily.fct_daily_summary(fct_retail, fct_transport)),
        ):
            self.store(files, model, with_days_replaced(self.read(model), column, touched, updates))

    def apply_retail_batch(self, raw_batch: DataFrame, batch_id: str) -> list[tuple[str, int]]:
        """Add ``raw_batch`` (raw retail rows) once; a repeated ``batch_id`` changes nothing."""

        def change(files: dict[str, list[str]]) -> bool:
            if batch_id in self.state.batches:
                return False
            staged = self.spark.read.parquet(*self.store(files, "stage_retail_prices", staging.stage_retail_prices(raw_batch), add=True))
            self.store(files, "fct_retail_prices", facts.fct_retail_prices(staged), add=True)
            for model, build, columns in [
                ("dim_product", dimensions.dim_product, ["product_name", "category_name", "unit", "is_own_brand"]),
                ("dim_supermarket", dimensions.dim_supermarket, ["supermarket_name"]),
            ]:
                new, present = build(staged), self.read(model)
                same = [new[c].eqNullSafe(present[c]) for c in columns]
                self.store(files, model, new.join(present, same, "left_anti"), add=True)
            self._refresh_days(files, days_of(staged, "capture_date"))
            return True

        return self._changed(change, frozenset([batch_id]))

    def withdraw_retail(self, faulty: Column) -> list[tuple[str, int]]:
        """Take back all staged retail rows for which ``faulty`` is true, as if they had never arrived. Products,
        stores and dates stay where other rows have them."""

        def change(files: dict[str, list[str]]) -> bool:
            is_faulty = F.coalesce(faulty, F.lit(False))
            days = days_of(self.read("stage_retail_prices").where(is_faulty), "capture_date")
            if not days:
                return False
            months = {month_folder(d) for d in days}
            kept = self.read_files(files, "stage_retail_prices", months).where(~is_faulty)
            self.store(files, "stage_retail_prices", kept, months=months)
            self.store(files, "fct_retail_prices", facts.fct_retail_prices(self.read_files(files, "stage_retail_prices", months)), months=months)
            # Any month may still have a member, so these need the columns of all remaining rows.
            for model, build in (("dim_product", dimensions.dim_product), ("dim_supermarket", dimensions.dim_supermarket)):
                self.store(files, model, build(self.read_files(files, "stage_retail_prices")))
            self._refresh_days(files, days)
            return True

        return self._changed(change)

    def build_from_releases(self, raw_retail: DataFrame, releases: DataFrame) -> list[tuple[str, int]]:
        """Build all tables from the retail feed and the latest value that ``releases`` have for each date and transport type."""
        path = self.state.write(latest_values(releases), RELEASED)
        return self.build(raw_retail, self.spark.read.parquet(path), further={RELEASED: [path]})

    def apply_transport_releases(self, releases: DataFrame) -> list[tuple[str, int]]:
        """Take in further releases, in any order: late values are added, revised ones replaced and
        withdrawn ones become NULL. Only days on which a value changed are computed again."""

        def change(files: dict[str, list[str]]) -> bool:
            if RELEASED not in files:
                raise ValueError(f"{self.root} was not built from releases")
            before = self.spark.read.parquet(*files[RELEASED])
            path = self.state.write(latest_values(before.unionByName(releases.select(*before.columns))), RELEASED)
            files[RELEASED], now = [path], self.spark.read.parquet(path)
            changed = now.select("date", "transport_type", "value").exceptAll(before.select("date", "transport_type", "value"))
            days = days_of(changed, "date")
            if days:
                months = {month_folder(d) for d in days}
                in_months = now.join(self.spark.createDataFrame([(d.replace(day=1),) for d in days], "_month date").distinct(), F.trunc("date", "month") == F.col("_month"), "left_semi")
                self.store(files, "stage_transport_usage", staging.stage_transport_usage(in_months), months=months)
                staged = self.read_files(files, "stage_transport_usage", months)
                self.store(files, "fct_transport_usage", facts.fct_transport_usage(staged), months=months)
                self.store(files, "dim_transport_type", dimensions.dim_transport_type(self.read_files(files, "stage_transport_usage")))
                self._refresh_days(files, days)
            return True

        return self._changed(change)


def days_of(rows: DataFrame, column: str) -> list[dt.date | None]:
    """The distinct days in ``column``: one value per calendar day, however many rows there are."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def upsert_daily_summary(spark: SparkSession, wh: Warehouse, fct_retail: DataFrame, fct_transport: DataFrame,
                         calendar: DataFrame, touched_dates: DataFrame) -> DataFrame:
    """Replace or insert the summary rows of ``touched_dates`` (column ``d``)
    recomputed from the given facts and calendar; rows of other dates stay as
    written. Returns the merged table as committed."""
    dated = touched_dates.where("d is not null")
    updates = daily.fct_daily_summary(*(rows_on_dates(df, "date_key", dated) for df in (fct_retail, fct_transport, calendar)))
    files = dict(wh.state.files)
    wh.store(files, "fct_daily_summary", with_days_replaced(wh.read("fct_daily_summary"), "date_key", dated, updates))
    wh.state.commit(files, wh.state.batches)
    return wh.read("fct_daily_summary")
