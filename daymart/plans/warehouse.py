"""Build the ten warehouse tables in dependency order and write each as
Parquet, or rebuild one table and everything downstream of it.

Each model reads its parents *from where they were written*, so every table
boundary cuts the lineage: a lost executor only recomputes the current
table's stages, and each parent is computed once however many children read
it. Models are the pure DataFrame functions of :mod:`daymart.operators`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import daily, dimensions, facts, staging
from ..operators.dimensions import STAGED_CTES_SQL
from ..sources.commits import MONTH, NO_MONTH, TableSet, month_folder

# Model name -> (stored table name, sub-folder, parent models). Insertion
# order is a valid build order: parents always come first.
MODELS: dict[str, tuple[str, str, list[str]]] = {
    "stage_retail_prices": ("stg_retail_prices", "staging", []),
    "stage_transport_usage": ("stg_transport_usage", "staging", []),
    "combined_daily_metrics": ("stg_combined_daily_metrics", "staging", ["stage_retail_prices", "stage_transport_usage"]),
    "dim_date": ("dim_date", "marts/core", ["stage_retail_prices", "stage_transport_usage"]),
    "dim_product": ("dim_product", "marts/core", ["stage_retail_prices"]),
    "dim_supermarket": ("dim_supermarket", "marts/core", ["stage_retail_prices"]),
    "dim_transport_type": ("dim_transport_type", "marts/core", ["stage_transport_usage"]),
    "fct_retail_prices": ("fct_retail_prices", "marts/core", ["stage_retail_prices", "dim_date"]),
    "fct_transport_usage": ("fct_transport_usage", "marts/core", ["stage_transport_usage", "dim_date"]),
    "fct_daily_summary": ("fct_daily_summary", "marts/core", ["fct_retail_prices", "fct_transport_usage", "dim_date"]),
}

#: Tables stored by month, and the column that has their day. A change rewrites, and a report reads, only the months it needs.
DAY_COLUMNS = {
    "stage_retail_prices": "capture_date",
    "stage_transport_usage": "usage_date",
    "fct_retail_prices": "date_key",
    "fct_transport_usage": "date_key",
}

COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def _build_fns(raw_retail: DataFrame | None, raw_transport: DataFrame | None) -> dict[str, Callable[..., DataFrame]]:
    return {
        "stage_retail_prices": lambda: staging.stage_retail_prices(raw_retail),
        "stage_transport_usage": lambda: staging.stage_transport_usage(raw_transport),
        "combined_daily_metrics": lambda r, t: daily.combined_daily_metrics(r, t),
        "dim_date": lambda r, t: dimensions.dim_date((r, "capture_date"), (t, "usage_date")),
        "dim_product": lambda r: dimensions.dim_product(r),
        "dim_supermarket": lambda r: dimensions.dim_supermarket(r),
        "dim_transport_type": lambda t: dimensions.dim_transport_type(t),
        # The calendar covers every staged date by construction, so the facts
        # compute its attributes inline instead of joining it.
        "fct_retail_prices": lambda r, _cal: facts.fct_retail_prices(r),
        "fct_transport_usage": lambda t, _cal: facts.fct_transport_usage(t),
        "fct_daily_summary": lambda fr, ft, cal: daily.fct_daily_summary(fr, ft, cal),
    }


def descendants(model: str) -> list[str]:
    """``model`` and every model that depends on it, in build order."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {list(MODELS)}")
    selected = {model}
    for name, (_, _, parents) in MODELS.items():
        if any(p in selected for p in parents):
            selected.add(name)
    return [m for m in MODELS if m in selected]


def month_of(path: str) -> str | None:
    """The month folder that ``path`` names, if it is one."""
    last = path.rsplit("/", 1)[-1]
    return last if last.startswith(f"{MONTH}=") else None


class Warehouse:
    """The warehouse tables under one root folder, as last committed (see
    :mod:`daymart.sources.commits`). Building never touches files that others may be reading."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = TableSet(spark, root)

    def name(self, model: str) -> str:
        table, folder, _ = MODELS[model]
        return f"{folder}/{table}"

    def read(self, model: str) -> DataFrame:
        """A table with all its folders; incremental refreshes add one per batch."""
        return self.read_files(self.state.files, model)

    def read_files(self, files: dict[str, list[str]], model: str, months: set[str] | None = None) -> DataFrame:
        """A table as ``files`` has it, or only the folders of these ``months`` (see :func:`~daymart.sources.commits.month_folder`)."""
        if self.name(model) not in files:
            raise ValueError(f"{model} has not been built under {self.root}")
        paths = files[self.name(model)]
        wanted = [p for p in paths if months is None or month_of(p) is None or month_of(p) in months]
        return self.spark.read.parquet(*wanted) if wanted else self.spark.read.parquet(paths[0]).limit(0)

    def store(self, files: dict[str, list[str]], model: str, df: DataFrame, add: bool = False, months: set[str] | None = None) -> list[str]:
        """Write ``df`` to new folders and list them in ``files``: in place of the whole table, of its ``months`` or, with ``add``, beside it."""
        name = self.name(model)
        before = files.get(name, [])
        kept = before if add else [p for p in before if months is not None and month_of(p) not in months]
        written = self.state.write_months(df, name, DAY_COLUMNS[model]) if model in DAY_COLUMNS else []
        if not written and (add or not kept):
            written = [self.state.write(df, name)]  # also of no rows, for the columns' sake
        files[name] = [*kept, *written]
        return written

    def read_period(self, model: str, first: dt.date, last: dt.date) -> DataFrame:
        """The rows of a table stored by month from ``first`` to ``last``, from the folders of these months."""
        months = {month_folder(dt.date(m // 12, m % 12 + 1, 1)) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)}
        return self.read_files(self.state.files, model, months).where(F.col(DAY_COLUMNS[model]).between(first, last))

    def stored_months(self) -> dict[str, set[str]]:
        """The month folders of each table that is stored by month."""
        return {model: {p for p in self.state.files.get(self.name(model), []) if month_of(p)} for model in DAY_COLUMNS}

    def month_report(self, models: list[str], before: dict[str, set[str]]) -> DataFrame:
        """What is stored for each table and month, and whether that changed since ``before`` (see :meth:`stored_months`)."""
        now, reports = self.stored_months(), []
        for model in models:
            changed = sorted({month_of(p) for p in now[model] ^ before[model]})
            day = F.col(DAY_COLUMNS[model])
            months = self.read(model).groupBy(F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
            folder = F.concat(F.lit(f"{MONTH}="), F.coalesce(F.col("month").cast("string"), F.lit(NO_MONTH)))
            reports.append(months.select(F.lit(model).alias("table_name"), "month", "row_count", "first_date", "last_date", folder.isin(changed).alias("touched")))
        return reduce(DataFrame.unionByName, reports)

    def exists(self, model: str) -> bool:
        return self.name(model) in self.state.files

    def row_count(self, model: str) -> int:
        return self.read(model).count()

    def build(self, raw_retail: DataFrame | None, raw_transport: DataFrame | None, models: Iterable[str] | None = None, further: dict[str, list[str]] | None = None) -> list[tuple[str, int]]:
        """Build ``models`` (all by default) and commit them together, with ``further`` folders by table name if
        given. Tables that don't need each other are built side by side; parents that are not rebuilt are
        read as last committed. If a model fails (a strict cast in staging, for example), all tables stay as they were."""
        wanted = set(MODELS if models is None else models)
        selected = [m for m in MODELS if m in wanted]
        fns = _build_fns(raw_retail, raw_transport)
        files = dict(self.state.files) | (further or {})
        begun: dict[str, Future] = {}

        def make(model: str) -> None:
            parents = MODELS[model][2]
            for parent in parents:
                if parent in begun:
                    begun[parent].result()
            self.store(files, model, fns[model](*[self.read_files(files, p) for p in parents]))

        with ThreadPoolExecutor(len(selected) or 1) as pool:
            for model in selected:  # parents first
                begun[model] = pool.submit(make, model)
        for made in begun.values():
            made.result()
        # Batches applied before a new retail staging table are no longer part of it.
        self.state.commit(files, set() if "stage_retail_prices" in selected else self.state.batches)
        return [(m, self.row_count(m)) for m in selected]

    def rebuild_from(self, model: str, raw_retail: DataFrame | None, raw_transport: DataFrame | None) -> list[tuple[str, int]]:
        """Rebuild ``model`` and all tables downstream of it."""
        return self.build(raw_retail, raw_transport, descendants(model))

    def tables(self) -> dict[str, DataFrame]:
        return {m: self.read(m) for m in MODELS}


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """(table_name, row_count) rows: a handful of numbers, not data."""
    return spark.createDataFrame(counts, COUNTS_SCHEMA)
