"""Whole-warehouse builds, rebuilds, checks, incremental refresh and I/O."""

import datetime as dt
import glob
import hashlib
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymart import jobs
from daymart.plans import checks
from daymart.plans.incremental import IncrementalWarehouse
from daymart.session import OPEN_FILES, OPEN_FILES_CONF
from daymart.sources.commits import OutdatedState, TableSet
from daymart.plans.warehouse import MODELS, Warehouse, descendants
from daymart.sources import feeds, sinks

from .oracle import assert_same_frames, duck_connection


def fresh_root():
    return tempfile.mkdtemp(prefix="daymart-wh-")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_build_counts_and_rerun(spark, sf_tiny):
    wh = Warehouse(spark, fresh_root())
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    first = dict(wh.build(raw_r, raw_t))
    expected = first | {"stage_retail_prices": raw_r.count(), "fct_retail_prices": raw_r.count(), "stage_transport_usage": raw_t.count(), "fct_transport_usage": raw_t.count()}
    assert first == expected
    second = dict(wh.build(raw_r, raw_t))
    assert second == first
    assert rows_of(checks.warehouse_output_checks(wh.tables()).where("failing_rows > 0")) == []


def test_rebuild_selects_descendants():
    assert descendants("stage_transport_usage") == [
        "stage_transport_usage", "combined_daily_metrics", "dim_date", "dim_transport_type",
        "fct_retail_prices", "fct_transport_usage", "fct_daily_summary",
    ]
    assert descendants("fct_daily_summary") == ["fct_daily_summary"]
    with pytest.raises(ValueError):
        descendants("no_such_table")


def test_rebuild_reads_unselected_parents(spark, sf_tiny):
    wh = Warehouse(spark, fresh_root())
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    wh.build(raw_r, raw_t)
    before = rows_of(wh.read("fct_daily_summary"))
    rebuilt = wh.rebuild_from("dim_date", None, None)
    assert [name for name, _ in rebuilt] == ["dim_date", "fct_retail_prices", "fct_transport_usage", "fct_daily_summary"]
    assert rows_of(wh.read("fct_daily_summary")) == before


def test_bad_cast_stops_the_build(spark):
    # Made-up rows: one price does not fit decimal(10,4).
    raw = spark.createDataFrame(
        [(dt.datetime(2021, 5, 1, 6, 0), "Aldi", "Milk", "Dairy", 1_000_000.0, 1.0, "l", True)],
        feeds.RETAIL_RAW_SCHEMA,
    )
    transport = spark.createDataFrame([(dt.date(2021, 5, 1), "cars", 0.9)], feeds.TRANSPORT_RAW_SCHEMA)
    wh = Warehouse(spark, fresh_root())
    with pytest.raises(Exception):
        wh.build(raw, transport)
    assert not wh.exists("fct_retail_prices") and not wh.exists("fct_daily_summary")


def test_incremental_refresh_equals_full_build(spark, sf_tiny):
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    early = F.to_date("capture_date") < F.lit(dt.date(2023, 1, 1))
    earlier, later = raw_r.where(early), raw_r.where(~F.coalesce(early, F.lit(False)))
    inc = IncrementalWarehouse(spark, fresh_root())
    inc.build(earlier, raw_t)
    inc.apply_retail_batch(later, "b1")
    again = dict(inc.apply_retail_batch(later, "b1"))
    full = Warehouse(spark, fresh_root())
    full_counts = dict(full.build(raw_r, raw_t))
    assert again == full_counts
    for model in MODELS:
        assert_same_frames(inc.read(model), full.read(model))


def test_reconciliation_agrees(spark, sf_tiny):
    wh = Warehouse(spark, fresh_root())
    wh.build(jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny))
    rec = checks.daily_tables_reconciliation(wh.read("combined_daily_metrics"), wh.read("fct_daily_summary"))
    assert rec.count() > 0 and rec.where(~F.col("agrees")).count() == 0


def test_transport_csv_round_trip_and_failfast(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="daymart-csv-")
    raw = jobs.raw_transport(spark, sf_tiny)
    (raw.write.mode("overwrite").option("header", "true").option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{folder}/ok"))
    back = feeds.read_transport_csv(spark, f"{folder}/ok")
    assert rows_of(back) == rows_of(raw)
    os.makedirs(f"{folder}/bad")
    with open(f"{folder}/bad/part.csv", "w", encoding="utf-8") as fh:
        # A made-up malformed line: the value is not a number.
        fh.write("date,transport_type,value\n2021-01-01,cars,not-a-number\n")
    with pytest.raises(Exception):
        feeds.read_transport_csv(spark, f"{folder}/bad").collect()


def test_csv_export_round_trip(spark):
    # Made-up rows with commas, quotes, NULLs and surrounding spaces.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', True, dt.date(2020, 1, 2)), (None, " padded ", None, None), ("", "x", False, dt.date(2024, 6, 30))],
        "s1 string, s2 string, flag boolean, d date",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="daymart-export-"), "t")
    sinks.write_csv(df, path)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "s1,s2,flag,d"
    assert rows_of(sinks.read_csv(spark, path, df.schema)) == rows_of(df)


def test_retail_folder_reads_any_column_order(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="daymart-files-")
    raw = jobs.raw_retail(spark, sf_tiny)
    a, b = raw.randomSplit([0.5, 0.5], seed=1)
    a.repartition(3).write.mode("append").parquet(folder)
    b.select(*reversed(raw.columns)).repartition(2).write.mode("append").parquet(folder)
    assert rows_of(feeds.read_retail_folder(spark, folder)) == rows_of(raw)
    empty = tempfile.mkdtemp(prefix="daymart-empty-")
    from daymart.operators import staging
    staged_empty = staging.stage_retail_prices(feeds.read_retail_folder(spark, empty))
    assert staged_empty.count() == 0 and len(staged_empty.columns) == 9


def test_quarantine_split_is_a_partition_of_the_feed(spark, odd_dir):
    from daymart.operators import quality
    raw = jobs.raw_retail(spark, odd_dir)
    bad, good = quality.split_retail_quarantine(raw)
    assert bad.count() + good.count() == raw.count()
    clean = good.where(
        F.col("capture_date").isNull() | F.col("supermarket_name").isNull() | F.col("product_name").isNull()
        | F.col("price_gbp").isNull() | (F.col("price_gbp") <= 0) | (F.col("price_gbp") >= 1_000_000)
    )
    assert clean.count() == 0
    reasons = {tuple(r["reasons"]) for r in bad.select("reasons").distinct().collect()}
    assert all(len(r) >= 1 for r in reasons)


def test_publish_catalog_replaces_names(spark, sf_tiny):
    from daymart.plans import publishing
    wh = Warehouse(spark, fresh_root())
    wh.build(jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny))
    first = {r["name"]: (r["kind"], r["row_count"]) for r in publishing.publish_catalog(wh).collect()}
    assert first["stg_retail_prices"][0] == "view" and first["dim_date"][0] == "table"
    assert spark.sql("select count(*) from fct_daily_summary").first()[0] == first["fct_daily_summary"][1]
    other = spark.newSession()
    again = {r["name"]: (r["kind"], r["row_count"]) for r in publishing.publish_catalog(Warehouse(other, wh.root)).collect()}
    assert again == first
    third = spark.newSession()
    assert {name: third.table(name).count() for name in first} == {name: n for name, (_, n) in first.items()}


def test_incremental_refresh_recovers_from_a_failed_apply(spark, sf_tiny, monkeypatch):
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    early = F.to_date("capture_date") < F.lit(dt.date(2023, 1, 1))
    earlier, later = raw_r.where(early), raw_r.where(~F.coalesce(early, F.lit(False)))
    inc = IncrementalWarehouse(spark, fresh_root())
    inc.build(earlier, raw_t)

    before = {m: rows_of(inc.read(m)) for m in ("dim_date", "combined_daily_metrics", "fct_daily_summary")}

    def stop(self, files, batches):
        raise RuntimeError("made-up stop after all tables are written, before the commit")

    with monkeypatch.context() as stopped:
        stopped.setattr(TableSet, "commit", stop)
        with pytest.raises(RuntimeError):
            inc.apply_retail_batch(later, "b1")
    inc = IncrementalWarehouse(spark, inc.root)
    assert inc.applied_batches() == set()
    assert {m: rows_of(inc.read(m)) for m in before} == before
    inc.apply_retail_batch(later, "b1")

    full = Warehouse(spark, fresh_root())
    full.build(raw_r, raw_t)
    for model in MODELS:
        assert_same_frames(inc.read(model), full.read(model))


def test_batches_of_two_jobs_at_once_both_count(spark, sf_tiny):
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    part = F.pmod(F.xxhash64("product_name", "capture_date"), F.lit(3))
    one = IncrementalWarehouse(spark, fresh_root())
    one.build(raw_r.where(part == 0), raw_t)
    other = IncrementalWarehouse(spark, one.root)
    one.apply_retail_batch(raw_r.where(part == 1), "b1")
    with pytest.raises(OutdatedState):
        TableSet.commit(other.state, other.state.files, set())
    other.apply_retail_batch(raw_r.where(part == 2), "b2")
    newest = IncrementalWarehouse(spark, one.root)
    full = Warehouse(spark, fresh_root())
    full.build(raw_r, raw_t)
    assert newest.applied_batches() == {"b1", "b2"}
    assert_same_frames(newest.read("fct_daily_summary"), full.read("fct_daily_summary"))


def test_a_failed_build_leaves_the_last_tables(spark, sf_tiny):
    wh = Warehouse(spark, fresh_root())
    wh.build(jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny))
    before = wh.row_count("fct_retail_prices")
    # Made-up price that does not fit the column.
    bad = spark.createDataFrame([(dt.datetime(2021, 5, 1, 6, 0), "Aldi", "Milk", "Dairy", 1_000_000.0, 1.0, "l", True)], feeds.RETAIL_RAW_SCHEMA)
    with pytest.raises(Exception):
        wh.build(bad, jobs.raw_transport(spark, sf_tiny))
    assert Warehouse(spark, wh.root).row_count("fct_retail_prices") == before


def test_a_batch_after_a_rebuild_counts(spark, sf_tiny):
    raw_r, raw_t = jobs.raw_retail(spark, sf_tiny), jobs.raw_transport(spark, sf_tiny)
    inc = IncrementalWarehouse(spark, fresh_root())
    inc.build(raw_r, raw_t)
    one = raw_r.where("capture_date IS NOT NULL").limit(1)
    first = dict(inc.apply_retail_batch(one, "b1"))
    inc.build(raw_r, raw_t)
    assert dict(inc.apply_retail_batch(one, "b1"))["fct_retail_prices"] == first["fct_retail_prices"] == raw_r.count() + 1


def test_jobs_on_one_input_run_side_by_side(spark, sf_tiny):
    with ThreadPoolExecutor(3) as pool:
        jobs_run = [pool.submit(lambda f=f: f(spark, sf_tiny).count()) for f in (jobs.warehouse_output_checks, jobs.export_table_csv, jobs.preview_table_rows)]
        assert all(j.result() > 0 for j in jobs_run)


def test_months_are_written_unsorted_and_with_small_keys(spark, tmp_path):
    spark.conf.unset(OPEN_FILES_CONF)
    rows = spark.sql("select date_add(date'2024-01-01', cast(id % 60 as int)) as day, md5(cast(id as string)) as key from range(300)")
    folders = TableSet(spark, str(tmp_path)).write_months(rows, "made_up", "day")
    assert spark.conf.get(OPEN_FILES_CONF) == str(OPEN_FILES)
    assert spark.read.parquet(*folders).count() == 300
    files = [f for folder in folders for f in glob.glob(f"{folder}/*.parquet")]
    assert {pq.read_metadata(f).row_group(0).column(1).compression for f in files} == {"ZSTD"}
    # A limit of the session's own stands.
    spark.conf.set(OPEN_FILES_CONF, "7")
    TableSet(spark, str(tmp_path)).write_months(rows, "made_up", "day")
    assert spark.conf.get(OPEN_FILES_CONF) == "7"
    spark.conf.unset(OPEN_FILES_CONF)
