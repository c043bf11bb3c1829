"""Streams over files: exactly-once staging across restarts, day roll-ups
equal to the batch roll-up, and watermark semantics against a brute force."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from daymart import jobs
from daymart.operators import staging
from daymart.sources import feeds
from daymart.streaming import feeds as streams

from .oracle import assert_same_frames


def test_staging_stream_is_exactly_once_across_restarts(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="daymart-stream-")
    raw = jobs.raw_retail(spark, sf_tiny)
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    first.repartition(4).write.mode("append").parquet(f"{root}/in")
    q = streams.start_retail_staging_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    # A restart with nothing new writes nothing; new files are picked up once.
    streams.start_retail_staging_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt").awaitTermination()
    second.repartition(3).write.mode("append").parquet(f"{root}/in")
    streams.start_retail_staging_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=2).awaitTermination()
    assert_same_frames(spark.read.parquet(f"{root}/out"), staging.stage_retail_prices(raw))


def test_rollup_stream_matches_batch(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="daymart-rollup-")
    raw = jobs.raw_retail(spark, sf_tiny)
    raw.repartition(5).write.parquet(f"{root}/in")
    streams.start_daily_rollup_stream(
        spark, "retail", f"{root}/in", f"{root}/work", max_files_per_trigger=2, partition_grain="month"
    ).awaitTermination()
    expected = streams.retail_day_rollup(staging.stage_retail_prices(raw))
    assert_same_frames(streams.read_rollup(spark, f"{root}/work"), expected)


def test_transport_rollup_stream_matches_batch(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="daymart-rollup-t-")
    # Sixty days of the feed, repeats and revisions included, in daily partitions.
    raw = jobs.raw_transport(spark, sf_tiny).where(
        F.col("date").isNull() | F.col("date").between(dt.date(2021, 3, 1), dt.date(2021, 4, 29))
    )
    raw.repartition(3).write.parquet(f"{root}/in")
    streams.start_daily_rollup_stream(
        spark, "transport", f"{root}/in", f"{root}/work", max_files_per_trigger=1, partition_grain="day"
    ).awaitTermination()
    expected = streams.transport_day_rollup(staging.stage_transport_usage(raw))
    assert_same_frames(streams.read_rollup(spark, f"{root}/work"), expected)


def test_watermark_closes_days_and_drops_late_rows(spark):
    root = tempfile.mkdtemp(prefix="daymart-wm-")
    # Made-up captures arriving in three files (micro-batches) in this order.
    batches = [
        [dt.datetime(2021, 1, 1, 5), dt.datetime(2021, 1, 1, 6), dt.datetime(2021, 1, 2, 5)],
        [dt.datetime(2021, 1, 6, 5), dt.datetime(2020, 12, 31, 5)],  # Dec 31 is late but still open
        [dt.datetime(2021, 1, 10, 5), dt.datetime(2021, 1, 1, 7)],  # Jan 1 is already closed: dropped
    ]
    for i, times in enumerate(batches):
        rows = [(t, "Aldi", "Milk", "Dairy", 1.0, 1.0, "l", True) for t in times]
        spark.createDataFrame(rows, feeds.RETAIL_RAW_SCHEMA).coalesce(1).write.parquet(f"{root}/in/b{i}")
        streams.start_daily_counts_with_watermark(
            spark, f"{root}/in/b*", f"{root}/out", f"{root}/ckpt", delay="3 days"
        ).awaitTermination()
    got = {r["capture_day"]: r["captures"] for r in spark.read.parquet(f"{root}/out").collect()}
    # After batch 2 the watermark is Jan 3: Dec 31, Jan 1 and Jan 2 close.
    # After batch 3 it is Jan 7: Jan 6 closes; Jan 10 stays open.
    assert got == {dt.date(2020, 12, 31): 1, dt.date(2021, 1, 1): 2, dt.date(2021, 1, 2): 1, dt.date(2021, 1, 6): 1}


def test_staging_stream_stopped_during_batches(spark, sf_tiny):
    import time

    root = tempfile.mkdtemp(prefix="daymart-stream-stop-")
    raw = jobs.raw_retail(spark, sf_tiny)
    raw.repartition(8).write.parquet(f"{root}/in")
    q = streams.start_retail_staging_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    deadline = time.time() + 120
    while q.isActive and len(q.recentProgress) < 2 and time.time() < deadline:
        time.sleep(0.2)
    q.stop()  # may interrupt a batch that is being written
    streams.start_retail_staging_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=3).awaitTermination()
    assert_same_frames(spark.read.parquet(f"{root}/out"), staging.stage_retail_prices(raw))
