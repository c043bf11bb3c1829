"""Structured Streaming jobs over feeds that arrive as files.

* :func:`start_retail_staging_stream` stages retail files as they land, with
  the same projection as the batch staging model. The file sink commits each
  micro-batch in its metadata log together with the checkpointed source
  offsets, so after a stop and restart every raw row is written exactly once.
* :func:`start_daily_rollup_stream` keeps a per-day roll-up current. Exact
  distinct counts cannot be kept incrementally in streaming state without
  holding every distinct value, so each micro-batch (``foreachBatch``)
  writes its staged rows into (batch, day) partitions and recomputes only
  the days it touched from all staged rows of those days (partition pruning
  reads nothing else), merging them into the roll-up by date. Late rows for
  old days are counted in full. Overwriting only the batch's own partitions
  makes a replayed batch idempotent.
* :func:`start_daily_counts_with_watermark` is the bounded-state variant:
  per-day counts that close a day once the event-time watermark passes it
  and drop rows arriving later than that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import daily, staging
from ..plans.incremental import rows_on_dates, upsert_by_key
from ..session import write_folders_unsorted
from ..sources.commits import TableSet
from ..sources import feeds


def _file_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_retail_staging_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stage raw retail Parquet files from ``source_dir`` into a Parquet
    folder, exactly once across restarts (progress in ``checkpoint_dir``)."""
    staged = staging.stage_retail_prices(_file_stream(spark, source_dir, feeds.RETAIL_RAW_SCHEMA, max_files_per_trigger))
    writer = (
        staged.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


BATCH_COLUMN = "stream_batch_id"
GRAIN_COLUMN = "stream_partition"
PARTITION_GRAINS = ("day", "month")


ROLLUP = "days"


def read_rollup(spark: SparkSession, work_dir: str) -> DataFrame:
    """The day roll-up that a stream keeps under ``work_dir``, as last committed."""
    return spark.read.parquet(*TableSet(spark, f"{work_dir.rstrip('/')}/rollup").files[ROLLUP])


def _rollup_batch_handler(
    stage: Callable[[DataFrame], DataFrame],
    rollup: Callable[[DataFrame], DataFrame],
    date_col: str,
    staged_dir: str,
    rollup_dir: str,
    grain: str,
) -> Callable[[DataFrame, int], None]:
    def partition_of(c):
        return c if grain == "day" else F.trunc(c, "month")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = (
            stage(batch)
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .withColumn(GRAIN_COLUMN, partition_of(F.col(date_col)))
        )
        # Staged rows are laid out by batch and day (or month). Dynamic
        # overwrite replaces only this batch's partitions, so a replayed batch
        # does not add its rows twice, and later batches read only the
        # partitions of the days they touch.
        write_folders_unsorted(spark)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN, GRAIN_COLUMN)
            .parquet(staged_dir)
        )
        all_staged = spark.read.schema(staged.schema).parquet(staged_dir)
        mine = all_staged.where(F.col(BATCH_COLUMN) == F.lit(batch_id))
        touched_days = mine.select(F.col(date_col).alias("d"))
        touched_parts = mine.select(F.col(GRAIN_COLUMN).alias("d"))
        rows = rows_on_dates(rows_on_dates(all_staged, GRAIN_COLUMN, touched_parts), date_col, touched_days)
        updates = rollup(rows.drop(BATCH_COLUMN, GRAIN_COLUMN))
        tables = TableSet(spark, rollup_dir)
        if ROLLUP in tables.files:
            updates = upsert_by_key(spark.read.parquet(*tables.files[ROLLUP]), updates, "metric_date")
        tables.commit({ROLLUP: [tables.write(updates.orderBy("metric_date"), ROLLUP)]}, set())

    return handle


def retail_day_rollup(stg_retail: DataFrame) -> DataFrame:
    """Retail columns of the combined daily metrics, per non-NULL day."""
    return daily.retail_daily(stg_retail.where(F.col("capture_date").isNotNull()), out_date="metric_date").select(
        "metric_date", *daily.RETAIL_DAILY_COLUMNS
    )


def transport_day_rollup(stg_transport: DataFrame) -> DataFrame:
    """Transport columns of the combined daily metrics, per non-NULL day."""
    return daily.transport_daily(
        stg_transport.where(F.col("usage_date").isNotNull()), out_date="metric_date"
    ).select("metric_date", *daily.TRANSPORT_DAILY_COLUMNS)


ROLLUPS = {
    "retail": (feeds.RETAIL_RAW_SCHEMA, staging.stage_retail_prices, retail_day_rollup, "capture_date"),
    "transport": (feeds.TRANSPORT_RAW_SCHEMA, staging.stage_transport_usage, transport_day_rollup, "usage_date"),
}


def start_daily_rollup_stream(
    spark: SparkSession,
    feed: str,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_grain: str = "day",
) -> StreamingQuery:
    """Keep ``{work_dir}/rollup`` (one row per day of the ``feed``,
    'retail' or 'transport') current as raw files arrive in
    ``source_dir``. Staged rows accumulate in ``{work_dir}/staged``,
    partitioned by micro-batch and by ``partition_grain`` ('day' or
    'month'); progress is kept in ``{work_dir}/checkpoint``.

    Daily partitions suit a live feed, whose batches touch a few recent days
    (plus some late ones) and should read only those; monthly partitions
    write far fewer files when each batch spans many days, as in a backfill."""
    schema, stage, rollup, date_col = ROLLUPS[feed]
    work_dir = work_dir.rstrip("/")
    if partition_grain not in PARTITION_GRAINS:
        raise ValueError(f"partition_grain must be one of {PARTITION_GRAINS}")
    handler = _rollup_batch_handler(stage, rollup, date_col, f"{work_dir}/staged", f"{work_dir}/rollup", partition_grain)
    writer = (
        _file_stream(spark, source_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    return _trigger(writer, available_now, processing_time).start()


def start_daily_counts_with_watermark(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    delay: str = "3 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per-day retail capture counts in append mode: a day's row is written
    once the watermark (latest capture day seen minus ``delay``) passes it;
    rows for a day already closed are dropped. State holds only open days."""
    stream = _file_stream(spark, source_dir, feeds.RETAIL_RAW_SCHEMA, max_files_per_trigger)
    days = stream.where(F.col("capture_date").isNotNull()).select(
        F.to_timestamp(F.to_date("capture_date")).alias("day_start")
    )
    counts = (
        days.withWatermark("day_start", delay)
        .groupBy("day_start")
        .agg(F.count(F.lit(1)).alias("captures"))
        .select(F.to_date("day_start").alias("capture_day"), "captures")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()
