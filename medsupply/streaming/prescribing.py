"""Keeping interim feed sums current as monthly files arrive.

Delivered feed files land in a folder; a Structured Streaming file source
picks them up oldest first. Each micro-batch is conformed exactly as the
batch ingest does it and summed into a streaming aggregation whose state
holds the running totals per interim key, so a late file or a late row simply
updates the totals of its own month. In update mode each micro-batch emits
the keys it changed, with their new totals; ``foreachBatch`` writes them
under the batch id. A batch replayed after a stop writes the same totals
under the same id, and readers keep the latest batch's row per key, so a
replay never double counts and nothing is ever deleted. Progress (offsets and state) lives in the
checkpoint folder, so a restart resumes where the last committed batch ended.

For large key counts, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state is spilled to
local disk and checkpointed incrementally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from medsupply.functions import MEASURE_TYPE
from medsupply.sources.feeds import EPD, MEASURES, FeedSpec, aggregate_feed, conform
from medsupply.sources.sinks import read_stage
from medsupply.sources.tables import read_table


def _updates_path(out_dir: str) -> str:
    return out_dir.rstrip("/") + "/updates"


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{_updates_path(out_dir)}/batch_id={batch_id}"
        # A replayed batch appends the same totals again; readers keep one row per key.
        batch.write.mode("append").parquet(path)

    return write


def start_interim_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: StructType,
    files: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    spec: FeedSpec = EPD,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; returns the running query.

    ``files`` is the file catalog (file_id, feed, header), joined statically
    so each row is conformed by its own file's header. With
    ``available_now`` the query processes what has landed and stops.
    """
    rows = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )
    sums = aggregate_feed(conform(rows, files.select("file_id", "feed", "header"), spec), spec)
    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_updates(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_interim(spark: SparkSession, out_dir: str, spec: FeedSpec = EPD) -> DataFrame:
    """The interim table as of the last committed batch: the latest totals per key."""
    schema = StructType.fromDDL(
        ", ".join([f"{d} string" for d in spec.dims] + [f"{m} decimal(38,6)" for m in MEASURES] + ["batch_id bigint"])
    )
    updates = read_stage(spark, _updates_path(out_dir), schema)
    latest = updates.groupBy(*spec.dims).agg(
        F.max_by(F.struct(*[F.col(m).cast(MEASURE_TYPE).alias(m) for m in MEASURES]), "batch_id").alias("t")
    )
    return latest.select(*spec.dims, *[F.col(f"t.{m}").alias(m) for m in MEASURES])


def snapshot_interim(spark: SparkSession, out_dir: str, spec: FeedSpec = EPD) -> tuple[str, DataFrame]:
    """Write the current totals as an interim table partitioned by month; returns its path and rows.

    Each snapshot goes to a new folder under ``out_dir/snapshots``, so readers
    of an earlier snapshot are never disturbed and nothing is overwritten.
    """
    path = f"{out_dir.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    current = current_interim(spark, out_dir, spec)
    current.hint("rebalance", "YEAR_MONTH").write.partitionBy("YEAR_MONTH").parquet(path)
    schema = StructType.fromDDL(", ".join([f"{d} string" for d in spec.dims] + [f"{m} decimal(38,6)" for m in MEASURES]))
    table = read_stage(spark, path, schema).withColumn("YEAR_MONTH", F.coalesce(F.col("YEAR_MONTH"), F.lit("")))
    return path, table.select(*spec.dims, *MEASURES)


def stream_deliveries(spark: SparkSession, data_dir: str, work_dir: str, waves: int = 2) -> DataFrame:
    """Pass the delivered prescribing files through the stream in order of arrival; returns the interim table.

    Files arrive in ``waves`` by ``delivered_at``, then ``file_id``. After each
    wave the stream takes what has landed, stops, and later resumes from its
    saved progress. Rows of files that the catalog doesn't list come last.
    ``work_dir`` is a new folder for landed files, progress and tables.
    """
    files = read_table(spark, data_dir, "feed_files")
    rows = read_table(spark, data_dir, "prescribing_rows")
    wave = F.ntile(waves).over(Window.orderBy("delivered_at", "file_id"))
    order = files.where(F.col("feed") == EPD.name).select("file_id", wave.alias("_wave")).groupBy("file_id").agg(F.min("_wave").alias("_wave"))
    placed = rows.join(order, "file_id", "left").withColumn("_wave", F.coalesce("_wave", F.lit(waves)))
    for number in range(1, waves + 1):
        placed.where(F.col("_wave") == number).select(*rows.columns).write.mode("append").parquet(f"{work_dir}/landing")
        start_interim_stream(
            spark, f"{work_dir}/landing", rows.schema, files, f"{work_dir}/out", f"{work_dir}/progress", max_files_per_trigger=1000
        ).awaitTermination()
    return snapshot_interim(spark, f"{work_dir}/out")[1]
