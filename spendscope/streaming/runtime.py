"""Helpers for starting streaming queries and reading stored tables as streams.

Each query stores its results and checkpoint in one output directory, and resumes when restarted with
that directory. No query uses a watermark, because late and redelivered records must be counted correctly;
state therefore grows with the number of distinct IDs. RocksDB is used unless the session sets another store.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendscope.plans.storage import is_local_mode, create_scratch_folder
from spendscope.schemas import TABLE_SCHEMAS
from spendscope.session import default_settings
from spendscope.sources import files
from spendscope.sources.tables import read_table, write_table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit micro-batch size so that a failure does not force reprocessing of the entire backlog.
MAX_FILES_PER_BATCH = 1000

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema for ``table_name``."""
    files.require_path(spark, input_dir, f"{table_name} folder")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(input_dir)


def replay_table(
    spark: SparkSession, path: str, table_name: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least ``min_batches`` micro-batches to backfill a stream's output.

    The file source reads whole files, so a table with too few is first copied into smaller files.
    Other tables are read in place.
    """
    df = read_table(spark, path, table_name)
    file_count = len(df.inputFiles())
    if file_count < min_batches:
        path = files.join(create_scratch_folder(spark, "replay"), table_name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(path)
        file_count = len(read_table(spark, path, table_name).inputFiles())
    return read_parquet_stream(
        spark,
        path,
        table_name,
        min(max(file_count // min_batches, 1), MAX_FILES_PER_BATCH),
    )


def start(
    writer: DataStreamWriter, spark: SparkSession, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes available data and stops if it is unset."""
    writer = writer.option("checkpointLocation", files.join(output_dir, "checkpoint"))
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition has its own state stores, so Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the caller's settings can be restored afterwards.
    with default_settings(spark, defaults):
        return writer.start()


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, which must be idempotent."""
    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        stream_df.sparkSession,
        output_dir,
        interval,
    )


def stage_batch(
    spark: SparkSession,
    batch_df: DataFrame,
    output_dir: str,
    staging_name: str = "current-batch",
) -> DataFrame:
    """Materialize a micro-batch in a staging directory that the next batch overwrites.

    The data is read back with ``spark`` because the micro-batch's own session has adaptive query execution disabled.
    """
    write_table(batch_df, files.join(output_dir, staging_name))
    return spark.read.schema(batch_df.schema).parquet(
        files.join(output_dir, staging_name)
    )
