"""Persist intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendscope.session import default_settings
from spendscope.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZE_SETTINGS = {
    # Shuffle files are not needed once the result is written. By default, Spark keeps them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python have several off-heap copies, and Spark's default allows up to 64 MB per batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Each thread that has served a vectored read retains an off-heap copy of the largest column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_pending_cleanup_dirs: ContextVar[list[str]] = ContextVar(
    "folders that the innermost short_lived_tables block will remove"
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = files.make_temporary_folder(
            spark, tempfile.gettempdir(), "spendscope"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that lasts for the lifetime of the application."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"spendscope-{label}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for results with few columns that are read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for large results whose consumers benefit from column pruning."""
    staging_dir = create_scratch_folder(df.sparkSession, "stage")
    _pending_cleanup_dirs.get([]).append(staging_dir)
    path = files.join(staging_dir, "rows")
    with default_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit. Checkpoints are kept, so use them for results needed later."""
    cleanup_dirs = []
    token = _pending_cleanup_dirs.set(cleanup_dirs)
    try:
        yield
    finally:
        _pending_cleanup_dirs.reset(token)
        for staging_dir in cleanup_dirs:
            files.remove_temporary_folder(spark, staging_dir)
