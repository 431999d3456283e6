"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.schemas import TABLE_SCHEMAS
from spendscope.sources import files

# Spark's default minimum split size for a scan task.
_MIN_TASK_BYTES = 4 * 2**20


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``. The table may be a single file or a folder of files."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema declared for ``table_name``."""
    files.require_path(spark, path, f"{table_name} table")
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name."""
    return read_table(spark, get_table_path(data_dir, table_name), table_name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    files.get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by ``key`` across all cores before expensive per-row work. Large scans are unchanged.

    Spark sizes tasks by bytes, so a few megabytes run on a single core regardless of the cost per row.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism, key)
        if file_bytes < parallelism * _MIN_TASK_BYTES
        else df
    )
