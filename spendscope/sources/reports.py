"""Read and write reports: small sets of nested JSON records for dashboards and manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendscope.sources import files


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON report, writing null fields explicitly, and read it back."""
    files.get_overwrite_writer(report, path).json(path, ignoreNullFields=False)
    return read_report(report.sparkSession, path, report.schema)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report``."""
    files.require_path(spark, path, "report")
    return spark.read.schema(schema).json(path, mode="FAILFAST")
