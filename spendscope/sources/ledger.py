"""Readers for raw accounting ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.storage import materialize
from spendscope.schemas import LEDGER_LINE_SCHEMA, TEXT, make_schema
from spendscope.sources import files
from spendscope.sources.layouts import read_csv
from spendscope.sources.tables import read_table

LATIN_1 = "ISO-8859-1"
REQUIRED_COLUMNS = ("payee", "purpose", "amount", "category")


def load_ledger(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a ledger that is stored as a ``parquet`` table or as Latin-1 ``csv``."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"A ledger is stored as parquet or csv, not {file_format!r}")
    return (
        read_ledger_csv(spark, path)
        if file_format == "csv"
        else read_table(spark, path, "ledger_lines")
    )


def read_ledger_csv(
    spark: SparkSession, path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read ledger CSV files that share the same header, keeping fields as raw strings.

    Header names are matched case-insensitively and in any order, and unknown columns are ignored. Empty
    fields are read as null. If there is no ``ledger_id`` column, IDs are generated and the result is
    materialized so that they stay stable downstream.
    """
    files.require_path(spark, path, "ledger")
    options = {
        "header": True,
        "encoding": encoding,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
    }
    header = spark.read.options(**options).csv(path).columns
    column_names = [name.strip().lower() for name in header]
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in column_names]
    if missing_columns:
        raise ValueError(
            f"The ledger at {path} lacks the columns {', '.join(missing_columns)}; its header is {header}"
        )

    strict_options = {**options, "enforceSchema": False, "mode": "FAILFAST"}
    lines = read_csv(
        spark, path, make_schema(**dict.fromkeys(header, TEXT)), strict_options
    ).toDF(*column_names)
    column_defaults = {
        "ledger_id": F.monotonically_increasing_id(),
        "office": F.lit(None),
    }
    lines = lines.withColumns(
        {
            name: value
            for name, value in column_defaults.items()
            if name not in column_names
        }
    )
    lines = lines.select(
        *[F.col(field.name).cast(field.dataType) for field in LEDGER_LINE_SCHEMA]
    )
    return lines if "ledger_id" in column_names else materialize(lines)
