"""Lossless Parquet and CSV readers and writers for payments."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from spendscope.schemas import (
    FLAGGED_PAYMENT_SCHEMA,
    TEXT,
    TRANSACTION_SCHEMA,
    make_schema,
)
from spendscope.sources import files
from spendscope.sources.layouts import read_csv

# Columns required for detection. All others are optional and are read as null if missing.
REQUIRED_COLUMNS = (
    "transaction_id",
    "txn_time",
    "vendor_name",
    "category",
    "amount",
    "po_number",
    "payment_method",
)

_COLUMN_ALIASES = {"timestamp": "txn_time"}

# RFC 4180 quoting. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# The reader also parses strings equal to nullValue as null, so use a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_transactions(
    spark: SparkSession, parquet_path: str | None, csv_path: str | None = None
) -> DataFrame:
    """Read payments from the Parquet path if it exists, falling back to CSV."""
    if not parquet_path and not csv_path:
        raise ValueError("Give a Parquet path or a CSV path for the payments")
    if parquet_path and files.exists(spark, parquet_path):
        return read_transactions_parquet(spark, parquet_path)
    if csv_path and files.exists(spark, csv_path):
        return read_transactions_csv(spark, csv_path)
    raise FileNotFoundError(
        f"No payments found at {' or '.join(filter(None, [parquet_path, csv_path]))}"
    )


def read_transactions_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet payments with the declared schema, casting mismatched types such as float amounts."""
    raw_payments = spark.read.parquet(path)
    if set(TRANSACTION_SCHEMA.fields) <= set(raw_payments.schema.fields):
        return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
    return _cast_to_transaction_schema(raw_payments, path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV payments into the declared schema, matching columns by header name."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    return _cast_to_transaction_schema(
        read_csv(
            spark, path, make_schema(**dict.fromkeys(header, TEXT)), _CSV_READ_OPTIONS
        ),
        path,
    )


def write_transactions(
    payments: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Overwrite ``path`` with the payments as ``parquet`` or as ``csv`` with headers."""
    options = {"parquet": {}, "csv": _CSV_WRITE_OPTIONS}
    if file_format not in options:
        raise ValueError(
            f"file_format must be one of {sorted(options)}, not {file_format!r}"
        )
    files.get_overwrite_writer(payments, path).options(**options[file_format]).format(
        file_format
    ).save(path)


def write_flagged(flagged_payments: DataFrame, path: str) -> None:
    """Overwrite the CSV export of flagged payments. Each task writes its own file."""
    write_transactions(
        flagged_payments.select(FLAGGED_PAYMENT_SCHEMA.names), path, "csv"
    )


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export written by ``write_flagged``."""
    files.require_path(spark, path, "export of flagged payments")
    return (
        spark.read.schema(FLAGGED_PAYMENT_SCHEMA)
        .options(**_CSV_READ_OPTIONS)
        .csv(path, multiLine=True, lineSep="\n")
    )


def _cast_to_transaction_schema(raw_payments: DataFrame, path: str) -> DataFrame:
    aliases = {
        old: new
        for old, new in _COLUMN_ALIASES.items()
        if new not in raw_payments.columns
    }
    raw_payments = raw_payments.withColumnsRenamed(aliases)
    source_columns = set(raw_payments.columns)
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in source_columns]
    if missing_columns:
        raise ValueError(
            f"The payments at {path} lack the columns {', '.join(missing_columns)}"
        )

    def cast_field(field: StructField) -> Column:
        return (
            (F.col(field.name) if field.name in source_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    return raw_payments.select(*map(cast_field, TRANSACTION_SCHEMA.fields))
