"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendscope.plans.joins import MAX_BROADCAST_BYTES_SETTING
from spendscope.plans.skew import MIN_HOT_ROWS_SETTING
from spendscope.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3, 12)

# Force small inputs onto the large-data code paths: hot-key splitting and shuffle joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    MAX_BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_timestamp(**offset):
    """Return ``START_TIME`` plus the given offset as a timestamp string."""
    return f"{START_TIME + timedelta(**offset):%Y-%m-%d %H:%M:%S}"


def make_payment(transaction_id, amount="10.00", **overrides):
    """Build a synthetic payment that by default is policy-compliant and has a vendor unique to its transaction ID."""
    return {
        "transaction_id": transaction_id,
        "invoice_number": f"INV-{transaction_id}",
        "txn_time": make_timestamp(),
        "vendor_name": f"Vendor {transaction_id}",
        "employee_id": "EMP-1",
        "department": "Sales",
        "category": "Travel",
        "amount": None if amount is None else Decimal(amount),
        "po_number": "PO-1",
        "receipt_attached": True,
        "payment_method": "Corporate Card",
        "description": "train fare",
        "anomaly_flag": None,
        "posted_at": START_TIME,
        **overrides,
    }


def make_arrow_table(rows, schema):
    """Return an Arrow table of dict or tuple rows and its Spark schema. ``schema`` may also be a table name."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema)), schema


def make_df(spark, rows, schema, partitions=3):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(*make_arrow_table(rows, schema)).repartition(
        partitions
    )


def make_payments_df(spark, rows, partitions=3):
    return make_df(spark, rows, "spend_transactions", partitions)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema)[0], path)
    return str(path)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_column_by_key(df, key, column):
    return dict(df.select(key, column).collect())


def run_sql(data_dir, statement):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order. Only floats are compared with a tolerance."""

    def get_non_float_key(row):
        return repr(
            [
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            ]
        )

    def get_float_values(row):
        return [value for value in row.values() if isinstance(value, float)]

    actual_counts = Counter(map(get_non_float_key, actual))
    expected_counts = Counter(map(get_non_float_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {sorted(actual_counts - expected_counts)[:3]}, missing {sorted(expected_counts - actual_counts)[:3]}"
    sorted_rows = (
        sorted(rows, key=lambda row: (get_non_float_key(row), get_float_values(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        pairs = zip(get_float_values(actual_row), get_float_values(expected_row))
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} is not {expected.column_names}"
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_binomial_count(count, trials, probability):
    """Assert that ``count`` is within five standard deviations of the binomial mean."""
    tolerance = 5 * math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(count - trials * probability) <= tolerance
    ), f"{count} of {trials} at a chance of {probability}"
