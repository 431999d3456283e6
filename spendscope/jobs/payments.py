"""Payment jobs: ingestion, correction upserts, exports and synthetic test data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED
from spendscope.operators import planting, synthetic, vendors
from spendscope.operators.csv_records import parse_payment_lines
from spendscope.operators.payments import deduplicate_payments
from spendscope.plans.joins import Lookup
from spendscope.plans.ordered import last_per_key
from spendscope.schemas import LONG, PAYMENT_SCHEMA, TEXT, extend_schema
from spendscope.sources.keyed_table import KeyedTable
from spendscope.sources.quarantine import filter_accepted, write_validated
from spendscope.sources.tables import read_table, write_table
from spendscope.sources.transactions import read_transactions, write_transactions


def ingest_payment_lines(
    spark: SparkSession, lines_path: str, output_path: str
) -> DataFrame:
    """Parse raw CSV lines into typed Parquet, quarantining invalid lines with their file name, text and reason."""
    return write_validated(
        parse_payment_lines(read_table(spark, lines_path, "spend_csv_lines")),
        output_path,
    )


def payment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the payment table: one row per payment, with the ``line_id`` and ``outcome`` of its latest correction."""
    return KeyedTable(
        spark,
        path,
        extend_schema(PAYMENT_SCHEMA, line_id=LONG, outcome=TEXT),
        ["transaction_id"],
    )


def create_payment_table(
    spark: SparkSession, payments_path: str, table_path: str
) -> None:
    """Initialize the payment table from the deduplicated source payments."""
    payments = deduplicate_payments(
        read_transactions(spark, payments_path).select(PAYMENT_SCHEMA.names)
    )
    initial_rows = payments.withColumns(
        {"line_id": F.lit(None), "outcome": F.lit("unchanged")}
    )
    payment_table(spark, table_path).replace(initial_rows)


def merge_corrections(
    spark: SparkSession, lines_path: str, table_path: str, validated_path: str
) -> DataFrame:
    """Upsert the valid CSV lines into the payment table and return the updated table.

    The latest line for each payment overwrites all of its columns. Lines that are no newer than the one
    already merged are ignored, so reruns and redelivered files are idempotent.
    """
    lines = filter_accepted(
        ingest_payment_lines(spark, lines_path, validated_path)
    ).select(*PAYMENT_SCHEMA.names, "line_id")
    latest = last_per_key(lines, ["transaction_id"], ["line_id"])

    table = payment_table(spark, table_path)
    incoming_ids = Lookup(latest.select("transaction_id"), ["transaction_id"])
    matched = table.read(only=lambda df: incoming_ids.join_to(df, "left_semi"))
    values = F.struct(*PAYMENT_SCHEMA.names)
    existing = matched.select(
        "transaction_id",
        values.alias("stored"),
        F.col("line_id").alias("stored_line_id"),
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == values, "unchanged")
        .otherwise("updated")
    )
    is_newer = F.col("stored_line_id").isNull() | (
        F.col("line_id") > F.col("stored_line_id")
    )
    table.upsert(
        latest.join(existing, "transaction_id", "left")
        .filter(is_newer)
        .withColumn("outcome", outcome)
    )
    return table.read()


def consolidate_vendors(
    spark: SparkSession, payments_path: str, map_path: str
) -> DataFrame:
    """Write the mapping from vendor name variants to canonical names."""
    return write_table(
        vendors.consolidate_vendors(read_transactions(spark, payments_path)), map_path
    )


def export_payments(payments: DataFrame, parquet_path: str, csv_path: str) -> DataFrame:
    """Overwrite the Parquet and CSV exports, computing the rows only once, and return the Parquet copy."""
    parquet_df = write_table(payments, parquet_path)
    write_transactions(parquet_df, csv_path, "csv")
    return parquet_df


def plant_anomalies(
    spark: SparkSession,
    payments_path: str,
    parquet_path: str,
    csv_path: str,
    rate: float = planting.DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    kinds: Sequence[str] = planting.ANOMALY_TYPES,
) -> DataFrame:
    """Write a labelled copy of the payments with injected anomalies."""
    payments = read_transactions(spark, payments_path).select(PAYMENT_SCHEMA.names)
    return export_payments(
        planting.inject_anomalies(payments, rate, seed, kinds), parquet_path, csv_path
    )


def generate_payments(
    spark: SparkSession,
    profiles_path: str,
    budgets_path: str,
    parquet_path: str,
    csv_path: str,
    size: int = 50_000,
    start: date = synthetic.START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write ``size`` synthetic payments sampled from the category profiles and the budgeted departments."""
    profiles = read_table(spark, profiles_path, "category_profiles")
    departments = read_table(spark, budgets_path, "department_budgets")
    return export_payments(
        synthetic.expand_profiles(profiles, departments, size, start, seed),
        parquet_path,
        csv_path,
    )
