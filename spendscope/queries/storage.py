"""Payment ingestion, data quality, export and synthetic data queries."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendscope.jobs import payments as jobs
from spendscope.jobs.refresh import refresh_all
from spendscope.operators import quality
from spendscope.plans.storage import create_scratch_folder
from spendscope.queries.detection import payments
from spendscope.schemas import INT, LONG, PAYMENT_SCHEMA, TEXT, make_schema
from spendscope.sources import files
from spendscope.sources.tables import load, get_table_path
from spendscope.sources.transactions import read_transactions


def ingest_spend_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the raw CSV lines, and return each line's status and typed fields."""
    ingested = jobs.ingest_payment_lines(
        spark,
        get_table_path(data_dir, "spend_csv_lines"),
        create_scratch_folder(spark, "lines"),
    )
    return ingested.select("line_id", "status", *PAYMENT_SCHEMA.names)


def merge_spend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated payments, upsert the CSV lines, and return the table with each row's merge outcome."""
    table_path, validated_path = _make_output_paths(spark, "payments", "validated")
    jobs.create_payment_table(
        spark, get_table_path(data_dir, "spend_transactions"), table_path
    )
    merged = jobs.merge_corrections(
        spark, get_table_path(data_dir, "spend_csv_lines"), table_path, validated_path
    )
    return merged.select(*PAYMENT_SCHEMA.names, "outcome")


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that fail each data quality check."""
    return quality.transaction_quality_report(
        payments(spark, data_dir), load(spark, data_dir, "category_profiles")
    )


def export_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments as Parquet and CSV, and return them as read back from the CSV alone."""
    parquet_path, csv_path = _make_output_paths(spark, "parquet", "csv")
    jobs.export_payments(payments(spark, data_dir), parquet_path, csv_path)
    return read_transactions(spark, None, csv_path)


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a labelled copy of the payments with four types of anomaly injected."""
    return jobs.plant_anomalies(
        spark,
        get_table_path(data_dir, "spend_transactions"),
        *_make_output_paths(spark, "parquet", "csv")
    )


def expand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic payments with the same row count as the real payments."""
    config_paths = get_table_path(data_dir, "category_profiles"), get_table_path(
        data_dir, "department_budgets"
    )
    row_count = payments(spark, data_dir).count()
    return jobs.generate_payments(
        spark, *config_paths, *_make_output_paths(spark, "parquet", "csv"), row_count
    )


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial, a resumed and a forced refresh of the same output directory, and return the stage log."""
    output_dir = create_scratch_folder(spark, "refresh")
    run_options = [{"last_stage": "store"}, {}, {"force": True}]
    stage_log = [
        {"run_no": run_no, **result._asdict()}
        for run_no, options in enumerate(run_options, start=1)
        for result in refresh_all(spark, data_dir, output_dir, **options)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(stage_log),
        make_schema(run_no=INT, stage=TEXT, action=TEXT, row_count=LONG),
    )


def _make_output_paths(spark: SparkSession, *names: str) -> list[str]:
    output_dir = create_scratch_folder(spark, "payments")
    return [files.join(output_dir, name) for name in names]
