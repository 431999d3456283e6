"""Batch anomaly detection job."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import anomalies, reports
from spendscope.plans.storage import materialize
from spendscope.policy import load_policy
from spendscope.sources import files
from spendscope.sources.reports import write_report
from spendscope.sources.transactions import (
    read_flagged,
    read_transactions,
    write_flagged,
)


def run_detection(
    spark: SparkSession,
    summary_path: str,
    flagged_path: str,
    parquet_path: str | None = None,
    csv_path: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Flag anomalous payments, overwrite the CSV export and JSON summary, and return the exported rows.

    The summary's flag counts come from the written export, so detection runs once and the outputs are consistent.
    """
    policy = load_policy(spark, policy_path)
    payments = read_transactions(spark, parquet_path, csv_path)
    if not (parquet_path and files.exists(spark, parquet_path)):
        # Each step below needs only a few columns, but reading from CSV would reparse all of them every time.
        payments = materialize(payments.drop("description"))
    write_flagged(
        anomalies.flagged_transactions(anomalies.detect_anomalies(payments, policy)),
        flagged_path,
    )
    flagged = read_flagged(spark, flagged_path)
    write_report(reports.spend_summary(payments, flagged), summary_path)
    return flagged
