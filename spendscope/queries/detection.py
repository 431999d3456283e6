"""Anomaly detection queries that flag payments for review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendscope.jobs import detection, flags
from spendscope.operators import (
    anomalies,
    cases,
    duplicates,
    learning,
    outliers,
    planting,
    purchases,
    reports,
)
from spendscope.operators.payments import posted_before
from spendscope.plans.storage import create_scratch_folder
from spendscope.sources import files
from spendscope.sources.tables import load, get_table_path

# Payments posted before this cutoff are historical; the rest belong to the current load.
CURRENT_LOAD_START = datetime(2025, 6, 1)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posted payments, including redelivered duplicates."""
    return load(spark, data_dir, "spend_transactions")


def detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with all anomaly detection columns, using the default policy."""
    return anomalies.detect_anomalies(payments(spark, data_dir))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score and a single risk flag for each payment."""
    return detected(spark, data_dir).select(
        "transaction_id", "z_score", "spark_risk_flag"
    )


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged payments with the details needed for review."""
    return anomalies.flagged_transactions(detected(spark, data_dir))


def spend_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, write the summary and the export of flagged payments, and return the export."""
    output_dir = create_scratch_folder(spark, "detection")
    summary_path = files.join(output_dir, "summary")
    flagged_path = files.join(output_dir, "flagged")
    return detection.run_detection(
        spark,
        summary_path,
        flagged_path,
        get_table_path(data_dir, "spend_transactions"),
    )


def incremental_anomaly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical payments, apply the current load, and return each payment's previous and updated flag."""
    path = create_scratch_folder(spark, "flags")
    payments_df = payments(spark, data_dir)
    flags.store_flags(payments_df.filter(posted_before(CURRENT_LOAD_START)), path)
    flags.refresh_flags(payments_df.filter(~posted_before(CURRENT_LOAD_START)), path)
    return (
        flags.flag_table(spark, path)
        .read()
        .select("transaction_id", "previous_flag", "spark_risk_flag")
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of payment amounts per category."""
    return anomalies.category_stats(payments(spark, data_dir))


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments more than three standard deviations above their category's mean."""
    return anomalies.statistical_outliers(payments(spark, data_dir))


def iterative_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers iteratively, excluding earlier ones so they no longer inflate the category's standard deviation."""
    return outliers.iterative_outliers(payments(spark, data_dir))


def policy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the detector's three policy rules each payment violates."""
    return anomalies.policy_violations(payments(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and spend for each combination of the five detection rules."""
    return reports.rule_overlap(detected(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suspected duplicate with the preceding matching payment."""
    return duplicates.duplicate_payments(payments(spark, data_dir))


def duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of consecutive suspected duplicates and the potentially recoverable amount for each."""
    return duplicates.duplicate_chains(payments(spark, data_dir))


def repeated_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices paid more than once, which the 48-hour rule can miss."""
    return duplicates.repeated_invoice_numbers(payments(spark, data_dir))


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked payments into cases, one per connected component."""
    return cases.duplicate_case_groups(payments(spark, data_dir))


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose rolling 48-hour total per employee and vendor exceeds the purchase order threshold."""
    return purchases.detect_split_purchases(payments(spark, data_dir))


def detector_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's precision and recall against the labels stored with the payments."""
    return reports.detector_label_metrics(detected(spark, data_dir))


def detect_planted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the detector flags synthetic anomalies injected into the real payments."""
    return planting.detect_planted_anomalies(payments(spark, data_dir))


def learn_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled historical payments and predict the anomaly probability of each payment in the current load."""
    return learning.learn_anomaly_score(payments(spark, data_dir), CURRENT_LOAD_START)
