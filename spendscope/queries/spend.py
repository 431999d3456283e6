"""Spend reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.jobs import payments as jobs
from spendscope.operators import budgets, reports, sketches
from spendscope.plans.storage import create_scratch_folder
from spendscope.queries.detection import detected, payments
from spendscope.sources.reports import write_report
from spendscope.sources.tables import load, get_table_path


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's summary record and return it with its flag counts as an array."""
    summary = reports.spend_summary(
        payments(spark, data_dir), detected(spark, data_dir)
    )
    flag_counts = F.sort_array(F.map_entries("anomalies")).cast(
        "array<struct<flag:string,tx_count:bigint>>"
    )
    return write_report(summary, create_scratch_folder(spark, "summary")).select(
        "total_transactions",
        "flagged_total_count",
        flag_counts.alias("anomalies"),
        "department_spend",
        "top_vendors",
    )


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count per risk flag and each anomaly type's share of flagged payments."""
    return reports.anomaly_breakdown(detected(spark, data_dir))


def spend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total spend, flagged payment count and anomaly rate."""
    return reports.spend_kpis(detected(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 flagged payments."""
    return reports.flagged_sample(detected(spark, data_dir))


def monthly_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and flagged spend by month, department and category, with subtotals."""
    return reports.monthly_spend_rollup(detected(spark, data_dir))


def department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by total spend."""
    return reports.department_spend(payments(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vendors by spend."""
    return reports.top_vendors(payments(spark, data_dir))


def top_vendors_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top 10 vendors by spend."""
    return reports.top_vendors_per_department(payments(spark, data_dir))


def consolidate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from each vendor name variant to its canonical name."""
    return jobs.consolidate_vendors(
        spark,
        get_table_path(data_dir, "spend_transactions"),
        create_scratch_folder(spark, "vendors"),
    )


def department_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly spend with its budget limit."""
    return budgets.department_budget(
        payments(spark, data_dir), load(spark, data_dir, "department_budgets")
    )


def running_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the department's month-to-date spend with its budget limit as of each payment."""
    return budgets.running_budget(
        payments(spark, data_dir), load(spark, data_dir, "department_budgets")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts per category."""
    return sketches.approx_amount_quantiles(payments(spark, data_dir))


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vendors and employees in each department's payments."""
    return sketches.approx_distinct_vendors(payments(spark, data_dir))


def approx_frequent_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendors that appear in a large share of all payments (heavy hitters)."""
    return sketches.approx_frequent_vendors(payments(spark, data_dir))
