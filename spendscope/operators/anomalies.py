"""Batch anomaly detection that assigns one risk flag to each payment.

The policy rules use exact matching: a purchase order is missing only if it is null, and a payment is
uncategorized only if its category is exactly ``Uncategorized``. The invoice audit uses broader checks for both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import null_as_false
from spendscope.operators.duplicates import flag_duplicates
from spendscope.operators.payments import with_event_time
from spendscope.plans.joins import GroupLookup
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import (
    DUPLICATE_INVOICE,
    FLAGGED_PAYMENT_SCHEMA,
    NORMAL,
    OFF_HOURS_HIGH_SPEND,
    POLICY_LIMIT_NO_PO,
    REIMBURSEMENT,
    STATISTICAL_OUTLIER,
    UNCATEGORIZED,
    UNCATEGORIZED_HIGH_VALUE,
)

OUTLIER_Z_THRESHOLD = 3.0

# Maps each condition column to its risk flag, highest priority first.
FLAG_BY_CONDITION = {
    "is_duplicate": DUPLICATE_INVOICE,
    "no_po": POLICY_LIMIT_NO_PO,
    "uncategorized": UNCATEGORIZED_HIGH_VALUE,
    "off_hours": OFF_HOURS_HIGH_SPEND,
    "is_outlier": STATISTICAL_OUTLIER,
}
POLICY_CONDITIONS = ("no_po", "uncategorized", "off_hours")


def category_stats(payments: DataFrame, group_col: str = "category") -> DataFrame:
    """Compute the count, mean and sample standard deviation of the amounts in each group."""
    amount_count = F.count("amount")
    # Merging partial aggregates adds floating-point error, which would give identical amounts a nonzero stddev.
    stddev = F.when(F.min("amount") == F.max("amount"), 0.0).otherwise(
        F.stddev_samp("amount")
    )
    return payments.groupBy(group_col).agg(
        F.count("*").alias("tx_count"),
        amount_count.alias("amount_count"),
        F.try_divide(F.sum("amount").cast("double"), amount_count).alias("mean_amount"),
        F.when(amount_count > 1, stddev).alias("stddev_amount"),
    )


def compute_baseline(payments: DataFrame, group_col: str = "category") -> GroupLookup:
    """Eagerly compute the per-group statistics used by ``with_zscore``."""
    stats = category_stats(payments, group_col).select(
        group_col, "tx_count", "mean_amount", "stddev_amount"
    )
    return GroupLookup(stats.toDF(group_col, "_count", "_mean", "_spread"), group_col)


def with_zscore(
    payments: DataFrame,
    group_col: str = "category",
    baseline: GroupLookup | None = None,
) -> DataFrame:
    """Add ``z_score`` relative to ``baseline``, which is computed from ``payments`` by default.

    Rows score 0 if their group key is null or their group has no variance.
    """
    z_score = (F.col("amount").cast("double") - F.col("_mean")) / F.col("_spread")
    has_variance = F.col(group_col).isNotNull() & (F.col("_spread") > 0)
    joined = (baseline or compute_baseline(payments, group_col)).add_to(payments)
    return joined.withColumn(
        "z_score", F.when(has_variance, z_score).otherwise(0.0)
    ).drop("_count", "_mean", "_spread")


def flag_outliers(
    scored: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Add ``is_outlier``, true when the z-score exceeds the threshold. Requires ``with_zscore``."""
    return scored.withColumn(
        "is_outlier", null_as_false(F.col("z_score") > z_threshold)
    )


def flag_no_po(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``no_po``, true for payments above the policy threshold that have no purchase order."""
    over_threshold = F.col("amount") > policy.mandatory_po_threshold
    return payments.withColumn(
        "no_po", null_as_false(over_threshold & F.col("po_number").isNull())
    )


def flag_uncategorized(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``uncategorized``, true for uncategorized payments above the policy threshold."""
    over_threshold = F.col("amount") > policy.high_risk_uncategorized_threshold
    return payments.withColumn(
        "uncategorized",
        null_as_false(over_threshold & (F.col("category") == UNCATEGORIZED)),
    )


def is_off_hours_claim(hour: Column, policy: Policy | Column) -> Column:
    """Check whether a row is an over-limit expense claim made during the policy's off-hours window."""
    off_hours = policy.off_hours
    is_large_claim = (F.col("amount") > off_hours.max_expense_amount) & (
        F.col("payment_method") == REIMBURSEMENT
    )
    return null_as_false(
        is_large_claim & hour.between(off_hours.start_hour, off_hours.end_hour)
    )


def flag_off_hours(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``off_hours``, true for over-limit expense claims made during off-hours. Requires ``with_event_time``."""
    return payments.withColumn(
        "off_hours", is_off_hours_claim(F.col("event_hour"), policy)
    )


def with_policy_conditions(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the event time and the three row-level policy conditions."""
    return (
        with_event_time(payments)
        .transform(flag_no_po, policy)
        .transform(flag_uncategorized, policy)
        .transform(flag_off_hours, policy)
    )


def highest_priority_flag(
    conditions: Sequence[str] = tuple(FLAG_BY_CONDITION),
) -> Column:
    """Return the flag of the first true condition, or ``NORMAL`` if there is none."""
    return F.coalesce(
        *[F.when(F.col(name), FLAG_BY_CONDITION[name]) for name in conditions],
        F.lit(NORMAL)
    )


def is_flagged() -> Column:
    """Check whether a payment has a risk flag other than ``NORMAL``."""
    return F.col("spark_risk_flag") != NORMAL


def detect_anomalies(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``z_score``, the five condition columns and ``spark_risk_flag``, the highest-priority matching flag.

    Duplicate detection is the only step that shuffles payments. It runs last, so the text columns used by
    the other conditions are not shuffled unless the caller selects them.
    """
    baseline = compute_baseline(payments)
    row_count = (
        None
        if baseline.rows is None
        else sum(group["_count"] for group in baseline.rows)
    )
    evaluated = flag_outliers(
        with_zscore(with_policy_conditions(payments, policy), baseline=baseline)
    )
    return flag_duplicates(evaluated, row_count=row_count).withColumn(
        "spark_risk_flag", highest_priority_flag()
    )


def flagged_transactions(detection_results: DataFrame) -> DataFrame:
    """Return the flagged payments in the export schema."""
    return detection_results.filter(is_flagged()).select(FLAGGED_PAYMENT_SCHEMA.names)


def statistical_outliers(
    payments: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return payments whose category z-score exceeds the threshold, including those with a higher-priority flag."""
    scored = flag_outliers(with_zscore(payments), z_threshold)
    return scored.filter("is_outlier").select(
        "transaction_id", "category", "amount", "z_score"
    )


def policy_violations(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payments that violate any policy rule, with one boolean column per rule."""
    evaluated = with_policy_conditions(payments, policy)
    return evaluated.filter(F.greatest(*POLICY_CONDITIONS)).select(
        "transaction_id", "amount", *POLICY_CONDITIONS
    )
