"""Spend reports. Inputs are not deduplicated, so redelivered rows count; ties sort by name, with nulls last.

Parameters named ``detected`` expect the output of ``detect_anomalies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import (
    percent,
    ratio_or_zero,
    divide_and_round,
    sum_or_zero,
)
from spendscope.operators.anomalies import (
    FLAG_BY_CONDITION,
    flagged_transactions,
    is_flagged,
)
from spendscope.operators.metrics import label_counts, label_pairs
from spendscope.plans.joins import join_on
from spendscope.plans.ordered import top_k_per_group, with_rank
from spendscope.schemas import MONEY, NORMAL


def anomaly_counts(detected: DataFrame) -> DataFrame:
    """Count payments for each flag present, including ``NORMAL``."""
    return detected.groupBy("spark_risk_flag").agg(F.count("*").alias("tx_count"))


def anomaly_breakdown(detected: DataFrame) -> DataFrame:
    """Return the payment count per flag and each anomaly type's share of all flagged payments."""
    # There are only six flags, so their counts and the total fit in one row.
    summary = anomaly_counts(detected).agg(
        F.collect_list(F.struct("spark_risk_flag", "tx_count")).alias("counts"),
        F.sum(F.when(is_flagged(), F.col("tx_count"))).alias("flagged"),
    )
    return summary.select(F.inline("counts"), "flagged").select(
        "spark_risk_flag",
        F.translate("spark_risk_flag", "_", " ").alias("anomaly_type"),
        "tx_count",
        F.when(is_flagged(), percent(F.col("tx_count"), F.col("flagged"))).alias(
            "share_pct"
        ),
    )


def rule_overlap(detected: DataFrame) -> DataFrame:
    """Aggregate count and spend per combination of the five conditions, showing overlaps the single flag hides."""
    return detected.groupBy(*FLAG_BY_CONDITION).agg(
        F.count("*").alias("tx_count"), _total_spend()
    )


def detector_label_metrics(detected: DataFrame) -> DataFrame:
    """Compute the detector's precision and recall per flag on the payments labelled in ``anomaly_flag``."""
    counts = label_counts(label_pairs(detected, "anomaly_flag", "spark_risk_flag"))
    return counts.select(
        "label",
        F.col("support").alias("labelled_count"),
        F.col("predictions").alias("flagged_count"),
        F.col("hits").alias("agreed_count"),
        ratio_or_zero(F.col("hits"), F.col("predictions")).alias("class_precision"),
        ratio_or_zero(F.col("hits"), F.col("support")).alias("class_recall"),
    )


def spend_kpis(detected: DataFrame) -> DataFrame:
    """Return one row with the transaction count, total spend, flagged count and anomaly rate."""
    return detected.agg(
        F.count("*").alias("total_transactions"),
        _total_spend(),
        F.count_if(is_flagged()).alias("flagged_count"),
    ).withColumn(
        "anomaly_rate", percent(F.col("flagged_count"), F.col("total_transactions"))
    )


def flagged_sample(detected: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` flagged payments, ordered by id."""
    return (
        flagged_transactions(detected)
        .orderBy("transaction_id", "spark_risk_flag")
        .limit(n)
    )


def department_spend(payments: DataFrame) -> DataFrame:
    """Return total spend, average spend and payment count per department, ranked by total spend."""
    return with_rank(
        _department_totals(payments), [], _spend_desc_order("department"), "spend_rank"
    )


def top_vendors(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors by total spend."""
    top_k = top_k_per_group(
        _vendor_totals(payments), [], _spend_desc_order("vendor"), k, "spend_rank"
    )
    return top_k.select("spend_rank", "vendor", "total_spend", "tx_count")


def top_vendors_per_department(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return each department's top ``k`` vendors by spend and their share of the department total."""
    with_amount = payments.dropna(subset=["amount"])
    vendor_totals = with_amount.groupBy("department", "vendor_name").agg(
        _total_spend(), F.count("*").alias("tx_count")
    )
    department_totals = with_amount.groupBy("department").agg(
        F.sum("amount").alias("department_total")
    )
    top_k = top_k_per_group(
        vendor_totals, ["department"], _spend_desc_order("vendor_name"), k, "spend_rank"
    )
    share = F.try_divide(
        F.col("total_spend").cast("double"), F.col("department_total").cast("double")
    )
    return join_on(top_k, department_totals, ["department"], match_nulls=True).select(
        "department",
        "spend_rank",
        "vendor_name",
        "total_spend",
        "tx_count",
        share.alias("spend_share"),
    )


def flagged_totals() -> list[Column]:
    """Return aggregate expressions for the count and spend of all payments and of flagged payments."""
    return [
        F.count("*").alias("tx_count"),
        sum_or_zero("amount").alias("total_spend"),
        F.count_if(is_flagged()).alias("flagged_count"),
        sum_or_zero(F.when(is_flagged(), F.col("amount"))).alias("flagged_spend"),
    ]


def monthly_spend_rollup(detected: DataFrame) -> DataFrame:
    """Roll up total and flagged spend by month, department and category.

    ``depth`` distinguishes subtotals from groups with null keys.
    """
    dimensions = ["spend_month", "department", "category"]
    # A rollup replicates each input row once per level, so pre-aggregate to the finest grain first.
    pre_aggregated = detected.groupBy(*dimensions).agg(*flagged_totals())
    measures = pre_aggregated.schema.fields[len(dimensions) :]
    rolled_up = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ],
    )
    return rolled_up.select("depth", *pre_aggregated.columns)


def spend_summary(payments: DataFrame, flagged: DataFrame, k: int = 10) -> DataFrame:
    """Build the single-row dashboard summary: a map of flag counts, department spend and the top ``k`` vendors.

    ``flagged`` only needs to contain the payments that the detector flagged, so it can be a stored export.
    """
    sections = {
        "flag": anomaly_counts(flagged.filter(is_flagged())),
        "department": _department_totals(payments),
        "vendor": _vendor_totals(payments)
        .orderBy(*_spend_desc_order("vendor"))
        .limit(k),
    }
    unioned, *others = (
        section.select(F.struct("*").alias(name)) for name, section in sections.items()
    )
    for other in others:
        unioned = unioned.unionByName(other, allowMissingColumns=True)

    total, flagged_total = (
        F.coalesce(F.sum(f"{name}.tx_count"), F.lit(0))
        for name in ("department", "flag")
    )
    normal_entry = F.struct(
        F.lit(NORMAL).alias("spark_risk_flag"),
        (total - flagged_total).alias("tx_count"),
    )
    flag_counts = F.filter(
        F.array_append(F.collect_list("flag"), normal_entry),
        lambda flag: flag["tx_count"] > 0,
    )
    return unioned.agg(
        total.alias("total_transactions"),
        F.map_from_entries(F.sort_array(flag_counts)).alias("anomalies"),
        flagged_total.alias("flagged_total_count"),
        _collect_by_spend_desc("department").alias("department_spend"),
        _collect_by_spend_desc("vendor").alias("top_vendors"),
    )


def _total_spend() -> Column:
    return F.sum("amount").alias("total_spend")


def _department_totals(payments: DataFrame) -> DataFrame:
    average = divide_and_round(F.sum("amount"), F.count("amount"), MONEY)
    return payments.groupBy("department").agg(
        _total_spend(), average.alias("avg_spend"), F.count("*").alias("tx_count")
    )


def _vendor_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.col("vendor_name").alias("vendor")).agg(
        _total_spend(), F.count("*").alias("tx_count")
    )


def _spend_desc_order(tiebreak_col: str) -> list[Column]:
    return [F.desc_nulls_last("total_spend"), F.asc_nulls_last(tiebreak_col)]


def _collect_by_spend_desc(struct_col: str) -> Column:
    """Collect ``struct_col`` into an array sorted as in ``_spend_desc_order``; its same-named field breaks ties."""
    entry = F.col(struct_col)
    total = entry["total_spend"]
    label = entry[struct_col]
    sort_key = F.struct(total.isNull(), -total, label.isNull(), entry.alias("entry"))
    return F.sort_array(F.collect_list(F.when(entry.isNotNull(), sort_key)))["entry"]
