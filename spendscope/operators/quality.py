"""Data quality checks for payment issues that would silently change the detector's flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import null_as_false, is_blank
from spendscope.functions.times import interval_seconds
from spendscope.operators.audit import is_placeholder_po
from spendscope.operators.duplicates import DUPLICATE_HOURS
from spendscope.operators.payments import with_event_time
from spendscope.plans.joins import GroupLookup
from spendscope.schemas import PAYMENT_METHODS


def transaction_quality_report(
    payments: DataFrame, known_categories: DataFrame
) -> DataFrame:
    """Count the rows that fail each of nine checks. ``known_categories`` must have a ``category`` column."""
    checks = {
        "bad_time": F.col("event_time").isNull(),
        "late": F.col("posted_at")
        > F.col("event_time") + interval_seconds(DUPLICATE_HOURS * 3600),
        "no_amount": F.col("amount").isNull(),
        "negative_amount": F.col("amount") < 0,
        "no_vendor": F.col("vendor_name").isNull() | is_blank(F.col("vendor_name")),
        "placeholder_po": is_placeholder_po(F.col("po_number")),
        "unknown_category": F.col("_known").isNull(),
        "unknown_method": ~null_as_false(
            F.col("payment_method").isin(*PAYMENT_METHODS)
        ),
    }
    category_lookup = (
        known_categories.select("category", F.lit(True).alias("_known"))
        .dropna()
        .distinct()
    )
    enriched = GroupLookup(category_lookup, "category").add_to(
        with_event_time(payments)
    )

    # Counting duplicates requires a shuffle by id. A bitmask of failed checks keeps the rows small and needs one scan.
    failure_mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(checks.values())
    )
    id_counts = enriched.groupBy("transaction_id", failure_mask.alias("faults")).count()
    total = F.coalesce(F.sum("count"), F.lit(0))
    failure_counts = [
        F.coalesce(
            F.sum(F.bit_get("faults", F.lit(bit)) * F.col("count")), F.lit(0)
        ).alias(name)
        for bit, name in enumerate(checks)
    ]
    counts = id_counts.agg(
        total.alias("total_rows"),
        (total - F.count("*")).alias("repeated_row"),
        *failure_counts
    )
    return counts.unpivot("total_rows", None, "check_name", "failed_rows").select(
        "check_name", "failed_rows", "total_rows"
    )
