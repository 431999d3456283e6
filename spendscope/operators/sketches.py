"""Approximate aggregates using mergeable sketches. Each needs one scan and a shuffle independent of input size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.payments import filter_valid_event_time
from spendscope.schemas import MONEY

ALL_MONTHS = "all"

# Gives a rank error of about 0.02% of the group size.
_QUANTILE_SKETCH_SIZE = 2**14
# Exact up to 16,384 distinct values, with a 0.8% standard error above that. Unlike HLL, a theta sketch's estimate
# depends only on the set of values, not on their order or partitioning.
_DISTINCT_SKETCH_BITS = 14
# Keeps the count error below 0.05% of the rows in each shard.
_FREQUENT_ITEMS_TRACKED = 8192
_FREQUENT_SHARDS = 16


def approx_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per category, for setting thresholds. Each result is an observed amount."""
    cents = (F.col("amount") * 100).cast("long")
    sketches = (
        payments.dropna(subset=["amount"])
        .groupBy("category")
        .agg(
            F.count("*").alias("amount_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return sketches.select(
        "category", "amount_count", F.posexplode(quantiles).alias("index", "cents")
    ).select(
        "category",
        F.get(F.lit(list(percentiles)), "index").alias("percentile"),
        "amount_count",
        (F.col("cents") * F.lit(Decimal("0.01"))).cast(MONEY).alias("amount"),
    )


def approx_distinct_vendors(payments: DataFrame) -> DataFrame:
    """Estimate distinct vendors and spending employees per department, by month and across ``all`` months."""
    source_columns = {"vendor_count": "vendor_name", "employee_count": "employee_id"}

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
        )

    monthly_sketches = (
        filter_valid_event_time(payments)
        .groupBy("department", "spend_month")
        .agg(
            F.count("*").alias("tx_count"),
            *[
                build_sketch(column).alias(name)
                for name, column in source_columns.items()
            ],
        )
    )
    return (
        monthly_sketches.withColumn(
            "spend_month", F.explode(F.array("spend_month", F.lit(ALL_MONTHS)))
        )
        .groupBy("department", "spend_month")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)
                ).alias(name)
                for name in source_columns
            ],
        )
    )


def approx_frequent_vendors(payments: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return vendors whose estimated share of payments with a non-null vendor is at least ``min_share``."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.001 and 1; smaller shares are lost in the sketch's error"
        )
    # Request twice as many vendors as can reach min_share so estimation error cannot exclude a qualifying one.
    k = F.lit(int(2 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("vendor_name"), k, F.lit(_FREQUENT_ITEMS_TRACKED)
    )
    # Shard by vendor to distribute sketch merging across several reducers.
    shards = (
        payments.dropna(subset=["vendor_name"])
        .groupBy(F.pmod(F.xxhash64("vendor_name"), F.lit(_FREQUENT_SHARDS)))
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
    )
    candidates = shards.agg(
        F.flatten(F.collect_list("top")).alias("top"), F.sum("rows").alias("total_rows")
    )
    estimates = candidates.select(F.inline("top"), "total_rows").toDF(
        "vendor_name", "estimated_count", "total_rows"
    )
    return estimates.filter(F.col("estimated_count") >= F.col("total_rows") * min_share)
