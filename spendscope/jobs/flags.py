"""Incrementally maintained table of payment risk flags.

The table is partitioned by week and sorted by amount, with per-category moments stored alongside it. A refresh reads
only the partitions around the new batch, plus rows with amounts between a category's old and new outlier thresholds.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.times import epoch_week
from spendscope.operators import anomalies
from spendscope.operators.duplicates import (
    DUPLICATE_HOURS,
    SPAN_KEYS,
    flag_duplicates,
    neighbouring_periods,
    with_period,
)
from spendscope.operators.payments import select_distinct_payments
from spendscope.plans.joins import MAX_INLINE_GROUPS, GroupLookup, join_lookup
from spendscope.plans.parameters import collect_if_small
from spendscope.plans.storage import materialize
from spendscope.policy import DEFAULT_POLICY, Policy, load_policy
from spendscope.schemas import (
    DOUBLE,
    FLAG,
    LONG,
    MONEY,
    TEXT,
    TOTAL,
    extend_schema,
    make_schema,
)
from spendscope.sources import files
from spendscope.sources.keyed_table import KeyedTable
from spendscope.sources.tables import write_table
from spendscope.sources.transactions import read_transactions

# Payment attributes stored in the flag table, so that a refresh never has to reread the source.
_FACTS_SCHEMA = make_schema(
    vendor_name=TEXT,
    amount=MONEY,
    event_second=LONG,
    category=TEXT,
    no_po=FLAG,
    uncategorized=FLAG,
    off_hours=FLAG,
)
_FLAG_TABLE_SCHEMA = extend_schema(
    _FACTS_SCHEMA,
    transaction_id=TEXT,
    is_duplicate=FLAG,
    previous_flag=TEXT,
    spark_risk_flag=TEXT,
)

# ``squares`` is the sum of squared deviations from the mean amount.
_MOMENTS_SCHEMA = make_schema(
    category=TEXT,
    amounts=LONG,
    total=TOTAL,
    squares=DOUBLE,
    lowest=MONEY,
    highest=MONEY,
)

# Partition value for payments with a null timestamp. No valid timestamp falls in this week.
_NULL_WEEK_SENTINEL = -(10**9)


def flag_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current flags per distinct payment. ``previous_flag`` is its last full-run flag, if any."""
    week = F.coalesce(epoch_week(F.col("event_second")), F.lit(_NULL_WEEK_SENTINEL))
    return KeyedTable(
        spark,
        path,
        _FLAG_TABLE_SCHEMA,
        ["transaction_id"],
        partition=week,
        order=["amount"],
    )


def store_flags(
    payments: DataFrame, path: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Perform a full run: flag all distinct payments and overwrite the flag table."""
    table = flag_table(payments.sparkSession, path)
    facts = materialize(_build_facts(payments, policy))
    moments = write_table(
        _compute_moments(facts), _moments_path(table, table.next_version())
    )
    flagged = _with_risk_flag(flag_duplicates(facts), moments)
    table.replace(flagged.withColumn("previous_flag", F.col("spark_risk_flag")))


def refresh_flags(load: DataFrame, path: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Incrementally apply a batch of payments to the flag table, producing the same flags as a full run.

    A late-arriving payment can make a stored one a duplicate, and updated statistics can set or clear outlier flags.
    Only new and changed rows are upserted. Payments already in the table are ignored, so the refresh is idempotent.
    """
    table = flag_table(load.sparkSession, path)
    incoming = materialize(_build_facts(load, policy))
    version = table.next_version()
    window_seconds = DUPLICATE_HOURS * 3600
    if not version:
        raise FileNotFoundError(f"No flag table found at {path}")
    window_bounds = F.explode(
        F.array(
            *[
                F.col("event_second") + offset
                for offset in (-window_seconds, window_seconds)
            ]
        )
    ).alias("event_second")
    partition_rows = table.read(
        partitions=table.partitions_of(incoming.select(window_bounds))
    )
    new_payments = materialize(
        incoming.join(partition_rows, "transaction_id", "left_anti")
    )
    if new_payments.isEmpty():
        return

    # New moments take effect only once flags of the same version are written, so a retry never double-counts.
    old_moments = load.sparkSession.read.schema(_MOMENTS_SCHEMA).parquet(
        _moments_path(table, version - 1)
    )
    new_moments = write_table(
        _merge_moments(old_moments.union(_compute_moments(new_payments))),
        _moments_path(table, version),
    )
    between_thresholds = _between_outlier_thresholds(old_moments, new_moments)
    outlier_candidates = table.read(only=lambda df: df.filter(between_thresholds))
    nearby_periods = neighbouring_periods(with_period(new_payments))
    duplicate_candidates = join_lookup(
        with_period(partition_rows),
        nearby_periods,
        SPAN_KEYS,
        "left_semi",
        match_nulls=True,
    ).drop("period")
    candidates = duplicate_candidates.filter(
        ~F.coalesce(between_thresholds, F.lit(False))
    ).unionByName(outlier_candidates)
    candidates = candidates.withColumnsRenamed(
        {"spark_risk_flag": "stored_flag", "is_duplicate": "was_duplicate"}
    )

    rechecked = flag_duplicates(
        materialize(candidates.unionByName(new_payments, allowMissingColumns=True))
    )
    # Adding payments can only shrink the time gaps between them, so an existing duplicate remains a duplicate.
    rechecked = rechecked.withColumn(
        "is_duplicate", F.greatest("is_duplicate", "was_duplicate")
    )
    table.upsert(
        _with_risk_flag(rechecked, new_moments).filter(
            ~F.col("spark_risk_flag").eqNullSafe(F.col("stored_flag"))
        )
    )


def apply_load(
    spark: SparkSession,
    payments_path: str,
    table_path: str,
    policy_path: str | None = None,
) -> None:
    """Load payments into the flag table incrementally, or perform a full run if the table does not exist."""
    update_flags = (
        refresh_flags if flag_table(spark, table_path).next_version() else store_flags
    )
    update_flags(
        read_transactions(spark, payments_path),
        table_path,
        load_policy(spark, policy_path),
    )


def _build_facts(payments: DataFrame, policy: Policy) -> DataFrame:
    return select_distinct_payments(
        anomalies.with_policy_conditions(payments, policy), *_FACTS_SCHEMA.names
    )


def _moments_path(table: KeyedTable, version: int) -> str:
    return files.join(table.path, "moments", str(version))


def _compute_moments(facts: DataFrame) -> DataFrame:
    count = F.count("amount")
    aggregates = [
        count,
        F.sum("amount"),
        F.var_pop("amount") * count,
        F.min("amount"),
        F.max("amount"),
    ]
    return (
        facts.dropna(subset=["category", "amount"])
        .groupBy("category")
        .agg(*aggregates)
        .toDF(*_MOMENTS_SCHEMA.names)
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge up to two rows of moments per category using the Chan-Golub-LeVeque parallel variance formula."""
    count = F.sum("amounts")
    mean_delta = F.max(_mean()) - F.min(_mean())
    sum_of_squares = (
        F.sum("squares")
        + mean_delta * mean_delta * F.min("amounts") * F.max("amounts") / count
    )
    aggregates = [
        count,
        F.sum("total").cast(TOTAL),
        sum_of_squares,
        F.min("lowest"),
        F.max("highest"),
    ]
    return moments.groupBy("category").agg(*aggregates).toDF(*_MOMENTS_SCHEMA.names)


def _mean() -> Column:
    return F.col("total").cast(DOUBLE) / F.col("amounts")


def _stddev() -> Column:
    return F.when(
        F.col("lowest") < F.col("highest"),
        F.sqrt(F.col("squares") / (F.col("amounts") - 1)),
    ).otherwise(0.0)


def _between_outlier_thresholds(
    old_moments: DataFrame, new_moments: DataFrame
) -> Column:
    """Build a pushdown predicate for payments between their category's old and new outlier thresholds.

    If more than ``MAX_INLINE_GROUPS`` thresholds changed, a single amount range covering all of them is used.
    """
    threshold = _mean() + anomalies.OUTLIER_Z_THRESHOLD * _stddev()
    tolerance = 0.01 + 1e-9 * (F.abs(_mean()) + _stddev())
    ranges = (
        old_moments.union(new_moments)
        .groupBy("category")
        .agg(
            F.coalesce(
                F.min(threshold - tolerance).try_cast(MONEY), F.min("lowest")
            ).alias("low"),
            F.coalesce(
                F.max(threshold + tolerance).try_cast(MONEY), F.max("highest")
            ).alias("high"),
            (F.min("amounts") < F.max("amounts")).alias("moved"),
        )
    )
    changed_ranges = ranges.filter("moved").drop("moved")
    amount = F.col("amount")
    if (
        collected_ranges := collect_if_small(changed_ranges, MAX_INLINE_GROUPS)
    ) is None:
        return amount.between(*changed_ranges.agg(F.min("low"), F.max("high")).first())
    predicates = [
        (F.col("category") == category) & amount.between(low, high)
        for category, low, high in collected_ranges
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def _with_risk_flag(facts: DataFrame, moments: DataFrame) -> DataFrame:
    baseline = GroupLookup(
        moments.select("category", _mean().alias("_mean"), _stddev().alias("_spread")),
        "category",
    )
    scored = anomalies.flag_outliers(anomalies.with_zscore(facts, baseline=baseline))
    return scored.withColumn("spark_risk_flag", anomalies.highest_priority_flag())
