"""Detect potential duplicate payments: the same vendor and amount within 48 hours.

One vendor's standard fee can be a large share of all payments, so no operator here requires a skewed
group to fit in one task. Time is bucketed into periods as long as the allowed gap. Any two payments in
a period are then within that gap, so a period can be summarized by its first payment and last timestamp.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendscope.functions.text import null_as_false
from spendscope.functions.times import from_epoch_seconds
from spendscope.operators.payments import (
    is_non_empty,
    select_distinct_payments,
    filter_valid_event_time,
)
from spendscope.plans.ordered import with_previous_row
from spendscope.plans.skew import (
    TASK_COLUMN,
    HotKeys,
    aggregate_repeated_keys,
    find_hot_keys,
    hashed_window,
    repartition_by_task,
    get_shuffle_partitions,
)
from spendscope.schemas import LONG, TOTAL, make_schema

SAME_PAYMENT = ("vendor_name", "amount")
SAME_INVOICE = ("vendor_name", "invoice_number")
SPAN_KEYS = (*SAME_PAYMENT, "period")
SLOT = "slot"
DUPLICATE_HOURS = 48

_ORDER = ("event_second", "transaction_id")

_PACK = make_schema(
    bucket=LONG, slots=ArrayType(LONG), arrivals=ArrayType(LONG), rows=ArrayType(LONG)
)
_BATCHES_PER_PACK = 16
_BUCKETS_PER_PARTITION = 4


def with_period(payments: DataFrame, hours: int = DUPLICATE_HOURS) -> DataFrame:
    """Add ``period``, the index of the fixed-length time interval containing ``event_second``."""
    return payments.withColumn("period", _period(hours))


def neighbouring_periods(payments: DataFrame) -> DataFrame:
    """Return the distinct (vendor, amount, period) keys for each payment's own and adjacent periods."""
    nearby_periods = F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
    return payments.select(*SAME_PAYMENT, nearby_periods.alias("period")).distinct()


def with_time_bucket(rows: DataFrame) -> DataFrame:
    """Add ``slot``, a vendor and amount hash plus the period. Adjacent periods get adjacent slots; others rarely do."""
    return rows.withColumn(
        SLOT, F.shiftright(F.xxhash64(*SAME_PAYMENT), 1) + F.col("period")
    )


def find_candidate_buckets(new_payments: DataFrame, known: DataFrame) -> DataFrame:
    """Return the slots of new payments and ``known`` spans at most one period apart, ignoring pairs of known spans.

    Each task pre-aggregates row counts per slot, which collapses hot keys, and shuffles only numeric arrays.
    All periods for a vendor and amount hash to the same bucket.
    """

    # Closures are serialized by value, so executors do not need this package installed.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_PACK):
            by_slot = pa.Table.from_batches(chunk).group_by(
                ["bucket", SLOT], use_threads=False
            )
            by_bucket = by_slot.aggregate([("new", "sum"), ("new", "count")]).group_by(
                "bucket", use_threads=False
            )
            bucket_lists = by_bucket.aggregate(
                [(name, "list") for name in (SLOT, "new_sum", "new_count")]
            )
            yield from bucket_lists.rename_columns(_PACK.names).to_batches()

    def find_candidate_slots(table: pa.Table) -> pa.Table:
        all_slots, new_counts, row_counts = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("slots", "arrivals", "rows")
        )
        slots, index = np.unique(all_slots, return_inverse=True)
        is_adjacent = np.diff(slots) == 1

        def sum_with_adjacent(counts: np.ndarray) -> np.ndarray:
            totals = np.bincount(index, counts)
            return (
                totals
                + np.r_[0, totals[:-1] * is_adjacent]
                + np.r_[totals[1:] * is_adjacent, 0]
            )

        return pa.table(
            {
                SLOT: slots[
                    (sum_with_adjacent(new_counts) > 0)
                    & (sum_with_adjacent(row_counts) > 1)
                ]
            }
        )

    combined = new_payments.select(*SPAN_KEYS, F.lit(1).alias("new")).union(
        known.select(*SPAN_KEYS, F.lit(0))
    )
    bucket = F.pmod(
        F.col(SLOT) - F.col("period"),
        get_shuffle_partitions(new_payments.sparkSession) * _BUCKETS_PER_PARTITION,
    )
    partial_counts = (
        with_time_bucket(combined)
        .select(bucket.alias("bucket"), SLOT, "new")
        .mapInArrow(pre_aggregate, _PACK)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        find_candidate_slots, make_schema(**{SLOT: LONG})
    )


def flag_duplicates(
    payments: DataFrame,
    keys: Sequence[str] = SAME_PAYMENT,
    hours: int = DUPLICATE_HOURS,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``is_duplicate``, true when the previous row with the same keys is at most ``hours`` earlier.

    Requires ``with_event_time``. Keys are compared null-safely and timestamp ties are broken by id. Exact
    copies are flagged after the first, and rows without a timestamp are never flagged. Pass ``row_count``
    for a small input to skip hot key detection.
    """
    window = hashed_window(keys).orderBy(*_ORDER)
    is_duplicate = _is_within_hours(
        hours, F.lag("event_second").over(window), F.col("event_second")
    )
    hot_keys = find_hot_keys(payments, keys, row_count=row_count)
    if not hot_keys:
        return payments.withColumn("is_duplicate", is_duplicate)
    non_skewed = payments.filter(~hot_keys.contains).withColumn(
        "is_duplicate", is_duplicate
    )
    return non_skewed.unionByName(
        _flag_duplicates_salted(
            payments.filter(hot_keys.contains), hot_keys, keys, hours
        )
    )


def duplicate_payments(payments: DataFrame, hours: int = DUPLICATE_HOURS) -> DataFrame:
    """Pair each suspected duplicate with the preceding payment."""
    timestamped = filter_valid_event_time(payments).select(
        *SAME_PAYMENT, *_ORDER, "event_time"
    )
    paired = with_previous_row(timestamped, SAME_PAYMENT, _ORDER, "previous")
    return paired.filter(
        _is_within_hours(hours, F.col("previous.event_second"), F.col("event_second"))
    ).select(
        "transaction_id",
        *SAME_PAYMENT,
        "event_time",
        F.col("previous.transaction_id").alias("previous_id"),
        (F.col("event_second") - F.col("previous.event_second")).alias("gap_seconds"),
    )


def payment_spans(payments: DataFrame) -> DataFrame:
    """Aggregate to one span per vendor, amount and period, with ``first``, ``last_second`` and ``payment_count``."""
    return payments.groupBy(*SPAN_KEYS).agg(
        F.min(F.struct(*_ORDER)).alias("first"),
        F.max("event_second").alias("last_second"),
        F.count("*").alias("payment_count"),
    )


def with_chain_start(spans: DataFrame, hours: int = DUPLICATE_HOURS) -> DataFrame:
    """Add ``starts_chain``, true unless the span's first payment is within ``hours`` of the previous span's end."""
    previous_end = F.lag("last_second").over(
        Window.partitionBy(*SAME_PAYMENT).orderBy("period")
    )
    return spans.withColumn(
        "starts_chain",
        ~_is_within_hours(hours, previous_end, F.col("first.event_second")),
    )


def build_duplicate_chains(
    payments: DataFrame, hours: int = DUPLICATE_HOURS
) -> DataFrame:
    """Return the spans of all chains of two or more distinct payments, with ``chain_id`` and ``chain_size``.

    A chain is identified by its first payment's id. The window functions process one row per period,
    regardless of how many payments a group has.
    """

    def sessionize(rows: DataFrame) -> DataFrame:
        spans = with_chain_start(
            payment_spans(with_period(rows.distinct(), hours)), hours
        )
        running_window = (
            Window.partitionBy(*SAME_PAYMENT)
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start_id = F.when(F.col("starts_chain"), F.col("first.transaction_id"))
        chained = spans.withColumn(
            "chain_id", F.last(start_id, ignorenulls=True).over(running_window)
        )
        chain_size = F.sum("payment_count").over(
            Window.partitionBy(*SAME_PAYMENT, "chain_id")
        )
        return chained.withColumn("chain_size", chain_size).filter(
            F.col("chain_size") > 1
        )

    return aggregate_repeated_keys(
        filter_valid_event_time(payments).select(*SAME_PAYMENT, *_ORDER),
        SAME_PAYMENT,
        sessionize,
    )


def duplicate_chains(payments: DataFrame, hours: int = DUPLICATE_HOURS) -> DataFrame:
    """Return one row per chain of suspected duplicates, with its potentially recoverable amount."""
    chains = build_duplicate_chains(payments, hours).groupBy(
        F.col("chain_id").alias("first_id"), *SAME_PAYMENT
    )
    return chains.agg(
        from_epoch_seconds(F.min("first.event_second")).alias("first_time"),
        from_epoch_seconds(F.max("last_second")).alias("last_time"),
        F.sum("payment_count").alias("payment_count"),
    ).withColumn(
        "excess_amount", (F.col("amount") * (F.col("payment_count") - 1)).cast(TOTAL)
    )


def repeated_invoice_numbers(payments: DataFrame) -> DataFrame:
    """Return invoices paid more than once, regardless of the time between payments."""

    def aggregate_invoices(rows: DataFrame) -> DataFrame:
        return (
            select_distinct_payments(rows, *SAME_INVOICE, "amount")
            .groupBy(*SAME_INVOICE)
            .agg(
                F.count("*").alias("payment_count"),
                F.count_distinct("amount").alias("distinct_amounts"),
                F.sum("amount").alias("total_paid"),
                F.min("transaction_id").alias("first_id"),
                F.max("transaction_id").alias("last_id"),
            )
        )

    invoiced = payments.filter(
        is_non_empty("vendor_name") & is_non_empty("invoice_number")
    )
    return aggregate_repeated_keys(invoiced, SAME_INVOICE, aggregate_invoices).filter(
        F.col("payment_count") > 1
    )


def _flag_duplicates_salted(
    payments: DataFrame, hot_keys: HotKeys, keys: Sequence[str], hours: int
) -> DataFrame:
    """Flag duplicates for hot keys, splitting each group into subgroups by period and salt.

    Within a subgroup, every timestamped row after the first is a duplicate. Only the first rows are then
    shuffled to one task per key, each with its subgroup's last timestamp; other rows keep their task assignment.
    """
    event_second = F.col("event_second")
    has_previous = F.col("_follows")
    salted = payments.withColumn("_period", _period(hours))
    salted = repartition_by_task(
        salted, F.hash(*keys, "_period").cast("long") + hot_keys.salt
    )
    window = hashed_window([TASK_COLUMN, *keys, "_period"]).orderBy(*_ORDER)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    salted = salted.withColumns(
        {
            "_follows": F.row_number().over(window) > 1,
            "_end": F.max(event_second).over(full_window),
        }
    )

    repartitioned = repartition_by_task(
        salted, F.when(has_previous, F.col(TASK_COLUMN)).otherwise(F.hash(*keys))
    )
    preceding = (
        hashed_window([TASK_COLUMN, *keys, "_follows"])
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_duplicate = F.when(has_previous, event_second.isNotNull()).otherwise(
        _is_within_hours(hours, F.max("_end").over(preceding), event_second)
    )
    return repartitioned.withColumn("is_duplicate", is_duplicate).drop(
        TASK_COLUMN, "_period", "_follows", "_end"
    )


def _period(hours: int) -> Column:
    return F.floor(F.col("event_second") / max(1, hours * 3600))


def _is_within_hours(
    hours: int, earlier_second: Column, later_second: Column
) -> Column:
    return null_as_false(later_second - earlier_second <= hours * 3600)
