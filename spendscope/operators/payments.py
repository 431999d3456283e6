"""Shared payment preprocessing: event time parsing, deduplication and filters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.functions.times import epoch_seconds, parse_time, timestamp_literal
from spendscope.plans.joins import Lookup, BloomFilter


def with_event_time(payments: DataFrame) -> DataFrame:
    """Add ``event_time``, ``event_second``, ``event_hour`` and ``spend_month``.

    All are null unless ``txn_time`` is a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``.
    """
    return _with_time_parts(
        payments.withColumn("event_time", parse_time(F.col("txn_time")))
    )


def filter_valid_event_time(payments: DataFrame) -> DataFrame:
    """Return the payments with a valid ``txn_time``, adding the same columns as ``with_event_time``."""
    parsed = payments.withColumn(
        "event_time", evaluate_once(parse_time(F.col("txn_time")))
    )
    return _with_time_parts(parsed.filter(F.col("event_time").isNotNull()))


def select_distinct_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``transaction_id`` and the given columns, dropping redelivered duplicates.

    Duplicates are identical in every column, so ``distinct`` is sufficient. Unlike ``dropDuplicates`` on the id,
    it uses a hash aggregate instead of a sort, and it shuffles only the selected columns.
    """
    return payments.select("transaction_id", *columns).distinct()


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Drop redelivered duplicates, keeping all columns.

    An id-only scan finds the duplicated ids first, so almost all other rows avoid the full-row shuffle.
    """
    id_counts = payments.groupBy("transaction_id").count()
    duplicate_ids = Lookup(
        id_counts.filter(F.col("count") > 1).drop("count"),
        ["transaction_id"],
        match_nulls=True,
    )
    if not duplicate_ids.is_small:
        bloom_filter = BloomFilter(duplicate_ids.table, duplicate_ids.keys)
        return bloom_filter.misses(payments).union(
            bloom_filter.hits(payments).distinct()
        )
    return duplicate_ids.join_to(payments, "left_anti").union(
        duplicate_ids.join_to(payments, "left_semi").distinct()
    )


def is_non_empty(column: str) -> Column:
    """Return whether an identifier column is neither null nor empty."""
    return F.col(column) != ""


def posted_before(cutoff: datetime) -> Column:
    """Return whether a payment was posted before the timezone-naive ``cutoff``."""
    return F.col("posted_at") < timestamp_literal(cutoff)


def _with_time_parts(payments: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    month = F.when(event_time.isNotNull(), F.substring("txn_time", 1, 7))
    return payments.withColumns(
        {
            "event_second": epoch_seconds(event_time),
            "event_hour": F.hour(event_time),
            "spend_month": month,
        }
    )
