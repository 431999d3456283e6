"""Streaming payment checks. Redelivered payments are deduplicated, and late ones are attributed by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.functions.times import from_epoch_seconds
from spendscope.operators import duplicates
from spendscope.operators.budgets import BUDGET_KEYS, monthly_totals, with_budget_status
from spendscope.operators.duplicates import (
    DUPLICATE_HOURS,
    SAME_PAYMENT,
    SLOT,
    SPAN_KEYS,
)
from spendscope.operators.payments import filter_valid_event_time
from spendscope.plans.joins import BloomFilter, join_on
from spendscope.plans.skew import deduplicate_stream
from spendscope.policy import Policy
from spendscope.schemas import FLAG, LONG, MONEY, TEXT, TIME, TOTAL, make_schema
from spendscope.sources import files
from spendscope.sources.keyed_table import KeyedTable
from spendscope.streaming.runtime import stage_batch, start_foreach_batch

_PERIODS_PER_PARTITION = 4

_PAYMENT_SCHEMA = make_schema(event_second=LONG, transaction_id=TEXT)
_SPAN_SCHEMA = make_schema(
    vendor_name=TEXT,
    amount=MONEY,
    period=LONG,
    first=_PAYMENT_SCHEMA,
    last_second=LONG,
    first_alerted=FLAG,
    unalerted=_PAYMENT_SCHEMA,
)


def get_budget_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of monthly spend per department, with an over-budget flag."""
    schema = make_schema(
        department=TEXT,
        spend_month=TEXT,
        tx_count=LONG,
        total_spend=TOTAL,
        over_budget=FLAG,
    )
    return KeyedTable(spark, files.join(output_dir, "months"), schema, BUDGET_KEYS)


def start_budget_status(
    payments: DataFrame,
    budgets: DataFrame | Policy,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to the budget status table as payments arrive."""
    table = get_budget_status_table(payments.sparkSession, output_dir)

    def upsert_batch(updated_totals: DataFrame, batch_id: int) -> None:
        table.upsert(
            with_budget_status(updated_totals, budgets, "total_spend"), batch_id
        )

    monthly_spend = monthly_totals(
        _deduplicate_payments(payments, *BUDGET_KEYS, "amount")
    )
    return start_foreach_batch(
        monthly_spend, "update", upsert_batch, output_dir, interval
    )


def get_duplicate_alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of payments made within 48 hours of an earlier one with the same vendor and amount."""
    schema = make_schema(
        transaction_id=TEXT, vendor_name=TEXT, amount=MONEY, event_time=TIME
    )
    return KeyedTable(
        spark, files.join(output_dir, "alerts"), schema, ["transaction_id"]
    )


def get_span_history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the state table for duplicate detection, partitioned by time so a batch reads only nearby periods."""
    partition = F.floor(F.col("period") / _PERIODS_PER_PARTITION)
    return KeyedTable(
        spark,
        files.join(output_dir, "spans"),
        _SPAN_SCHEMA,
        SPAN_KEYS,
        partition=partition,
    )


def start_duplicate_alerts(
    payments: DataFrame,
    output_dir: str,
    hours: int = DUPLICATE_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit each duplicate alert once, in the micro-batch that detects it.

    A late-arriving payment can trigger an alert for one that was already processed. State is limited to one
    span per vendor, amount and period, regardless of payment count. Isolated payments are converted directly
    to spans; only the remaining candidates are grouped, sorted and joined to the span history.
    """
    spark = payments.sparkSession
    alerts_table = get_duplicate_alerts_table(spark, output_dir)
    history_table = get_span_history_table(spark, output_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_payments = stage_batch(spark, batch, output_dir)
        partitions = history_table.partitions_of(
            duplicates.neighbouring_periods(new_payments)
        )
        candidate_buckets = duplicates.find_candidate_buckets(
            new_payments, history_table.written_keys(batch_id, partitions)
        )
        bloom_filter = BloomFilter(
            stage_batch(spark, candidate_buckets, output_dir, "current-slots"), [SLOT]
        )

        def filter_candidates(df: DataFrame) -> DataFrame:
            return bloom_filter.hits(duplicates.with_time_bucket(df)).drop(SLOT)

        candidates = stage_batch(
            spark, filter_candidates(new_payments), output_dir, "current-suspects"
        )
        nearby_periods = duplicates.neighbouring_periods(candidates)

        def filter_nearby_spans(df: DataFrame) -> DataFrame:
            return join_on(
                filter_candidates(df),
                nearby_periods,
                SPAN_KEYS,
                "left_semi",
                match_nulls=True,
            )

        existing_spans = history_table.read(batch_id, filter_nearby_spans, partitions)
        merged_spans = stage_batch(
            spark,
            _merge_spans(existing_spans, candidates, hours),
            output_dir,
            "current-spans",
        )
        history_table.upsert(
            merged_spans.unionByName(
                _build_isolated_spans(
                    bloom_filter.misses(duplicates.with_time_bucket(new_payments))
                )
            ),
            batch_id,
        )
        # Chain starts are excluded by an anti-join on ID, so a payment with a null ID is reported even if isolated.
        has_id = F.col("transaction_id").isNotNull()
        alerts_table.upsert(
            _find_new_duplicates(
                candidates.filter(has_id).union(new_payments.filter(~has_id)),
                merged_spans,
            ),
            batch_id,
        )

    deduplicated_payments = _deduplicate_payments(
        payments, *SAME_PAYMENT, "event_second"
    )
    return start_foreach_batch(
        duplicates.with_period(deduplicated_payments, hours),
        "append",
        upsert_batch,
        output_dir,
        interval,
    )


def _deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        filter_valid_event_time(payments).select("transaction_id", *columns),
        "transaction_id",
    )


def _build_isolated_spans(payments: DataFrame) -> DataFrame:
    """Build single-payment spans for payments with no match in the same or adjacent periods."""
    return payments.select(
        *SPAN_KEYS,
        F.struct(*_PAYMENT_SCHEMA.names).alias("first"),
        F.col("event_second").alias("last_second"),
        F.lit(False).alias("first_alerted"),
        F.lit(None).cast(_PAYMENT_SCHEMA).alias("unalerted"),
    )


def _merge_spans(
    existing_spans: DataFrame, new_payments: DataFrame, hours: int
) -> DataFrame:
    """Merge new payments into existing spans. ``unalerted`` is a span's previous first payment, if it had no alert."""
    first_payment = F.col("first")
    was_alerted = F.col("first_alerted")
    merged_spans = (
        existing_spans.unionByName(
            duplicates.payment_spans(new_payments), allowMissingColumns=True
        )
        .groupBy(*SPAN_KEYS)
        .agg(
            F.min(first_payment).alias("first"),
            F.max("last_second").alias("last_second"),
            F.max(F.when(was_alerted, first_payment)).alias("alerted"),
            F.max(F.when(~was_alerted, first_payment)).alias("unalerted"),
        )
    )
    # New payments can only shrink gaps, so an alert stays valid even if the span that triggered it was not loaded.
    is_alerted = ~F.col("starts_chain") | first_payment.eqNullSafe(F.col("alerted"))
    return (
        duplicates.with_chain_start(merged_spans, hours)
        .withColumn("first_alerted", is_alerted)
        .select(_SPAN_SCHEMA.names)
    )


def _find_new_duplicates(new_payments: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the payments that have no alert yet, excluding those that still start a chain."""
    columns = [*SAME_PAYMENT, "event_second", "transaction_id"]
    unalerted_payments = spans.filter(F.col("unalerted").isNotNull()).select(
        *SAME_PAYMENT, "unalerted.*"
    )
    chain_start_ids = spans.filter(~F.col("first_alerted")).select(
        "first.transaction_id"
    )
    new_duplicates = (
        new_payments.select(columns)
        .unionByName(unalerted_payments)
        .join(chain_start_ids, "transaction_id", "left_anti")
    )
    return new_duplicates.withColumn(
        "event_time", from_epoch_seconds(F.col("event_second"))
    )
