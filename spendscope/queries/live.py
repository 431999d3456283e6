"""Streaming backfills: each replays stored tables in several micro-batches and returns the stream's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators.audit import AUDIT_COLUMNS
from spendscope.plans.storage import create_scratch_folder
from spendscope.sources.quarantine import filter_accepted
from spendscope.sources.tables import load, get_table_path
from spendscope.streaming import invoices, models, payments
from spendscope.streaming.runtime import replay_table


def audit_invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming audit result for each valid message."""
    output_dir = _backfill_audits(spark, data_dir, invoices.start_audit)
    return filter_accepted(invoices.read_audit_log(spark, output_dir)).select(
        "message_id", *AUDIT_COLUMNS
    )


def stream_audit_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and total amounts by hour and audit outcome."""
    return invoices.get_hourly_outcomes_table(
        spark, _backfill_audits(spark, data_dir, invoices.start_hourly_outcomes)
    ).read()


def stream_invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audit result for each invoice."""
    return invoices.get_invoice_status_table(
        spark, _backfill_audits(spark, data_dir, invoices.start_invoice_status)
    ).read()


def stream_explained_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit with its first valid reply within 30 seconds, falling back to the rule-based explanation."""
    output_dir = _backfill_audits(
        spark, data_dir, invoices.start_explained_audits, "audit_replies"
    )
    return (
        invoices.get_explained_audits_table(spark, output_dir)
        .read()
        .select("message_id", "risk_score", "call_id", "explanation")
    )


def stream_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate-payment alerts."""
    output_dir = _backfill(
        spark, data_dir, payments.start_duplicate_alerts, "spend_transactions"
    )
    return payments.get_duplicate_alerts_table(spark, output_dir).read()


def stream_department_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly spend and budget status."""
    budgets = load(spark, data_dir, "department_budgets")
    output_dir = _backfill(
        spark,
        data_dir,
        payments.start_budget_status,
        "spend_transactions",
        budgets=budgets,
    )
    return payments.get_budget_status_table(spark, output_dir).read()


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily accuracy and parse error count."""
    examples = load(spark, data_dir, "spend_examples")
    output_dir = _backfill(
        spark, data_dir, models.start_daily_accuracy, "model_replies", examples=examples
    )
    return models.get_daily_accuracy_table(spark, output_dir).read()


def _backfill(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str,
    **static: DataFrame
) -> str:
    """Replay ``tables`` through a streaming query, wait for it to finish, and return its output directory."""
    output_dir = create_scratch_folder(spark, "stream")
    streams = [
        replay_table(spark, get_table_path(data_dir, name), name) for name in tables
    ]
    start(*streams, output_dir=output_dir, **static).awaitTermination()
    return output_dir


def _backfill_audits(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str
) -> str:
    restricted_vendors = load(spark, data_dir, "restricted_vendors")
    return _backfill(
        spark,
        data_dir,
        start,
        "invoice_payloads",
        *tables,
        restricted=restricted_vendors
    )
