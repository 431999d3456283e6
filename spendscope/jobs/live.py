"""Streaming jobs that watch directories for new Parquet files.

With a trigger ``interval`` such as "1 minute", a job runs until it is stopped. Without one, it processes the files
added since its last run and exits, which suits scheduled runs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendscope.policy import load_policy
from spendscope.sources import files
from spendscope.sources.tables import read_table
from spendscope.streaming import invoices, payments
from spendscope.streaming.runtime import read_parquet_stream


def watch_invoices(
    spark: SparkSession,
    messages_dir: str,
    output_dir: str,
    calls_dir: str | None = None,
    policy_path: str | None = None,
    restricted_path: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream invoice audits to the audit, hourly and status directories, and to explained if model calls are given."""
    messages = read_parquet_stream(spark, messages_dir, "invoice_payloads")
    sink_path = partial(files.join, output_dir)
    restricted_vendors = (
        read_table(spark, restricted_path, "restricted_vendors")
        if restricted_path
        else None
    )
    options = {
        "policy": load_policy(spark, policy_path),
        "restricted": restricted_vendors,
        "interval": interval,
    }
    queries = [
        invoices.start_audit(messages, sink_path("audit"), **options),
        invoices.start_hourly_outcomes(messages, sink_path("hourly"), **options),
        invoices.start_invoice_status(messages, sink_path("status"), **options),
    ]
    if calls_dir:
        model_calls = read_parquet_stream(spark, calls_dir, "audit_replies")
        queries.append(
            invoices.start_explained_audits(
                messages, model_calls, sink_path("explained"), **options
            )
        )
    _await_streams(queries)


def watch_payments(
    spark: SparkSession,
    payments_dir: str,
    output_dir: str,
    policy_path: str | None = None,
    budgets_path: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream payment checks to the duplicates and budgets directories, using limits from a table or the policy."""
    payment_stream = read_parquet_stream(spark, payments_dir, "spend_transactions")
    budgets = (
        read_table(spark, budgets_path, "department_budgets")
        if budgets_path
        else load_policy(spark, policy_path)
    )
    _await_streams(
        [
            payments.start_duplicate_alerts(
                payment_stream, files.join(output_dir, "duplicates"), interval=interval
            ),
            payments.start_budget_status(
                payment_stream, budgets, files.join(output_dir, "budgets"), interval
            ),
        ]
    )


def _await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
