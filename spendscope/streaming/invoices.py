"""Streaming invoice audit and its monitoring tables.

Each ``start_`` function takes a stream of invoice messages and an output folder. The corresponding
``read_`` or ``get_`` function provides access to the results in that folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from spendscope.functions.times import (
    epoch_seconds,
    truncate_to_hour,
    interval_seconds,
    epoch_week,
)
from spendscope.operators.audit import (
    audit_messages,
    audit_records,
    audit_valid_messages,
)
from spendscope.operators.compliance import get_latest_invoices
from spendscope.operators.duplicates import SAME_INVOICE
from spendscope.operators.explanations import is_successful_call
from spendscope.plans.joins import salted_join
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import INT, LONG, MONEY, TEXT, TIME, TOTAL, make_schema
from spendscope.sources import files
from spendscope.sources.keyed_table import KeyedTable
from spendscope.sources.quarantine import ZONE_COLUMN, with_zone
from spendscope.streaming.runtime import stage_batch, start, start_foreach_batch

REPLY_DEADLINE_SECONDS = 30

_AUDIT_RECORD_SCHEMA = make_schema(
    message_id=LONG,
    received_at=TIME,
    status=TEXT,
    invoice_number=TEXT,
    vendor_name=TEXT,
    amount=MONEY,
    risk_score=INT,
    risk_level=TEXT,
    violations=ArrayType(TEXT),
    recommended_action=TEXT,
    explanation=TEXT,
    rejected_payload=TEXT,
    zone=TEXT,
)
_REPLY_SCHEMA = make_schema(
    message_id=LONG, call_id=LONG, replied_at=TIME, explanation=TEXT
)


def read_audit_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each distinct message's audit result or rejection reason from the accepted and quarantine zones."""
    return spark.read.schema(_AUDIT_RECORD_SCHEMA).parquet(
        files.join(output_dir, "audits")
    )


def start_audit(
    messages: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Audit invoices as they arrive and append each result exactly once. Invalid payloads are quarantined."""
    records = with_zone(audit_records(audit_messages(messages, policy, restricted)))
    writer = (
        records.writeStream.format("parquet")
        .partitionBy(ZONE_COLUMN)
        .option("path", files.join(output_dir, "audits"))
    )
    return start(writer, messages.sparkSession, output_dir, interval)


def get_hourly_outcomes_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of message counts and amounts per hour received and outcome (risk level or rejection reason)."""
    schema = make_schema(
        hour_start=TIME, outcome=TEXT, message_count=LONG, total_amount=TOTAL
    )
    return KeyedTable(
        spark, files.join(output_dir, "hours"), schema, ["hour_start", "outcome"]
    )


def start_hourly_outcomes(
    messages: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to the hourly outcomes table. Late messages always count toward their event-time hour."""
    hourly_totals = (
        audit_messages(messages, policy, restricted)
        .withColumns(
            {
                "hour_start": truncate_to_hour(F.col("received_at")),
                "outcome": F.coalesce("risk_level", "status"),
            }
        )
        .groupBy("hour_start", "outcome")
        .agg(F.count("*").alias("message_count"), F.sum("amount").alias("total_amount"))
    )
    table = get_hourly_outcomes_table(messages.sparkSession, output_dir)
    return start_foreach_batch(
        hourly_totals, "update", table.upsert, output_dir, interval
    )


def get_invoice_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each invoice's latest audit result and submission count."""
    schema = make_schema(
        vendor_name=TEXT,
        invoice_number=TEXT,
        message_id=LONG,
        received_at=TIME,
        amount=MONEY,
        risk_score=INT,
        recommended_action=TEXT,
        submission_count=LONG,
    )
    return KeyedTable(spark, files.join(output_dir, "invoices"), schema, SAME_INVOICE)


def start_invoice_status(
    messages: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to the invoice status table. An out-of-order message never overwrites a newer one."""
    invoices = get_latest_invoices(audit_valid_messages(messages, policy, restricted))
    table = get_invoice_status_table(messages.sparkSession, output_dir)
    return start_foreach_batch(invoices, "update", table.upsert, output_dir, interval)


def get_explained_audits_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of audits, each with its first successful on-time reply or else its rule-based explanation."""
    schema = make_schema(
        message_id=LONG,
        risk_score=INT,
        call_id=LONG,
        explanation=TEXT,
        received_at=TIME,
        replied_at=TIME,
    )
    path = files.join(output_dir, "explained")
    received_at = F.col("received_at")
    earliest_reply_precedence = [
        F.col("call_id").isNotNull(),
        received_at - F.col("replied_at"),
        F.bitwise_not("call_id"),
    ]
    return KeyedTable(
        spark,
        path,
        schema,
        ["message_id"],
        earliest_reply_precedence,
        partition=_to_week_number(received_at),
    )


def start_explained_audits(
    messages: DataFrame,
    calls: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
    interval: str | None = None,
    deadline_seconds: int = REPLY_DEADLINE_SECONDS,
) -> StreamingQuery:
    """Stream updates to the explained audits table by joining the message and model call streams.

    The deadline uses event time, not arrival time, so an on-time reply can never be ruled out by waiting. Each
    audit is published immediately with its rule-based explanation, and a matching reply supersedes it on arrival.
    Each micro-batch is joined only against the relevant week partitions, and replies are buffered separately
    only if they arrive before their message.
    """
    spark = messages.sparkSession
    table = get_explained_audits_table(spark, output_dir)
    deadline = interval_seconds(deadline_seconds)
    is_reply = F.col("call_id").isNotNull()
    received_at = F.col("received_at")
    replied_at = F.col("replied_at")
    early_replies_table = KeyedTable(
        spark,
        files.join(output_dir, "early"),
        _REPLY_SCHEMA,
        ["call_id"],
        partition=_to_week_number(replied_at),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        staged_batch = stage_batch(spark, batch, output_dir)
        audits = staged_batch.filter(~is_reply)
        replies = staged_batch.filter(is_reply).select(_REPLY_SCHEMA.names)
        window_start = F.coalesce(received_at, replied_at - deadline)
        window_end = F.coalesce(replied_at, received_at + deadline)
        weeks = [
            week
            for (week,) in staged_batch.select(
                F.explode(
                    F.sequence(
                        _to_week_number(window_start), _to_week_number(window_end)
                    )
                )
            )
            .distinct()
            .collect()
        ]

        def read_matching_rows(
            batch_rows: DataFrame, source_table: KeyedTable
        ) -> DataFrame:
            message_ids = batch_rows.select("message_id").distinct()
            return source_table.read(
                batch_id,
                lambda df: df.join(message_ids, "message_id", "left_semi"),
                weeks,
            )

        candidate_audits = audits.unionByName(
            read_matching_rows(replies, table)
        ).select("message_id", "risk_score", received_at)
        joined_replies = salted_join(
            replies.unionByName(read_matching_rows(audits, early_replies_table)),
            candidate_audits,
            ["message_id"],
            "left",
        )
        joined_replies = stage_batch(
            spark, joined_replies, output_dir, "current-replies"
        )
        early_replies_table.upsert(
            joined_replies.filter(received_at.isNull()), batch_id
        )
        table.upsert(
            joined_replies.filter(
                replied_at.between(received_at, received_at + deadline)
            ).unionByName(audits),
            batch_id,
        )

    audit_stream = audit_valid_messages(messages, policy, restricted)
    audit_stream = audit_stream.select(
        "message_id", "risk_score", received_at, "explanation"
    )
    reply_stream = (
        calls.filter(is_successful_call())
        .withColumnRenamed("reply_text", "explanation")
        .select(_REPLY_SCHEMA.names)
    )
    return start_foreach_batch(
        audit_stream.unionByName(reply_stream, allowMissingColumns=True),
        "append",
        upsert_batch,
        output_dir,
        interval,
    )


def _to_week_number(timestamp: Column) -> Column:
    return epoch_week(epoch_seconds(timestamp))
