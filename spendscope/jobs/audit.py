"""Batch audit jobs for stored invoice messages."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import audit, explanations
from spendscope.operators.text_models import BATCH_SIZE, ModelLoader
from spendscope.policy import Policy, load_policy
from spendscope.sources.quarantine import write_validated
from spendscope.sources.tables import repartition_if_small, read_table, write_table


def run_invoice_audit(
    spark: SparkSession,
    messages_path: str,
    output_path: str,
    policy_path: str | None = None,
    restricted_path: str | None = None,
) -> DataFrame:
    """Audit JSON invoices and write the results, quarantining malformed or invalid ones with a reason and raw text."""
    audited = audit.audit_messages(
        *_load_inputs(spark, messages_path, policy_path, restricted_path)
    )
    return write_validated(audit.audit_records(audited), output_path)


def summarise_risks(
    spark: SparkSession,
    messages_path: str,
    output_path: str,
    load_model: ModelLoader | None = None,
    policy_path: str | None = None,
    restricted_path: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write each valid invoice's audit with a model-generated summary, falling back to rule-based text on failure.

    Without a model, the summary comes from a template. The explained_by column records which of the three was used.
    """
    audits = audit.audit_valid_messages(
        *_load_inputs(spark, messages_path, policy_path, restricted_path)
    )
    if load_model is None:
        explained = explanations.explain_by_template(audits)
    else:
        explained = explanations.explain_audits(
            audits, load_model, batch_size=batch_size
        )
    return write_table(
        explained.select(
            "message_id", *audit.AUDIT_COLUMNS, "explained_by", "model_error"
        ),
        output_path,
    )


def _load_inputs(
    spark: SparkSession,
    messages_path: str,
    policy_path: str | None,
    restricted_path: str | None,
) -> tuple[DataFrame, Policy, DataFrame | None]:
    restricted_vendors = (
        read_table(spark, restricted_path, "restricted_vendors")
        if restricted_path
        else None
    )
    messages = repartition_if_small(
        read_table(spark, messages_path, "invoice_payloads"), "message_id"
    )
    return messages, load_policy(spark, policy_path), restricted_vendors
