"""Generate audit explanations with a text model. The model changes only the explanation, never the score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import format_money
from spendscope.functions.text import format_template, null_as_false
from spendscope.operators.text_models import BATCH_SIZE, ModelLoader, call_model
from spendscope.plans.ordered import last_per_key

# Prompt template for the risk summary.
AUDIT_PROMPT = (
    "You are an enterprise spend auditor. "
    "Review invoice {number} from Vendor '{vendor}' for ${amount} in category '{category}'. "
    "Rule Violations identified: [{violations}]. "
    "Provide a 2-sentence executive summary of the risk."
)


def with_audit_prompt(audits: DataFrame, template: str = AUDIT_PROMPT) -> DataFrame:
    """Add a ``prompt`` asking a text model to summarize an audited invoice's risk."""

    def quote_message(message: Column) -> Column:
        quote = F.when(message.contains("'"), '"').otherwise("'")
        return F.concat(quote, message, quote)

    prompt = format_template(
        template,
        number=F.col("invoice_number"),
        vendor=F.col("vendor_name"),
        amount=F.regexp_replace(F.col("amount").cast("string"), "0$", ""),
        category=F.coalesce("category", F.lit("None")),
        violations=F.array_join(F.transform("violations", quote_message), ", "),
    )
    return audits.withColumn("prompt", prompt)


def explain_audits(
    audits: DataFrame,
    load_model: ModelLoader,
    template: str = AUDIT_PROMPT,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Explain each audit with a model, falling back to the rule-based explanation on a failed call or empty reply."""
    responses = with_audit_prompt(audits, template).withColumn(
        "_call", call_model(F.col("prompt"), load_model, batch_size)
    )
    explained = _with_model_explanation(responses, F.nullif("_call.reply", F.lit("")))
    return explained.withColumn("model_error", F.col("_call.error")).drop(
        "prompt", "_call"
    )


def explain_by_template(audits: DataFrame) -> DataFrame:
    """Summarize each audit's findings with a two-sentence template, for use when no model is available."""
    findings = F.coalesce(
        F.nullif(F.array_join("violations", "; "), F.lit("")), F.lit("none")
    )
    summary = format_template(
        "Invoice {number} from '{vendor}' for ${amount} has a {level} risk. Findings: {findings}.",
        number=F.col("invoice_number"),
        vendor=F.col("vendor_name"),
        amount=format_money("amount"),
        level=F.lower("risk_level"),
        findings=findings,
    )
    no_error = F.lit(None).cast("string")
    return audits.withColumns(
        {
            "explanation": summary,
            "explained_by": F.lit("template"),
            "model_error": no_error,
        }
    )


def is_successful_call() -> Column:
    """Return whether a recorded call has no error code and a non-empty reply."""
    return F.col("error_code").isNull() & null_as_false(F.col("reply_text") != "")


def explain_from_replies(audits: DataFrame, calls: DataFrame) -> DataFrame:
    """Use the reply from each audit's latest recorded call as its explanation, if that call succeeded."""
    reply = F.when(is_successful_call(), F.col("reply_text")).alias("_comment")
    order_by = ["replied_at", "call_id"]
    latest_calls = last_per_key(
        calls.select("message_id", *order_by, reply), ["message_id"], order_by
    ).drop(*order_by)
    return _with_model_explanation(
        audits.join(latest_calls, "message_id", "left"), F.col("_comment")
    ).drop("_comment")


def _with_model_explanation(audits: DataFrame, reply: Column) -> DataFrame:
    return audits.withColumns(
        {
            "explanation": F.coalesce(reply, "explanation"),
            "explained_by": F.when(reply.isNull(), "rules").otherwise("model"),
        }
    )
