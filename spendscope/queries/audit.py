"""Queries that audit invoices and payments against the spend policy."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.jobs.audit import run_invoice_audit, summarise_risks
from spendscope.operators import audit, compliance, explanations, invoices, restricted
from spendscope.operators.text_models import ModelLoader
from spendscope.plans.storage import create_scratch_folder
from spendscope.queries.detection import payments
from spendscope.sources.quarantine import filter_accepted
from spendscope.sources.tables import load, repartition_if_small, get_table_path


def normalize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and typed invoice fields for each distinct message."""
    parsed = invoices.parse_distinct_invoices(_load_messages(spark, data_dir))
    return parsed.select("message_id", "status", *invoices.INVOICE_COLUMNS)


def audit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all messages, write the results to a table and return those for valid messages."""
    input_path = get_table_path(data_dir, "invoice_payloads")
    restricted_path = get_table_path(data_dir, "restricted_vendors")
    results = run_invoice_audit(
        spark,
        input_path,
        create_scratch_folder(spark, "audits"),
        restricted_path=restricted_path,
    )
    return filter_accepted(results).select("message_id", *audit.AUDIT_COLUMNS)


def invoice_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice and violated rule."""
    return audit.invoice_violations(_build_audits(spark, data_dir))


def audit_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk summary prompt for each audited invoice."""
    return explanations.with_audit_prompt(_build_audits(spark, data_dir)).select(
        "message_id", "prompt"
    )


def explain_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit with its recorded model response, falling back to the rule-based explanation."""
    explained = explanations.explain_from_replies(
        _build_audits(spark, data_dir), load(spark, data_dir, "audit_replies")
    )
    return explained.select(
        "message_id", "risk_score", "risk_level", "explanation", "explained_by"
    )


def generate_risk_summaries(
    spark: SparkSession, data_dir: str, load_model: ModelLoader | None = None
) -> DataFrame:
    """Summarize each audit with the given model. Without a model, use a template and mark the summary as templated."""
    input_path = get_table_path(data_dir, "invoice_payloads")
    restricted_path = get_table_path(data_dir, "restricted_vendors")
    output_path = create_scratch_folder(spark, "summaries")
    return summarise_risks(
        spark, input_path, output_path, load_model, restricted_path=restricted_path
    )


def invoice_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's latest audit with the total amount paid."""
    return compliance.invoice_payment_match(
        _build_audits(spark, data_dir), payments(spark, data_dir)
    )


def audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payment's rule violations and risk under the invoice policy."""
    return audit.audit_transactions(
        payments(spark, data_dir), restricted=_load_restricted_vendors(spark, data_dir)
    )


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how payment risk levels would change under each proposed policy."""
    variants = load(spark, data_dir, "policy_variants")
    return compliance.policy_what_if(
        payments(spark, data_dir),
        variants,
        restricted=_load_restricted_vendors(spark, data_dir),
    )


def vendor_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's spend, flag counts, maximum risk score and restricted status."""
    return compliance.vendor_risk_scorecard(
        payments(spark, data_dir), restricted=_load_restricted_vendors(spark, data_dir)
    )


def employee_expense_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expense claims for each employee and month with an off-hours or receipt violation."""
    return compliance.employee_expense_review(payments(spark, data_dir))


def detector_audit_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments for which the detector and the audit evaluate the same rule differently."""
    return compliance.detector_audit_crosscheck(payments(spark, data_dir))


def near_restricted_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor names at an edit distance of 1 or 2 from a restricted vendor name."""
    return restricted.near_restricted_vendors(
        payments(spark, data_dir), _load_restricted_vendors(spark, data_dir)
    )


def _load_restricted_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "restricted_vendors")


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "invoice_payloads"), "message_id")


def _build_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_valid_messages(
        _load_messages(spark, data_dir),
        restricted=_load_restricted_vendors(spark, data_dir),
    )
