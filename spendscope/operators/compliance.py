"""Compliance reports that combine invoice audits, payments and anomaly detection results."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from decimal import Decimal
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from spendscope.functions.evaluation import let
from spendscope.functions.numbers import sum_or_zero
from spendscope.operators import audit
from spendscope.operators.anomalies import detect_anomalies, with_policy_conditions
from spendscope.operators.duplicates import SAME_INVOICE
from spendscope.operators.invoices import has_invoice_number, normalize_invoices
from spendscope.operators.payments import select_distinct_payments
from spendscope.operators.reports import flagged_totals
from spendscope.operators.restricted import with_restricted_flag
from spendscope.plans.ordered import last_per_key
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import INT, REIMBURSEMENT, TEXT, UNCATEGORIZED, make_schema

# Maximum number of proposed policies evaluated in one pass over the payments.
PROPOSALS_PER_PASS = 1000

_THRESHOLD_TYPE = DecimalType(28, 8)
_PROPOSAL_SCHEMA = make_schema(
    policy_name=TEXT,
    max_receiptless_amount=_THRESHOLD_TYPE,
    mandatory_po_threshold=_THRESHOLD_TYPE,
    high_risk_uncategorized_threshold=_THRESHOLD_TYPE,
    restricted_vendors=ArrayType(TEXT),
    off_hours=make_schema(
        start_hour=INT, end_hour=INT, max_expense_amount=_THRESHOLD_TYPE
    ),
)


def vendor_risk_scorecard(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per vendor with its spend, anomaly counts, maximum risk score and restricted status."""
    audited = audit.score_risk(audit.evaluate_payments(payments, policy, restricted))
    detection_results = detect_anomalies(
        audited.withColumn("vendor_name", F.col("stated_vendor")), policy
    )
    return detection_results.groupBy("vendor_name").agg(
        *flagged_totals(),
        F.count_if("is_duplicate").alias("duplicate_count"),
        F.max("risk_score").alias("max_risk_score"),
        F.bool_or("restricted").alias("restricted"),
    )


def employee_expense_review(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize expense claims for each employee and month with an off-hours or missing-receipt violation."""
    claims = with_policy_conditions(
        payments.filter(F.col("payment_method") == REIMBURSEMENT), policy
    )
    no_receipt = audit.rule_missing_receipt(policy).broken.alias("no_receipt")
    required_cols = ["employee_id", "spend_month", "amount"]
    deduped = select_distinct_payments(
        claims.dropna(subset=required_cols), *required_cols, "off_hours", no_receipt
    )
    return (
        deduped.groupBy("employee_id", "spend_month")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("amount").alias("claim_total"),
            F.count_if("off_hours").alias("off_hours_count"),
            F.count_if("no_receipt").alias("no_receipt_count"),
        )
        .filter(F.col("off_hours_count") + F.col("no_receipt_count") > 0)
    )


def detector_audit_crosscheck(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return violations found by the audit but missed by the detector, with the raw value behind each mismatch."""

    def find_mismatch(rule: audit.Rule, condition_col: str, value_col: str) -> Column:
        finding = F.struct(
            F.lit(rule.name).alias("rule"), F.col(value_col).alias("raw_value")
        )
        return F.when(rule.broken & ~F.col(condition_col), finding)

    mismatches = F.array(
        find_mismatch(audit.rule_missing_po(policy), "no_po", "po_number"),
        find_mismatch(audit.rule_uncategorized(policy), "uncategorized", "category"),
    )
    min_threshold = min(
        policy.mandatory_po_threshold, policy.high_risk_uncategorized_threshold
    )
    candidates = with_policy_conditions(
        payments.filter(F.col("amount") > min_threshold), policy
    )
    return select_distinct_payments(candidates, F.inline(mismatches), "amount").filter(
        F.col("rule").isNotNull()
    )


def get_latest_invoices(audits: DataFrame) -> DataFrame:
    """Return the latest submission and ``submission_count`` for each numbered invoice. Supports streaming input."""
    submissions = audits.filter(has_invoice_number()).select(
        *SAME_INVOICE,
        "message_id",
        "received_at",
        "amount",
        "risk_score",
        "recommended_action",
    )
    submission_count = F.count("*").alias("submission_count")
    return last_per_key(
        submissions, SAME_INVOICE, ["received_at", "message_id"], submission_count
    )


def invoice_payment_match(audits: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile invoices with payments to find those that are unpaid, overpaid or paid despite a rejection."""
    invoiced_payments = payments.filter(
        F.col("vendor_name").isNotNull() & has_invoice_number()
    )
    per_invoice = select_distinct_payments(
        invoiced_payments, *SAME_INVOICE, "amount"
    ).groupBy(*SAME_INVOICE)
    payment_totals = per_invoice.agg(
        F.count("*").alias("payment_count"), sum_or_zero("amount").alias("paid_amount")
    )
    has_payment = F.col("payment_count").isNotNull()
    # Both sides have one row per invoice, so the join has no hot keys.
    return (
        get_latest_invoices(audits)
        .join(payment_totals, list(SAME_INVOICE), "left")
        .select(
            *SAME_INVOICE,
            "message_id",
            "amount",
            "recommended_action",
            F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
            F.coalesce("paid_amount", F.lit(0)).alias("paid_amount"),
            (has_payment & (F.col("paid_amount") > F.col("amount"))).alias("overpaid"),
            (
                has_payment & (F.col("recommended_action") == audit.AUTOMATIC_REJECT)
            ).alias("paid_despite_reject"),
        )
    )


def policy_what_if(
    payments: DataFrame,
    variants: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Rescore the distinct payments under each proposed policy and count the changes in risk level.

    Null settings in a proposal fall back to the current policy. To avoid a cross join of payments and
    proposals, payments that are equivalent under every policy are grouped and scored once per proposal.
    """
    overrides = variants.withColumnsRenamed(
        {
            "restricted_names": "restricted_vendors",
            "off_hours": "off_hours_restriction_window",
        }
    )
    proposals = (row.asDict(recursive=True) for row in overrides.toLocalIterator())
    restricted_vendors = policy.restricted_vendors if restricted is None else restricted
    invoices = with_restricted_flag(
        normalize_invoices(payments, "txn_time"), restricted_vendors, "stated_vendor"
    )
    simulations = [
        _simulate_policies(invoices, policy, batch)
        for batch in batched(proposals, PROPOSALS_PER_PASS)
    ]
    return reduce(
        DataFrame.union, simulations or [_simulate_policies(invoices, policy, [])]
    )


def _simulate_policies(
    invoices: DataFrame, current_policy: Policy, proposals: Sequence[dict]
) -> DataFrame:
    """Run ``policy_what_if`` for one batch of proposals, passed as a literal to keep the query plan depth constant."""
    policies = [current_policy.overridden(proposal) for proposal in proposals]
    vendor_overrides = [
        (
            None
            if proposal["restricted_vendors"] is None
            else [name.lower() for name in proposed.restricted_vendors]
        )
        for proposal, proposed in zip(proposals, policies)
    ]
    proposal_records = [
        {
            **asdict(proposed),
            "policy_name": proposal["policy_name"],
            "restricted_vendors": vendor_override,
        }
        for proposal, proposed, vendor_override in zip(
            proposals, policies, vendor_overrides
        )
    ]
    thresholds = sorted(
        {
            threshold
            for policy in (current_policy, *policies)
            for threshold in policy.amount_limits
        }
    )
    groups = _group_equivalent_invoices(
        invoices,
        thresholds,
        sorted({name for names in vendor_overrides for name in names or ()}),
    )

    proposal = F.col("proposal")
    is_restricted = F.coalesce(
        F.arrays_overlap("named", proposal.restricted_vendors), "restricted"
    )
    proposed_level = audit.risk_level(audit.total_points(proposal, is_restricted))
    current_level = audit.risk_level(
        audit.total_points(current_policy, F.col("restricted"))
    )
    exploded = groups.withColumn(
        "proposal",
        F.explode(_array_literal(proposal_records, ArrayType(_PROPOSAL_SCHEMA))),
    )
    return exploded.groupBy(
        proposal.policy_name.alias("policy_name"), proposed_level.alias("risk_level")
    ).agg(
        F.sum("tx_count").alias("tx_count"),
        sum_or_zero("spend").alias("total_spend"),
        F.sum(
            F.when(proposed_level != current_level, F.col("tx_count")).otherwise(0)
        ).alias("changed_count"),
    )


def _group_equivalent_invoices(
    invoices: DataFrame, thresholds: Sequence[Decimal], restricted_names: Sequence[str]
) -> DataFrame:
    """Aggregate distinct payments that the rules treat identically into one invoice with ``tx_count`` and ``spend``.

    ``thresholds`` must list every amount threshold used by the rules, in ascending order. The ``named`` column
    holds the ``restricted_names`` that are substrings of the vendor name.
    """
    threshold_array = _array_literal(thresholds, ArrayType(_THRESHOLD_TYPE))
    name_array = _array_literal(restricted_names, ArrayType(TEXT))

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.col("amount") > F.get(threshold_array, index + step - 1), index + step
        ).otherwise(index)

    step_sizes = F.lit(
        [2**power for power in reversed(range(len(thresholds).bit_length()))]
    )
    key_exprs = {
        "limits_passed": F.aggregate(step_sizes, F.lit(0), bisect),
        "named": let(
            F.lower("stated_vendor"),
            lambda vendor: F.filter(name_array, lambda name: vendor.contains(name)),
        ),
        "po_number": F.when(~audit.is_missing_po(), "PO"),
        "category": F.when(audit.is_uncategorized(), UNCATEGORIZED),
        "invoice_hour": F.when(
            F.col("payment_method") == REIMBURSEMENT, F.col("invoice_hour")
        ),
    }
    group_keys = [*key_exprs, "receipt_attached", "restricted"]
    return (
        select_distinct_payments(invoices.withColumns(key_exprs), *group_keys, "amount")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("amount").alias("spend"),
            F.max("amount").alias("amount"),
        )
        .withColumn(
            "payment_method", F.when(F.col("invoice_hour").isNotNull(), REIMBURSEMENT)
        )
    )


def _array_literal(values: Sequence, data_type: ArrayType) -> Column:
    """Build an array column of any length from a single JSON literal."""
    return F.from_json(F.lit(json.dumps(values, default=str)), data_type)
