"""Audit invoices against five policy rules to produce a risk score and a recommended action.

The audit is a single projection with no shuffle, and is identical for batch and streaming input. The
optional ``restricted`` table of vendor names overrides the policy's restricted vendor list.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import format_money
from spendscope.functions.text import format_template, null_as_false, is_blank
from spendscope.operators.anomalies import is_off_hours_claim
from spendscope.operators.invoices import parse_distinct_invoices, normalize_invoices
from spendscope.operators.payments import select_distinct_payments
from spendscope.operators.restricted import with_restricted_flag
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import OK, UNCATEGORIZED

AUTOMATIC_REJECT = "AUTOMATIC_REJECT"
MAX_RISK_SCORE = 100

# Minimum score, risk level and recommended action for each band.
RISK_BANDS = (
    (70, "CRITICAL", AUTOMATIC_REJECT),
    (35, "HIGH", "FLAG_FOR_HUMAN_REVIEW"),
    (15, "MEDIUM", "FLAG_FOR_HUMAN_REVIEW"),
    (0, "LOW", "APPROVE"),
)

# Points and message template for each rule, in the order that findings are reported.
RULE_TERMS = {
    "MISSING_PO": (35, "Purchase Order (PO) missing for spend exceeding ${limit}"),
    "RESTRICTED_VENDOR": (50, "Vendor '{vendor}' is on company restricted vendor list"),
    "MISSING_RECEIPT": (20, "Receipt required for expense exceeding ${limit}"),
    "UNCATEGORIZED": (25, "High value transaction (${limit}+) tagged as Uncategorized"),
    "OFF_HOURS": (
        30,
        "Employee expense reimbursement of ${amount} submitted between {hours} exceeds off-hours limit of ${limit}",
    ),
}
EXPLANATION_TEMPLATE = (
    "Rule-based enterprise risk audit applied. {count} policy violations flagged."
)

AUDIT_COLUMNS = (
    "invoice_number",
    "vendor_name",
    "amount",
    "risk_score",
    "risk_level",
    "violations",
    "recommended_action",
    "explanation",
)


@dataclass(frozen=True)
class Rule:
    """A policy rule defined by column expressions over a normalized invoice. ``broken`` is never null."""

    name: str
    points: int
    broken: Column
    message: Column


def is_placeholder_po(po_number: Column) -> Column:
    """Check whether a purchase order number is blank or "none" (case-insensitive)."""
    return is_blank(po_number) | (F.lower(po_number) == "none")


def is_missing_po() -> Column:
    """Check whether an invoice's purchase order number is null or a placeholder."""
    return F.col("po_number").isNull() | is_placeholder_po(F.col("po_number"))


def is_uncategorized() -> Column:
    """Check whether an invoice's category is ``Uncategorized`` (case-insensitive)."""
    return F.lower("category") == UNCATEGORIZED.lower()


def rule_missing_po(policy: Policy) -> Rule:
    """Build the rule that requires a purchase order for invoices above the policy threshold."""
    return _build_rule(
        "MISSING_PO",
        _violates_po_rule(policy),
        limit=f"{policy.mandatory_po_threshold:,.2f}",
    )


def rule_restricted_vendor(is_restricted: Column) -> Rule:
    """Build the rule that prohibits restricted vendors. Multiple name matches count as one violation."""
    return _build_rule("RESTRICTED_VENDOR", is_restricted, vendor=F.col("vendor_name"))


def rule_missing_receipt(policy: Policy) -> Rule:
    """Build the rule that requires a receipt for expenses above the policy threshold."""
    return _build_rule(
        "MISSING_RECEIPT",
        _violates_receipt_rule(policy),
        limit=f"{policy.max_receiptless_amount:,.2f}",
    )


def rule_uncategorized(policy: Policy) -> Rule:
    """Build the rule that requires a category for invoices above the policy threshold."""
    return _build_rule(
        "UNCATEGORIZED",
        _violates_category_rule(policy),
        limit=f"{policy.high_risk_uncategorized_threshold:,.0f}",
    )


def rule_off_hours(policy: Policy) -> Rule:
    """Build the rule that prohibits over-limit expense claims during off-hours."""
    off_hours = policy.off_hours
    return _build_rule(
        "OFF_HOURS",
        is_off_hours_claim(F.col("invoice_hour"), policy),
        amount=format_money("amount"),
        hours="-".join(
            f"{hour:02d}:00" for hour in (off_hours.start_hour, off_hours.end_hour)
        ),
        limit=f"{off_hours.max_expense_amount:,.2f}",
    )


def policy_rules(policy: Policy, is_restricted: Column) -> list[Rule]:
    """Return the five rules for a policy, in reporting order."""
    return [
        rule_missing_po(policy),
        rule_restricted_vendor(is_restricted),
        rule_missing_receipt(policy),
        rule_uncategorized(policy),
        rule_off_hours(policy),
    ]


def total_points(policy: Policy | Column, is_restricted: Column) -> Column:
    """Sum the points of all violated rules, uncapped. ``policy`` may be a struct column with ``Policy`` fields."""
    violations = {
        "MISSING_PO": _violates_po_rule(policy),
        "RESTRICTED_VENDOR": is_restricted,
        "MISSING_RECEIPT": _violates_receipt_rule(policy),
        "UNCATEGORIZED": _violates_category_rule(policy),
        "OFF_HOURS": is_off_hours_claim(F.col("invoice_hour"), policy),
    }
    return sum(
        F.when(violations[name], points).otherwise(0)
        for name, (points, _) in RULE_TERMS.items()
    )


def risk_level(points: Column) -> Column:
    """Map a point total to its risk level."""
    return F.coalesce(
        *[F.when(points >= cutoff, level) for cutoff, level, _ in RISK_BANDS]
    )


def evaluate_policy(
    invoices: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Add ``findings`` (the rule, points and message of each violation) and the total ``points``."""
    restricted_vendors = policy.restricted_vendors if restricted is None else restricted
    rules = policy_rules(policy, F.col("restricted"))

    def build_findings(rule: Rule) -> Column:
        finding = F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.points).alias("points"),
            rule.message,
        )
        return F.when(rule.broken, F.array(finding)).otherwise(F.array())

    return with_restricted_flag(
        invoices, restricted_vendors, "stated_vendor"
    ).withColumns(
        {
            "findings": F.concat(*map(build_findings, rules)),
            "points": total_points(policy, F.col("restricted")),
        }
    )


def score_risk(evaluated: DataFrame) -> DataFrame:
    """Derive ``risk_score``, ``risk_level`` and ``recommended_action`` from ``points``."""
    points = F.col("points")
    return evaluated.withColumns(
        {
            "risk_score": F.least(points, F.lit(MAX_RISK_SCORE)),
            "risk_level": risk_level(points),
            "recommended_action": F.coalesce(
                *[F.when(points >= cutoff, action) for cutoff, _, action in RISK_BANDS]
            ),
        }
    )


def audit_invoices(
    invoices: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Add all audit result columns to normalized or parsed invoices."""
    return score_risk(evaluate_policy(invoices, policy, restricted)).withColumns(
        {
            "violations": F.col("findings.message"),
            "explanation": format_template(
                EXPLANATION_TEMPLATE, count=F.size("findings").cast("string")
            ),
        }
    )


def audit_messages(
    messages: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Audit each distinct JSON message. Messages whose ``status`` is not ok are kept with null audit columns."""
    audited = audit_invoices(parse_distinct_invoices(messages), policy, restricted)
    return audited.withColumns(
        {name: F.when(F.col("status") == OK, F.col(name)) for name in AUDIT_COLUMNS}
    )


def audit_valid_messages(
    messages: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Audit each distinct JSON message that passes validation."""
    return audit_invoices(
        parse_distinct_invoices(messages).filter(F.col("status") == OK),
        policy,
        restricted,
    )


def audit_records(audited_messages: DataFrame) -> DataFrame:
    """Select the ``audit_messages`` columns to store: the audit result, or the rejection reason and payload."""
    return audited_messages.select(
        "message_id", "received_at", "status", *AUDIT_COLUMNS, "rejected_payload"
    )


def invoice_violations(audits: DataFrame) -> DataFrame:
    """Explode the findings into one row per audited message and violated rule."""
    # Using inline instead of inline_outer would add a filter that duplicates every rule expression in the plan.
    return audits.select("message_id", F.inline_outer("findings")).dropna(
        subset=["rule"]
    )


def evaluate_payments(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Normalize booked payments as invoices and apply ``evaluate_policy``."""
    return evaluate_policy(normalize_invoices(payments, "txn_time"), policy, restricted)


def audit_transactions(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    restricted: DataFrame | None = None,
) -> DataFrame:
    """Score each distinct historical payment against the invoice policy."""
    evaluated = evaluate_payments(payments, policy, restricted)
    deduped = select_distinct_payments(
        evaluated, F.col("findings.rule").alias("rules"), "points", "invalid_amount"
    )
    return score_risk(deduped).select(
        "transaction_id",
        "rules",
        "risk_score",
        "risk_level",
        "recommended_action",
        "invalid_amount",
    )


def _violates_po_rule(policy: Policy | Column) -> Column:
    return (F.col("amount") > policy.mandatory_po_threshold) & is_missing_po()


def _violates_receipt_rule(policy: Policy | Column) -> Column:
    return (F.col("amount") > policy.max_receiptless_amount) & ~null_as_false(
        F.col("receipt_attached")
    )


def _violates_category_rule(policy: Policy | Column) -> Column:
    return (
        F.col("amount") > policy.high_risk_uncategorized_threshold
    ) & is_uncategorized()


def _build_rule(name: str, is_violated: Column, **template_args: Column | str) -> Rule:
    points, template = RULE_TERMS[name]
    return Rule(
        name,
        points,
        null_as_false(is_violated),
        format_template(template, **template_args).alias("message"),
    )
