"""Test queries against hand-calculated results on a small, fully synthetic dataset."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from spendscope.queries import audit, datasets, detection, models, spend, storage
from spendscope.schemas import POLICY_LIMIT_NO_PO, REIMBURSEMENT
from tests.support import START_TIME, make_timestamp, make_payment, write_parquet

RIGHT, WRONG = (
    json.dumps({"category": "Travel", "unspsc_code": code}) for code in "12"
)
OFFICE_FIELDS = {
    "vendor_name": "Usual",
    "category": "Office",
    "department": "HR",
    "txn_time": None,
}
ACME = {"vendor_name": "Acme", "invoice_number": "I1"}
NIGHT_REIMBURSEMENT_FIELDS = {
    "payment_method": REIMBURSEMENT,
    "txn_time": make_timestamp(hours=14),
    "receipt_attached": False,
}
MISSING_PO_FIELDS = {
    "vendor_name": "Shady",
    "invoice_number": "I2",
    "po_number": None,
    "category": "Uncategorized",
}
BLANK_PO_FIELDS = {
    "vendor_name": "Corner",
    "po_number": " ",
    "category": "uncategorized",
}

TABLES = {
    "spend_transactions": [
        *[make_payment(f"U{i}", "10.00", **OFFICE_FIELDS) for i in range(11)],
        make_payment("O", "130.00", **OFFICE_FIELDS),
        make_payment(
            "A1", "100.00", **ACME, anomaly_flag="NORMAL", description="Two LAPTOPS"
        ),
        make_payment(
            "A2",
            "100.00",
            **ACME,
            anomaly_flag="DUPLICATE_INVOICE",
            txn_time=make_timestamp(hours=40),
        ),
        make_payment(
            "B",
            "12000.00",
            **MISSING_PO_FIELDS,
            **NIGHT_REIMBURSEMENT_FIELDS,
            anomaly_flag="NORMAL",
        ),
        make_payment(
            "C", "11000.00", **BLANK_PO_FIELDS, posted_at=START_TIME + timedelta(days=3)
        ),
    ],
    "invoice_payloads": [
        (1, START_TIME, json.dumps({**ACME, "amount": 100.5, "category": "Travel"})),
        (
            2,
            START_TIME,
            json.dumps({**MISSING_PO_FIELDS, "amount": 12000, "category": None}),
        ),
    ],
    "restricted_vendors": [("shady",)],
    "category_profiles": [{"category": "Office"}, {"category": "Travel"}],
    "ledger_lines": [
        (1, "North", "Ann", "PENS", "1,200.50", "SUPPLIES"),
        (2, "North", "Ann", "PENS", "-35.25", "SUPPLIES"),
        (3, "North", "Bo", "INK", "VOID", "SUPPLIES"),
        (4, "North", "Bo", "", "5", "SUPPLIES"),
        (5, None, "Cy", "WAGES", "9", "PAYROLL"),
        (6, "North", None, "PAPER", " 10 ", "PRINTING"),
    ],
    "category_crosswalk": [("SUPPLIES", "Office", "44"), ("PRINTING", "Office", "44")],
    "spend_examples": [
        (1, "eval", "Do.", "Audit HOTELS", RIGHT),
        (2, "eval", None, "x", RIGHT),
        (3, "eval", "", "", RIGHT),
    ],
    "model_replies": [
        (reply_id, example_id, model, START_TIME, reply, None)
        for reply_id, (model, example_id, reply) in enumerate(
            [("a", 1, RIGHT), ("a", 2, WRONG), ("a", 2, RIGHT), ("a", 3, WRONG)]
            + [("b", 1, WRONG), ("b", 2, "no idea"), ("b", 3, RIGHT)]
        )
    ],
    "conversations": [
        (1, 2, "assistant", "Yes."),
        (1, 1, "user", "Paid?"),
        (1, 3, "tool", "x"),
        (2, 1, "user", None),
    ],
}

# The twelve office payments have a mean of 20 and a variance of 1,200.
OUTLIER_Z = pytest.approx(110 / 1200**0.5)
REVIEW_TEMPLATE = "You are an enterprise spend auditor. Review invoice {}. Provide a 2-sentence executive summary of the risk."
PROMPT_TEMPLATE = "<|user|>\n{}\nContext: {}<|end|>\n<|assistant|>\n"
FAILED_CHECK_COUNTS = {
    "bad_time": 12,
    "late": 1,
    "placeholder_po": 1,
    "unknown_category": 2,
}
PASSED_CHECKS = [
    "repeated_row",
    "no_amount",
    "negative_amount",
    "no_vendor",
    "unknown_method",
]

EXPECTED = {
    detection.policy_breaches: [("B", 12000, True, True, True)],
    detection.rule_overlap: [
        (False, False, False, False, False, 13, 11210),
        (True, False, False, False, False, 1, 100),
        (False, True, True, True, False, 1, 12000),
        (False, False, False, False, True, 1, 130),
    ],
    detection.statistical_outliers: [("O", "Office", 130, OUTLIER_Z)],
    detection.duplicate_payments: [
        ("A2", "Acme", 100, START_TIME + timedelta(hours=40), "A1", 144_000)
    ],
    detection.repeated_invoice_numbers: [("Acme", "I1", 2, 1, 200, "A1", "A2")],
    detection.detector_label_metrics: [
        ("NORMAL", 2, 1, 1, 1, 0.5),
        ("DUPLICATE_INVOICE", 1, 1, 1, 1, 1),
        ("POLICY_LIMIT_NO_PO", 0, 1, 0, 0, 0),
    ],
    spend.anomaly_breakdown: [
        ("NORMAL", "NORMAL", 13, None),
        ("DUPLICATE_INVOICE", "DUPLICATE INVOICE", 1, Decimal("33.33")),
        ("POLICY_LIMIT_NO_PO", "POLICY LIMIT NO PO", 1, Decimal("33.33")),
        ("STATISTICAL_OUTLIER", "STATISTICAL OUTLIER", 1, Decimal("33.33")),
    ],
    spend.spend_kpis: [(16, 23440, 3, 18.75)],
    spend.flagged_sample: [
        (
            "A2",
            "I1",
            make_timestamp(hours=40),
            "Acme",
            "Sales",
            "Travel",
            100,
            "PO-1",
            "Corporate Card",
            0,
            "DUPLICATE_INVOICE",
        ),
        (
            "B",
            "I2",
            make_timestamp(hours=14),
            "Shady",
            "Sales",
            "Uncategorized",
            12000,
            None,
            REIMBURSEMENT,
            0,
            POLICY_LIMIT_NO_PO,
        ),
        (
            "O",
            "INV-O",
            None,
            "Usual",
            "HR",
            "Office",
            130,
            "PO-1",
            "Corporate Card",
            OUTLIER_Z,
            "STATISTICAL_OUTLIER",
        ),
    ],
    spend.monthly_spend_rollup: [
        (0, None, None, None, 16, 23440, 3, 12230),
        (1, None, None, None, 12, 240, 1, 130),
        (2, None, "HR", None, 12, 240, 1, 130),
        (3, None, "HR", "Office", 12, 240, 1, 130),
        (1, "2025-03", None, None, 4, 23200, 2, 12100),
        (2, "2025-03", "Sales", None, 4, 23200, 2, 12100),
        (3, "2025-03", "Sales", "Travel", 2, 200, 1, 100),
        (3, "2025-03", "Sales", "Uncategorized", 1, 12000, 1, 12000),
        (3, "2025-03", "Sales", "uncategorized", 1, 11000, 0, 0),
    ],
    spend.top_vendors_per_department: [
        ("HR", 1, "Usual", 240, 12, 1),
        ("Sales", 1, "Shady", 12000, 1, pytest.approx(120 / 232)),
        ("Sales", 2, "Corner", 11000, 1, pytest.approx(110 / 232)),
        ("Sales", 3, "Acme", 200, 2, pytest.approx(2 / 232)),
    ],
    audit.audit_prompts: [
        (
            1,
            REVIEW_TEMPLATE.format(
                "I1 from Vendor 'Acme' for $100.5 in category 'Travel'. Rule Violations identified: []"
            ),
        ),
        (
            2,
            REVIEW_TEMPLATE.format(
                "I2 from Vendor 'Shady' for $12000.0 in category 'None'. Rule Violations identified: "
                "['Purchase Order (PO) missing for spend exceeding $5,000.00', "
                "\"Vendor 'Shady' is on company restricted vendor list\"]"
            ),
        ),
    ],
    audit.invoice_payment_match: [
        ("Acme", "I1", 1, 100.5, "APPROVE", 2, 200, True, False),
        ("Shady", "I2", 2, 12000, "AUTOMATIC_REJECT", 1, 12000, False, True),
    ],
    audit.vendor_risk_scorecard: [
        ("Usual", 12, 240, 1, 130, 0, 0, False),
        ("Acme", 2, 200, 1, 100, 1, 0, False),
        ("Shady", 1, 12000, 1, 12000, 0, 100, True),
        ("Corner", 1, 11000, 0, 0, 0, 60, False),
    ],
    audit.employee_expense_review: [("EMP-1", "2025-03", 1, 12000, 1, 1)],
    audit.detector_audit_crosscheck: [
        ("C", "MISSING_PO", " ", 11000),
        ("C", "UNCATEGORIZED", "uncategorized", 11000),
    ],
    storage.transaction_quality_report: [
        (name, FAILED_CHECK_COUNTS.get(name, 0), 16)
        for name in [*FAILED_CHECK_COUNTS, *PASSED_CHECKS]
    ],
    datasets.ledger_reconciliation: [
        ("SUPPLIES", "kept", 2, 1165.25),
        ("SUPPLIES", "bad_amount", 1, 0),
        ("SUPPLIES", "no_purpose", 1, 5),
        ("PAYROLL", "unmapped", 1, 9),
        ("PRINTING", "kept", 1, 10),
    ],
    datasets.ledger_risk_distribution: [("LOW", 2, 1), ("MEDIUM", 1, 2)],
    datasets.ledger_commodity_spend: [
        ("North", "Office", "44", 3, 1, 1210.5, -35.25, 1175.25)
    ],
    datasets.format_chat_texts: [
        (
            1,
            PROMPT_TEMPLATE.format("Do.", "Audit HOTELS"),
            PROMPT_TEMPLATE.format("Do.", "Audit HOTELS") + RIGHT + "<|end|>",
        ),
        (2, None, None),
        (
            3,
            PROMPT_TEMPLATE.format("", ""),
            PROMPT_TEMPLATE.format("", "") + RIGHT + "<|end|>",
        ),
    ],
    datasets.render_chat: [
        (conv_id, num_turns, f"{body}<|endoftext|>", f"{body}<|assistant|>\n")
        for conv_id, num_turns, body in [
            (1, 2, "<|user|>\nPaid?<|end|>\n<|assistant|>\nYes.<|end|>\n"),
            (2, 0, ""),
        ]
    ],
    models.classify_baseline: [
        (1, "Travel & Lodging", "90120000", Decimal("0.78")),
        *[
            (example_id, "Uncategorized", "99999900", Decimal("0.45"))
            for example_id in (2, 3)
        ],
    ],
    models.recategorize_spend: [
        ("A1", "Travel", 100, "Hardware & Equipment", "43211500")
    ],
    models.compare_models: [
        ("a", "b", 3, Decimal("66.67"), Decimal("33.33"), Decimal("-33.34"), 2, 1)
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", rows, name)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, worked_dir, query):
    actual = [tuple(row) for row in query(spark, worked_dir).collect()]
    assert [row for row in EXPECTED[query] if row not in actual] == [], actual
    assert len(actual) == len(EXPECTED[query])
