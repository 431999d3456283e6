"""Tests for invoice auditing. All invoices, vendors and model responses are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from spendscope.jobs.audit import run_invoice_audit
from spendscope.operators import (
    audit,
    budgets,
    compliance,
    explanations,
    invoices,
    restricted,
)
from spendscope.policy import OffHours, Policy
from spendscope.queries.audit import audit_invoices, generate_risk_summaries
from spendscope.schemas import REIMBURSEMENT, make_schema
from spendscope.sources.quarantine import filter_accepted, filter_quarantined
from tests.support import (
    START_TIME,
    make_timestamp,
    collect_column_by_key,
    make_df,
    make_payment,
    make_payments_df,
    write_parquet,
)

POLICY = Policy(restricted_vendors=("Shady Deals", "deals ltd"))
CLEAN_INVOICE = {
    "vendor_name": "Acme",
    "amount": 450,
    "po_number": "PO-1",
    "receipt_attached": True,
    "category": "Travel",
}


def run_audit(spark, *rows, policy=POLICY):
    schema = make_schema(**{name: invoices.FIELDS[name][0] for name in rows[0]})
    return audit.audit_invoices(
        invoices.normalize_invoices(make_df(spark, rows, schema)), policy
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, (0, "LOW", "APPROVE")),
        ({"receipt_attached": False}, (20, "MEDIUM", "FLAG_FOR_HUMAN_REVIEW")),
        ({"amount": 8500, "po_number": None}, (35, "HIGH", "FLAG_FOR_HUMAN_REVIEW")),
        ({"amount": 12500, "po_number": " "}, (35, "HIGH", "FLAG_FOR_HUMAN_REVIEW")),
        (
            {"vendor_name": "SHADY DEALS LTD", "amount": 1200, "po_number": None},
            (50, "HIGH", "FLAG_FOR_HUMAN_REVIEW"),
        ),
        (
            {"vendor_name": "Shady Deals", "receipt_attached": None},
            (70, "CRITICAL", "AUTOMATIC_REJECT"),
        ),
    ],
)
def test_assigns_risk_score_level_and_action(spark, changes, expected):
    result = run_audit(spark, {**CLEAN_INVOICE, **changes}).first()
    assert (result.risk_score, result.risk_level, result.recommended_action) == expected


def test_violation_messages_use_policy_values_and_score_is_capped(spark):
    policy = Policy(
        Decimal("7.5"),
        Decimal(2000),
        Decimal(3000),
        ("shady",),
        off_hours=OffHours(0, 6, Decimal(1500)),
    )
    invoice = {
        "vendor_name": "Shady",
        "amount": 18500,
        "receipt_attached": False,
        "payment_method": REIMBURSEMENT,
    }
    result = run_audit(
        spark, {**invoice, "timestamp": "2025-1-5 6:59:0"}, policy=policy
    ).first()
    assert (result.points, result.risk_score) == (160, 100)
    assert (
        result.explanation
        == "Rule-based enterprise risk audit applied. 5 policy violations flagged."
    )
    assert result.violations == [
        "Purchase Order (PO) missing for spend exceeding $2,000.00",
        "Vendor 'Shady' is on company restricted vendor list",
        "Receipt required for expense exceeding $7.50",
        "High value transaction ($3,000+) tagged as Uncategorized",
        "Employee expense reimbursement of $18,500.00 submitted between 00:00-06:00 "
        "exceeds off-hours limit of $1,500.00",
    ]


def test_defaults_apply_to_missing_columns_but_not_null_values(spark):
    policy = Policy(restricted_vendors=("unknown",))
    missing_result = run_audit(
        spark, {"amount": 20000, "po_number": "PO-1"}, policy=policy
    ).first()
    null_result = run_audit(
        spark,
        {
            "amount": 20000,
            "po_number": "PO-1",
            "category": None,
            "receipt_attached": None,
        },
    ).first()
    assert [finding.rule for finding in missing_result.findings] == ["UNCATEGORIZED"]
    assert (
        missing_result.invoice_number,
        missing_result.vendor_name,
        missing_result.invoice_hour,
    ) == ("INV-UNKNOWN", "Unknown Vendor", -1)
    assert [finding.rule for finding in null_result.findings] == ["MISSING_RECEIPT"]


def test_amounts_are_rounded_as_decimals_not_floats(spark):
    cases = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "9999999999999999.99": "9999999999999999.99",
        '"0.125"': "0.13",
    }
    cases |= {
        "1.005e2": "100.50",
        "9999999999999999.995": None,
        '"1e3"': None,
        '" 5"': None,
        "[5]": None,
    }
    cases |= {
        "1234567890123456.78e0": "1234567890123456.78",
        "0.004" + "9" * 41: "0.00",
        "-5E-3": "-0.01",
    }
    cases |= {"1e-999999999": "0.00", "1e999999999": None, "1e16": None}
    messages = [
        (index, START_TIME, f'{{"amount": {text}}}') for index, text in enumerate(cases)
    ]
    parsed_df = invoices.parse_invoices(
        make_df(spark, messages, "invoice_payloads")
    ).orderBy("message_id")
    expected = [
        ("ok", Decimal(amount)) if amount else ("invalid", None)
        for amount in cases.values()
    ]
    assert parsed_df.select("status", "amount").collect() == expected


def test_audit_job_quarantines_bad_messages_and_is_idempotent(spark, tmp_path):
    payloads = [
        json.dumps({**CLEAN_INVOICE, "vendor_name": "Shady"}),
        '{"amount": "much"}',
        "{'amount': 1}",
    ]
    rows = [(index, START_TIME, payload) for index, payload in enumerate(payloads)]
    input_path = write_parquet(tmp_path / "in.parquet", rows * 2, "invoice_payloads")
    (tmp_path / "policy.json").write_text('{"restricted_vendors": ["shady"]}')
    for _ in range(2):
        output_df = run_invoice_audit(
            spark, input_path, str(tmp_path / "out"), str(tmp_path / "policy.json")
        )
    assert filter_accepted(output_df).select("message_id", "risk_score").collect() == [
        (0, 50)
    ]
    rejected = (
        filter_quarantined(output_df)
        .select("status", "rejected_payload", "risk_score")
        .collect()
    )
    assert sorted(rejected) == [
        ("invalid", payloads[1], None),
        ("malformed", payloads[2], None),
    ]


def test_model_changes_only_explanation_and_falls_back_on_failure(spark):
    def load_model():
        responses = {"talks": "Looks fine.", "mute": "", "null": None, "number": 7}
        return lambda prompts: [responses[prompt.split("'")[1]] for prompt in prompts]

    rows = [
        {**CLEAN_INVOICE, "vendor_name": vendor}
        for vendor in ("talks", "mute", "null", "number", "raises")
    ]
    results = explanations.explain_audits(run_audit(spark, *rows), load_model).collect()
    results_by_vendor = {row.vendor_name: row for row in results}
    assert (
        results_by_vendor["talks"].explanation,
        results_by_vendor.pop("talks").explained_by,
    ) == ("Looks fine.", "model")
    assert {
        (row.explanation[:10], row.explained_by) for row in results_by_vendor.values()
    } == {("Rule-based", "rules")}
    assert {row.risk_score for row in results} == {0}
    assert {vendor for vendor, row in results_by_vendor.items() if row.model_error} == {
        "number",
        "raises",
    }


def test_risk_summaries_cover_every_audit(spark, data_dir):
    summaries_df = generate_risk_summaries(spark, data_dir)
    audits_df = audit_invoices(spark, data_dir)
    assert collect_column_by_key(
        summaries_df, "message_id", "risk_score"
    ) == collect_column_by_key(audits_df, "message_id", "risk_score")
    assert all(row.invoice_number in row.explanation for row in summaries_df.collect())
    assert summaries_df.select("explained_by").distinct().collect() == [("template",)]


def test_large_restricted_list_join_matches_substring_search(spark, either_plan):
    rng = random.Random(6)
    names = [
        "".join(rng.choices("abÖ.", k=rng.randint(4, 12)))
        for _ in range(restricted.MAX_INLINE_NAMES + 50)
    ]
    vendors = ["".join(rng.choices("ABö. ", k=rng.randint(0, 14))) for _ in range(400)]
    vendors += [f"x{name}y" for name in names[:20]]
    payments_df = make_payments_df(
        spark, [make_payment("T", vendor_name=vendor) for vendor in [*vendors, None]]
    )
    restricted_df = make_df(
        spark, [(name,) for name in [*names, " "]], "restricted_vendors"
    )
    flagged_df = restricted.with_restricted_flag(payments_df, restricted_df)
    expected = {
        vendor: any(name.lower() in vendor.lower() for name in names)
        for vendor in vendors
    }
    assert flagged_df.count() == len(vendors) + 1
    assert collect_column_by_key(flagged_df, "vendor_name", "restricted") == {
        **expected,
        None: False,
    }


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_fuzzy_matching_matches_brute_force(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("abö😀", k=rng.randint(4, 8))) for _ in range(40)} | {
        "z",
        "zy",
    }
    vendors = {"".join(rng.choices("aBö😀", k=rng.randint(0, 9))) for _ in range(1200)}
    matches_df = restricted.near_restricted_vendors(
        make_payments_df(
            spark, [make_payment(vendor, vendor_name=vendor) for vendor in vendors]
        ),
        make_df(spark, [(name,) for name in names], "restricted_vendors"),
    )
    unrestricted_vendors = [
        vendor
        for vendor in vendors
        if not any(name in vendor.lower() for name in names)
    ]
    pair_distances = [
        (vendor, name, edit_distance(vendor.lower(), name))
        for vendor in unrestricted_vendors
        for name in names
    ]
    assert sorted(row[:3] for row in matches_df.collect()) == sorted(
        pair for pair in pair_distances if pair[2] <= 2
    )


def test_policy_what_if_handles_many_variants(spark):
    variants = [
        {"policy_name": str(limit), "mandatory_po_threshold": Decimal(limit)}
        for limit in range(2000)
    ]
    payments_df = make_payments_df(
        spark, [make_payment("T", "10.00", po_number=None)] * 2
    )
    result_df = compliance.policy_what_if(
        payments_df, make_df(spark, variants, "policy_variants")
    )
    assert sorted(result_df.collect()) == sorted(
        (str(limit), "HIGH" if limit < 10 else "LOW", 1, 10, int(limit < 10))
        for limit in range(2000)
    )


def test_reversal_brings_department_back_within_budget(spark, either_plan):
    rows = [
        make_payment(str(day), amount, txn_time=make_timestamp(days=day))
        for day, amount in enumerate(["100.00", "0.01", "-0.01"])
    ]
    policy = Policy(department_monthly_budget_limits={"Sales": Decimal(100)})
    running_budget_df = budgets.running_budget(make_payments_df(spark, rows), policy)
    assert collect_column_by_key(running_budget_df, "transaction_id", "points") == {
        "0": 0,
        "1": 20,
        "2": 0,
    }
    assert (
        not budgets.department_budget(make_payments_df(spark, rows), policy)
        .first()
        .over_budget
    )
