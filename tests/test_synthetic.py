"""Test synthetic payment generation and anomaly injection into real payments."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from spendscope.operators import planting, synthetic
from spendscope.operators.anomalies import FLAG_BY_CONDITION
from spendscope.queries import detection, storage
from spendscope.queries.common_sql import PAYMENTS_CTE
from spendscope.schemas import PAYMENT_SCHEMA, PAYMENT_METHODS, REIMBURSEMENT
from spendscope.sources.tables import load
from tests.support import (
    assert_binomial_count,
    assert_same_rows,
    make_payment,
    make_payments_df,
    collect_dicts,
    run_sql,
)


def test_generated_payments_match_category_profiles(spark, folder):
    profiles = {
        row["category"]: row
        for row in run_sql(folder, "FROM category_profiles").to_pylist()
    }
    departments = run_sql(folder, "FROM department_budgets")["department"].to_pylist()
    num_rows = len(run_sql(folder, "FROM spend_transactions"))
    rows = storage.expand_profiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (f"TXN-{100000 + i}", f"INV-{800000 + i}") for i in range(num_rows)
    ]
    for row in rows:
        profile = profiles[row.category]
        assert profile["min_amount"] <= row.amount <= profile["max_amount"]
        assert row.vendor_name and row.vendor_name in (
            profile["vendor_names"] or ["Generic Vendor Inc"]
        )
        assert (
            "2025-01-01" < row.txn_time < "2025-04-02"
            and datetime.fromisoformat(row.txn_time).second == 0
        )
        assert row.department in departments and row.payment_method in PAYMENT_METHODS
        assert "EMP-1001" <= row.employee_id <= "EMP-1500"
        assert row.po_number is None or (
            row.amount > 3000 and re.fullmatch(r"PO-[5-9]\d{4}", row.po_number)
        )
        description_prefix = f"{row.category} purchase from {row.vendor_name}"
        assert (
            row.description
            == f"{description_prefix} for {row.department} team operations."
        )

    for category, profile in profiles.items():
        probability = profile["weight"] / sum(
            other["weight"] for other in profiles.values()
        )
        assert_binomial_count(
            sum(row.category == category for row in rows), num_rows, probability
        )
    assert_binomial_count(sum(row.receipt_attached for row in rows), num_rows, 0.85)
    assert_binomial_count(
        sum(row.po_number is not None for row in rows),
        sum(row.amount > 3000 for row in rows),
        0.7,
    )


def test_generation_depends_on_seed_and_start_date_but_not_input_order(
    spark, awkward_dir
):
    config_dfs = [
        load(spark, awkward_dir, name)
        for name in ("category_profiles", "department_budgets")
    ]
    rows = collect_dicts(synthetic.expand_profiles(*config_dfs, 200, date(2030, 1, 1)))
    reordered_dfs = [df.orderBy(df.columns[0], ascending=False) for df in config_dfs]
    assert_same_rows(
        collect_dicts(synthetic.expand_profiles(*reordered_dfs, 200, date(2030, 1, 1))),
        rows,
    )
    assert (
        collect_dicts(
            synthetic.expand_profiles(*config_dfs, 200, date(2030, 1, 1), seed=1)
        )
        != rows
    )
    assert all(row["txn_time"].startswith("2030") for row in rows)


def test_generation_supports_large_profile_and_department_tables(spark, either_plan):
    profiles_df = spark.range(20_000).selectExpr(
        "concat('c', id) AS category",
        "int(if(id = 7, 20000, id % 3)) AS weight",
        "cast(id AS decimal(18, 2)) AS min_amount",
        "cast(id AS decimal(18, 2)) AS max_amount",
        "array(concat('v', id), NULL) AS vendor_names",
        "array(struct(concat('item ', id) AS description, '1' AS unspsc_code, 'LOW' AS risk), NULL) AS templates",
    )
    departments_df = spark.range(20_000).selectExpr("concat('d', id) AS department")
    rows = synthetic.expand_profiles(profiles_df, departments_df, 5000).collect()
    assert len(rows) == len({row.transaction_id for row in rows}) == 5000
    assert all(
        (row.category, row.vendor_name) == (f"c{row.amount:.0f}", f"v{row.amount:.0f}")
        for row in rows
    )
    assert all(row.amount % 3 for row in rows)
    assert_binomial_count(sum(row.category == "c7" for row in rows), 5000, 0.5)
    assert_binomial_count(sum(row.amount % 3 == 2 for row in rows), 5000, 1 / 3)
    assert_binomial_count(
        sum(int(row.department[1:]) >= 10_000 for row in rows), 5000, 0.5
    )
    examples = synthetic.expand_templates(profiles_df, 5000).collect()
    assert sorted(row.example_no for row in examples) == list(range(1, 5001))
    assert_binomial_count(
        sum(bool(re.search(r"item \d{5}", row.input_text)) for row in examples),
        5000,
        0.5,
    )


def test_empty_department_table_generates_payments_with_null_department(
    spark, awkward_dir, empty_dir
):
    config_dfs = load(spark, awkward_dir, "category_profiles"), load(
        spark, empty_dir, "department_budgets"
    )
    assert [
        row.department for row in synthetic.expand_profiles(*config_dfs, 3).collect()
    ] == [None] * 3


def test_injection_modifies_only_expected_columns_per_anomaly_type(spark, folder):
    sources_by_id = {
        row["transaction_id"]: row
        for row in run_sql(folder, f"WITH {PAYMENTS_CTE} FROM payments").to_pylist()
    }
    rows = collect_dicts(storage.inject_anomalies(spark, folder))
    assert len({row["transaction_id"] for row in rows}) == len(rows)
    amount_ranges = {
        "POLICY_LIMIT_NO_PO": (15000, 60000),
        "UNCATEGORIZED_HIGH_VALUE": (12000, 48000),
        "OFF_HOURS_HIGH_SPEND": (8000, 35000),
    }
    for row in rows:
        source, anomaly_type = sources_by_id[row["source_id"]], row["planted"]
        expected = {name: source[name] for name in PAYMENT_SCHEMA.names}
        if anomaly_type in amount_ranges:
            assert (
                amount_ranges[anomaly_type][0]
                <= row["amount"]
                <= amount_ranges[anomaly_type][1]
                and source["event_time"]
            )
            expected["amount"] = row["amount"]
        if anomaly_type == "POLICY_LIMIT_NO_PO":
            expected["po_number"] = None
        elif anomaly_type == "UNCATEGORIZED_HIGH_VALUE":
            expected["category"] = "Uncategorized"
        elif anomaly_type == "OFF_HOURS_HIGH_SPEND":
            expected.update(
                payment_method=REIMBURSEMENT,
                txn_time=str(source["event_time"].replace(hour=3, minute=15)),
            )
        elif (
            anomaly_type == "DUPLICATE_INVOICE"
            and row["transaction_id"] not in sources_by_id
        ):
            duplicate_time = source["event_time"] + timedelta(minutes=45)
            expected.update(
                transaction_id=row["transaction_id"], txn_time=str(duplicate_time)
            )
        assert expected.items() <= row.items()

    label_counts = Counter(
        row["planted"] for row in rows if row["transaction_id"] in sources_by_id
    )
    assert (
        label_counts.total()
        == len(sources_by_id)
        == len(rows) - label_counts["DUPLICATE_INVOICE"]
    )
    for anomaly_type in planting.ANOMALY_TYPES:
        assert_binomial_count(
            label_counts[anomaly_type],
            sum(source["event_time"] is not None for source in sources_by_id.values()),
            0.0075,
        )


def test_repeated_duplicate_injection_generates_unique_ids(spark):
    injected_df = planting.inject_duplicates(
        make_payments_df(spark, [make_payment("T")]), rate=1
    ).select(PAYMENT_SCHEMA.names)
    ids = [
        row.transaction_id
        for row in planting.inject_duplicates(injected_df, rate=1).collect()
    ]
    assert len(ids) == len(set(ids)) == 4


@pytest.mark.parametrize(
    ("inject", "kind"),
    [
        (planting.inject_no_po, "POLICY_LIMIT_NO_PO"),
        (planting.inject_uncategorized, "UNCATEGORIZED_HIGH_VALUE"),
        (planting.inject_off_hours, "OFF_HOURS_HIGH_SPEND"),
    ],
)
def test_injects_single_anomaly_type(spark, inject, kind):
    injected_df = inject(
        make_payments_df(
            spark, [make_payment("timed"), make_payment("untimed", txn_time="soon")]
        ),
        rate=1,
    )
    assert sorted(injected_df.select("source_id", "planted").collect()) == [
        ("timed", kind),
        ("untimed", "NORMAL"),
    ]


def test_injection_raises_on_unknown_anomaly_type(spark):
    with pytest.raises(ValueError, match="kinds must be"):
        planting.inject_anomalies(make_payments_df(spark, []), kinds=["TYPO"])


def test_detector_flags_all_injected_anomalies(spark, folder):
    detected_rows = detection.detect_planted_anomalies(spark, folder).collect()
    flag_precedence = list(FLAG_BY_CONDITION.values())
    injected_df = (
        storage.inject_anomalies(spark, folder)
        .filter("planted <> 'NORMAL'")
        .orderBy("txn_time")
    )
    expected = {
        row.source_id: row
        for row in injected_df.select(
            "source_id", "planted", "txn_time", "amount"
        ).collect()
    }
    assert sorted(row[:4] for row in detected_rows) == sorted(expected.values())
    assert all(
        flag_precedence.index(row.spark_risk_flag) <= flag_precedence.index(row.planted)
        for row in detected_rows
    )
