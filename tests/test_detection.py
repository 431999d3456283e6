import json
import random
import statistics
from datetime import datetime
from decimal import Decimal

import pytest

from spendscope.jobs import detection
from spendscope.jobs.flags import flag_table, refresh_flags, store_flags
from spendscope.operators import anomalies, cases, duplicates, outliers
from spendscope.schemas import REIMBURSEMENT
from spendscope.sources.transactions import write_transactions
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_column_by_key,
    make_payment,
    make_payments_df,
    collect_dicts,
)


def get_risk_flags(spark, rows):
    return collect_column_by_key(
        anomalies.detect_anomalies(make_payments_df(spark, rows)),
        "transaction_id",
        "spark_risk_flag",
    )


def get_flagged_ids(spark, rows, flag):
    return {
        txn_id
        for txn_id, risk_flag in get_risk_flags(spark, rows).items()
        if risk_flag == flag
    }


def test_duplicate_flag_depends_on_gap_to_previous_payment(spark, either_plan):
    hours_by_vendor = {
        "edge": [0, 48],
        "beyond": [0, 48 + 1 / 3600],
        "run": [0, 40, 80],
        "tie": [5, 5],
        None: [0, 1],
    }
    rows = [
        make_payment(
            f"{vendor} {index}",
            vendor_name=vendor,
            txn_time=make_timestamp(hours=hours),
        )
        for vendor, hour_offsets in hours_by_vendor.items()
        for index, hours in enumerate(hour_offsets)
    ]
    rows += [
        make_payment(f"untimed {index}", vendor_name="run", txn_time=None)
        for index in range(2)
    ]
    assert get_flagged_ids(spark, rows, "DUPLICATE_INVOICE") == {
        "edge 1",
        "run 1",
        "run 2",
        "tie 1",
        "None 1",
    }


def test_all_but_one_identical_payment_are_flagged_as_duplicates(spark, either_plan):
    result_df = anomalies.detect_anomalies(
        make_payments_df(spark, [make_payment("T")] * 500, partitions=8)
    )
    assert dict(result_df.groupBy("spark_risk_flag").count().collect()) == {
        "NORMAL": 1,
        "DUPLICATE_INVOICE": 499,
    }


def test_thresholds_are_exclusive_and_strings_match_exactly(spark):
    rows = [
        make_payment("at limit", "5000.00", po_number=None),
        make_payment("above", "5000.01", po_number=None),
        make_payment("placeholder", "6000.00", po_number="None"),
        make_payment("unfiled", "10000.01", category="Uncategorized"),
        make_payment("lower case", "10000.01", category="uncategorized"),
    ]
    expected = {"above": "POLICY_LIMIT_NO_PO", "unfiled": "UNCATEGORIZED_HIGH_VALUE"}
    assert {
        txn_id: flag
        for txn_id, flag in get_risk_flags(spark, rows).items()
        if flag != "NORMAL"
    } == expected


def test_off_hours_window_includes_1am_and_excludes_5am(spark):
    rows = [
        make_payment(
            time_of_day,
            "1000.01",
            payment_method=REIMBURSEMENT,
            txn_time=f"2025-03-09 {time_of_day}",
        )
        for time_of_day in [
            "00:59:59",
            "01:00:00",
            "02:30:00",
            "04:59:59",
            "05:00:00",
            "night",
        ]
    ]
    assert get_flagged_ids(spark, rows, "OFF_HOURS_HIGH_SPEND") == {
        "01:00:00",
        "02:30:00",
        "04:59:59",
    }


def test_highest_priority_flag_takes_precedence(spark):
    violation_fields = {
        "vendor_name": "Acme",
        "po_number": None,
        "category": "Uncategorized",
    }
    rows = [
        make_payment("first", "20000.00", **violation_fields),
        make_payment("second", "20000.00", **violation_fields),
    ]
    assert get_risk_flags(spark, rows) == {
        "first": "POLICY_LIMIT_NO_PO",
        "second": "DUPLICATE_INVOICE",
    }


def test_only_upper_tail_outliers_are_flagged(spark):
    rows = [
        make_payment(f"{category} {index}", category=category)
        for category in "AB"
        for index in range(30)
    ]
    rows += [
        make_payment("high", "900.00", category="A"),
        make_payment("low", "-900.00", category="B"),
    ]
    assert get_flagged_ids(spark, rows, "STATISTICAL_OUTLIER") == {"high"}


def test_z_scores_with_high_cardinality_categories(spark, either_plan):
    rng = random.Random(8)
    amounts = {str(category): rng.sample(range(100), 3) for category in range(200)} | {
        "large": range(500)
    }
    rows = [
        make_payment(f"{category} {amount}", amount, category=category)
        for category in amounts
        for amount in amounts[category]
    ]
    expected = {
        f"{category} {amount}": (amount - statistics.mean(values))
        / statistics.stdev(values)
        for category, values in amounts.items()
        for amount in values
    }
    result_df = anomalies.detect_anomalies(make_payments_df(spark, rows))
    assert collect_column_by_key(
        result_df, "transaction_id", "z_score"
    ) == pytest.approx(expected)


def test_z_score_is_zero_for_zero_variance_or_null_category(spark):
    rows = [
        make_payment(f"fee {index}", "0.10", category="Fees") for index in range(49)
    ]
    rows += [
        make_payment("alone", category="Rare"),
        *[make_payment(amount, amount, category=None) for amount in ("1", "9")],
    ]
    assert {
        row.z_score
        for row in anomalies.with_zscore(make_payments_df(spark, rows, 5)).collect()
    } == {0}


@pytest.mark.parametrize("stride", [25, outliers.STRIDE])
def test_iterative_outliers_match_reference_implementation(spark, stride):
    rng = random.Random(4)
    amounts = {
        "long tail": [rng.lognormvariate(3, 2) for _ in range(250)],
        "flat": [5] * 20,
    }
    amounts["far from zero"] = [1e9 + rng.randrange(3) / 100 for _ in range(40)] + [
        1e9 + 1,
        1e9 + 1,
        2e9,
    ]
    rows = [
        make_payment(f"{category} {index}", f"{amount:.2f}", category=category)
        for category in amounts
        for index, amount in enumerate(amounts[category])
    ]
    expected = {}
    for category in amounts:
        remaining = {
            row["transaction_id"]: row["amount"]
            for row in rows
            if row["category"] == category
        }
        for round_no in range(1, len(remaining)):
            mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
                remaining.values()
            )
            for txn_id in [
                txn_id
                for txn_id, amount in remaining.items()
                if amount - mean > 3 * stddev
            ]:
                expected[txn_id] = (
                    round_no,
                    pytest.approx(
                        float((remaining.pop(txn_id) - mean) / stddev), rel=1e-9
                    ),
                )

    outliers_df = outliers.iterative_outliers(
        make_payments_df(spark, rows + rows[:50]), stride=stride
    )
    assert {
        row.transaction_id: (row.round_no, row.z_score) for row in outliers_df.collect()
    } == expected
    assert max(round_no for round_no, _ in expected.values()) > 5


def test_duplicate_cases_are_transitive_across_amount_and_invoice_matches(spark):
    rows = [
        make_payment(
            f"T{index:02d}",
            f"{index // 2}.00",
            vendor_name="Acme",
            invoice_number=f"I{(index + 1) // 2}",
        )
        for index in range(40)
    ]
    case_rows = cases.duplicate_case_groups(
        make_payments_df(spark, [*rows, make_payment("alone"), make_payment("alone")])
    ).collect()
    assert sorted(case_rows) == [
        (f"T{index:02d}", "T00", 40, Decimal(380)) for index in range(40)
    ]


def test_duplicate_chain_max_gap_is_configurable(spark):
    rows = [
        make_payment(
            str(hours), vendor_name="Acme", txn_time=make_timestamp(hours=hours)
        )
        for hours in (0, 1, 3, 4, 5)
    ]
    chains_df = duplicates.duplicate_chains(make_payments_df(spark, rows), hours=1)
    assert collect_column_by_key(chains_df, "first_id", "excess_amount") == {
        "0": 10,
        "3": 20,
    }


def test_run_detection_applies_policy_file_and_overwrites_outputs(spark, tmp_path):
    rows = [
        make_payment("small", "90.00", po_number=None),
        make_payment("large", "110.00", po_number=None, department=None),
    ]
    names = ("parquet", "csv", "summary", "flagged", "policy")
    parquet_path, csv_path, summary_path, flagged_path, policy_path = (
        str(tmp_path / name) for name in names
    )
    write_transactions(make_payments_df(spark, rows), parquet_path)
    write_transactions(make_payments_df(spark, rows), csv_path, "csv")
    (tmp_path / "policy").write_text('{"mandatory_po_threshold": 100}')

    parquet_result = collect_dicts(
        detection.run_detection(
            spark, summary_path, flagged_path, parquet_path, policy_path=policy_path
        )
    )
    assert [row["transaction_id"] for row in parquet_result] == ["large"]
    assert_same_rows(
        collect_dicts(
            detection.run_detection(
                spark, summary_path, flagged_path, None, csv_path, policy_path
            )
        ),
        parquet_result,
    )
    assert json.loads(
        "".join(part.read_text() for part in (tmp_path / "summary").glob("*.json"))
    ) == {
        "total_transactions": 2,
        "anomalies": {"NORMAL": 1, "POLICY_LIMIT_NO_PO": 1},
        "flagged_total_count": 1,
        "department_spend": [
            {"department": None, "total_spend": 110, "avg_spend": 110, "tx_count": 1},
            {"department": "Sales", "total_spend": 90, "avg_spend": 90, "tx_count": 1},
        ],
        "top_vendors": [
            {"vendor": "Vendor large", "total_spend": 110, "tx_count": 1},
            {"vendor": "Vendor small", "total_spend": 90, "tx_count": 1},
        ],
    }


def test_incremental_load_updates_flags_and_writes_only_changed_rows(spark, tmp_path):
    baseline = [make_payment(f"usual {index}") for index in range(30)]
    history = [*baseline, make_payment("stands out", "100.00")]
    history += [
        make_payment(
            "paid again", vendor_name="Acme", txn_time=make_timestamp(hours=47)
        )
    ]
    late_posted_at = datetime(2025, 7, 1)
    batch = [
        make_payment("booked late", vendor_name="Acme", posted_at=late_posted_at),
        make_payment("huge", "4000.00", posted_at=late_posted_at),
    ]
    store_flags(make_payments_df(spark, history), str(tmp_path))
    for _ in range(2):
        refresh_flags(
            make_payments_df(spark, batch + batch + baseline[:1]), str(tmp_path)
        )

    table = flag_table(spark, str(tmp_path))
    flag_transitions = {
        row.transaction_id: (row.previous_flag, row.spark_risk_flag)
        for row in table.read().collect()
    }
    changed = {
        txn_id: transition
        for txn_id, transition in flag_transitions.items()
        if transition != ("NORMAL", "NORMAL")
    }
    assert changed == {
        "stands out": ("STATISTICAL_OUTLIER", "NORMAL"),
        "paid again": ("NORMAL", "DUPLICATE_INVOICE"),
        "booked late": (None, "NORMAL"),
        "huge": (None, "STATISTICAL_OUTLIER"),
    }
    assert len(flag_transitions) == len(history) + len(batch)
    assert spark.read.parquet(*map(str, tmp_path.glob("*-changes"))).count() == len(
        changed
    )


@pytest.mark.parametrize("categories", [2, 60])
def test_incremental_loads_match_full_recompute_after_interruption(
    spark, tmp_path, categories
):
    rng = random.Random(categories)

    def make_random_payment(index):
        amount = rng.choice([10, 11, 12, 13] * 8 + [30, 100, 1000, None])
        txn_time = make_timestamp(hours=rng.randrange(24 * 30)) if index % 50 else None
        fields = {
            "category": str(rng.randrange(categories)),
            "vendor_name": str(rng.randrange(30)),
            "txn_time": txn_time,
        }
        return make_payment(str(index), amount, **fields)

    rows = [make_random_payment(index) for index in range(1800)]
    store_flags(make_payments_df(spark, rows[:800]), str(tmp_path))
    refresh_flags(make_payments_df(spark, rows[800:1300]), str(tmp_path))
    next(tmp_path.glob("*-changes/_SUCCESS")).unlink()
    for batch in (rows[800:1300], rows[1200:]):
        refresh_flags(make_payments_df(spark, batch), str(tmp_path))
    result_dfs = flag_table(spark, str(tmp_path)).read(), anomalies.detect_anomalies(
        make_payments_df(spark, rows)
    )
    incremental_flags, recomputed_flags = (
        collect_column_by_key(df, "transaction_id", "spark_risk_flag")
        for df in result_dfs
    )
    assert incremental_flags == recomputed_flags
