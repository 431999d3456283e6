"""Test vendor consolidation and split purchase detection. All vendors and payments are synthetic."""

import random
from decimal import Decimal

from spendscope.operators.purchases import detect_split_purchases
from spendscope.operators.vendors import consolidate_vendors
from tests.support import (
    make_timestamp,
    collect_column_by_key,
    make_payment,
    make_payments_df,
)


def test_clusters_vendor_names_transitively_within_edit_distance_one(
    spark, either_plan
):
    variants_by_canonical = {
        "Café Oslo": ["CAFÉ-OSLO", " caféoslo."],
        "Northwind Traders": ["Northwind Trader", "Nortwind Trader", "Nortwind Trades"],
        "Northwind Tarders": [],
        "Ten Letters": ["Ten Letterz", "Ten Letters 2"],
        "Ten Letter": [],
        "Cafe Oslo": [],
        "---": [],
        "": [],
    }
    names = [
        *variants_by_canonical,
        *variants_by_canonical,
        *[name for variants in variants_by_canonical.values() for name in variants],
        None,
    ]
    rows = [
        make_payment(f"T{n}", None if name == "---" else "1.50", vendor_name=name)
        for n, name in enumerate(names)
    ]
    actual = {
        row[0]: row[1:]
        for row in consolidate_vendors(
            make_payments_df(spark, rows + rows[-4:] * 3)
        ).collect()
    }
    assert actual == {
        name: (
            1 + (name == canonical),
            canonical,
            1 + len(variants),
            0 if name == "---" else 1.5 * (2 + len(variants)),
        )
        for canonical, variants in variants_by_canonical.items()
        for name in [canonical, *variants]
    }


def test_canonical_name_ties_are_broken_by_code_point_order(spark):
    rows = [make_payment(name, vendor_name=name) for name in ("acme", "ACME", "Acme")]
    vendors_df = consolidate_vendors(make_payments_df(spark, rows))
    assert set(
        collect_column_by_key(vendors_df, "vendor_name", "canonical_name").values()
    ) == {"ACME"}


def make_payment_without_po(txn_id, amount, **overrides):
    return make_payment(
        txn_id, amount, **{"vendor_name": "Acme", "po_number": None, **overrides}
    )


def test_split_purchase_lookback_is_exactly_48_hours_and_includes_timestamp_ties(spark):
    rows = [
        make_payment_without_po("first", "3000.00"),
        make_payment_without_po(
            "too late", "1.00", txn_time=make_timestamp(hours=48, seconds=1)
        ),
    ]
    rows += [
        make_payment_without_po(txn_id, "1000.01", txn_time=make_timestamp(hours=48))
        for txn_id in ("b", "a", "a")
    ]
    rows += [
        make_payment_without_po("ordered", "4000.00", po_number=""),
        make_payment_without_po("large", "5000.01"),
        make_payment_without_po("refund", "-900.00"),
    ]
    rows += [make_payment_without_po("colleague", "5000.00", employee_id="EMP-2")]
    actual_df = detect_split_purchases(make_payments_df(spark, rows)).drop(
        "vendor_name", "employee_id", "txn_time", "amount"
    )
    assert sorted(actual_df.collect()) == [
        (txn_id, "first", 3, Decimal("5000.02")) for txn_id in "ab"
    ]


def test_split_purchases_match_brute_force_window_sums(spark, either_plan):
    rng = random.Random(4)
    samples = [
        (3600 * rng.randint(0, 40) + rng.randint(-2, 2), f"T{n}", rng.randint(1, 1500))
        for n in range(300)
    ]
    rows = [
        make_payment_without_po(
            txn_id, amount, txn_time=make_timestamp(seconds=offset_seconds)
        )
        for offset_seconds, txn_id, amount in samples
    ]
    windows = {
        txn_id: [other for other in samples if 0 <= offset_seconds - other[0] <= 3600]
        for offset_seconds, txn_id, _ in samples
    }
    expected = {
        txn_id: (min(window)[1], len(window), sum(amount for _, _, amount in window))
        for txn_id, window in windows.items()
    }
    actual = {
        row[0]: row[-3:]
        for row in detect_split_purchases(
            make_payments_df(spark, rows), hours=1
        ).collect()
    }
    assert actual == {
        txn_id: purchase for txn_id, purchase in expected.items() if purchase[2] > 5000
    }
    assert 0 < len(actual) < len(samples)
