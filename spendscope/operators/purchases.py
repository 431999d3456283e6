"""Detect purchases that bypass the purchase order rule by being split into smaller payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.payments import (
    is_non_empty,
    select_distinct_payments,
    filter_valid_event_time,
)
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import materialize
from spendscope.policy import DEFAULT_POLICY, Policy
from spendscope.schemas import TOTAL

BUYER_KEYS = ("vendor_name", "employee_id")
PURCHASE_WINDOW_HOURS = 48


def detect_split_purchases(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hours: int = PURCHASE_WINDOW_HOURS,
) -> DataFrame:
    """Return the payments without a purchase order (PO) whose rolling total exceeds the PO threshold.

    Candidates are distinct positive payments up to the threshold with a vendor, an employee, a valid timestamp and no
    PO. A candidate's window covers all candidates with the same vendor and employee in the ``hours`` up to its event
    time, both bounds inclusive. ``first_id`` is the id of the earliest payment in the window.
    """
    threshold = policy.mandatory_po_threshold
    amount = F.col("amount")
    without_po = payments.filter(
        F.col("po_number").isNull() & (amount > 0) & (amount <= threshold)
    )
    valid_payments = filter_valid_event_time(
        without_po.filter(is_non_empty("vendor_name") & is_non_empty("employee_id"))
    )
    candidates = materialize(
        select_distinct_payments(
            valid_payments, *BUYER_KEYS, "txn_time", "amount", "event_second"
        )
    )

    group_keys = [*BUYER_KEYS, "event_second"]
    per_second_totals = candidates.groupBy(*group_keys).agg(
        F.count("*").alias("payments"),
        F.sum(amount).alias("spend"),
        F.min("transaction_id").alias("first_id"),
    )
    over_threshold = _compute_rolling_totals(per_second_totals, hours * 3600).filter(
        F.col("purchase_total") > threshold
    )
    return join_lookup(candidates, over_threshold, group_keys).drop("event_second")


def _compute_rolling_totals(
    per_second_totals: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Compute each buyer's rolling totals over every event second and the preceding ``lookback_seconds``.

    Time is bucketed into periods of ``lookback_seconds + 1``. Each rolling total is then two running sums: a prefix
    of its own period and a suffix of the previous one. Each row is therefore replicated into the next period. A window
    partition holds at most two periods' seconds, however many payments a buyer has, and no row is double-counted.
    """
    event_second = F.col("event_second")
    is_carried = F.col("carried") == 1
    replicated = per_second_totals.withColumn("carried", F.explode(F.lit([0, 1])))
    replicated = replicated.withColumn(
        "period", F.floor(event_second / (lookback_seconds + 1)) + F.col("carried")
    )
    period_window = Window.partitionBy(*BUYER_KEYS, "period")
    offset = F.pmod(event_second, F.lit(lookback_seconds + 1))
    windows = [
        (
            is_carried,
            period_window.orderBy(offset.desc(), "carried").rowsBetween(
                Window.unboundedPreceding, 0
            ),
        ),
        (
            ~is_carried,
            period_window.orderBy(offset).rowsBetween(Window.unboundedPreceding, 0),
        ),
    ]
    first_payments = [
        F.min(F.when(condition, F.struct(event_second, "first_id"))).over(window)
        for condition, window in windows
    ]
    count, total = (
        sum(
            F.sum(F.when(condition, F.col(name)).otherwise(0)).over(window)
            for condition, window in windows
        )
        for name in ("payments", "spend")
    )
    rolling_totals = replicated.select(
        *BUYER_KEYS,
        event_second,
        "carried",
        F.coalesce(*first_payments)["first_id"].alias("first_id"),
        count.alias("payment_count"),
        total.cast(TOTAL).alias("purchase_total"),
    )
    return rolling_totals.filter(~is_carried).drop("carried")
