"""Group related payments into cases for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import sum_or_zero
from spendscope.operators.duplicates import (
    DUPLICATE_HOURS,
    SAME_INVOICE,
    SPAN_KEYS,
    build_duplicate_chains,
    repeated_invoice_numbers,
    with_period,
)
from spendscope.operators.payments import (
    is_non_empty,
    select_distinct_payments,
    with_event_time,
)
from spendscope.plans.components import connected_components
from spendscope.plans.joins import Lookup, join_lookup
from spendscope.plans.storage import checkpoint


def with_duplicate_links(
    payments: DataFrame, window_hours: int = DUPLICATE_HOURS
) -> DataFrame:
    """Add the duplicate chain and invoice group that link a payment to others from the same vendor.

    ``chain_id`` and ``chain_size`` describe its chain of equal-amount payments. ``invoice_id``, ``invoice_size``
    and ``invoice_amounts`` describe the payments that share its invoice number. Each group is identified by
    one member's transaction ID, and its columns are null if the payment has no matches of that type.
    """
    candidates = payments.filter(
        is_non_empty("vendor_name") & F.col("amount").isNotNull()
    )
    chains = Lookup(
        build_duplicate_chains(candidates, window_hours).select(
            *SPAN_KEYS, "chain_id", "chain_size"
        ),
        SPAN_KEYS,
    )
    invoice_groups = repeated_invoice_numbers(payments).select(
        *SAME_INVOICE,
        F.col("first_id").alias("invoice_id"),
        F.col("payment_count").alias("invoice_size"),
        F.col("distinct_amounts").alias("invoice_amounts"),
    )
    payments_with_chains = chains.join_to(
        with_period(with_event_time(payments), window_hours), "left"
    ).drop("period")
    return join_lookup(payments_with_chains, invoice_groups, SAME_INVOICE, "left")


def duplicate_case_groups(
    payments: DataFrame, window_hours: int = DUPLICATE_HOURS
) -> DataFrame:
    """Group payments linked transitively by the duplicate window (48 hours by default) or an invoice number.

    This uses connected components without generating payment pairs. Chains and invoice groups are the nodes,
    and a payment that belongs to both is an edge, so the graph size is bounded by the number of payments.
    """
    node_id = F.coalesce("chain_id", "invoice_id")
    linked_payments = with_duplicate_links(payments, window_hours).filter(
        node_id.isNotNull()
    )
    members = checkpoint(
        select_distinct_payments(
            linked_payments, "amount", "invoice_id", node_id.alias("node")
        )
    )

    components = connected_components(
        members.select("node", "invoice_id").toDF("a", "b")
    )
    members = join_lookup(members, components, ["node"], "left").withColumn(
        "node", F.coalesce("component", "node")
    )
    cases = members.groupBy("node").agg(
        F.min("transaction_id").alias("case_id"),
        F.count("*").alias("case_size"),
        sum_or_zero("amount").alias("case_spend"),
    )
    return join_lookup(members, cases, ["node"]).select(
        "transaction_id", "case_id", "case_size", "case_spend"
    )
