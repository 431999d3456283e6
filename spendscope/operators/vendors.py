"""Resolve vendor name variants to a canonical name, since variants split totals and hide duplicate payments."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numbers import sum_or_zero
from spendscope.operators.payments import select_distinct_payments
from spendscope.plans.components import connected_components
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import checkpoint
from spendscope.schemas import TEXT

# Shorter names at edit distance 1 too often belong to different vendors.
MIN_FUZZY_LENGTH = 10


def normalize_vendor_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and keep only letters and digits."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in names.to_pylist()],
            pa.string(),
        )

    return F.regexp_replace(
        F.lower(F.arrow_udf(normalize_nfc, TEXT)(name)), r"[^\p{L}\p{Nd}]+", ""
    )


def consolidate_vendors(
    payments: DataFrame, min_fuzzy_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Map each vendor name to its most frequent variant, with the vendor's variant count and total spend.

    Two names match if their normalized forms are equal and non-empty, or are at edit distance 1 and both have at
    least ``min_fuzzy_length`` characters. Each connected component of matching names is one vendor.
    """
    vendor_payments = select_distinct_payments(
        payments.dropna(subset=["vendor_name"]), "vendor_name", "amount"
    )
    totals = vendor_payments.groupBy("vendor_name").agg(
        F.count("*").alias("tx_count"), F.sum("amount").alias("spend")
    )
    names = checkpoint(
        totals.withColumn("node", normalize_vendor_name(F.col("vendor_name")))
    )

    fuzzy_candidates = (
        names.filter(F.length("node") >= max(min_fuzzy_length, 1))
        .select("node")
        .distinct()
    )
    clustered_names = join_lookup(
        names,
        connected_components(_build_one_edit_edges(fuzzy_candidates)),
        ["node"],
        "left",
    )
    # If the normalized name is empty, fall back to the raw name, which cannot collide with a normalized one.
    clustered_names = clustered_names.withColumn(
        "vendor", F.coalesce("component", F.nullif("node", F.lit("")), "vendor_name")
    )
    vendors = clustered_names.groupBy("vendor").agg(
        F.min(F.struct(-F.col("tx_count"), "vendor_name"))["vendor_name"].alias(
            "canonical_name"
        ),
        F.count("*").alias("name_count"),
        sum_or_zero("spend").alias("vendor_spend"),
    )
    return join_lookup(clustered_names, vendors, ["vendor"]).select(
        "vendor_name", "tx_count", *vendors.columns[1:]
    )


def _build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges that connect all normalized names at edit distance 1, without pairwise comparison.

    Each name generates a wildcard pattern for every substitution and insertion position. Distinct names share a
    pattern if and only if they are one edit apart, so each name is linked to the minimum name for that pattern.
    A pattern matches at most one name per character of the alphabet.
    """
    name = F.col("node")
    positions = normalized_names.withColumn(
        "kept", F.explode(F.sequence(F.lit(0), F.length(name)))
    )
    edits = positions.withColumn("replaced", F.explode(F.lit([0, 1])))
    suffix = F.substr(name, F.col("kept") + F.col("replaced") + 1)
    # Hash the pattern so shuffle size is linear rather than quadratic in name length.
    pattern_hash = F.unhex(
        F.md5(F.concat(F.left(name, F.col("kept")), F.lit("*"), suffix))
    )
    return edits.select(
        name.alias("a"), F.min(name).over(Window.partitionBy(pattern_hash)).alias("b")
    )
