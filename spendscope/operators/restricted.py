"""Substring and fuzzy matching of vendor names against the restricted list."""

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import sum_or_zero
from spendscope.functions.text import contains_any, null_as_false, is_blank
from spendscope.operators.payments import select_distinct_payments
from spendscope.plans.joins import Lookup, join_lookup
from spendscope.plans.parameters import collect_if_small
from spendscope.plans.storage import checkpoint, create_scratch_folder
from spendscope.schemas import FLAG
from spendscope.sources import files

# Comparing every row with every name is the fastest strategy only for short lists.
MAX_INLINE_NAMES = 200

_JOIN_PREFIX_LENGTH = 8


def with_restricted_flag(
    df: DataFrame,
    restricted: DataFrame | Sequence[str],
    vendor_col: str = "vendor_name",
) -> DataFrame:
    """Add ``restricted``: whether ``vendor_col`` contains a non-blank restricted name, ignoring case.

    The list is a sequence of names or a DataFrame with a ``restricted_name`` column. A small DataFrame is inlined as
    literals, and a large one is joined. Streaming queries use a snapshot of the list from startup, whatever its size.
    """
    if isinstance(restricted, DataFrame):
        names = _normalize_restricted_names(restricted)
        collected = collect_if_small(names, MAX_INLINE_NAMES)
        if collected is None and df.isStreaming:
            return df.withColumn(
                "restricted", _contains_stored_name(F.lower(vendor_col), names)
            )
        if collected is None:
            matches = _find_matching_vendors(
                df, vendor_col, names.distinct()
            ).withColumn("restricted", F.lit(True))
            return join_lookup(df, matches, [vendor_col], "left").withColumn(
                "restricted", null_as_false(F.col("restricted"))
            )
        restricted = sorted({row.restricted_name for row in collected})
    return df.withColumn(
        "restricted", is_restricted_vendor(F.col(vendor_col), restricted)
    )


def is_restricted_vendor(vendor: Column, names: Sequence[str]) -> Column:
    """Return the ``with_restricted_flag`` predicate for an in-memory list of names."""
    return contains_any(F.lower(vendor), [name for name in names if name.strip()])


def near_restricted_vendors(
    payments: DataFrame, restricted: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find vendors that have no substring match but are within ``max_edits`` edits of a restricted name.

    If a name is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits and only
    slightly shifted, so an equi-join on segments finds every candidate pair. See Li, Deng,
    Wang and Feng, "Pass-Join: a partition-based method for similarity joins", VLDB 2011.
    """
    num_segments = max_edits + 1

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(F.col("name_length") * (F.col("part") + step) / num_segments).cast(
                "int"
            )
            for step in (0, 1)
        )
        return F.when(
            start + shift >= 0,
            F.substring(F.col(text_col), start + shift + 1, end - start),
        )

    def explode_range(name: str, first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last)).alias(name)

    segment_index = explode_range("part", F.lit(0), F.lit(max_edits))
    segments = (
        _normalize_restricted_names(restricted)
        .distinct()
        .select(
            "restricted_name",
            F.length("restricted_name").alias("name_length"),
            segment_index,
        )
        .withColumn("segment", extract_segment("restricted_name", F.lit(0)))
    )
    vendors = with_restricted_flag(
        payments.select("vendor_name").dropna().distinct(), restricted
    )
    vendor_length = F.length("lowered")
    probes = (
        vendors.select(
            "vendor_name",
            "restricted",
            F.lower("vendor_name").alias("lowered"),
            segment_index,
        )
        .select(
            "*",
            explode_range(
                "name_length", vendor_length - max_edits, vendor_length + max_edits
            ),
        )
        # At least one unchanged segment has no more edits before it than its index, which bounds the shift.
        .select("*", explode_range("shift", -F.col("part"), F.col("part")))
        .withColumn("segment", extract_segment("lowered", F.col("shift")))
    )
    matches = checkpoint(
        join_lookup(probes, segments, ["name_length", "part", "segment"])
        .withColumn(
            "distance",
            F.when(
                ~F.col("restricted"),
                F.levenshtein("lowered", "restricted_name", max_edits),
            ),
        )
        .filter(F.col("distance") > 0)
        .select("vendor_name", "restricted_name", "distance")
        .distinct()
    )
    matched_vendors = Lookup(matches.select("vendor_name").distinct(), ["vendor_name"])
    by_vendor = select_distinct_payments(
        matched_vendors.join_to(payments, "left_semi"), "vendor_name", "amount"
    ).groupBy("vendor_name")
    totals = by_vendor.agg(
        F.count("*").alias("tx_count"), sum_or_zero("amount").alias("total_spend")
    )
    return matches.join(totals, "vendor_name")


def _normalize_restricted_names(restricted: DataFrame) -> DataFrame:
    name = F.col("restricted_name")
    return restricted.filter(~is_blank(name)).select(
        F.lower(name).alias("restricted_name")
    )


def _contains_stored_name(vendor_lower: Column, names: DataFrame) -> Column:
    """Return a stateless match predicate for streaming, where aggregating the matches would require state.

    The names are written to the shared scratch folder, and tasks read them back in batches.
    """
    folder = files.make_folder(
        names.sparkSession, create_scratch_folder(names.sparkSession, "restricted")
    )
    names.distinct().write.mode("append").parquet(folder)

    # A closure is serialized by value, so executors do not need this package installed.
    def contains_name(vendors: pa.Array) -> pa.Array:
        unmatched = set(vendors.unique().drop_null().to_pylist())
        for batch in ds.dataset(quote(folder, safe="/:@")).to_batches():
            batch_names = set(batch["restricted_name"].to_pylist())
            for length in set(map(len, batch_names)):
                unmatched = {
                    name
                    for name in unmatched
                    if batch_names.isdisjoint(
                        name[i : i + length] for i in range(len(name))
                    )
                }
        return pa.array(
            [
                vendor is not None and vendor not in unmatched
                for vendor in vendors.to_pylist()
            ]
        )

    return F.arrow_udf(contains_name, FLAG)(vendor_lower)


def _find_matching_vendors(
    df: DataFrame, vendor_col: str, names: DataFrame
) -> DataFrame:
    """Return the distinct vendors that contain a restricted name, using each name's prefix as the join key."""
    name_prefixes = names.withColumn(
        "anchor", F.substring("restricted_name", 1, _JOIN_PREFIX_LENGTH)
    )
    prefix_lengths = name_prefixes.agg(F.collect_set(F.length("anchor"))).first()[0]
    probes = (
        df.select(vendor_col, F.lower(vendor_col).alias("lowered"))
        .filter(F.col("lowered") != "")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("lowered"))))
        .withColumn(
            "anchor",
            F.explode(
                F.array(
                    *[F.substring("lowered", F.col("start"), n) for n in prefix_lengths]
                )
            ),
        )
    )
    candidates = join_lookup(probes, name_prefixes, ["anchor"])
    return (
        candidates.filter(F.col("lowered").contains(F.col("restricted_name")))
        .select(vendor_col)
        .distinct()
    )
