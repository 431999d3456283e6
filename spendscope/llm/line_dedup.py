"""Cross-document line deduplication, using two Bloom filters to avoid shuffling unique lines.

Each task records its line hashes in a seen-once filter and a seen-twice filter. Both are blocked Bloom filters: a line
sets four bits in one 64-bit word. They can therefore be merged word by word in segments, without holding a full filter
on one machine. Only candidate lines, which pass the merged seen-twice filter, are shuffled and counted by exact text.
False positives add a little shuffle but never cause a line to be dropped.
"""

import operator
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.llm import ragged
from spendscope.llm.frames import PassthroughColumns
from spendscope.llm.identity import fingerprint_from_position, with_text_fingerprints
from spendscope.llm.words import WHITESPACE
from spendscope.plans.joins import Lookup, join_lookup
from spendscope.plans.storage import materialize
from spendscope.schemas import INT, LONG, make_schema

# This size gives a false positive rate of about 1 in 400 unique lines.
BITS_PER_LINE = 24

_FIELD_SHIFTS = (0, 16, 32, 48)
_SLOTS_PER_SEGMENT = 2**12
_MAX_BUFFERED_SLOTS = 2**19

# Sparse representation of both filters: their nonzero 64-bit words, indexed by slot.
_BLOOM_FILTER_SCHEMA = make_schema(slot=LONG, once=LONG, twice=LONG)


def remove_shared_lines(
    docs_df: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    bits_per_line: int = BITS_PER_LINE,
) -> DataFrame:
    """Remove lines from ``text`` whose deduplication key appears in at least ``min_documents`` documents.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines with keys shorter than ``min_chars``
    code points are always kept. ``keep_first`` also keeps each key's first occurrence in the document with the smallest
    ``doc_id``. Adds ``n_lines`` (before removal), ``n_dropped`` and ``dropped_lines`` (zero-based line numbers).

    Null or empty text counts as one empty line and is unchanged. Rows with a null ``doc_id`` are neither counted nor
    changed. Rows sharing an ID count as one document, but removals apply to each row's own text. Different texts with
    the same ID are ordered by hash.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    lines = evaluate_once(F.split(F.coalesce("text", F.lit("")), "\n"))
    split_df = with_text_fingerprints(passthrough.rows).withColumn("lines", lines)
    candidates_df = _find_candidate_lines(
        split_df.select("doc_id", "origin", "lines").dropna(subset="doc_id"),
        min_chars,
        bits_per_line,
    )
    dedup_key = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    candidates_df = materialize(
        candidates_df.select("doc_id", "place", dedup_key.alias("key"))
    )

    doc_keys_df = candidates_df.groupBy("key", "doc_id").agg(
        F.min("place").alias("place")
    )
    key_counts_df = doc_keys_df.groupBy("key").agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.min_by("place", "doc_id").alias("first_place"),
    )
    duplicates_df = join_lookup(
        candidates_df,
        key_counts_df.filter(F.col("documents") >= min_documents),
        ["key"],
    )
    if keep_first:
        duplicates_df = duplicates_df.filter(
            (duplicates_df.doc_id != duplicates_df.first_doc_id)
            | (duplicates_df.place != duplicates_df.first_place)
        )

    joined_df = join_lookup(
        split_df, _collect_line_numbers(duplicates_df), ["doc_id", "origin"], "left"
    )
    dropped_indices = F.coalesce("line_nos", F.array())
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices),
        lambda i: joined_df.lines[i],
    )
    return passthrough.restore(
        joined_df,
        text=F.when(
            joined_df.line_nos.isNull() | joined_df.text.isNull(), joined_df.text
        ).otherwise(F.array_join(retained_lines, "\n")),
        n_lines=F.size("lines").cast(LONG),
        n_dropped=F.size(dropped_indices).cast(LONG),
        dropped_lines=dropped_indices,
    )


def _find_candidate_lines(
    docs_df: DataFrame, min_chars: int, bits_per_line: int
) -> DataFrame:
    """Return the lines that pass the seen-twice Bloom filter."""
    line_count = docs_df.agg(F.sum(F.size("lines"))).first()[0] or 0
    lines_df = _with_line_positions(
        docs_df.select(
            "doc_id", "origin", F.posexplode("lines").alias("line_no", "line")
        )
    )
    # Lines with the same key are also equal after Unicode lowercasing, which is much cheaper to compute.
    hashed_df = lines_df.filter(F.length("line") >= min_chars).withColumn(
        "hash", evaluate_once(F.xxhash64(F.lower("line")))
    )
    probes_df = hashed_df.withColumns(
        {
            "slot": F.pmod("hash", F.lit(line_count * bits_per_line // 64 + 1)),
            "mask": _bloom_mask(),
        }
    )

    entries_df = probes_df.select(
        "slot", F.col("mask").alias("once"), F.lit(0).cast(LONG).alias("twice")
    )
    by_segment = entries_df.mapInArrow(
        _build_partition_filters, _BLOOM_FILTER_SCHEMA
    ).groupBy(F.floor(F.col("slot") / _SLOTS_PER_SEGMENT))
    filters_df = by_segment.applyInArrow(_merge_segment_filters, _BLOOM_FILTER_SCHEMA)
    nonzero_checks = [
        F.shiftright("twice", shift).bitwiseAND(0xFFFF) != 0 for shift in _FIELD_SHIFTS
    ]
    seen_twice = Lookup(
        filters_df.filter(reduce(operator.and_, nonzero_checks)).drop("once"), ["slot"]
    )

    candidates_df = seen_twice.join_to(probes_df).filter(
        F.col("twice").bitwiseAND(F.col("mask")) == F.col("mask")
    )
    if seen_twice.is_small:
        return candidates_df
    # If the filter is too large to broadcast, probe it with hashes only and join the candidates' text back afterwards.
    candidate_docs_df = join_lookup(
        docs_df, _collect_line_numbers(candidates_df), ["doc_id", "origin"]
    )
    return _with_line_positions(
        candidate_docs_df.withColumn("line_no", F.explode("line_nos")).withColumn(
            "line", F.get("lines", "line_no")
        )
    )


def _with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Return each trimmed ``line`` with its position in the document as ``place``."""
    position = F.col("origin") + F.col("line_no")
    return lines_df.select(
        "doc_id",
        position.alias("place"),
        F.btrim("line", F.lit(WHITESPACE)).alias("line"),
    )


def _collect_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Aggregate line positions into a sorted array of line numbers for each text."""
    by_text = lines_df.withColumn(
        "origin", fingerprint_from_position(F.col("place"))
    ).groupBy("doc_id", "origin")
    return by_text.agg(
        F.sort_array(F.collect_set((F.col("place") - F.col("origin")).cast(INT))).alias(
            "line_nos"
        )
    )


def _bloom_mask() -> Column:
    """Build a 64-bit mask with one bit set per 16-bit field, selected by the high bits of ``hash``."""
    bit_exprs = [
        f"shiftleft(1L, {shift} + int(shiftright(hash, {48 + shift // 4}) & 15))"
        for shift in _FIELD_SHIFTS
    ]
    return F.expr(" | ".join(bit_exprs))


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_BUFFERED_SLOTS:
            yield merge_filters(*buffer)
            buffer = []
    if buffer:
        yield merge_filters(*buffer)


def _merge_segment_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield reduce(merge_filters, batches, merge_filters(next(batches)))


def merge_filters(*parts: pa.RecordBatch) -> pa.RecordBatch:
    """Merge filters into one row per slot. A ``twice`` bit is set if any row has it or two rows have it in ``once``."""
    sorted_batch = pa.concat_batches(parts).sort_by("slot")
    slot, once, twice = (
        sorted_batch[name].to_numpy().copy() for name in _BLOOM_FILTER_SCHEMA.names
    )
    while True:
        group_sizes = np.diff(
            np.flatnonzero(np.diff(slot, prepend=-1)), append=len(slot)
        )
        right_indices = np.flatnonzero(ragged.concat_ranges(0, group_sizes) % 2)
        if not len(right_indices):
            return pa.record_batch([slot, once, twice], _BLOOM_FILTER_SCHEMA.names)
        twice[right_indices - 1] |= twice[right_indices] | (
            once[right_indices - 1] & once[right_indices]
        )
        once[right_indices - 1] |= once[right_indices]
        slot, once, twice = (
            np.delete(values, right_indices) for values in (slot, once, twice)
        )
