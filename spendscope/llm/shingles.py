"""Document shingle sets and their prefixes under several global orderings.

Every ordering sorts frequent shingles last, based on a count sketch of the whole corpus. The first ordering breaks ties
in favor of long shingles, which rarely match by chance; each of the others uses a different random tie-break. Prefix
filtering is exact under any fixed ordering, so sketch errors can only produce extra candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from spendscope.llm import ragged
from spendscope.llm.frames import (
    BINARY,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from spendscope.llm.words import Words, ngram_hashes, mix64
from spendscope.schemas import INT, LONG, make_schema

# The sketch has a fixed size, and is broadcast at one byte per counter.
_NUM_COUNTERS = 2**21
_NUM_SEGMENTS = 2**8

# ``digest`` identifies the set. ``prefix`` uses the first ordering; ``other_prefixes`` the rest, truncated to 32 bits.
PROFILE_SCHEMA = make_schema(
    doc_id=LONG,
    n_shingles=LONG,
    digest=BINARY,
    prefix=ArrayType(LONG),
    other_prefixes=ArrayType(ArrayType(INT)),
)
_SEGMENT_SCHEMA = make_schema(segment=INT, counts=BINARY)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words. A shorter, non-empty text is one shingle."""
    words = text.lower().split()
    return set(zip(*[words[offset:] for offset in range(min(width, len(words)))]))


def profile_documents(
    docs: DataFrame, width: int, threshold: Fraction, orders: int
) -> DataFrame:
    """Build a ``PROFILE_SCHEMA`` row for each input row.

    Two shingle sets that meet the Jaccard ``threshold`` have overlapping prefixes under every ordering.
    """
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(docs, width))
    profile_batch = partial(
        _profiles, width=width, threshold=threshold, orders=orders, classes=classes
    )
    return map_slices(docs.select("doc_id", "text"), profile_batch, PROFILE_SCHEMA)


def _shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle IDs, including duplicates, and per-text bounds. IDs of longer shingles sort first."""
    words = Words.of(pc.ascii_lower(texts))
    # Pad short texts with empty words to form one full shingle.
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    pad_positions = np.repeat(words.bounds[1:], pad_counts)
    starts, bounds = ragged.sliding_windows(
        ragged.bounds_from_lengths(words.counts + pad_counts), width
    )
    byte_offsets = ragged.bounds_from_lengths(
        np.insert(words.ends - words.starts, pad_positions, 0)
    )
    length_ranks = np.maximum(
        63 - (byte_offsets[starts + width] - byte_offsets[starts]), 0
    ).view(np.uint64)
    return (length_ranks << 58) | (
        ngram_hashes(np.insert(words.hashes(), pad_positions, 0), width)[starts] >> 6
    ), bounds


def _counter_indices(ids: np.ndarray) -> np.ndarray:
    return (ids & (_NUM_COUNTERS - 1)).view(np.int64)


def _frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """Assign each sketch counter a frequency class: 0 within the noise floor, rising to 15 on a log scale above it."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                _counter_indices(_shingle_ids(batch["text"], width)[0]),
                np.uint32(1),
            )
        segments = counts.reshape(_NUM_SEGMENTS, -1)
        non_empty = np.flatnonzero(segments.any(axis=1))
        yield {
            "segment": non_empty,
            "counts": [segments[index].tobytes() for index in non_empty],
        }

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_NUM_COUNTERS // _NUM_SEGMENTS, np.int64)
        for batch in batches:
            segment = batch["segment"][:1]
            for partial_counts in batch["counts"]:
                total += np.frombuffer(partial_counts.as_buffer(), np.uint32)
        yield pa.record_batch({"segment": segment, "counts": [total.tobytes()]})

    partial_sketches = map_partitions(
        docs.select("text"), sketch_partition, _SEGMENT_SCHEMA
    )
    counts = np.zeros((_NUM_SEGMENTS, _NUM_COUNTERS // _NUM_SEGMENTS))
    for row in (
        partial_sketches.groupBy("segment")
        .applyInArrow(merge_segment, _SEGMENT_SCHEMA)
        .collect()
    ):
        counts[row.segment] = np.frombuffer(row.counts, np.int64)
    median, p90 = np.quantile(counts, [0.5, 0.9])
    excess = np.maximum(counts.ravel() - median, 0) / (p90 - median + 2)
    return np.minimum(np.log2(1 + excess), 15).astype(np.uint8)


def _profiles(
    batch: pa.RecordBatch,
    width: int,
    threshold: Fraction,
    orders: int,
    classes: Broadcast,
) -> Columns:
    ids, bounds = _shingle_ids(batch["text"], width)
    for start, end in pairwise(bounds):
        ids[start:end].sort()
    is_first = np.diff(ragged.parent_indices(bounds), prepend=-1) != 0
    is_first[1:] |= ids[1:] != ids[:-1]
    sizes = ragged.segment_sums(is_first, bounds)
    ids, bounds = ids[is_first], ragged.bounds_from_lengths(sizes)

    max_unmatched = sizes * (1 - threshold).numerator // (1 - threshold).denominator
    prefix_lengths = np.minimum(max_unmatched + 1, sizes)
    frequency_bits = classes.value[_counter_indices(ids)].astype(np.uint64) << 60

    def build_prefixes(order: int, dtype: type) -> pa.ListArray:
        ranks = frequency_bits | ((mix64(ids + order) if order else ids) >> 4)
        for start, end in pairwise(bounds):
            ranks[start:end].sort()
        return ragged.to_arrow(
            ranks[ragged.concat_ranges(bounds[:-1], prefix_lengths)].astype(dtype),
            ragged.bounds_from_lengths(prefix_lengths),
        )

    prefixes_by_order = [build_prefixes(order, np.int32) for order in range(1, orders)]
    transpose_indices = (
        np.arange(len(batch) * len(prefixes_by_order))
        .reshape(len(prefixes_by_order), -1)
        .T.ravel()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(ids[start:end].tobytes())
            for start, end in pairwise(bounds)
        ],
        "prefix": build_prefixes(0, np.int64),
        "other_prefixes": ragged.to_arrow(
            pa.concat_arrays(prefixes_by_order).take(transpose_indices),
            len(prefixes_by_order) * np.arange(len(batch) + 1),
        ),
    }
