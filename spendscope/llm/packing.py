"""Bin packing of token pieces into training sequences using the Karmarkar-Karp largest differencing method."""

import heapq
import math
from bisect import insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm import ragged
from spendscope.llm.frames import PassthroughColumns
from spendscope.llm.tokenizing import ID_BYTES
from spendscope.plans.joins import join_lookup
from spendscope.plans.skew import find_hot_keys
from spendscope.plans.storage import materialize
from spendscope.schemas import LONG, make_schema

# Pieces are packed in random groups of about this size. Rounding up to whole bins wastes about half a bin per group.
PIECES_PER_GROUP = 4096

# Maximum number of least-loaded bins to try rebalancing an overfull bin with before moving its pieces to new bins.
_MAX_PARTNERS = 32

_PLACEMENT_SCHEMA = make_schema(piece=LONG, sequence_id=LONG, offset=LONG)

# A bin's total length and the indices of its pieces.
Bin = tuple[int, list[int]]


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``capacity``.

    Requires the columns ``doc_id``, ``start`` and ``length``. Pieces in a sequence are contiguous from offset 0.
    Sequence IDs are unique but not consecutive, and are independent of input partitioning. Every row is assigned,
    including duplicates and rows with a null ``doc_id``. Null lengths count as 0; lengths above ``capacity`` raise an error.
    """
    passthrough = PassthroughColumns(pieces_df, "doc_id", "start", "length")
    indexed_df = materialize(
        passthrough.rows.withColumn("piece", F.monotonically_increasing_id())
    )
    row_count = indexed_df.count()
    hot_keys = find_hot_keys(indexed_df, ["doc_id", "start"], row_count=row_count)
    # Salt hot keys, including null IDs, with the materialized row ID to avoid skew.
    shuffle_key = F.xxhash64(
        "doc_id", "start", F.when(hot_keys.contains, indexed_df.piece)
    )
    num_groups = max(math.ceil(row_count / group_pieces), 1)
    lengths_df = indexed_df.select(
        "piece",
        "length",
        shuffle_key.alias("ticket"),
        F.pmod(shuffle_key, F.lit(num_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("ticket", "ascending"), ("length", "ascending")])
        lengths = group["length"].fill_null(0).to_numpy()
        bins = tight_windows(lengths.tolist(), capacity)
        piece_order = np.concatenate([indices for _, indices in bins])
        bin_indices = ragged.parent_indices(
            ragged.bounds_from_lengths([len(indices) for _, indices in bins])
        )
        offsets = (
            ragged.bounds_from_lengths(lengths[piece_order])[:-1]
            - ragged.bounds_from_lengths([total for total, _ in bins])[bin_indices]
        )
        sequence_ids = bin_indices * num_groups + group["group"][0].as_py()
        return pa.table(
            [group["piece"].take(piece_order), sequence_ids, offsets],
            _PLACEMENT_SCHEMA.names,
        )

    # Group only the lengths, then join the placements back to the rows holding the token IDs.
    placements_df = lengths_df.groupBy("group").applyInArrow(
        pack_group, _PLACEMENT_SCHEMA
    )
    return passthrough.restore(
        join_lookup(indexed_df, placements_df, ["piece"]), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens`` before padding, and ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def tight_windows(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Balance the lengths across the minimum bin count for their sum, adding bins only to handle overflow.

    Each overfull bin is first rebalanced with a less loaded one by two-way differencing. Pieces from bins that still
    exceed the capacity are repacked into an increasing number of bins until they fit.
    """
    balanced_bins = sorted(
        partition_into_bins(lengths, _min_bin_count(lengths, capacity))
    )
    valid_bins, overflow_indices = [
        bin_ for bin_ in balanced_bins if bin_[0] <= capacity
    ], []
    for _, indices in reversed(balanced_bins[len(valid_bins) :]):
        for bin_index, (_, other_indices) in enumerate(valid_bins[:_MAX_PARTNERS]):
            combined_indices = indices + other_indices
            bin_pair = _remap_piece_indices(
                partition_into_bins([lengths[i] for i in combined_indices], 2),
                combined_indices,
            )
            if max(bin_pair)[0] <= capacity:
                del valid_bins[bin_index]
                for bin_ in bin_pair:
                    insort(valid_bins, bin_)
                break
        else:
            overflow_indices += indices
    return valid_bins + _remap_piece_indices(
        fewest_windows([lengths[i] for i in overflow_indices], capacity),
        overflow_indices,
    )


def fewest_windows(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Balance the lengths across bins, increasing the bin count from its lower bound until none overflows.

    Uses exponential search followed by binary search to keep the number of attempts per group low.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit into {capacity}"
        )

    def try_pack(num_bins: int) -> list[Bin] | None:
        bins = partition_into_bins(lengths, num_bins)
        return bins if all(total <= capacity for total, _ in bins) else None

    lower_bound = _min_bin_count(lengths, capacity) - 1
    step = 1
    while (best_bins := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if (bins := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best_bins = bins
    return best_bins


def partition_into_bins(lengths: Sequence[int], num_bins: int) -> list[Bin]:
    """Split lengths into at most ``num_bins`` bins with near-equal totals using multiway differencing.

    Each length starts as its own partial partition. The two partitions with the largest imbalance are repeatedly
    merged, pairing the fullest bins of one with the emptiest of the other, until one remains. Each partition is a heap
    of only its non-empty bins, so the cost of a merge scales with the smaller partition.
    """
    # Entries are (-imbalance, tiebreaker, max bin total, bins).
    heap = [(-length, i, length, [(length, [i])]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_total, larger = heapq.heappop(heap)
        _, _, other_max_total, smaller = heapq.heappop(heap)
        if len(smaller) > len(larger):
            smaller, larger = larger, smaller
        smaller.sort(reverse=True)
        num_empty_bins = num_bins - len(larger)
        max_total = max(max_total, other_max_total)
        merged_bins = smaller[:num_empty_bins]
        for total, indices in smaller[num_empty_bins:]:
            other_total, other_indices = heapq.heappop(larger)
            other_indices += indices
            merged_bins.append((total + other_total, other_indices))
            max_total = max(max_total, total + other_total)
        for bin_ in merged_bins:
            heapq.heappush(larger, bin_)
        min_total = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(heap, (min_total - max_total, tiebreaker, max_total, larger))
    return heap[0][-1] if heap else []


def _min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    return max(math.ceil(sum(lengths) / capacity), 1)


def _remap_piece_indices(bins: list[Bin], original_indices: Sequence[int]) -> list[Bin]:
    """Map each bin's subset-relative indices back to the original piece indices."""
    return [(total, [original_indices[i] for i in indices]) for total, indices in bins]
