"""Prediction by partial matching (Cleary and Witten, 1984): a pretrained byte model with escapes and exclusions.

A byte is predicted from its longest context. If it was never observed in that context, the model applies an escape
probability (Moffat's method C) and backs off to the next shorter context, excluding the bytes that the longer one would
have predicted. After the empty context, it falls back to a uniform distribution over the remaining bytes, so the
probabilities for any context sum to 1.

An *n-gram* packs a byte and its context into one integer, with the predicted byte least significant. Dropping the most
significant byte gives the parent in the context trie, which is stored as one sorted n-gram array per level. The trie is
partitioned by the last two context bytes. Each task processes one subtree at a time, and the top two levels, which have
at most 65,792 nodes, are broadcast.
"""

from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm import ragged
from spendscope.llm.scoring import EventExtractor, count_events
from spendscope.llm.words import text_bytes
from spendscope.plans.joins import salted_join
from spendscope.schemas import DOUBLE, FLAG, LONG, make_schema

# At this order a subtree has at most 256 ** 3 leaves, regardless of corpus size.
MAX_ORDER = 4

ALPHABET_SIZE = 256

# Sentinel bytes that never occur in UTF-8: the start-of-text padding and the end-of-text symbol.
START, END = b"\xfe", b"\xff"

_SUBTREE_ORDER = 2
_LOG_PROB_SCHEMA = make_schema(key=LONG, log10_probability=DOUBLE, known=FLAG)

# The sorted distinct n-grams of one order, and their counts.
TrieLevel = tuple[np.ndarray, np.ndarray]


class PPMModel:
    """Byte-level PPM model with ``order`` bytes of context, trained on ASCII-lowercased text.

    Use it with ``score_texts``; a text's code length in bits is its ``log10_probability`` times ``-log2(10)``. Null
    text is treated as empty, and duplicate rows are all counted. With no training data, every byte has probability
    1/256. To save a model, persist its ``counts``.
    """

    def __init__(self, counts: DataFrame, order: int = MAX_ORDER):
        self.counts = counts
        self.order = order
        self.events = _make_event_extractor(order)
        bigram_counts = (
            self.counts.groupBy(F.col("key").bitwiseAND(_ngram_mask(1)))
            .sum("n")
            .toArrow()
        )
        top_levels = _build_trie_levels(
            *[column.to_numpy() for column in bigram_counts.columns],
            range(_SUBTREE_ORDER),
        )
        self._top_levels = counts.sparkSession.sparkContext.broadcast(top_levels)

    @classmethod
    def train(cls, train_df: DataFrame, order: int = MAX_ORDER) -> Self:
        """Train a model on the byte n-gram counts of each full ``text``."""
        return cls(count_events(train_df, _make_event_extractor(order)), order)

    def price(self, df: DataFrame) -> DataFrame:
        """Add each ``key``'s ``log10_probability`` and a ``known`` flag for bytes observed in their full context."""
        top_levels = self._top_levels
        orders = range(_SUBTREE_ORDER, self.order + 1)

        def score_subtree(keys: pa.Table, leaves: pa.Table) -> pa.Table:
            ngrams = keys["key"].to_numpy()
            trie = top_levels.value + _build_trie_levels(
                leaves["leaf"].to_numpy(), leaves["n"].to_numpy(), orders
            )
            return pa.table(
                [
                    ngrams,
                    log10_probabilities(trie, ngrams),
                    _count(trie[-1], ngrams) > 0,
                ],
                _LOG_PROB_SCHEMA.names,
            )

        subtree = (
            F.shiftright("key", 8)
            .bitwiseAND(_ngram_mask(_SUBTREE_ORDER - 1))
            .alias("subtree")
        )
        grouped_keys = (
            df.select("key").distinct().select(subtree, "key").groupBy("subtree")
        )
        grouped_leaves = self.counts.select(
            subtree, F.col("key").alias("leaf"), "n"
        ).groupBy("subtree")
        return salted_join(
            df,
            grouped_keys.cogroup(grouped_leaves).applyInArrow(
                score_subtree, _LOG_PROB_SCHEMA
            ),
            ["key"],
        )


def log10_probabilities(trie: list[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each n-gram's byte given its context. Trie levels must be in ascending order."""
    log_probs = np.zeros(len(ngrams))
    escaping = np.ones(len(ngrams), bool)
    excluded_total = excluded_distinct = np.zeros(len(ngrams), np.int64)
    for order, (nodes, counts) in reversed(list(enumerate(trie))):
        suffixes = ngrams & _ngram_mask(order)
        starts = np.searchsorted(nodes, suffixes & ~0xFF)
        ends = np.searchsorted(nodes, suffixes | 0xFF, side="right")
        total = _range_sums(counts, starts, ends) - excluded_total
        n_distinct = ends - starts - excluded_distinct
        count = _count(trie[order], suffixes)
        # Skip contexts with no symbols left after exclusion, without an escape penalty.
        active = escaping & (n_distinct > 0)
        log_probs[active] += np.log10(
            np.where(count > 0, count, n_distinct)[active]
            / (total + n_distinct)[active]
        )
        escaping &= count == 0
        if order:
            # A context's symbols include those of all its extensions, so excluding its own symbols is sufficient.
            counts_in_parent = _count(trie[order - 1], nodes & _ngram_mask(order - 1))
            excluded_total = _range_sums(counts_in_parent, starts, ends)
        excluded_distinct = ends - starts
    log_probs[escaping] -= np.log10(ALPHABET_SIZE - excluded_distinct[escaping])
    return log_probs


def _make_event_extractor(order: int) -> EventExtractor:
    if not _SUBTREE_ORDER <= order <= MAX_ORDER:
        raise ValueError(f"order must be from {_SUBTREE_ORDER} to {MAX_ORDER}")
    return partial(_extract_byte_events, order=order)


def _extract_byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = text_bytes(pc.ascii_lower(texts), START * order, END)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    trailing_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    prefix_lengths = np.full(len(texts), order)
    ngrams = np.delete(
        trailing_windows & _ngram_mask(order),
        ragged.concat_ranges(byte_bounds[:-1], prefix_lengths),
    )
    return ngrams, byte_bounds - ragged.bounds_from_lengths(prefix_lengths)


def _ngram_mask(order: int) -> int:
    return ALPHABET_SIZE ** (order + 1) - 1


def _build_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray, orders: range
) -> list[TrieLevel]:
    unique_suffixes = (
        np.unique(ngrams & _ngram_mask(order), return_inverse=True) for order in orders
    )
    return [
        (nodes, np.bincount(inverse, counts).astype(np.int64))
        for nodes, inverse in unique_suffixes
    ]


def _range_sums(counts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = ragged.bounds_from_lengths(counts)
    return prefix_sums[ends] - prefix_sums[starts]


def _count(level: TrieLevel, ngrams: np.ndarray) -> np.ndarray:
    nodes, counts = level
    return _range_sums(
        counts,
        np.searchsorted(nodes, ngrams),
        np.searchsorted(nodes, ngrams, side="right"),
    )
