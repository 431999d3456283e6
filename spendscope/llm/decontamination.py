"""Benchmark decontamination: find and remove benchmark passages in training text using one FM-index per shard.

Each task indexes its documents shard by shard and searches each index for all benchmark phrases, so the corpus is never
shuffled. The benchmark is broadcast; if its measured size is too large, it is searched one block at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendscope.llm import ragged
from spendscope.llm.fm_index import FMIndex
from spendscope.llm.frames import (
    BINARY,
    SLICE_BYTES,
    SPANS,
    PassthroughColumns,
    Columns,
    fields,
    apply_arrow_udf,
)
from spendscope.llm.words import ALPHANUMERIC, Words
from spendscope.plans.storage import materialize
from spendscope.schemas import LONG, TEXT, make_schema

# Target size of each broadcast block of benchmark text.
BLOCK_BYTES = 8 * 2**20

# Index alphabet: a document terminator, followed by the shard's vocabulary.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2

_HITS_SCHEMA = make_schema(
    n_words=LONG,
    n_hit=LONG,
    hit_spans=SPANS,
    item_ids=ArrayType(TEXT),
    clean_text=BINARY,
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every n-gram of ``window_words`` words that appears in a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Items shorter than the window are matched in full, and items
    with no words are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Adds ``n_words`` (before removal), ``n_hit``, ``hit_spans`` (merged word ranges), ``item_ids`` (sorted string IDs of
    the matched items) and ``contaminated``. ``shard_bytes`` and ``block_bytes`` affect only the plan, not the result.

    Rows are processed independently, so IDs may be null or duplicated. Null text has no words and stays null. Matches
    of an item with a null ``item_id`` are removed but not listed, and duplicate item IDs are listed once.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumns(
        {
            "hit_spans": F.array().cast(SPANS),
            "item_ids": F.array().cast(ArrayType(TEXT)),
        }
    )
    for block_index, block in enumerate(_partition_benchmark(benchmark, block_bytes)):
        # Materialize each pass before the next, so that a task holds only one block at a time.
        df = materialize(df.drop("hits", "clean_text")) if block_index else df
        phrases = docs.sparkSession.sparkContext.broadcast(
            _encode_phrases(block, window_words)
        )
        hits = apply_arrow_udf(
            partial(_search_shard, phrases=phrases),
            _HITS_SCHEMA,
            "hit_spans",
            max_bytes=shard_bytes,
        )
        item_ids = F.sort_array(
            F.array_compact(F.array_union("item_ids", "hits.item_ids"))
        )
        df = df.withColumn("hits", hits).withColumns(
            fields("hits", _HITS_SCHEMA) | {"item_ids": item_ids}
        )
    text = F.coalesce(F.col("clean_text").cast(TEXT), "text")
    return passthrough.restore(
        df,
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        text=text,
        contaminated=df.n_hit > 0,
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks of about ``block_bytes``, always producing at least one."""
    items = (
        benchmark.select(F.col("item_id").cast(TEXT), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_index = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (items.filter(block_index == i).toArrow() for i in range(n_blocks))


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _encode_phrases(items: pa.Table, width: int) -> dict:
    """Dictionary-encode the items' words and represent each sliding window as a range over the encoded words."""
    words = _split_words(items["text"].combine_chunks())
    word_ids, vocabulary = words.encode()
    widths = np.minimum(words.counts, width)
    n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
    item_idx = np.repeat(np.arange(len(items)), n_windows)
    starts = ragged.concat_ranges(words.bounds[:-1], n_windows)
    return {
        "vocabulary": vocabulary,
        "words": word_ids,
        "starts": starts,
        "ends": starts + widths[item_idx],
        "item": item_idx,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(shard: pa.RecordBatch, phrases: Broadcast) -> Columns:
    """Index a shard, search it for the phrases, and merge the matches into the existing ``hit_spans``."""
    queries = phrases.value
    words = _split_words(shard["text"])
    word_ids, vocabulary = words.encode()
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT)
    )
    symbols = (
        pc.index_in(queries["vocabulary"], vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    low, high = index.search(
        symbols[queries["words"]], queries["starts"], queries["ends"]
    )

    # Items often share phrases. Deduplicate by (suffix range start, width) so that each is located only once.
    matched = np.flatnonzero(low < high)
    widths = queries["ends"] - queries["starts"]
    _, first_idx, phrase_idx = np.unique(
        (low[matched] << 32) | widths[matched], return_index=True, return_inverse=True
    )
    distinct_phrases = matched[first_idx]
    n_occurrences = (high - low)[distinct_phrases]
    positions = index.locate(ragged.concat_ranges(low[distinct_phrases], n_occurrences))
    doc_idx = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )
    starts = positions - doc_idx
    hit_mask = ragged.coverage_mask(
        starts, starts + np.repeat(widths[distinct_phrases], n_occurrences), len(words)
    )
    hit_mask |= ragged.coverage_mask(*words.locate(shard["hit_spans"]), len(words))

    pair_phrases, pair_docs = _distinct_pairs(
        np.repeat(np.arange(len(distinct_phrases)), n_occurrences), doc_idx
    )
    doc_counts = np.bincount(pair_phrases, minlength=len(distinct_phrases))
    pair_idx = ragged.concat_ranges(
        ragged.bounds_from_lengths(doc_counts)[phrase_idx], doc_counts[phrase_idx]
    )
    doc_idx, item_idx = _distinct_pairs(
        pair_docs[pair_idx], np.repeat(queries["item"][matched], doc_counts[phrase_idx])
    )
    n_hit = ragged.segment_sums(hit_mask, words.bounds)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hit_spans": words.spans(hit_mask),
        "item_ids": ragged.to_arrow(
            queries["item_ids"].take(item_idx),
            np.searchsorted(doc_idx, np.arange(len(shard) + 1)),
        ),
        "clean_text": pc.if_else(n_hit > 0, words.cut(shard["text"], hit_mask), None),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) | right), 2**32)
