"""Substring deduplication by streaming documents through suffix automata built from reference shards.

Matching every document against every shard would be quadratic in the corpus size, so each window of words is routed
only to the shard that can contain its earlier occurrence. A window's *anchor* is its minimum-hash n-gram, so identical
windows share an anchor. An anchor's *owner* is the first document that contains it. The owners' passages form the
reference shards; a long owner is split across shards by the *part* of the text in which each anchor occurs. Windows
whose anchor occurs only once are skipped.

The automata of the most-read shards are broadcast, up to a size limit, so their probe segments need no shuffle. The
remaining shards are co-partitioned with their probe segments. Anchors are used only for routing: every removal is an
exact word-level match in an automaton. Windows not found in their owner can still be duplicates of each other, so they
are reprocessed with whole windows as anchors.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm import ragged
from spendscope.llm.frames import (
    BINARY,
    SPANS,
    PassthroughColumns,
    Columns,
    fields,
    map_partitions,
    map_slices,
    apply_arrow_udf,
    slice_batches,
)
from spendscope.llm.identity import fingerprint_from_position, with_text_fingerprints
from spendscope.llm.suffix_automaton import SuffixAutomaton
from spendscope.llm.words import Words, ngram_hashes
from spendscope.plans.joins import join_lookup, salted_join
from spendscope.plans.skew import find_hot_keys
from spendscope.plans.storage import materialize
from spendscope.schemas import INT, LONG, make_schema

ANCHOR_WORDS = 7

# Sizes in bytes of reference text. An automaton takes about 70 times as much memory as its text.
SHARD_BYTES = 2**17
BROADCAST_BYTES = 2**20

_BYTES_PER_WORD = 8
_MAX_BROADCAST_SHARDS = 256
_ROWS_PER_BATCH = 4096

# ``start`` is the passage's offset in its document; ``first`` is a window index within the passage.
_ANCHOR_SCHEMA = make_schema(
    anchor=LONG, doc_id=LONG, start=LONG, first=INT, windows=INT
)
_ROUTED_SCHEMA = make_schema(
    doc_id=LONG, start=LONG, owner=LONG, part=LONG, text=BINARY
)
# A duplicate span if ``text`` is null, otherwise an unresolved passage for the next pass.
_MATCH_SCHEMA = make_schema(doc_id=LONG, start=LONG, end=LONG, text=BINARY)
_RESULT_SCHEMA = make_schema(
    text=BINARY, n_words=LONG, n_removed=LONG, removed_spans=SPANS
)


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the input text. Words are split on ASCII whitespace and
    compared exactly. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal removed word
    ranges. ``shard_bytes`` and ``broadcast_bytes`` affect only the execution plan, not the result.

    Null, empty and short texts are unchanged. Rows with a null ``doc_id`` are unchanged and excluded from matching.
    Duplicate rows count as one document and all get the same result. Different texts with the same id are ordered by
    hash, and spans never cross from one text into the next.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    texts = with_text_fingerprints(passthrough.rows)
    passages = texts.dropna(subset="doc_id").select(
        F.col("doc_id").cast(LONG),
        F.col("origin").alias("start"),
        F.col("text").cast(BINARY),
    )
    span_dfs = []
    anchor_words = min(ANCHOR_WORDS, min_words)
    while not span_dfs or not passages.isEmpty():
        routed = route_passages(
            passages, min_words, anchor_words, math.ceil(shard_bytes / _BYTES_PER_WORD)
        )
        matches = materialize(
            _match_segments(routed, min_words, shard_bytes, broadcast_bytes)
        )
        span_dfs.append(matches.filter(F.col("text").isNull()))
        passages = matches.dropna(subset="text").drop("end")
        anchor_words = min_words

    all_spans = reduce(DataFrame.union, span_dfs).withColumn(
        "origin", fingerprint_from_position(F.col("start"))
    )
    relative_span = F.struct(
        *[(F.col(bound) - F.col("origin")).alias(bound) for bound in ("start", "end")]
    )
    spans_by_text = all_spans.groupBy("doc_id", "origin").agg(
        F.collect_set(relative_span).alias("spans")
    )
    deduped = join_lookup(
        texts, spans_by_text, ["doc_id", "origin"], "left"
    ).withColumn("cut", apply_arrow_udf(_remove_spans, _RESULT_SCHEMA, "spans"))
    text = F.when(F.col("text").isNotNull(), F.col("cut.text").cast("string"))
    return passthrough.restore(
        deduped, **fields("cut", _RESULT_SCHEMA) | {"text": text}
    )


def route_passages(
    passages: DataFrame, width: int, anchor_words: int, words_per_part: int
) -> DataFrame:
    """Split passages into segments of consecutive windows whose repeated anchors share an ``owner`` and ``part``.

    An anchor's part is the maximum over all its occurrences, so short quotations do not collapse a long text into a
    single shard.
    """
    anchors = materialize(
        map_slices(
            passages,
            partial(_extract_anchors, width=width, anchor_words=anchor_words),
            _ANCHOR_SCHEMA,
        )
    )
    part = F.max(F.expr(f"(start + first) div {words_per_part}"))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), part.alias("part"), F.count("*").alias("uses")
    )
    repeated_anchors = salted_join(
        anchors, anchor_stats.filter(F.col("uses") > 1).drop("uses"), ["anchor"]
    )
    runs = repeated_anchors.groupBy("doc_id", "start").agg(
        F.sort_array(
            F.collect_set(F.struct("first", "windows", "owner", "part"))
        ).alias("runs")
    )
    with_runs = salted_join(passages, materialize(runs), ["doc_id", "start"])
    return materialize(
        map_slices(with_runs, partial(_build_segments, width=width), _ROUTED_SCHEMA)
    )


def _extract_anchors(batch: pa.RecordBatch, width: int, anchor_words: int) -> Columns:
    """Return one row per run of consecutive windows that share the same anchor occurrence."""
    words = Words.of(batch["text"])
    ngrams = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    ngrams_per_window = width - anchor_words + 1
    rolling_min = ngrams
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    windows, bounds = ragged.sliding_windows(words.bounds, width)
    anchors = rolling_min[windows]
    passage_idx = ragged.parent_indices(bounds)
    # A new occurrence of the same anchor also starts a run, so that repeats within a run are detected.
    is_run_start = (anchors == ngrams[windows + ngrams_per_window - 1]) | (
        np.diff(passage_idx, prepend=-1) != 0
    )
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    run_starts = np.flatnonzero(is_run_start)
    passage_idx = passage_idx[run_starts]
    return {
        "anchor": anchors[run_starts],
        "doc_id": batch["doc_id"].take(passage_idx),
        "start": batch["start"].take(passage_idx),
        "first": run_starts - bounds[passage_idx],
        "windows": np.diff(run_starts, append=len(windows)),
    }


def _build_segments(batch: pa.RecordBatch, width: int) -> Columns:
    """Merge adjacent runs with the same owner and part into segments, and extract their text."""
    words = Words.of(batch["text"])
    runs, bounds = ragged.from_arrow(batch["runs"])
    passage_idx = ragged.parent_indices(bounds)
    owner = runs.field("owner").to_numpy()
    part = runs.field("part").to_numpy()
    starts = words.bounds[passage_idx] + runs.field("first").to_numpy()
    ends = starts + runs.field("windows").to_numpy()
    is_segment_start = np.diff(passage_idx, prepend=-1) != 0
    is_segment_start[1:] |= (
        (starts[1:] != ends[:-1]) | (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
    )
    ends = ends[np.roll(is_segment_start, -1)] + width - 1
    # A run can be out of bounds only if two texts with the same id have colliding ``origin`` fingerprints.
    in_bounds = ends <= words.bounds[passage_idx[is_segment_start] + 1]
    first_run_idx = np.flatnonzero(is_segment_start)[in_bounds]
    starts = starts[first_run_idx]
    ends = ends[in_bounds]
    passage_idx = passage_idx[first_run_idx]
    return {
        "doc_id": batch["doc_id"].take(passage_idx),
        "start": batch["start"].to_numpy()[passage_idx]
        + starts
        - words.bounds[passage_idx],
        "owner": owner[first_run_idx],
        "part": part[first_run_idx],
        "text": words.passages(starts, ends),
    }


def _match_segments(
    routed: DataFrame, width: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Match each segment against the automaton of its owner's shard."""
    is_reference = F.col("owner") == F.col("doc_id")
    size = F.octet_length("text")
    reference_bytes = routed.filter(is_reference).agg(F.sum(size)).first()[0] or 1
    n_shards = math.ceil(reference_bytes / shard_bytes)
    sharded = routed.withColumn(
        "shard", F.pmod(F.xxhash64("owner", "part"), F.lit(n_shards))
    ).drop("part")
    shard_stats = sharded.groupBy("shard").agg(
        F.sum(F.when(is_reference, size)).alias("size"), F.sum(size).alias("read")
    )
    top_shards = (
        shard_stats.dropna()
        .orderBy(F.desc("read"), "shard")
        .take(_MAX_BROADCAST_SHARDS)
    )
    cumulative_bytes = accumulate(row.size for row in top_shards)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, total in zip(top_shards, cumulative_bytes)
            if total <= broadcast_bytes
        ]
    )
    broadcast_df = sharded.filter(is_broadcast)
    shuffle_df = sharded.filter(~is_broadcast)
    return _match_broadcast(
        broadcast_df.filter(is_reference), broadcast_df, width
    ).union(_match_shuffled(shuffle_df.filter(is_reference), shuffle_df, width))


def _match_broadcast(reference: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        serialized = pickle.dumps(tuple(_build_automaton(passages.to_pylist(), width)))
        return pa.table({"shard": passages["shard"][:1], "automaton": [serialized]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_shard_automaton, make_schema(shard=LONG, automaton=BINARY)
    )
    automata = probes.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        load_automaton = cache(
            lambda shard: SuffixAutomaton(*pickle.loads(automata.value[shard]))
        )
        for row in _iter_rows(batches):
            yield from _find_repeated_spans(load_automaton(row["shard"]), row, width)

    return map_partitions(
        probes,
        lambda batches: _to_column_batches(match_partition(batches)),
        _MATCH_SCHEMA,
    )


def _match_shuffled(reference: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    """Co-partition reference and probe segments by shard and match them, holding one automaton per task at a time.

    Skewed shards are salted, so their automata are built in several tasks.
    """
    hot_keys = find_hot_keys(probes, ["shard"])
    replicated = reference.select(
        "*",
        F.explode(
            F.sequence(F.lit(0), hot_keys.pieces - 1 if hot_keys else F.lit(0))
        ).alias("piece"),
    )
    salted = probes.withColumn("piece", hot_keys.salt if hot_keys else F.lit(0))
    combined = replicated.withColumn("reads", F.lit(False)).union(
        salted.withColumn("reads", F.lit(True))
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard_rows in groupby(_iter_rows(batches), itemgetter("shard", "piece")):
            automaton = _build_automaton([], width)
            for is_probe, rows in groupby(shard_rows, itemgetter("reads")):
                if is_probe:
                    yield from (
                        span
                        for row in rows
                        for span in _find_repeated_spans(automaton, row, width)
                    )
                else:
                    automaton = _build_automaton(rows, width)

    ordered = combined.repartition("shard", "piece").sortWithinPartitions(
        "shard", "piece", "reads"
    )
    return map_partitions(
        ordered,
        lambda batches: _to_column_batches(match_partition(batches)),
        _MATCH_SCHEMA,
    )


def _build_automaton(passages: Iterable[dict], width: int) -> SuffixAutomaton:
    return SuffixAutomaton.of_windows(
        (((row["doc_id"], row["start"]), row["text"].split()) for row in passages),
        width,
    )


def _find_repeated_spans(
    automaton: SuffixAutomaton, segment: dict, width: int
) -> Iterator[tuple]:
    """Yield a segment's maximal duplicate spans, plus any unresolved passages that were not found in its owner."""
    doc_id = segment["doc_id"]
    start = segment["start"]
    words = segment["text"].split()
    is_owner = segment["owner"] == doc_id
    # A match is always in the owner, which precedes every other document with the same anchor.
    duplicate_flags = [
        length == width
        and (not is_owner or automaton.place_of(first_end) < (doc_id, position))
        for position, (length, first_end) in enumerate(
            automaton.matching_statistics(words, width), start
        )
    ]
    offset = 0
    for is_duplicate, windows in groupby(duplicate_flags[width - 1 :]):
        n_windows = len(list(windows))
        end = offset + n_windows + width - 1
        if is_duplicate or not is_owner:
            yield doc_id, start + offset, start + end, (
                None if is_duplicate else b" ".join(words[offset:end])
            )
        offset += n_windows


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row for batch_slice in slice_batches(batches) for row in batch_slice.to_pylist()
    )


def _to_column_batches(matches: Iterator[tuple]) -> Iterator[Columns]:
    return (
        dict(zip(_MATCH_SCHEMA.names, zip(*rows)))
        for rows in batched(matches, _ROWS_PER_BATCH)
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    removal_mask = ragged.coverage_mask(*words.locate(batch["spans"]), len(words))
    return {
        "text": words.cut(batch["text"], removal_mask),
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(removal_mask, words.bounds),
        "removed_spans": words.spans(removal_mask),
    }
