"""Quality filtering: flag texts whose statistics are multivariate outliers for their language and source."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm import ragged
from spendscope.llm.frames import PassthroughColumns, Columns, fields, apply_arrow_udf
from spendscope.llm.robust import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from spendscope.llm.words import WHITESPACE, Words
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import materialize
from spendscope.schemas import LONG, make_schema

REPEAT_NGRAM_SIZE = 3

# The characters counted by each column.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}

TEXT_STATS_SCHEMA = make_schema(
    n_words=LONG,
    word_chars=LONG,
    n_lines=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    **dict.fromkeys(_CHARACTER_CLASSES, LONG),
)

# Each entry is (numerator, denominator, minimum standard deviation of the ratio's square root in ordinary prose).
_RATIO_FEATURES = [
    ("n_symbols", "word_chars", 0.04),
    ("n_upper", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.08),
    ("n_punctuation", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.12),
    ("n_repeat_words", "n_words", 0.12),
]
# Minimum standard deviations of the log-transformed mean word length and words per line.
_LENGTH_MIN_STDDEVS = [0.08, 0.4]


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``TEXT_STATS_SCHEMA`` columns for each ``text``; all are 0 for null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by trigrams that occur more than once in the text.
    """
    passthrough = PassthroughColumns(docs, "text")
    stats_df = passthrough.rows.withColumn(
        "statistics", apply_arrow_udf(_compute_text_stats, TEXT_STATS_SCHEMA)
    )
    return passthrough.restore(stats_df, **fields("statistics", TEXT_STATS_SCHEMA))


def evaluate_quality(
    stats_df: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.7,
    tail_probability: float = 1e-6,
    min_group_rows: int = 50,
) -> DataFrame:
    """Add ``base_failed``, the robust ``distance`` and the ``kept`` flag to the output of ``with_text_stats``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated trigrams. The statistics of the remaining texts are transformed to be closer to normal, and a
    minimum covariance determinant estimate is fitted for each ``by`` group, tolerating an outlier fraction of up to
    ``1 - support``. A text is rejected if the p-value of its Mahalanobis distance, assuming normal data, is below
    ``tail_probability``.

    Every row is evaluated, but texts with identical statistics are deduplicated for a group's estimate and size, so
    duplicates cannot make a text look typical. Null is a valid group value. A group with fewer than ``min_group_rows``
    deduplicated texts falls back to its parent group by dropping the last key, and so on up to the whole corpus. If
    that is also too small, the distance is null and only the base rules apply. The input is materialized once, so drop
    ``text`` first if only the filter results are needed.
    """
    passthrough = PassthroughColumns(
        stats_df, *map(str.lower, by), *TEXT_STATS_SCHEMA.names
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    features_df = materialize(passthrough.rows).withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "point": _feature_vector(),
            "cell": _group_key(by),
        }
    )
    passed_df = features_df.filter(~F.col("base_failed"))
    rollup_keys = F.array(*[_group_key(by[:depth]) for depth in range(len(by) + 1)])
    distinct_stats = materialize(
        passed_df.select(
            F.explode(rollup_keys).alias("group"), *TEXT_STATS_SCHEMA.names
        ).distinct()
    )

    hierarchy = (
        passed_df.select("cell", *by)
        .distinct()
        .select("cell", F.posexplode(rollup_keys).alias("depth", "group"))
    )
    hierarchy = materialize(hierarchy)
    eligible_groups = (
        distinct_stats.groupBy("group")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_group_rows)
    )
    reference_groups = (
        join_lookup(hierarchy, eligible_groups, ["group"])
        .groupBy("cell")
        .agg(F.max_by("group", "depth").alias("group"))
    )
    reference_groups = materialize(reference_groups)

    points = distinct_stats.select(
        "group",
        _feature_vector().alias("point"),
        F.xxhash64(*TEXT_STATS_SCHEMA.names).alias("ticket"),
    )
    points = join_lookup(
        points, reference_groups.select("group").distinct(), ["group"], "left_semi"
    )
    min_stddevs = [*(stddev for _, _, stddev in _RATIO_FEATURES), *_LENGTH_MIN_STDDEVS]
    estimates = join_lookup(
        reference_groups, fit_robust_estimates(points, min_stddevs, support), ["group"]
    )

    scored_df = join_lookup(features_df, estimates, ["cell"], "left")
    scored_df = scored_df.withColumn(
        "distance",
        F.when(
            ~F.col("base_failed"),
            F.sqrt(squared_mahalanobis_distance(len(min_stddevs))),
        ),
    )
    is_outlier = (
        F.col("distance")
        > chi_square_quantile(1 - tail_probability, len(min_stddevs)) ** 0.5
    )
    return passthrough.restore(
        scored_df,
        "base_failed",
        "distance",
        kept=~F.coalesce(is_outlier, "base_failed"),
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Serialize the key values as a JSON array that identifies the group."""
    return F.to_json(
        F.array(*[F.col(key).cast("string") for key in keys]).cast("array<string>")
    )


def _feature_vector() -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    sqrt_ratios = [
        F.sqrt(ratio(numerator, denominator))
        for numerator, denominator, _ in _RATIO_FEATURES
    ]
    return F.array(
        *sqrt_ratios,
        F.log1p(ratio("word_chars", "n_words")),
        F.log1p(ratio("n_words", "n_lines")),
    )


def _compute_text_stats(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])

    def count_bytes(byte_set: bytes) -> np.ndarray:
        is_match = np.frombuffer(
            words.data.tobytes().translate(
                bytes(byte in byte_set for byte in range(256))
            ),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), words.byte_bounds))

    # A UTF-8 code point has exactly one byte that is not a continuation byte.
    n_excluded_bytes = count_bytes(WHITESPACE.encode() + bytes(range(0x80, 0xC0)))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.byte_bounds) - n_excluded_bytes,
        **_count_lines(batch["text"]),
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: count_bytes(characters.encode())
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _count_lines(texts: pa.Array) -> Columns:
    lines, bounds = ragged.from_arrow(pc.split_pattern(texts, "\n"))
    non_blank = np.flatnonzero(
        pc.binary_length(pc.ascii_trim(lines, WHITESPACE)).to_numpy()
    )
    text_ids = ragged.parent_indices(bounds)[non_blank]
    line_ids = lines.dictionary_encode().indices.to_numpy()[non_blank]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique((text_ids << 32) | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids, _ = words.encode()
    starts, bounds = ragged.sliding_windows(words.bounds, REPEAT_NGRAM_SIZE)
    # Group windows by text, then refine the groups one word at a time, dropping singletons.
    group_ids = ragged.parent_indices(bounds)
    for offset in range(REPEAT_NGRAM_SIZE):
        group_ids = (
            pa.array((group_ids << 32) | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeated = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[repeated]
        group_ids = group_ids[repeated].astype(np.int64)
    return ragged.segment_sums(
        ragged.coverage_mask(starts, starts + REPEAT_NGRAM_SIZE, len(words)),
        words.bounds,
    )
