"""Text scoring with count-based language models of any size.

A model converts a text into *events*: 64-bit keys representing, for example, a word or a byte with its context. The
text's log probability is the sum over its events. Model counts are materialized and never pruned. The log probabilities
of the most frequent events, up to a fixed limit, are broadcast and summed map-side. The remaining events are scored
with a join, which stays small and free of skew because they are rare.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendscope.llm import ragged
from spendscope.llm.frames import (
    PassthroughColumns,
    Columns,
    map_partitions,
    apply_arrow_udf,
    slice_batches,
)
from spendscope.llm.words import Words
from spendscope.plans.joins import salted_join
from spendscope.plans.storage import materialize
from spendscope.schemas import DOUBLE, LONG, make_schema

BROADCAST_EVENTS = 2**19
SMOOTHING = 0.1

_MAX_BUFFERED_KEYS = 2**20
_PARTIAL_SCORE_SCHEMA = make_schema(
    n_events=LONG, n_known=LONG, log10_probability=DOUBLE, rare=ArrayType(LONG)
)

# Maps a batch of texts to their event keys and per-text bounds.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class CountModel(Protocol):
    """A language model whose ``counts`` hold the frequency ``n`` of each event ``key`` in the training data."""

    events: EventExtractor
    counts: DataFrame

    def price(self, df: DataFrame) -> DataFrame:
        """Add each ``key``'s ``log10_probability`` and a ``known`` flag for keys observed in training."""


class UnigramModel:
    """Unigram model with additive smoothing, used as the baseline for context models.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Tokens are
    identified by a 64-bit hash. All out-of-vocabulary tokens share one extra vocabulary entry.
    """

    def __init__(self, counts: DataFrame, smoothing: float = SMOOTHING):
        self.counts = counts
        self.smoothing = smoothing
        self.events = _extract_word_events
        self.tokens, self.vocabulary = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()

    @classmethod
    def train(cls, train_df: DataFrame, smoothing: float = SMOOTHING) -> Self:
        """Train a model on the token counts of each full ``text``."""
        return cls(count_events(train_df, _extract_word_events), smoothing)

    def price(self, df: DataFrame) -> DataFrame:
        """Add each ``key``'s ``log10_probability`` and a ``known`` flag for keys observed in training."""
        total = self.tokens + self.smoothing * (self.vocabulary + 1)
        probability = (F.coalesce("n", F.lit(0)) + self.smoothing) / total
        joined_df = salted_join(df, self.counts, ["key"], "left")
        score_cols = {
            "log10_probability": F.log10(probability),
            "known": F.col("n").isNotNull(),
        }
        return joined_df.withColumns(score_cols).drop("n")


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return the materialized count ``n`` of each event ``key`` in all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_counts = []
        for batch in slice_batches(batches):
            batch_counts.append(pc.value_counts(extract_events(batch["text"])[0]))
            if sum(map(len, batch_counts)) > _MAX_BUFFERED_KEYS:
                yield _merge_counts(batch_counts)
                batch_counts = []
        if batch_counts:
            yield _merge_counts(batch_counts)

    partial_counts = map_partitions(
        docs.select("text"), count_partition, make_schema(key=LONG, n=LONG)
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    broadcast_events: int = BROADCAST_EVENTS,
) -> DataFrame:
    """Replace ``text`` with a struct column named after each model: ``n_events``, ``n_known``, ``log10_probability``.

    Every row, including duplicates, is scored independently and without truncation. Null text is treated as empty, and
    empty text has only the end-of-text event. ``broadcast_events`` affects the query plan but not the result.
    """
    models_by_alias = {
        f"model_{index}": model for index, model in enumerate(models.values())
    }
    extractors = {alias: model.events for alias, model in models_by_alias.items()}
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        {
            alias: _frequent_log_probs(model, broadcast_events)
            for alias, model in models_by_alias.items()
        }
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            alias: _partial_scores(
                *extractors[alias](batch["text"]), broadcast_log_probs.value[alias]
            )
            for alias in extractors
        }

    passthrough = PassthroughColumns(docs, "text")
    scored_df = passthrough.rows.withColumn(
        "partial",
        apply_arrow_udf(
            score_batch,
            make_schema(**dict.fromkeys(models_by_alias, _PARTIAL_SCORE_SCHEMA)),
        ),
    )
    # Materialize the generated row IDs so that all downstream reads see the same values.
    indexed_df = scored_df.select(
        "*", "partial.*", F.monotonically_increasing_id().alias("row")
    )
    materialized_df = materialize(indexed_df.drop("text", "partial"))

    result_df = materialized_df.withColumns(
        {alias: F.col(alias).dropFields("rare") for alias in models_by_alias}
    )
    totals = {}
    for name, (alias, model) in zip(models, models_by_alias.items()):
        rare_scores = model.price(
            materialized_df.select("row", F.explode(f"{alias}.rare").alias("key"))
        )
        sums = F.struct(
            F.count_if("known").alias("n_known"),
            F.sum("log10_probability").alias("log10_probability"),
        )
        result_df = result_df.join(
            rare_scores.groupBy("row").agg(sums.alias(f"rare_{alias}")), "row", "left"
        )
        totals[name] = F.struct(
            F.col(alias).n_events.alias("n_events"),
            *[
                (
                    F.col(alias)[field]
                    + F.coalesce(F.col(f"rare_{alias}")[field], F.lit(0))
                ).alias(field)
                for field in ("n_known", "log10_probability")
            ],
        )
    return passthrough.restore(result_df, **totals)


def _extract_word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], 0
    ), ragged.bounds_from_lengths(words.counts + 1)


def _merge_counts(batch_counts: list[pa.StructArray]) -> Columns:
    keys, counts = pa.concat_arrays(batch_counts).flatten()
    encoded = keys.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy())
    return {"key": encoded.dictionary, "n": totals.astype(np.int64)}


def _frequent_log_probs(model: CountModel, limit: int) -> pd.Series:
    """Return log probabilities by key for the highest-frequency buckets that together hold at most ``limit`` keys."""
    bucket_col = F.floor(4 * F.log2("n"))
    top_buckets = []
    for bucket, size in sorted(
        model.counts.groupBy(bucket_col).count().collect(), reverse=True
    ):
        limit -= size
        if limit >= 0:
            top_buckets.append(bucket)
    scores = (
        model.price(model.counts.where(bucket_col.isin(top_buckets)).select("key"))
        .drop("known")
        .toArrow()
    )
    return pd.Series(scores["log10_probability"].to_numpy(), scores["key"].to_numpy())


def _partial_scores(
    keys: np.ndarray, bounds: np.ndarray, log_probs: pd.Series
) -> pa.StructArray:
    """Return each text's totals over its frequent events, along with the keys of its rare events."""
    indices = log_probs.index.get_indexer(keys)
    rare_positions = np.flatnonzero(indices < 0)
    rare_bounds = np.searchsorted(rare_positions, bounds)
    # Rare keys have index -1, which selects the appended 0.
    sums = ragged.segment_sums(np.append(log_probs.to_numpy(), 0)[indices], bounds)
    columns = [
        np.diff(bounds),
        np.diff(bounds - rare_bounds),
        sums,
        ragged.to_arrow(keys[rare_positions], rare_bounds),
    ]
    return pa.StructArray.from_arrays(columns, _PARTIAL_SCORE_SCHEMA.names)
