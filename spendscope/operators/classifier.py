"""Multinomial naive Bayes text classifier with feature hashing.

The model is a table of counts, so training is a single aggregation across all targets and saving is
a Parquet write. Prediction avoids a shuffle by broadcasting sparse weights, one per observed pair of
feature and label. A model too large to broadcast is applied in multiple passes, one per block of
labels, with the same results.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.joins import max_broadcast_bytes
from spendscope.plans.storage import checkpoint, materialize
from spendscope.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from spendscope.sources import files
from spendscope.sources.tables import write_table

NUM_FEATURES = 2**18
SMOOTHING = 0.3

_BYTES_PER_WEIGHT = 16
_MIN_BLOCK_BYTES = 2**16
# Target number of scores and weights that a task processes per chunk.
_CELLS_PER_CHUNK = 2**21

# A target's best label so far, its log score, and the log-sum-exp of all label scores.
_PREDICTION_SCHEMA = make_schema(label=TEXT, score=DOUBLE, total=DOUBLE)

# Example counts per label and feature. The row with a null feature holds the label's total example count.
_COUNTS_SCHEMA = make_schema(target=TEXT, label=TEXT, feature=INT, count=LONG)


def text_terms(text: Column) -> Column:
    """Tokenize text into distinct lowercase words, plus a token for negative amounts. Null is treated as empty."""
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("$-"), F.lit(" MINUS ")
    )
    return F.array_except(F.split(normalized, r"\P{L}+"), F.lit([""]))


def purchase_terms(text_col: str, vendor_col: str, amount_col: str) -> Column:
    """Return the ``text_terms`` of a description, plus a vendor term and an amount magnitude term."""
    magnitude = (F.signum(amount_col) * F.log2(F.abs(amount_col) + 1.0)).cast(INT)
    extra_terms = [
        F.concat_ws(":", F.lit("VENDOR"), F.lower(vendor_col)),
        F.concat_ws(":", F.lit("AMOUNT"), magnitude),
    ]
    return F.concat(text_terms(F.col(text_col)), F.array(*extra_terms))


@dataclass(frozen=True)
class TextClassifier:
    """A trained model for one or more targets."""

    counts: DataFrame

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        write_table(self.counts, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        if files.get_completion_time_ms(spark, path) is None:
            raise FileNotFoundError(f"No saved classifier found at {path}")
        return cls(spark.read.schema(_COUNTS_SCHEMA).parquet(path))

    def predict(
        self,
        df: DataFrame,
        terms: Column,
        targets: Sequence[str],
        latency: str | None = None,
    ) -> DataFrame:
        """Add ``predicted_<target>`` and ``<target>_confidence`` (null and 0 if the target had no training labels).

        Ties resolve to the label that sorts first. ``latency`` names an optional column for milliseconds per row.
        """
        counts = self.counts.filter(F.col("target").isin(*targets))
        feature = F.col("feature")
        size_bytes = F.sum(
            _BYTES_PER_WEIGHT
            + F.when(feature.isNull(), F.octet_length("label")).otherwise(0)
        )
        summary = (
            counts.groupBy("target")
            .agg(size_bytes.alias("size"), F.collect_set(feature).alias("known"))
            .toArrow()
        )
        vocabularies = {
            target.as_py(): features.values.to_numpy()
            for target, features in zip(summary["target"], summary["known"])
        }
        block_bytes = max(max_broadcast_bytes(df.sparkSession), _MIN_BLOCK_BYTES)
        num_blocks = math.ceil((pc.sum(summary["size"]).as_py() or 1) / block_bytes)

        scored = df.withColumn("_features", F.transform(terms, _hash_term))
        for block in range(num_blocks):
            label_counts = _group_counts_by_label(
                counts.filter(F.pmod(F.xxhash64("label"), F.lit(num_blocks)) == block)
            )
            weights_by_target = {
                name: _build_label_weights(
                    label_counts.filter(pc.field("target") == name),
                    vocabularies.get(name),
                )
                for name in targets
            }
            predictions = _predict_labels(
                df.sparkSession, weights_by_target, F.col("_features")
            )
            if block:
                scored = materialize(scored).withColumn("_later", predictions)
                predictions = _merge_block_predictions(
                    F.col("_verdicts"), F.col("_later"), targets
                )
            scored = scored.withColumn("_verdicts", predictions).drop("_later")

        output_cols = {}
        for target in targets:
            prediction = F.col("_verdicts")[target]
            confidence = F.when(
                prediction.label.isNotNull(), F.exp(prediction.score - prediction.total)
            ).otherwise(0.0)
            output_cols |= {
                f"predicted_{target}": prediction.label,
                f"{target}_confidence": confidence,
            }
        if latency:
            output_cols[latency] = F.col("_verdicts._milliseconds")
        return scored.withColumns(output_cols).drop("_features", "_verdicts")


def train_classifier(
    df: DataFrame, terms: Column, targets: Sequence[str]
) -> TextClassifier:
    """Train a classifier to predict each target column from ``terms``. Null labels are skipped per target."""
    occurrences = df.select(
        *targets, F.explode(F.array_append(terms, F.lit(None))).alias("term")
    )
    feature = F.when(F.col("term").isNotNull(), _hash_term(F.col("term"))).alias(
        "feature"
    )
    counts = (
        occurrences.groupBy(*targets, feature)
        .count()
        .unpivot(["feature", "count"], list(targets), "target", "label")
        .dropna(subset=["label"])
        .groupBy("target", "label", "feature")
        .agg(F.sum("count").alias("count"))
    )
    return TextClassifier(checkpoint(counts))


def _hash_term(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(NUM_FEATURES))


def _group_counts_by_label(counts: DataFrame) -> pa.Table:
    """Collect one row per target and label, with its example count (``examples``) and feature counts (``seen``)."""
    feature = F.col("feature")
    label_counts = counts.groupBy("target", "label").agg(
        F.sum(F.when(feature.isNull(), F.col("count"))).alias("examples"),
        F.collect_list(F.when(feature.isNotNull(), F.struct("feature", "count"))).alias(
            "seen"
        ),
    )
    return label_counts.toArrow().sort_by("label")


def _build_label_weights(
    label_counts: pa.Table, vocabulary: np.ndarray | None
) -> dict | None:
    """Build sparse weights, indexed by feature, for a block of a target's labels. Return None if the block is empty.

    Every feature in the target's vocabulary adds the label's smoothed zero-count log probability (``floors``) to
    its score. Features observed with that label also add a weight from ``gains``. Out-of-vocabulary features
    are ignored.
    """
    if not label_counts.num_rows:
        return None
    feature_counts = label_counts["seen"].combine_chunks()
    features, counts = (
        field.to_numpy() for field in pc.list_flatten(feature_counts).flatten()
    )
    label_indices = pc.list_parent_indices(feature_counts).to_numpy()
    feature_order = np.argsort(features, kind="stable")
    smoothed_totals = np.bincount(
        label_indices, counts, label_counts.num_rows
    ) + SMOOTHING * max(len(vocabulary), 1)
    return {
        "labels": label_counts["label"].combine_chunks(),
        "priors": np.log(label_counts["examples"].to_numpy()),
        "floors": np.log(SMOOTHING / smoothed_totals),
        "is_known": np.bincount(vocabulary, minlength=NUM_FEATURES) > 0,
        "starts": np.searchsorted(
            features[feature_order], np.arange(NUM_FEATURES + 1)
        ).astype(np.int32),
        "label_of_gain": label_indices[feature_order].astype(np.int32),
        "gains": np.log1p(counts[feature_order] / SMOOTHING),
    }


def _predict_labels(
    spark: SparkSession, weights_by_target: dict[str, dict | None], features: Column
) -> Column:
    """Return a struct column with a ``_PREDICTION_SCHEMA`` field for each target, plus the per-row latency."""
    broadcast_weights = spark.sparkContext.broadcast(weights_by_target)
    schema = make_schema(
        **dict.fromkeys(weights_by_target, _PREDICTION_SCHEMA), _milliseconds=DOUBLE
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def predict_chunk(weights: dict, docs: pa.ListArray) -> pa.StructArray:
        feature_ids = docs.flatten().to_numpy()
        row_indices = pc.list_parent_indices(docs).to_numpy()
        num_labels = len(weights["labels"])
        offsets = weights["starts"][feature_ids]
        lengths = weights["starts"][feature_ids + 1] - weights["starts"][feature_ids]
        weight_indices = np.arange(lengths.sum()) + np.repeat(
            offsets - np.cumsum(lengths) + lengths, lengths
        )
        score_indices = (
            np.repeat(row_indices * num_labels, lengths)
            + weights["label_of_gain"][weight_indices]
        )
        scores = weights["priors"] + np.outer(
            np.bincount(row_indices, weights["is_known"][feature_ids], len(docs)),
            weights["floors"],
        )
        scores += np.bincount(
            score_indices, weights["gains"][weight_indices], scores.size
        ).reshape(scores.shape)
        max_scores = scores.max(axis=1)
        log_sum_exp = max_scores + np.log(
            np.exp(scores - max_scores[:, np.newaxis]).sum(axis=1)
        )
        return pa.StructArray.from_arrays(
            [weights["labels"].take(scores.argmax(axis=1)), max_scores, log_sum_exp],
            _PREDICTION_SCHEMA.names,
        )

    def predict_in_chunks(weights: dict | None, docs: pa.ListArray) -> pa.StructArray:
        if weights is None:
            min_scores = np.full(len(docs), np.finfo(float).min)
            return pa.StructArray.from_arrays(
                [pa.nulls(len(docs), pa.string()), min_scores, min_scores],
                _PREDICTION_SCHEMA.names,
            )
        cumulative_cells = np.cumsum(
            docs.value_lengths().fill_null(0).to_numpy() + 1
        ) * len(weights["labels"])
        chunk_starts = np.flatnonzero(
            np.diff(cumulative_cells // _CELLS_PER_CHUNK, prepend=-1)
        )
        return pa.concat_arrays(
            [
                predict_chunk(weights, docs[start:end])
                for start, end in pairwise([*chunk_starts, len(docs)])
            ]
        )

    def classify(docs: pa.Array) -> pa.Array:
        start_time = time.perf_counter()
        predictions = [
            predict_in_chunks(weights, docs)
            for weights in broadcast_weights.value.values()
        ]
        latency_ms = np.full(
            len(docs), (time.perf_counter() - start_time) * 1000 / len(docs)
        )
        return pa.StructArray.from_arrays([*predictions, latency_ms], schema.names)

    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for each struct field access.
    return F.arrow_udf(classify, schema).asNondeterministic()(features)


def _merge_block_predictions(
    previous: Column, current: Column, targets: Sequence[str]
) -> Column:
    """Merge the predictions from two label blocks, keeping the highest-scoring label for each target."""

    def merge(left: Column, right: Column) -> Column:
        prefer_right = (right.score > left.score) | (
            (right.score == left.score) & (right.label < left.label)
        )
        log_sum_exp = F.greatest(left.total, right.total) + F.log1p(
            F.exp(-F.abs(left.total - right.total))
        )
        return (
            F.when(prefer_right, right).otherwise(left).withField("total", log_sum_exp)
        )

    latency_ms = (previous["_milliseconds"] + current["_milliseconds"]).alias(
        "_milliseconds"
    )
    return F.struct(
        *[merge(previous[target], current[target]).alias(target) for target in targets],
        latency_ms,
    )
