"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, TACL 2014).

Per-language word likelihoods are computed from byte n-grams. Each text is modeled as words drawn from a mixture of
languages, with proportions estimated by expectation-maximization (EM). Languages are selected greedily in descending
order of share, and each is added only if its log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendscope.llm import ragged
from spendscope.llm.frames import (
    SLICE_BYTES,
    PassthroughColumns,
    Columns,
    map_partitions,
    apply_arrow_udf,
    slice_batches,
)
from spendscope.llm.words import ALPHANUMERIC, Words, text_bytes
from spendscope.plans.parameters import collect_parameters
from spendscope.schemas import DOUBLE, LONG, TEXT, make_schema

UNDETERMINED = "und"

# The model has NUM_FEATURES hashed n-gram features per language (256 KiB), regardless of corpus size.
NUM_FEATURES = 2**16
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (1, 2, 3, 4)
_SMOOTHING = 0.5
# Names and loanwords occur in any language, so this floor limits how much a single word can penalize a language.
_MIN_WORD_LIKELIHOOD_RATIO = 1e-3
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3

_MIXTURE_SCHEMA = make_schema(languages=ArrayType(make_schema(lang=TEXT, share=DOUBLE)))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte n-grams, with one row per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from n-gram counts of the full ``text`` per ``lang``, skipping rows where either is null.

    ``max_languages`` caps the size of the model, which is broadcast. Exceeding it raises an error.
    """
    training_df = labelled_df.select(F.col("lang").cast(TEXT), "text").dropna()
    labels = collect_parameters(
        training_df.select("lang").distinct(), "languages", max_languages
    )
    languages = sorted(row.lang for row in labels)
    num_cells = len(languages) * NUM_FEATURES

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros((len(languages), NUM_FEATURES))
        for batch in slice_batches(batches):
            for language in batch["lang"].unique():
                word_ids, vocabulary = _split_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ).encode()
                word_counts = np.bincount(word_ids, minlength=len(vocabulary))
                for features, bounds in _hash_ngrams(vocabulary):
                    weights = np.repeat(word_counts, np.diff(bounds))
                    totals[languages.index(language.as_py())] += np.bincount(
                        features, weights, NUM_FEATURES
                    )
        nonzero_cells = np.flatnonzero(totals)
        yield {"cell": nonzero_cells, "n": totals.flat[nonzero_cells].astype(np.int64)}

    cell_counts = (
        map_partitions(training_df, count_ngrams, make_schema(cell=LONG, n=LONG))
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = (
        np.bincount(
            cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy(), num_cells
        ).reshape(-1, NUM_FEATURES)
        + _SMOOTHING
    )
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add the detected ``languages``, each with its ``share``, and the top one as ``lang_pred`` and ``score``.

    Uses the full ``text`` and no other column. Each language after the first must improve the log-likelihood by more
    than ``penalty`` times the log of the word count. Ties are broken by language name. Texts that are null or have no
    letters get ``und``, a score of 0 and an empty list, as do all texts if the model has no languages.
    """
    language_names = pa.array(model.languages, pa.string())
    broadcast_log_probs = docs_df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify_batch(batch: pa.RecordBatch) -> Columns:
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
        )
        shares = np.zeros((len(batch), len(language_names)))
        if len(language_names) and len(rows_with_letters):
            words = _split_words(batch["text"].take(rows_with_letters))
            shares[rows_with_letters] = select_mixtures(
                _word_likelihoods(words, broadcast_log_probs.value),
                words.bounds,
                penalty,
            ).T
        text_indices, lang_indices = np.nonzero(shares)
        lang_indices = lang_indices[
            np.lexsort((-shares[text_indices, lang_indices], text_indices))
        ]
        entries = pa.StructArray.from_arrays(
            [language_names.take(lang_indices), shares[text_indices, lang_indices]],
            ["lang", "share"],
        )
        return {
            "languages": ragged.to_arrow(
                entries, ragged.bounds_from_lengths(np.count_nonzero(shares, axis=1))
            )
        }

    passthrough = PassthroughColumns(docs_df, "text")
    # Memory use per slice is proportional to the number of words times the number of languages.
    mixture = apply_arrow_udf(
        identify_batch,
        _MIXTURE_SCHEMA,
        max_bytes=8 * SLICE_BYTES // max(len(language_names), 8),
    )
    top_language = F.get("mixture.languages", 0)
    return passthrough.restore(
        passthrough.rows.withColumn("mixture", mixture),
        lang_pred=F.coalesce(top_language["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(top_language["share"], F.lit(0.0)),
        languages=F.col("mixture.languages"),
    )


def select_mixtures(
    likelihoods: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each text's languages, returning (languages, texts) proportions from (languages, words) likelihoods."""
    word_counts = np.diff(bounds)
    text_indices = np.arange(len(bounds) - 1)
    full_mixture = estimate_proportions(
        likelihoods, bounds, np.ones((len(likelihoods), len(text_indices)))
    )
    ranking = np.argsort(-full_mixture, axis=0, kind="stable")
    shares = np.zeros_like(full_mixture)
    shares[ranking[0], text_indices] = 1
    loglik, max_loglik = (
        _log_likelihood(likelihoods, bounds, mixture)
        for mixture in (shares, full_mixture)
    )
    min_gain = penalty * np.log(word_counts + 1)
    for candidate in ranking[1:]:
        # Skip texts where even using all languages would not gain enough to exceed the penalty for one more.
        text_indices = np.flatnonzero(max_loglik - loglik > min_gain)
        if not len(text_indices):
            break
        active_inputs = _select_texts(likelihoods, bounds, text_indices)
        initial_weights = shares[:, text_indices]
        initial_weights[candidate[text_indices], np.arange(len(text_indices))] = (
            full_mixture[candidate[text_indices], text_indices]
        )
        trial_shares = estimate_proportions(*active_inputs, initial_weights)
        trial_loglik = _log_likelihood(*active_inputs, trial_shares)
        accepted = trial_loglik - loglik[text_indices] > min_gain[text_indices]
        shares[:, text_indices[accepted]], loglik[text_indices[accepted]] = (
            trial_shares[:, accepted],
            trial_loglik[accepted],
        )
    return shares


def estimate_proportions(
    likelihoods: np.ndarray, bounds: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Estimate proportions by EM over languages with a nonzero initial weight, checking convergence per text."""
    shares = initial_weights / initial_weights.sum(axis=0)
    text_indices = np.arange(len(bounds) - 1)
    for _ in range(_MAX_ITERATIONS):
        joint = likelihoods * np.repeat(
            shares[:, text_indices].astype(likelihoods.dtype), np.diff(bounds), axis=1
        )
        expected_counts = ragged.segment_sums(joint / joint.sum(axis=0), bounds).astype(
            float
        )
        updated_shares = expected_counts / expected_counts.sum(axis=0)
        unconverged = np.flatnonzero(
            np.abs(updated_shares - shares[:, text_indices]).max(axis=0) > _TOLERANCE
        )
        shares[:, text_indices] = updated_shares
        if not len(unconverged):
            break
        if len(unconverged) < len(text_indices):
            text_indices, (likelihoods, bounds) = text_indices[
                unconverged
            ], _select_texts(likelihoods, bounds, unconverged)
    return shares


def _select_texts(
    likelihoods: np.ndarray, bounds: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(bounds)[text_indices]
    return likelihoods.take(
        ragged.concat_ranges(bounds[text_indices], word_counts), axis=1
    ), ragged.bounds_from_lengths(word_counts)


def _log_likelihood(
    likelihoods: np.ndarray, bounds: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    return ragged.segment_sums(
        np.log((likelihoods * np.repeat(shares, np.diff(bounds), axis=1)).sum(axis=0)),
        bounds,
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature indices and per-word bounds for each n-gram order, padding words with a space on both sides."""
    data, byte_bounds = text_bytes(vocabulary, b" ", b" ")
    ngrams = np.zeros(len(data), np.uint32)
    for order in _NGRAM_ORDERS:
        next_bytes = data[order - 1 :]
        ngrams = (ngrams[: len(next_bytes)] << 8) | next_bytes
        starts, bounds = ragged.sliding_windows(byte_bounds, order)
        # Fibonacci hashing: multiply by 2 ** 32 divided by the golden ratio and keep the top bits.
        yield ngrams[starts] * np.uint32(0x9E3779B1) // (2**32 // NUM_FEATURES), bounds


def _word_likelihoods(words: Words, log_probabilities: np.ndarray) -> np.ndarray:
    """Compute per-language word likelihoods relative to the most likely language, averaging over n-gram orders."""
    word_ids, vocabulary = words.encode()
    logliks = sum(
        ragged.segment_sums(log_probabilities.take(features, axis=1), bounds)
        for features, bounds in _hash_ngrams(vocabulary)
    )
    likelihood_ratios = np.exp((logliks - logliks.max(axis=0)) / len(_NGRAM_ORDERS))
    return (likelihood_ratios + _MIN_WORD_LIKELIHOOD_RATIO).take(word_ids, axis=1)
