import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from spendscope.llm import queries, robust
from spendscope.llm.quality import evaluate_quality, with_text_stats
from spendscope.schemas import DOUBLE, LONG, TEXT, make_schema
from tests.llm.support import (
    DOCUMENT_ROW_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_clashing_columns,
    format_paragraphs,
    generate_words,
    get_ngrams,
    split_words,
    with_clashing_columns,
)
from tests.support import make_df, run_sql

COVARIANCE = np.array([[1.0, 0.8], [0.8, 2.0]])


def sample_contaminated_normal(num_inliers, num_outliers):
    rng = np.random.default_rng(num_inliers)
    return np.vstack(
        [
            rng.multivariate_normal([3, -1], COVARIANCE, num_inliers),
            rng.normal(30, 1, (num_outliers, 2)),
        ]
    )


def test_chi_square_quantiles_approximate_reference_values():
    assert [robust.chi_square_quantile(p, 8) for p in (0.5, 0.975)] == pytest.approx(
        [7.344, 17.535], rel=0.005
    )


def test_mcd_center_is_robust_to_25_percent_outliers():
    estimate = robust.fast_mcd(
        sample_contaminated_normal(600, 200), 1e-6 * np.eye(2), support=0.7
    )
    assert estimate["center"] == pytest.approx([3, -1], abs=0.15)


def test_large_group_estimate_matches_full_fit_despite_biased_sample(
    spark, either_plan
):
    groups = {
        "large": sample_contaminated_normal(20_000, 0),
        "small": sample_contaminated_normal(300, 60),
    }
    # Derive the sampling key ("ticket") from the first coordinate to bias the large group's sample.
    rows = [
        (name, point.tolist(), int(1000 * point[0]))
        for name, points in groups.items()
        for point in points
    ]
    points_df = make_df(
        spark, rows, make_schema(group=TEXT, point=ArrayType(DOUBLE), ticket=LONG)
    )
    estimates = {
        row.group: row
        for row in robust.fit_robust_estimates(points_df, [0.001, 0.001], 0.7).collect()
    }
    for name, group_points in groups.items():
        expected = robust.fast_mcd(group_points, 1e-6 * np.eye(2), 0.7)
        assert estimates[name].center == pytest.approx(expected["center"], abs=0.15)
        assert estimates[name].log_det == pytest.approx(expected["log_det"], abs=0.02)
    whitening = np.reshape(estimates["large"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(COVARIANCE, abs=0.15)


def test_quality_is_evaluated_per_source_with_language_fallback(spark):
    def make_prose(seed):
        return format_paragraphs(generate_words(seed, 100 + seed))

    def make_tabular_text(seed):
        return make_prose(seed).replace(" ", "|| ")

    baseline_rows = [(make_prose(seed), "en", "web") for seed in range(200)] + [
        (make_tabular_text(seed), "en", None) for seed in range(60)
    ]
    cases = {
        (make_tabular_text(500), "en", "web"): False,
        (make_prose(501).upper(), "en", "web"): False,
        (make_tabular_text(502), "en", None): True,
        (make_prose(503), "en", "rare source"): True,
        (make_tabular_text(504), "en", "rare source"): False,
        (make_prose(20_000), None, None): True,
        ("again and " * 100, "en", "web"): False,
        **{(text, "en", "web"): False for text in EDGE_CASE_TEXTS},
    }
    rows = [(None, *row, None) for row in baseline_rows] + [
        (doc_id, *row, None) for doc_id, row in enumerate(cases)
    ] * 2
    results = collect_sorted_by_id(
        evaluate_quality(
            with_text_stats(
                with_clashing_columns(make_df(spark, rows, DOCUMENT_ROW_SCHEMA))
            )
        )
    )
    assert [row["kept"] for row in results] == [True] * len(baseline_rows) + [
        is_kept for is_kept in cases.values() for _ in range(2)
    ]
    assert preserves_clashing_columns(results)
    assert all(
        row["n_upper"] == sum(map(string.ascii_uppercase.count, row["text"] or ""))
        for row in results
    )


@pytest.mark.parametrize(
    "copied_to",
    [
        ["web"] * 55,
        ["web"] * 1500,
        ["mirror"] * 55,
        [f"mirror {index}" for index in range(55)],
    ],
    ids=[
        "a third of a source",
        "most of a source",
        "all of a source",
        "one each in many sources",
    ],
)
def test_duplicated_outliers_are_rejected_without_masking_other_outliers(
    spark, copied_to
):
    clean_texts = [
        format_paragraphs(generate_words(seed, 100 + seed)) for seed in range(100)
    ]
    # Synthetic low-quality text: prose with symbols inserted between words.
    noisy_texts = [
        format_paragraphs(generate_words(seed, seed)).replace(" ", "|| ")
        for seed in range(150, 160)
    ]
    docs = [(text, "web") for text in clean_texts + noisy_texts] + [
        (noisy_texts[0], source) for source in copied_to
    ]
    rows = [
        (doc_id, text, "en", source, None) for doc_id, (text, source) in enumerate(docs)
    ]
    results = collect_sorted_by_id(
        evaluate_quality(with_text_stats(make_df(spark, rows, DOCUMENT_ROW_SCHEMA)))
    )
    assert [row["kept"] for row in results] == [True] * len(clean_texts) + [False] * (
        len(noisy_texts) + len(copied_to)
    )


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = get_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map("#*$%&|<>".count, text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_text_stats_match_reference_counts(spark, corpus):
    docs = collect_sorted_by_id(queries.load(spark, corpus))
    verdicts = collect_sorted_by_id(queries.quality_verdicts(spark, corpus))
    for doc, verdict in zip(docs, verdicts, strict=True):
        assert verdict.items() >= compute_reference_counts(doc["text"]).items()
        assert (
            verdict["distance"] is not None or verdict["kept"] != verdict["base_failed"]
        )


def test_verdicts_agree_with_ground_truth_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in run_sql(data_dir, "FROM labels").to_pylist()
    }
    verdicts = collect_sorted_by_id(
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    )
    retention_rates = [
        np.mean([row["kept"] for row in verdicts if labels.get(row["doc_id"]) == label])
        for label in (0, 1)
    ]
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.98
