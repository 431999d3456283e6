import zlib

import numpy as np
import pytest

from spendscope.llm import queries
from spendscope.llm.language_id import (
    estimate_proportions,
    identify_languages,
    train_language_model,
)
from spendscope.schemas import TEXT, make_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "tor", "mi", "an"),
    "bb": ("sch", "ün", "ge", "berg"),
    "cc": ("да", "ни", "ко", "ст"),
}
LABELLED_TEXT_SCHEMA = make_schema(lang=TEXT, text=TEXT)


def generate_multilingual_text(seed, **counts):
    return " ".join(
        word
        for lang, count in counts.items()
        for word in generate_words(seed, count, SYLLABLES[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_multilingual_text(seed, **{lang: 300}))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return train_language_model(
        make_df(
            spark, [*rows, (None, "unlabelled"), ("dd", None)], LABELLED_TEXT_SCHEMA
        )
    )


def test_estimated_proportions_maximize_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 400)) ** 3
    grid = np.linspace(0, 1, 1001)[:, np.newaxis]
    expected = grid[
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1])
        .sum(axis=1)
        .argmax(),
        0,
    ]
    assert estimate_proportions(likelihoods, np.array([0, 400]), np.ones((2, 1)))[
        0, 0
    ] == pytest.approx(expected, abs=0.01)


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    word_counts = [
        {"bb": 80},
        {"aa": 140, "cc": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"aa": 200, "bb": 1},
    ]
    predictions = collect_sorted_by_id(
        identify_languages(
            make_documents_df(
                spark,
                [generate_multilingual_text(99, **counts) for counts in word_counts],
            ),
            model,
        )
    )
    shares = [
        {entry["lang"]: entry["share"] for entry in row["languages"]}
        for row in predictions
    ]
    expected = [
        {"bb": 1},
        {"aa": 0.7, "cc": 0.3},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
        {"aa": 1},
    ]
    assert shares == [pytest.approx(mixture, abs=0.02) for mixture in expected]
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [
        next(iter(doc_shares.items())) for doc_shares in shares
    ]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rows = [
        (None, "kator"),
        (1, generate_multilingual_text(1, aa=150_000, bb=250_000)),
        (2, None),
        (3, ""),
        (4, "12 😀 !"),
    ]
    rows += [(5, "да")] * 2
    predictions = collect_sorted_by_id(
        identify_languages(
            with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA, partitions=1)),
            model,
        )
    )
    assert [row["lang_pred"] for row in predictions] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
        "cc",
        "cc",
    ]
    assert [row["score"] for row in predictions][2:5] == [0, 0, 0]
    assert preserves_clashing_columns(predictions)


def test_handles_ties_empty_training_set_and_language_limit(spark):
    def train_and_predict(rows):
        trained_model = train_language_model(
            make_df(spark, rows, LABELLED_TEXT_SCHEMA), max_languages=2
        )
        return (
            identify_languages(make_documents_df(spark, ["same"]), trained_model)
            .first()
            .lang_pred
        )

    assert (
        train_and_predict([("z", "same"), ("y", "same")]),
        train_and_predict([]),
    ) == ("y", "und")
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_and_predict([(lang, "") for lang in "xyz"])


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = collect_sorted_by_id(queries.load(spark, data_dir))
    predictions = collect_sorted_by_id(queries.predicted_languages(spark, data_dir))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in docs
    ]
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for doc, row in zip(docs, predictions)
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.predicted_languages(spark, empty_corpus).collect() == []
