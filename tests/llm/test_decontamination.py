import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm.decontamination import decontaminate
from spendscope.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    expand_spans,
    get_ngrams,
    with_clashing_columns,
)
from tests.support import make_df

SYMBOL_LISTS = st.lists(st.integers(1, 4), max_size=150)


@given(SYMBOL_LISTS)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(
    SYMBOL_LISTS,
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
    st.integers(1, 20),
)
@settings(deadline=None, database=None, max_examples=300)
def test_fm_index_matches_brute_force_search(symbols, pattern, sample_rate):
    index = FMIndex(np.array(symbols, int), sample_rate)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start, ngram in enumerate(get_ngrams(symbols, len(pattern)))
        if ngram == tuple(pattern)
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 200, "block_bytes": 100}],
    ids=["whole", "shards and blocks"],
)
def test_decontaminate_matches_brute_force_with_and_without_sharding(spark, sizes):
    rng = random.Random(3)
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(60)]
    items = {
        item_id: rng.choices("abcde", k=rng.randint(3, 9)) for item_id in range(5, 25)
    }
    benchmark_df = make_df(
        spark,
        [(item_id, "-".join(words).upper()) for item_id, words in items.items()],
        BENCHMARK_SCHEMA,
    )
    results = collect_sorted_by_id(
        decontaminate(
            make_documents_df(spark, map(" ".join, texts)),
            benchmark_df,
            window_words=4,
            **sizes,
        )
    )
    for row, words in zip(results, texts, strict=True):
        hits = [
            (str(item_id), start + offset)
            for item_id, item in items.items()
            for start, ngram in enumerate(get_ngrams(words, min(len(item), 4)))
            if ngram in get_ngrams(item, len(ngram))
            for offset in range(len(ngram))
        ]
        hit_positions = sorted({position for _, position in hits})
        assert (expand_spans(row["hit_spans"]), row["n_hit"]) == (
            hit_positions,
            len(hit_positions),
        )
        assert row["item_ids"] == sorted({item_id for item_id, _ in hits})
        assert row["text"].split() == [
            word for position, word in enumerate(words) if position not in hit_positions
        ]


def test_decontaminate_handles_edge_cases_and_match_at_end_of_long_text(spark):
    long_prefix = "la " * 200_000
    rows = [(None, "No id"), (1, "ends with secret"), (2, "answer first"), (3, None)]
    rows += [(4, f"{long_prefix}Secret, answer!")] * 2
    benchmark_df = make_df(
        spark,
        [
            (7, "secret answer"),
            (7, "secret answer"),
            (None, "no id"),
            (8, None),
            (9, ""),
        ],
        BENCHMARK_SCHEMA,
    )
    results = collect_sorted_by_id(
        decontaminate(
            with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA, partitions=1)),
            benchmark_df,
        )
    )
    assert [row["text"] for row in results] == [
        "",
        "ends with secret",
        "answer first",
        None,
        f"{long_prefix}!",
        f"{long_prefix}!",
    ]
    assert [row["item_ids"] for row in results] == [[], [], [], [], ["7"], ["7"]]
    assert [row["contaminated"] for row in results] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert preserves_clashing_columns(results)
