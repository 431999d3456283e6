import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm.substring_dedup import remove_repeated_spans, route_passages
from spendscope.llm.suffix_automaton import CHUNK_WINDOWS, SuffixAutomaton
from tests import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    expand_spans,
    generate_words,
    get_ngrams,
    split_words,
    with_clashing_columns,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.integers(1, 8))
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_match_brute_force(passages, query_words, max_length):
    first_occurrences = {}
    for doc_id, words in enumerate(passages):
        for end in range(len(words)):
            for start in range(end + 1):
                first_occurrences.setdefault(
                    tuple(words[start : end + 1]), (doc_id, 100 + end)
                )
    automaton = SuffixAutomaton.build(
        reversed([((doc_id, 100), words) for doc_id, words in enumerate(passages)])
    )
    for end, (length, first_end) in enumerate(
        automaton.matching_statistics(query_words, max_length), start=1
    ):
        match_lengths = [
            size
            for size in range(1, min(max_length, end) + 1)
            if tuple(query_words[end - size : end]) in first_occurrences
        ]
        assert length == max(match_lengths, default=0)
        assert (
            not length
            or automaton.place_of(first_end)
            == first_occurrences[tuple(query_words[end - length : end])]
        )


@given(st.lists(WORD_LISTS, max_size=4), st.integers(1, 5), st.integers(1, 6))
@settings(deadline=None, database=None, max_examples=300)
def test_skipping_indexed_chunks_preserves_first_occurrences(
    passages, width, chunk_windows
):
    keyed_passages = [((doc_id, 0), words) for doc_id, words in enumerate(passages)]
    automaton = SuffixAutomaton.of_windows(keyed_passages, width, chunk_windows)
    first_occurrences = {}
    for doc_id, words in enumerate(passages):
        matches = list(automaton.matching_statistics(words, width))
        for end, ngram in enumerate(get_ngrams(words, width), start=width - 1):
            length, first_end = matches[end]
            assert length == width and automaton.place_of(
                first_end
            ) == first_occurrences.setdefault(ngram, (doc_id, end))


def test_repetitive_text_builds_small_automaton(spark):
    passage = " ".join(generate_words(2, 50))
    text = " ".join([passage] * 4000)
    assert (
        len(SuffixAutomaton.of_windows([((0, 0), text.encode().split())], 20).moves)
        < 3 * CHUNK_WINDOWS
    )
    (cleaned,) = collect_sorted_by_id(
        remove_repeated_spans(make_documents_df(spark, [text]))
    )
    assert cleaned["text"].strip() == passage and cleaned["removed_spans"] == [
        {"start": 50, "end": 200_000}
    ]


def deduplicate_by_brute_force(texts, width):
    seen = set()
    for text in texts:
        removed_positions = set()
        for start, ngram in enumerate(get_ngrams(split_words(text), width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        yield sorted(removed_positions)


@pytest.mark.parametrize(
    ("width", "broadcast_bytes", "plans"),
    [
        (12, 2**20, {}),
        (12, 1500, {}),
        (9, 0, support.LARGE_DATA_SETTINGS),
        (1, 2**20, {}),
    ],
    ids=[
        "all shards broadcast",
        "some broadcast",
        "none broadcast and all salted",
        "single words",
    ],
)
def test_span_dedup_matches_brute_force_for_any_plan(
    spark, width, broadcast_bytes, plans
):
    rng = random.Random(width)
    texts = [
        rng.choice(" \n").join(rng.choices("ab", k=rng.randint(0, 60)))
        for _ in range(120)
    ]
    with support.settings(spark, plans):
        cleaned = collect_sorted_by_id(
            remove_repeated_spans(
                make_documents_df(spark, texts), width, 300, broadcast_bytes
            )
        )
    expected = list(deduplicate_by_brute_force(texts, width))
    assert [expand_spans(row["removed_spans"]) for row in cleaned] == expected
    for row, text, removed_positions in zip(cleaned, texts, expected):
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]


def test_long_duplicate_text_is_matched_in_chunks(spark):
    words = [f"w{index}" for index in range(20_000)]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words,
            ["a", "new", "start", *words],
            words[4990:5030],
            words[::-1],
        )
    ]
    docs_df = make_documents_df(spark, texts)
    routed = route_passages(
        docs_df.selectExpr("doc_id", "0L AS start", "binary(text) AS text"), 20, 7, 1000
    ).collect()
    assert {row.part for row in routed} == set(range(20)) and max(
        len(row.text.split()) for row in routed
    ) < 1100
    cleaned = collect_sorted_by_id(
        remove_repeated_spans(docs_df, shard_bytes=8000, broadcast_bytes=20_000)
    )
    assert [expand_spans(row["removed_spans"]) for row in cleaned] == list(
        deduplicate_by_brute_force(texts, 20)
    )


def test_handles_null_ids_duplicate_rows_and_long_text(spark):
    passage = " ".join(generate_words(1, 20))
    long_text = " ".join(f"w{index}" for index in range(400_000))
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"{long_text} {passage}\tend"),
        (3, None),
        *[(4, passage)] * 2,
    ]
    cleaned = collect_sorted_by_id(
        remove_repeated_spans(
            with_clashing_columns(support.make_df(spark, rows, DOCUMENT_SCHEMA))
        )
    )
    assert [row["n_removed"] for row in cleaned] == [0, 0, 0, 20, 0, 20, 20]
    assert [row["text"] for row in cleaned] == [
        passage,
        passage,
        passage,
        f"{long_text} \tend",
        None,
        "",
        "",
    ]
    assert preserves_clashing_columns(cleaned)


def test_texts_with_same_id_are_deduplicated_in_hash_order(spark, either_plan):
    rng = random.Random(3)
    texts = sorted(
        {" ".join(rng.choices("abc", k=rng.randint(0, 50))) for _ in range(60)}
    )
    docs_df = support.make_df(
        spark, [(index % 4, text) for index, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.selectExpr("*", "text AS original", "xxhash64(text) AS turn")
    cleaned = (
        remove_repeated_spans(docs_df, 8, 300, 600)
        .orderBy("doc_id", "turn")
        .toArrow()
        .to_pylist()
    )
    expected = list(deduplicate_by_brute_force([row["original"] for row in cleaned], 8))
    assert len(cleaned) == len(texts) and any(expected)
    assert [expand_spans(row["removed_spans"]) for row in cleaned] == expected
