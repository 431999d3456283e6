import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from spendscope.llm import jobs
from spendscope.llm.jaccard import JaccardJoin
from spendscope.llm.shingles import profile_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    get_ngrams,
    split_words,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, settings


def generate_near_duplicates(seed, count):
    """Generate texts by single-word edits of earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(i, size) for i, size in enumerate([1, 2, 3, 12, 30, 30, 70])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng.random(), rng.randint(0, 1)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([str.upper, str.lower])(" ".join(words)) for words in texts]


def find_similar_pairs(texts, width, threshold):
    tokenized_texts = [split_words(ascii_lower(text)) for text in texts]
    shingles = {
        doc_id: set(get_ngrams(words, min(width, len(words))))
        for doc_id, words in enumerate(tokenized_texts)
        if words
    }
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    }
    return {
        pair
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("width", "threshold", "plans"), [(3, 0.8, {}), (2, 0.6, LARGE_DATA_SETTINGS)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, plans):
    texts = generate_near_duplicates(width, 250)
    with settings(spark, plans):
        join = JaccardJoin(
            make_documents_df(spark, texts), width, threshold, block_documents=4
        )
        link_counts = collect_sorted_by_id(join.link_counts())
        links = join.links().collect()
        components = collect_sorted_by_id(join.components())

    pairs = find_similar_pairs(texts, width, threshold)
    class_ids = [row["class_id"] for row in link_counts]
    expected_links = {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in pairs
        if class_ids[a] != class_ids[b]
    }
    assert sorted((link.a, link.b) for link in links) == sorted(expected_links)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    assert [row["n_links"] for row in link_counts] == [
        degrees[doc_id] for doc_id in range(len(texts))
    ]
    expected_labels = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((expected_labels[a], expected_labels[b]))
        expected_labels = [low if label == high else label for label in expected_labels]
    assert [row["component_id"] for row in components] == expected_labels


def test_each_prefix_ordering_prunes_candidates_without_false_negatives(spark):
    texts = generate_near_duplicates(5, 250)
    profiles = collect_sorted_by_id(
        profile_documents(make_documents_df(spark, texts), 3, Fraction(4, 5), orders=3)
    )
    prefixes = [
        [set(tokens) for tokens in (row["prefix"], *row["other_prefixes"])]
        for row in profiles
    ]
    candidates = [set(combinations(range(len(texts)), 2))]
    for order in range(3):
        candidates.append(
            {
                (a, b)
                for a, b in candidates[-1]
                if prefixes[a][order] & prefixes[b][order]
            }
        )
    assert (
        candidates[1]
        > candidates[2]
        > candidates[3]
        >= find_similar_pairs(texts, 3, 0.8)
    )


def test_join_handles_exact_threshold_edge_cases_and_long_texts(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 10),
        make_range_text(0, 9),
        make_range_text(2, 10),
        None,
        "",
        make_range_text(100, 100_100),
        make_range_text(101, 100_101),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[0])]
    join = JaccardJoin(
        with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        shingle_words=1,
        threshold=0.9,
    )
    actual = [tuple(row.values()) for row in collect_sorted_by_id(join.components())]
    assert actual == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 8, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 100_000, 5),
        (6, 100_000, 5),
    ]


def test_duplicate_ids_resolve_to_lexicographic_max_text(spark):
    max_text = " ".join(["z", *generate_words(1, 40)])
    other_text = " ".join(["a", *generate_words(2, 80)])
    rows = [
        (1, max_text),
        (1, other_text),
        (1, None),
        (2, other_text),
        (3, f"{max_text} more"),
    ]
    actual = [
        tuple(row.values())
        for row in collect_sorted_by_id(
            JaccardJoin(make_df(spark, rows, DOCUMENT_SCHEMA)).components()
        )
    ]
    assert actual == [(1, 37, 1), (2, 77, 2), (3, 38, 1)]


def test_join_job_writes_class_links_and_includes_duplicates_in_counts(spark, tmp_path):
    text = " ".join(generate_words(1, 60))
    make_documents_df(
        spark, [text, text, text, f"{text} more", None, None]
    ).write.parquet(str(tmp_path / "docs"))
    jobs.join_similar(spark, str(tmp_path / "docs"), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "links")).collect() == [
        (0, 3, 56, 57)
    ]
    link_counts = collect_sorted_by_id(
        spark.read.parquet(str(tmp_path / "out" / "documents"))
    )
    assert [(row["class_id"], row["n_links"]) for row in link_counts] == [
        (0, 3),
        (0, 3),
        (0, 3),
        (3, 3),
        (4, 0),
        (5, 0),
    ]
