import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENT_ROW_SCHEMA,
    EDGE_CASE_TEXTS,
    format_paragraphs,
    generate_words,
)
from tests.support import write_parquet


def write_corpus(output_dir, texts, benchmark_items):
    rows = [
        (3 * i - 7, text, "en" if i % 5 else None, None, None)
        for i, text in enumerate(texts)
    ]
    write_parquet(output_dir / "documents.parquet", rows, DOCUMENT_ROW_SCHEMA)
    write_parquet(output_dir / "benchmark.parquet", benchmark_items, BENCHMARK_SCHEMA)
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus of duplicated edge cases, twelve exact duplicates, a near duplicate and one repeated word."""
    words = generate_words(1, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[format_paragraphs(words)] * 12,
        format_paragraphs(words).upper() + " more",
        "la " * 300,
    ]
    benchmark_items = [
        (10, " ".join(words[5:20])),
        (9, "ONE!"),
        (9, "àé"),
        (11, None),
        (12, "?"),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), texts, benchmark_items)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
