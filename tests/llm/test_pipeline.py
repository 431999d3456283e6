import pytest

import corpus_pipeline
from spendscope.llm import stages
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENT_ROW_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_clashing_columns,
    format_paragraphs,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df, write_parquet


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = [format_paragraphs(generate_words(seed, 200)) for seed in range(80)]
    question = " ".join(generate_words(900, 15))
    texts = {
        doc_id: text + ("\nSubscribe now" if doc_id % 5 == 2 else "")
        for doc_id, text in enumerate(clean_texts)
    }
    texts |= {
        100: "too short",
        101: format_paragraphs(generate_words(101, 200)).replace(" ", "### "),
    }
    texts |= dict.fromkeys(range(200, 210), clean_texts[0])
    texts |= {300: clean_texts[1].replace(" ", " edited ", 1), 301: clean_texts[3]}
    texts |= {400: f"{format_paragraphs(generate_words(400, 200))}\n{question}"}
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENT_ROW_SCHEMA)
    write_parquet(tmp_path / "benchmark.parquet", [(1, question)], BENCHMARK_SCHEMA)

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    remaining_ids = set(texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, set(range(200, 210)), {300, 301}, {400}]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / "out" / stage_name)),
            remaining_ids - removed_ids,
        )
        assert (
            stage_df.schema == DOCUMENT_ROW_SCHEMA
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    expected = [
        texts[2] if doc_id == 2 else text for doc_id, text in enumerate(clean_texts)
    ]
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(stage_df)
    ] == [(text, len(text)) for text in expected]
    assert {row.doc_id for row in pieces_df.collect()} == remaining_ids


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (stages.drop_low_quality, [None, 50, 50]),
        (stages.drop_shared_lines, [None, *range(8), 50, 50]),
        (stages.drop_near_duplicates, [None, *range(8), 50, 50]),
        (stages.drop_contaminated, [None, 0, 1, 2, 3, 6, 7, 50, 50]),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_columns(
    spark, odd_corpus, stage, kept_ids
):
    long_text = format_paragraphs(generate_words(7, 30_000))
    rows = [
        (*row, None, None, None)
        for row in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, long_text),
            (50, long_text),
            (50, long_text),
        ]
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_ROW_SCHEMA))
    docs_df = docs_df.selectExpr(
        "*", *[f"'mine' AS {name}" for name in ("kept", "n_dropped", "contaminated")]
    )
    result_df = stage(spark, docs_df, odd_corpus)
    result_rows = collect_sorted_by_id(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and [row["doc_id"] for row in result_rows] == kept_ids
    )
    assert preserves_clashing_columns(result_rows)


def test_pack_stage_handles_edge_cases(spark, odd_corpus):
    rows = [(*row, None, None, None) for row in [(None, None), (1, ""), (1, "")]]
    pieces = collect_sorted_by_id(
        stages.pack(
            spark,
            with_clashing_columns(make_df(spark, rows, DOCUMENT_ROW_SCHEMA)),
            odd_corpus,
        )
    )
    assert [(row["doc_id"], row["ids"]) for row in pieces] == [
        (doc_id, b"\x02\0\0\0") for doc_id in (None, 1, 1)
    ]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
