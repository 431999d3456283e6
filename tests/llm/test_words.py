import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm.frames import PassthroughColumns, slice_batches
from spendscope.llm.words import Words
from tests.llm.support import expand_spans, split_words

TEXT_LISTS = st.lists(
    st.none() | st.text("ab é😀\n\t\x00", max_size=40), min_size=1, max_size=8
)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_split_on_sliced_array(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    word_ids, vocabulary = words.encode()
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(TEXT_LISTS, st.randoms())
@settings(deadline=None, database=None)
def test_cut_removes_only_masked_words(texts, rng):
    column = pa.array(texts, pa.string())
    words = Words.of(column)
    mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    results = zip(
        texts,
        words.bounds,
        words.cut(column, mask).to_pylist(),
        words.spans(mask).to_pylist(),
    )
    for text, offset, remaining_text, spans in results:
        indexed_words = list(enumerate(split_words(text)))
        assert split_words(remaining_text.decode()) == [
            word for position, word in indexed_words if not mask[offset + position]
        ]
        assert expand_spans(spans) == [
            position for position, _ in indexed_words if mask[offset + position]
        ]


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * 40,
        *[re.sub(f"(?<=^.{{{position}}}).", "b", "a" * 40) for position in range(40)],
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_slice_batches_preserves_rows_and_order():
    texts = ["ab", None, "x" * 50, "", "cde", "fgh", "i"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=4)
    ]
    assert sum(slices, []) == texts and len(slices) > 2


def test_output_column_replaces_input_column_case_insensitively(spark):
    passthrough = PassthroughColumns(
        spark.sql("SELECT 'a' AS TEXT, 1 AS Score, 2 AS `x.y`"), "text"
    )
    restored_df = passthrough.restore(
        passthrough.rows.withColumn("score", passthrough.rows.text), "score"
    )
    assert restored_df.first().asDict() == {"TEXT": "a", "score": "a", "x.y": 2}
