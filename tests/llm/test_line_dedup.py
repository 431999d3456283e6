import random
from collections import defaultdict

import pyarrow as pa
import pytest

from spendscope.llm.line_dedup import merge_filters, remove_shared_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import make_df


def test_merge_filters_is_associative():
    rng = random.Random(1)
    entries = [(rng.randrange(20), 1 << rng.randrange(60)) for _ in range(500)]
    batch = pa.RecordBatch.from_pylist(
        [{"slot": slot, "once": bit, "twice": 0} for slot, bit in entries]
    )

    def get_expected_mask(slot, min_count):
        return sum(
            {
                bit
                for entry_slot, bit in entries
                if entry_slot == slot and entries.count((entry_slot, bit)) >= min_count
            }
        )

    expected = [
        {
            "slot": slot,
            "once": get_expected_mask(slot, 1),
            "twice": get_expected_mask(slot, 2),
        }
        for slot in range(20)
    ]
    assert merge_filters(batch).to_pylist() == expected
    assert (
        merge_filters(
            merge_filters(batch[:123]), merge_filters(batch[123:])
        ).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("keep_first", "bits_per_line"),
    [(False, 24), (True, 0)],
    ids=["drop all", "full filter"],
)
def test_line_dedup_matches_exact_counting_for_any_filter_size(
    spark, either_plan, keep_first, bits_per_line
):
    rng = random.Random(2)
    templates = ["line {}", "  LINE {}\r", "É{}", "é{}", "{}", ""]
    doc_lines = [
        [
            rng.choice(templates).format(rng.randrange(60))
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(80)
    ]
    locations_by_line = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for line_index, line in enumerate(lines):
            locations_by_line[ascii_lower(line.strip())].append((doc_id, line_index))
    shared_locations = [
        locations
        for key, locations in locations_by_line.items()
        if len(key) >= 2 and len({doc_id for doc_id, _ in locations}) >= 3
    ]
    expected_dropped = {
        location
        for locations in shared_locations
        for location in locations[keep_first:]
    }

    docs_df = make_documents_df(spark, ["\n".join(lines) for lines in doc_lines])
    cleaned = collect_sorted_by_id(
        remove_shared_lines(docs_df, 3, 2, keep_first, bits_per_line)
    )
    assert {
        (row["doc_id"], line_index)
        for row in cleaned
        for line_index in row["dropped_lines"]
    } == expected_dropped
    for row, lines in zip(cleaned, doc_lines, strict=True):
        assert row["text"] == "\n".join(
            line
            for line_index, line in enumerate(lines)
            if (row["doc_id"], line_index) not in expected_dropped
        )


def test_handles_null_ids_duplicate_rows_and_long_text(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (None, "menu\nown"),
        (1, "own\nMenu\nown"),
        (1, "own\nMenu\nown"),
        (2, f"{long_text}\nmenu"),
        (3, None),
        (4, ""),
    ]
    cleaned = collect_sorted_by_id(
        remove_shared_lines(
            with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
            min_documents=2,
        )
    )
    assert [row["text"] for row in cleaned] == [
        "menu\nown",
        "own\nown",
        "own\nown",
        long_text,
        None,
        "",
    ]
    assert [row["n_lines"] for row in cleaned] == [2, 3, 3, 100_001, 1, 1]
    assert preserves_clashing_columns(cleaned)


def test_texts_with_same_id_drop_only_their_own_shared_lines(spark, either_plan):
    rows = [
        (1, "menu\nfirst\nboth"),
        (1, "second\nboth\nx\nMENU"),
        (1, "third"),
        (1, None),
        (2, "menu\nfourth"),
    ]
    cleaned = collect_sorted_by_id(
        remove_shared_lines(make_df(spark, rows, DOCUMENT_SCHEMA), min_documents=2)
    )
    expected = {
        "first\nboth": [0],
        "second\nboth\nx": [3],
        "third": [],
        None: [],
        "fourth": [0],
    }
    assert (
        len(cleaned) == len(rows)
        and {row["text"]: row["dropped_lines"] for row in cleaned} == expected
    )


def test_keep_first_retains_one_occurrence_across_texts_with_same_id(spark):
    rows = [(1, "menu\nfirst"), (1, "menu\nsecond"), (2, "menu\nthird")]
    cleaned = collect_sorted_by_id(
        remove_shared_lines(
            make_df(spark, rows, DOCUMENT_SCHEMA), min_documents=2, keep_first=True
        )
    )
    assert [row["doc_id"] for row in cleaned if "menu" in row["text"]] == [1]
