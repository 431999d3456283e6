import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendscope.llm import queries
from spendscope.llm.packing import (
    assemble_sequences,
    partition_into_bins,
    fewest_windows,
    pack_pieces,
    tight_windows,
)
from spendscope.llm.tokenizing import Encoder, tokenize_into_pieces, tokenizer_path
from spendscope.schemas import LONG, make_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df, collect_dicts

LENGTHS_SCHEMA = make_schema(doc_id=LONG, start=LONG, length=LONG)


def get_reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def check_contiguous_and_sum_lengths(pieces, group_column, offset_column):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    groups = defaultdict(list)
    for piece in pieces:
        groups[piece[group_column]].append((piece[offset_column], piece["length"] or 0))
    for spans in groups.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return {key: sum(length for _, length in spans) for key, spans in groups.items()}


def test_differencing_matches_known_partitions():
    assert sorted(total for total, _ in partition_into_bins([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(total for total, _ in partition_into_bins([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]
    assert len(fewest_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(fewest_windows([8, 7, 6, 5, 4], 15)) == 3
    with pytest.raises(ValueError, match="does not fit"):
        fewest_windows([9], 8)


def test_rebalancing_overfull_windows_reduces_padding():
    rng = random.Random(3)
    lengths = [min(round(rng.lognormvariate(6.4, 1)) + 1, 4096) for _ in range(4096)]
    lower_bound = sum(lengths) / 4096
    assert (
        len(tight_windows(lengths, 4096))
        < 1.005 * lower_bound
        < len(fewest_windows(lengths, 4096))
    )
    with pytest.raises(ValueError, match="does not fit"):
        tight_windows([9, 1], 8)


@pytest.mark.parametrize("split", [fewest_windows, tight_windows])
@given(st.lists(st.integers(0, 50), max_size=80))
@settings(deadline=None, database=None)
def test_assigns_each_piece_once_within_capacity(split, lengths):
    windows = split(lengths, 50)
    assert sorted(
        index for _, piece_indices in windows for index in piece_indices
    ) == list(range(len(lengths)))
    assert all(
        total == sum(lengths[index] for index in piece_indices) <= 50
        for total, piece_indices in windows
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_unpack_to_reference_token_ids(spark, name):
    tricky_text = "It's  e\u0301 \u0301 ΟΔΟΣ x<|endoftext|>y <|ENDOFTEXT|> 1,234!'s\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        tricky_text,
        *[" ".join(generate_words(seed, 7 * seed)) for seed in range(40)],
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts), tokenizer_path(name), end_id=2, max_tokens=128
    )
    unpacked = defaultdict(dict)
    for sequence in collect_dicts(
        assemble_sequences(
            pack_pieces(pieces_df, 128, group_pieces=50), pad_id=7, capacity=128
        )
    ):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (128 - sequence["n_tokens"])
        for piece in sequence["pieces"]:
            unpacked[piece["doc_id"]][piece["start"]] = ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
    restored_ids = [
        sum((ids for _, ids in sorted(unpacked[doc_id].items())), [])
        for doc_id in range(len(texts))
    ]
    assert restored_ids == get_reference_token_ids(name, texts)


def test_encoder_matches_reference_tokenizer_on_random_unicode():
    rng = random.Random(5)
    characters = [*map(chr, range(0x600)), *"ast'.,!" * 100, *"\u1100\u1161\u2003字😀"]
    texts = [
        " ".join(
            "".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in range(20)
        )
        for _ in range(2000)
    ]
    encoder = Encoder(Path(tokenizer_path(queries.TOKENIZER_FILE)).read_text())
    for batch_slice in (slice(0, 1200), slice(800, 2000)):
        ids, offsets = encoder.encode(pa.array(texts[batch_slice]))
        assert [
            [*token_ids.tolist(), 2] for token_ids in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(queries.TOKENIZER_FILE, texts[batch_slice])


def test_packs_duplicate_rows_and_nulls(spark, either_plan):
    rows = [(1, 0, 3)] * 40 + [(None, None, 5)] * 40 + [(2, 0, None)]
    packed = collect_dicts(
        pack_pieces(
            with_clashing_columns(make_df(spark, rows, LENGTHS_SCHEMA)),
            capacity=8,
            group_pieces=20,
        )
    )
    sequence_lengths = check_contiguous_and_sum_lengths(
        packed, "sequence_id", "offset"
    ).values()
    assert (len(packed), sum(sequence_lengths)) == (81, 320) and max(
        sequence_lengths
    ) <= 8
    assert preserves_clashing_columns(packed)


def test_packing_is_independent_of_input_partitioning(spark):
    rows = [(doc_id, 0, doc_id * 37 % 100) for doc_id in range(300)]
    first, second = (
        collect_sorted_by_id(
            pack_pieces(make_df(spark, rows, LENGTHS_SCHEMA, num_partitions), 100, 64)
        )
        for num_partitions in (1, 7)
    )
    assert first == second


def test_packs_entire_corpus_with_low_padding(spark, corpus):
    docs = collect_sorted_by_id(queries.load(spark, corpus))
    pieces = collect_dicts(queries.packed_pieces(spark, corpus))
    token_ids_by_doc = dict(
        zip(
            [doc["doc_id"] for doc in docs],
            get_reference_token_ids(
                queries.TOKENIZER_FILE, [doc["text"] for doc in docs]
            ),
        )
    )
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
    sequence_lengths = check_contiguous_and_sum_lengths(
        pieces, "sequence_id", "offset"
    ).values()
    assert (
        max(sequence_lengths, default=0) <= 4096
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 4096 + 1
    )
