"""Tokenize documents with a ``tokenizers`` definition and split them into pieces that fit a training sequence."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm import ragged
from spendscope.llm.frames import BINARY, Columns, map_slices
from spendscope.llm.words import Words, binary_array
from spendscope.schemas import LONG, make_schema

# ``ids`` holds little-endian unsigned 32-bit integers.
PIECE_SCHEMA = make_schema(
    doc_id=LONG, start=LONG, length=LONG, ids=BINARY, doc_tokens=LONG
)
ID_BYTES = 4

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 2**19
# Latin, Greek and Cyrillic letters, none of which affects adjacent characters during normalization.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each document into ``PIECE_SCHEMA`` rows of ``max_tokens`` ids; the last piece may be shorter.

    Text is encoded without special tokens and ``end_id`` is appended, so a null or empty text yields one id. ``start``
    is the piece's token offset in the document, and ``doc_tokens`` is the document's total token count. Each input row
    is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """
    # Read the file on the driver so executors do not need it. Each worker caches its encoder in the broadcast dict.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        ids, bounds = tokenizer_broadcast.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        doc_tokens = np.diff(bounds) + 1
        piece_counts = -(-doc_tokens // max_tokens)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        starts = ragged.concat_ranges(0, piece_counts) * max_tokens
        lengths = np.minimum(doc_tokens[doc_idx] - starts, max_tokens)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": binary_array(
                ids.astype("<u4", copy=False),
                ID_BYTES * ragged.bounds_from_lengths(lengths),
            ),
            "doc_tokens": doc_tokens[doc_idx],
        }

    return map_slices(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")),
        tokenize_batch,
        PIECE_SCHEMA,
    )


class Encoder:
    """Encodes batches of texts into token ids.

    A tokenizer with an end-of-word suffix ignores whitespace, so texts can be encoded word by word. Each distinct word
    is then encoded once and cached. Most words consist of letters and at most one trailing punctuation mark; these are
    passed directly to the BPE model, which takes a third of the time. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.marks_word_ends = bool(getattr(self.merges, "end_of_word_suffix", None))
        self.spelling, self.closing_ids = (
            self._plain_characters() if self.marks_word_ends else ({}, {})
        )
        self.letters = set(map(chr, self.spelling))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds."""
        if not self.marks_word_ends:
            ids, bounds = ragged.from_arrow(
                pa.array(map(self._ids, texts.fill_null("").to_pylist()), _ID_LIST_TYPE)
            )
            return ids.to_numpy(), bounds
        words = Words.of(texts)
        vocab_idx, vocabulary = words.encode()
        ids, word_bounds = ragged.from_arrow(
            self._remembered_ids(vocabulary).take(vocab_idx)
        )
        return ids.to_numpy(), word_bounds[words.bounds]

    def _remembered_ids(self, vocabulary: pa.BinaryArray) -> pa.ListArray:
        if len(self.known_words) > _MAX_CACHED_WORDS:
            self._forget()
        vocab_idx = pc.index_in(self.known_words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_idx >= 0)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_words = pa.concat_arrays([self.known_words, vocabulary.take(misses)])
        new_ids = map(
            self._word_ids, vocabulary.take(misses).cast(pa.string()).to_pylist()
        )
        self.known_ids = pa.concat_arrays(
            [self.known_ids, pa.array(new_ids, _ID_LIST_TYPE)]
        )
        return self.known_ids.take(cache_idx)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        punctuation_ids = self.closing_ids.get(word[-1], [])
        stem = word[:-1] if punctuation_ids else word
        if not self.letters.issuperset(stem):
            return self._ids(word)
        return [
            token.id for token in self.merges.tokenize(stem.translate(self.spelling))
        ] + punctuation_ids

    def _plain_characters(self) -> tuple[dict[int, str], dict[str, list[int]]]:
        """Return each letter's normalized mid-word form and the ids of trailing punctuation that encodes separately."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(token[0].isalpha() for token in added_tokens)
        ):
            return {}, {}
        probes = {
            letter: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            for letter in _LETTERS
        }
        if [piece for piece, _ in probes["a"]] != ["aaa"]:
            return {}, {}
        translation_table = {
            ord(letter): pieces[0][0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        punctuation = [
            char
            for char in string.punctuation
            if self._ids(f"a{char}") == self._ids("a") + self._ids(char)
        ]
        return translation_table, {char: self._ids(char) for char in punctuation}

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.binary()), pa.array(
            [], _ID_LIST_TYPE
        )
