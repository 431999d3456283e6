"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendscope.llm import ragged

WHITESPACE = " \t\n\x0b\x0c\r"

# Lookup tables for two definitions of a word. Each flags the UTF-8 bytes that can be part of a word.
NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` values starting at each position, zero-padding past the end of the array."""
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= _GOLDEN
        ngrams[:-shift] += hashes[shift:]
    return mix64(ngrams)


def text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after`` and return the concatenated bytes and bounds. Nulls count as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    bounds = ragged.bounds_from_lengths(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2], np.uint8, bounds[-1]), bounds


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a flat buffer and its byte offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE) -> "Words":
        """Split texts into maximal runs of word bytes. A null text has no words."""
        data, byte_bounds = text_bytes(texts, after=b" ")
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = binary_array(self.data, edges)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. The whole word is hashed in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += ragged.segment_sums(
            extra_hashes, ragged.bounds_from_lengths(n_extra_chunks)
        )
        return hashes

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the text of each word range. Ranges must be non-empty."""
        lengths = self.ends[ends - 1] - self.starts[starts]
        return binary_array(
            self.data[ragged.concat_ranges(self.starts[starts], lengths)],
            ragged.bounds_from_lengths(lengths),
        )

    def locate(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each text's ``(start, end)`` spans to batch-level word ranges, clipped to that text."""
        flat_spans, bounds = ragged.from_arrow(spans)
        text_idx = ragged.parent_indices(bounds)
        text_starts = self.bounds[text_idx]
        text_ends = self.bounds[text_idx + 1]
        return tuple(
            np.minimum(text_starts + flat_spans.field(name).to_numpy(), text_ends)
            for name in ("start", "end")
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of masked words as zero-based, half-open ``(start, end)`` spans."""
        run_starts, run_ends = ragged.find_runs(mask, self.bounds)
        bounds = np.searchsorted(run_starts, self.bounds)
        text_starts = self.bounds[ragged.parent_indices(bounds)]
        return ragged.to_arrow(
            pa.StructArray.from_arrays(
                [run_starts - text_starts, run_ends - text_starts], ["start", "end"]
            ),
            bounds,
        )

    def cut(self, texts: pa.Array, mask: np.ndarray) -> pa.BinaryArray:
        """Remove runs of masked words from ``texts``, which may differ in ASCII case from the texts that were split."""
        run_starts, run_ends = ragged.find_runs(mask, self.bounds)
        run_bounds = np.searchsorted(run_starts, self.bounds)
        data, bounds = text_bytes(texts)
        lengths = self.ends[run_ends - 1] - self.starts[run_starts]
        # Subtract one separator byte per preceding text: ``self.data`` has separators and ``data`` does not.
        byte_starts = self.starts[run_starts] - ragged.parent_indices(run_bounds)
        remaining_data = np.delete(data, ragged.concat_ranges(byte_starts, lengths))
        return binary_array(
            remaining_data, bounds - ragged.bounds_from_lengths(lengths)[run_bounds]
        )
