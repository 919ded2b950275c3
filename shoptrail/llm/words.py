"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shoptrail.llm import arrays

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The odd base of the rolling hash, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C13
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class WordRule:
    """Tokenization settings: the ASCII separators and whether to lowercase A-Z."""

    separators: bytes
    fold_case: bool


VERBATIM = WordRule(string.whitespace.encode(), fold_case=False)
CASELESS = WordRule(string.whitespace.encode(), fold_case=True)
UNPUNCTUATED = WordRule(
    bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True
)


class WordBatch:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    Text `i` contains the words in `[offsets[i], offsets[i + 1])`. Word `j` is the byte slice
    `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self._rule = rule
        self.data, self.bounds = arrays.to_bytes_and_offsets(texts)
        word_byte_table = bytes(byte not in rule.separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        buffer = self.data.tobytes().translate(None, self._rule.separators)
        buffer = np.frombuffer(
            buffer.lower() if self._rule.fold_case else buffer, np.uint8
        )
        offsets = arrays.sizes_to_offsets(self.ends - self.starts)
        return arrays.binary_array(buffer, offsets).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as binary values."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and width of every shingle.

        A text with at least one word but fewer than `width` yields a single, shorter shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        widths = np.repeat(np.minimum(self.counts, width), shingle_counts)
        return arrays.concat_ranges(self.offsets[:-1], shingle_counts), widths

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each word sequence. Hashes are stable across batches."""
        prefix_sums, inv_pows = self._rolling
        return arrays.mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts]) * inv_pows[starts]
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(vocab_hashes[self.codes] * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(len(self), _HASH_BASE_INVERSE, np.uint64)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original text of each word range. Ranges must be non-empty."""
        data = self.data.tobytes()
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array([data[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )

    def cut(self, mask: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove the words selected by `mask`.

        Returns, per text, the number of removed words, their maximal spans and the remaining text.
        Spans use zero-based word indices within their text. Text outside the spans is preserved.
        """
        run_bounds = np.union1d(arrays.run_offsets(mask), self.offsets)
        is_removed = mask[run_bounds[:-1]]
        starts = run_bounds[:-1][is_removed]
        ends = run_bounds[1:][is_removed]
        span_offsets = np.searchsorted(starts, self.offsets)
        first_word = self.offsets[arrays.offsets_to_row_indices(span_offsets)]
        spans = arrays.struct_array(start=starts - first_word, end=ends - first_word)

        byte_lengths = self.ends[ends - 1] - self.starts[starts]
        remaining = np.delete(
            self.data, arrays.concat_ranges(self.starts[starts], byte_lengths)
        )
        bounds = self.bounds - arrays.sizes_to_offsets(byte_lengths)[span_offsets]
        return (
            np.diff(arrays.sizes_to_offsets(ends - starts)[span_offsets]),
            arrays.list_array(spans, span_offsets),
            arrays.binary_array(remaining, bounds).cast(pa.binary()).view(pa.string()),
        )
