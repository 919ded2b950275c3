"""Split texts into passages and extract language-agnostic features from each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from shoptrail.llm import arrays
from shoptrail.llm.words import VERBATIM, WordBatch

PASSAGE_WORDS = 64

# Maximum passages per text. Longer texts get longer passages rather than being truncated.
MAX_PASSAGES = 128

# Byte classes for the frequency features. Each punctuation mark is its own class.
_BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

# Lower bounds of the word-length bins, in bytes.
_WORD_LENGTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 25, 50])

# Word n-gram sizes for the repetition features.
_REPEAT_WIDTHS = (1, 2, 5)

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + len(_WORD_LENGTHS) + len(_REPEAT_WIDTHS) + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` features per passage, and each text's passage offsets.

    The features are the fractions of byte classes, word-length bins and repeated n-grams, plus
    the passage size. A text without words has no passages.
    """
    words = WordBatch(texts, VERBATIM)
    counts = np.minimum(-(-words.counts // PASSAGE_WORDS), MAX_PASSAGES)
    offsets = arrays.sizes_to_offsets(counts)
    if not len(words):
        return np.empty((0, NUM_FEATURES), np.float16), offsets

    text_idx = arrays.offsets_to_row_indices(offsets)
    position = arrays.concat_ranges(0, counts)
    starts = (
        words.offsets[text_idx] + position * words.counts[text_idx] // counts[text_idx]
    )
    sizes = np.diff(starts, append=len(words))
    passage_idx = np.arange(len(sizes)).repeat(sizes)

    word_text_idx = text_idx[passage_idx]
    repeats_previous = np.append(
        False, (np.diff(words.codes) == 0) & (np.diff(passage_idx) == 0)
    )
    repeat_masks = [
        _is_repeated(words, word_text_idx, width) for width in _REPEAT_WIDTHS
    ]
    repeat_masks += [_is_repeated(words, passage_idx, 1), repeats_previous]
    length_bins = np.searchsorted(_WORD_LENGTHS, words.ends - words.starts, "right") - 1
    fractions = [
        _byte_class_fractions(words, starts, sizes),
        _class_fractions(passage_idx, length_bins, len(_WORD_LENGTHS)),
        *(
            np.add.reduceat(mask, starts, dtype=np.int64) / sizes
            for mask in repeat_masks
        ),
    ]
    normalized_sizes = np.minimum(2 * sizes / PASSAGE_WORDS, 1)
    return (
        np.sqrt(np.column_stack([*fractions, normalized_sizes])).astype(np.float16),
        offsets,
    )


def _class_fractions(
    passage_idx: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    num_bins = (passage_idx[-1] + 1) * num_classes
    counts = np.bincount(
        passage_idx * num_classes + class_ids, minlength=num_bins
    ).reshape(-1, num_classes)
    return counts / counts.sum(axis=1, keepdims=True)


def _byte_class_fractions(
    words: WordBatch, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    data, offsets = arrays.to_bytes_and_offsets(words.excerpts(starts, starts + sizes))
    class_ids = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    return _class_fractions(
        arrays.offsets_to_row_indices(offsets), class_ids, len(_BYTE_CLASSES) + 1
    )


def _is_repeated(words: WordBatch, group_ids: np.ndarray, width: int) -> np.ndarray:
    """Flag each word that starts a `width`-word n-gram occurring more than once in its group."""
    starts = words.window_starts(width)
    keys = words.hashes(starts, width) + group_ids[starts].astype(np.uint64)
    order = np.argsort(keys)
    counts = np.diff(arrays.run_offsets(keys[order]))
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[order]] = np.repeat(counts > 1, counts)
    return is_repeated
