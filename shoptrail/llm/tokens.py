"""Encode full texts as token ids, using a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoptrail.llm import arrays

TOKEN_TYPE = np.dtype("<u4")

# Word cache capacity. Each entry uses about 140 bytes of worker memory.
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 2048

# Pre-tokenizer split pattern of lowercasing BPE vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` file, serialized with the job so executors need no copy."""

    version: str
    definition: str = field(repr=False, compare=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load `name` from `directory` (default: $TOKENIZER_DIR), versioned by content hash."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, adding no special tokens. Nulls yield no ids."""
        return _get_encoder(self).encode(texts)


class _CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but calls it only on cache misses."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._spelling = _spelling(self._tokenizer) if self._is_wordwise else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.to_bytes_and_offsets(texts)
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._is_wordwise
            else text_offsets
        )
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        encoded_dictionary = pa.array(
            self._packed_ids(words.dictionary.to_pylist()), pa.large_binary()
        )
        packed, offsets = arrays.to_bytes_and_offsets(
            encoded_dictionary.take(words.indices)
        )
        offsets = (
            offsets[np.searchsorted(word_offsets, text_offsets)] // TOKEN_TYPE.itemsize
        )
        return packed.view(TOKEN_TYPE), offsets

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        self._make_room(len(cache_misses))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._tokenize([words[index] for index in indices])
            ):
                packed[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = ids
        return packed

    def _make_room(self, num_words: int) -> None:
        """Evict cache entries in LIFO order, since frequent words tend to be cached early."""
        for _ in range(
            min(len(self._known), len(self._known) + num_words - _REMEMBERED_WORDS)
        ):
            self._known.popitem()

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words. Letter-only words need no splitting and use the subword model directly."""
        model = self._tokenizer.model
        ids = [
            (
                [token.id for token in model.tokenize(word.translate(self._spelling))]
                if self._plain_word.fullmatch(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in (word.decode(errors="replace") for word in words)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_TYPE)
        return arrays.binary_array(
            flat_ids, arrays.sizes_to_offsets(list(map(len, ids)))
        ).to_pylist()


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    return _CachingEncoder(vocabulary.definition)


def _is_wordwise(definition: dict) -> bool:
    """Return whether tokens are known never to cross the offsets from `_find_word_boundaries`."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition[stage]
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as byte_level]:
            splits_words = (
                byte_level.get("use_regex", True) and not definition["normalizer"]
            )
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern == _WORD_PATTERN and all(
                step in _WORDWISE_NORMALIZERS
                for step in get_steps("normalizer", "normalizers")
            )
        case _:
            return False
    return splits_words and not any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"<[^\s.,]*>", token["content"])
        for token in definition["added_tokens"]
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map space and Latin, Greek and Cyrillic letters to their normalized, pre-tokenized form."""
    translation_table = {}
    for char in map(chr, range(0x530)):
        normalized = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        if char == " " or (char.isalpha() and normalized.isalpha()):
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            translation_table[ord(char)] = "".join(part for part, _ in parts)
    return translation_table


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries, including `text_offsets`.

    Splits before a space adjacent to a visible ASCII character, and between an ASCII letter and
    a following `.`, `,` or LF.
    """
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_delimiter = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    is_adjacent_to_visible = is_visible[:-2] | (is_visible[2:] & ~is_start[2:-1])
    is_start[1:-2] |= (data[1:-1] == ord(" ")) & is_adjacent_to_visible
    is_start[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    return np.flatnonzero(is_start)
