"""A word-level generalized suffix automaton over multiple passages (Blumer et al., 1985)."""

from __future__ import annotations

from itertools import chain

import numpy as np

from shoptrail.llm.words import WordBatch


class SuffixAutomaton:
    """Accepts every contiguous word sequence in a passage and tracks its earliest document.

    Each state represents the sequences that share the same end positions. `link` is its suffix
    link, and `length` is the length of its longest sequence. Uses about 50 bytes per word.
    """

    def __init__(self, passages: WordBatch, doc_ids: np.ndarray):
        builder = _AutomatonBuilder()
        codes = passages.codes.tolist()
        offsets = passages.offsets.tolist()
        for index in np.argsort(doc_ids, kind="stable").tolist():
            builder.add(codes[offsets[index] : offsets[index + 1]], int(doc_ids[index]))

        self._vocabulary = passages.vocabulary
        self._link = np.array(builder.link, np.int32)
        self._length = np.array(builder.length, np.int32)
        self._first_doc = np.array(builder.first_doc, np.int64)

        sources = np.repeat(
            np.arange(len(builder.moves)), list(map(len, builder.moves))
        )
        keys = self._key(
            sources, np.fromiter(chain.from_iterable(builder.moves), np.int64)
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.argsort(keys)
        # Append a sentinel so binary search results are always in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = np.append(targets[order], np.int32(0))

    def matching_statistics(
        self, passages: WordBatch, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match with a lower-id document ending at each word.

        Traversal is vectorized across passages. At each step, a passage either consumes its next
        word or follows a suffix link.
        """
        codes = passages.codes_in(self._vocabulary)
        statistics = np.zeros(len(passages), np.int64)
        zeros = np.zeros(len(doc_ids), np.int64)
        cursors = np.stack(
            [passages.offsets[:-1], passages.offsets[1:], doc_ids, zeros, zeros]
        )
        while (cursors := cursors[:, cursors[0] < cursors[1]]).size:
            position, _, doc_id, state, match_length = cursors
            key = self._key(state, codes[position])
            key_index = np.searchsorted(self._keys, key)
            target = self._targets[key_index]
            can_extend = (self._keys[key_index] == key) & (
                self._first_doc[target] < doc_id
            )
            should_advance = can_extend | (state == 0)
            state[:] = np.where(can_extend, target, np.maximum(self._link[state], 0))
            match_length[:] = np.where(
                can_extend, match_length + 1, self._length[state]
            )
            statistics[position] = match_length
            position += should_advance
        return statistics

    def _key(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return states * (len(self._vocabulary) + 1) + codes + 1


class _AutomatonBuilder:
    """Online suffix automaton construction. Passages must be added in `doc_id` order."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first_doc = [0]

    def add(self, words: list[int], doc_id: int) -> None:
        transitions = self.moves
        link = self.link
        length = self.length
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._solid_target(last, word)
                continue
            suffix = last
            last = self._new_state({}, 0, length[last] + 1, doc_id)
            while suffix >= 0 and word not in transitions[suffix]:
                transitions[suffix][word] = last
                suffix = link[suffix]
            if suffix >= 0:
                link[last] = self._solid_target(suffix, word)

    def _solid_target(self, state: int, word: int) -> int:
        """Return the target of `state` on `word`, cloning it if it also holds longer sequences."""
        transitions, link = self.moves, self.link
        target = transitions[state][word]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        clone = self._new_state(
            transitions[target].copy(), link[target], length, self.first_doc[target]
        )
        link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], link: int, length: int, first_doc: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.first_doc.append(first_doc)
        return len(self.link) - 1
