"""A word-level generalised suffix automaton over test items, stored in flat arrays for vectorised batch matching."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from lendwright.llm.arrays import lookup_sorted, concat_ranges, find_segment_indices
from lendwright.llm.words import Words

_ROOT, _NONE = 0, -1
_LANE_WORDS = 256


class Matches(NamedTuple):
    """Window matches: start and exclusive end word indices, state, and length of the longest match ending there."""

    starts: np.ndarray
    ends: np.ndarray
    states: np.ndarray
    lengths: np.ndarray


class SuffixAutomaton:
    """Recognises every contiguous word sequence in every item.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. All strings in a state
    share the same end positions in the items, and a state contains at most one window, so the state identifies the
    items that contain the window.
    """

    def __init__(self, items: Words, window: int) -> None:
        encoded = items.strings().dictionary_encode()
        sizes = np.diff(items.offsets)
        tokens = encoded.indices.to_pylist()
        builder = _AutomatonBuilder(
            tokens[start:end] for start, end in pairwise(items.offsets)
        )
        self._vocabulary = encoded.dictionary
        self._longest_item = int(sizes.max(initial=0))
        self._shortest_window = int(sizes[sizes > 0].min(initial=window))
        self._link = np.maximum(builder.link, _ROOT).astype(np.int32)
        self._length = np.array(builder.length, np.int32)

        keys = np.fromiter(
            (
                self._key(i, token)
                for i, edges in enumerate(builder.moves)
                for token in edges
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for edges in builder.moves for target in edges.values()), np.int32
        )
        self._move_keys = np.sort(keys)
        self._move_targets = targets[np.argsort(keys)]

        self._window_words = np.where(
            (self._length[self._link] < window) & (self._length >= window), window, 0
        )
        self._window_words[np.array(builder.item_ends, np.int64)[sizes < window]] = (
            sizes[sizes < window]
        )
        self._nearest_window = np.where(
            self._window_words > 0, np.arange(len(self._link)), self._link
        )
        while not np.array_equal(
            ancestors := self._nearest_window[self._nearest_window],
            self._nearest_window,
        ):
            self._nearest_window = ancestors

        # A short item can also match inside longer items, but does not count as one of their windows.
        matches = self.find(items)
        item_idx = find_segment_indices(items.offsets, matches.starts)
        is_window = matches.ends - matches.starts == np.minimum(sizes[item_idx], window)
        self._owned_states, self._owners = np.unique(
            np.stack((matches.states, item_idx))[:, is_window], axis=1
        )

    def find(self, texts: Words) -> Matches:
        """Return all window matches, with word indices relative to the whole ``texts`` batch."""
        tokens = (
            pc.index_in(texts.strings(), self._vocabulary).fill_null(_NONE).to_numpy()
        )
        states, lengths = self._longest_matches(tokens, texts.offsets)
        last = np.flatnonzero(lengths >= self._shortest_window)
        state = self._nearest_window[states[last]]
        matches = []
        while not matches or len(last):
            last = last[state != _ROOT]
            state = state[state != _ROOT]
            n_words = self._window_words[state]
            matches.append(
                np.stack((last + 1 - n_words, last + 1, state, lengths[last]))[
                    :, lengths[last] >= n_words
                ]
            )
            state = self._nearest_window[self._link[state]]
        return Matches(*np.concatenate(matches, axis=1))

    def items_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the items that have each state's window, and the item count per state."""
        starts = np.searchsorted(self._owned_states, states)
        counts = np.searchsorted(self._owned_states, states, "right") - starts
        return self._owners[concat_ranges(starts, counts)], counts

    def _key(
        self, state: np.ndarray | int, token: np.ndarray | int
    ) -> np.ndarray | int:
        return state * len(self._vocabulary) + token

    def _longest_matches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token."""
        states = np.zeros(len(tokens), np.int64)
        lengths = np.zeros(len(tokens), np.int64)
        pos, output_start, end = self._lanes(tokens, offsets)
        state, length = np.zeros_like(pos), np.zeros_like(pos)
        while len(pos):
            self._advance(state, length, tokens[pos])
            in_output = pos >= output_start
            states[pos[in_output]], lengths[pos[in_output]] = (
                state[in_output],
                length[in_output],
            )
            pos += 1
            active = pos < end
            pos, output_start, end, state, length = (
                arr[active] for arr in (pos, output_start, end, state, length)
            )
        return states, lengths

    def _lanes(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split tokens into independently scanned ranges (lanes) and return each one's start, output start and end.

        No match can cross an out-of-vocabulary token. Long ranges without one are split into chunks that overlap by
        the length of the longest item, which is an upper bound on match length.
        """
        unknown = np.flatnonzero(tokens == _NONE)
        starts = np.sort(np.append(offsets[:-1], unknown + 1))
        ends = np.sort(np.append(offsets[1:], unknown))
        can_match = ends - starts >= self._shortest_window
        starts = starts[can_match]
        ends = ends[can_match]
        stride = max(_LANE_WORDS, self._longest_item)
        n_chunks = -((starts - ends) // stride)
        starts = np.repeat(starts, n_chunks)
        ends = np.repeat(ends, n_chunks)
        chunk_starts = starts + stride * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return (
            np.maximum(starts, chunk_starts - self._longest_item),
            chunk_starts,
            np.minimum(ends, chunk_starts + stride),
        )

    def _advance(
        self, state: np.ndarray, length: np.ndarray, token: np.ndarray
    ) -> None:
        """Advance each lane by one token in place, following suffix links until a transition exists."""
        pending = np.arange(len(state))
        while len(pending):
            target = lookup_sorted(
                self._move_keys,
                self._move_targets,
                self._key(state[pending], token[pending]),
                _NONE,
            )
            advanced = pending[target != _NONE]
            pending = pending[target == _NONE]
            state[advanced], state[pending] = (
                target[target != _NONE],
                self._link[state[pending]],
            )
            length[advanced] += 1
            length[pending] = self._length[state[pending]]


class _AutomatonBuilder:
    """Builds the automaton online, one token at a time, restarting from the root for each item."""

    def __init__(self, items: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [_NONE]
        self.length = [0]
        self.item_ends = []
        for item in items:
            last = _ROOT
            for token in item:
                last = self._extend(last, token)
            self.item_ends.append(last)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exactly_after(last, token)
        new_state = self._add({}, _ROOT, self.length[last] + 1)
        state = last
        while state != _NONE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exactly_after(state, token)
        return new_state

    def _exactly_after(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state != _NONE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], link: int, length: int) -> int:
        self.moves.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
