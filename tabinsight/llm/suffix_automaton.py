"""A generalised suffix automaton (Blumer et al. 1987) that accepts every substring of a set of word sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

_ROOT = 0


class Overlap(NamedTuple):
    """A text's overlap with the items: the ``longest`` match length, merged word ``spans`` and matched ``items``."""

    longest: int
    spans: list[tuple[int, int]]
    items: set[int]


class SuffixAutomaton:
    """Finds item windows in a text in one step per word, regardless of the number of items.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Items are numbered in
    input order. There are fewer than two states per item word.
    """

    def __init__(self, items: Sequence[Sequence[Hashable]], window: int):
        self._window = window
        self._moves: list[dict[Hashable, int]] = [{}]
        self._suffix, self._length = [-1], [0]
        for words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def overlap(self, words: Iterable[Hashable]) -> Overlap:
        """Stream a text through the automaton, tracking the longest item substring that ends at each word."""
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        min_window = self._shortest
        vocabulary = transitions[_ROOT]
        state = _ROOT
        match_length = 0
        longest = 0
        spans: list[tuple[int, int]] = []
        matched_states: set[int] = set()
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            if match_length > longest:
                longest = match_length
            if match_length >= min_window and (
                window_state := self._longest_window(state, match_length)
            ):
                matched_states.add(window_state)
                start = end - min(lengths[window_state], self._window)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return Overlap(longest, spans, self._items_at(matched_states))

    def _add_state(
        self, length: int, transitions: dict[Hashable, int], suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._length.append(length)
        return len(self._length) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self._length[last] + 1, {}, _ROOT)
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._suffix[state]
        if state >= 0:
            self._suffix[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, dict(self._moves[target]), self._suffix[target]
        )
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone

    def _mark_windows(self, items: Sequence[Sequence[Hashable]]) -> None:
        """Record the item ids for each window state, and each state's nearest window state along its suffix links."""
        states_by_length = sorted(
            range(1, len(self._length)), key=self._length.__getitem__
        )
        trailing_window_states = list(range(len(self._length)))
        for state in states_by_length:
            if self._length[self._suffix[state]] >= self._window:
                trailing_window_states[state] = trailing_window_states[
                    self._suffix[state]
                ]
        self._items: dict[int, list[int]] = defaultdict(list)
        for item_id, words in enumerate(items):
            state, window_states = _ROOT, set()
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                if end >= min(len(words), self._window):
                    window_states.add(trailing_window_states[state])
            for state in window_states:
                self._items[state].append(item_id)
        self._nearest = [_ROOT] * len(self._length)
        for state in states_by_length:
            self._nearest[state] = (
                state if state in self._items else self._nearest[self._suffix[state]]
            )
        self._shortest = min(
            [self._window, *(len(words) for words in items if len(words))]
        )

    def _longest_window(self, state: int, match_length: int) -> int:
        """Return the state of the longest window ending a match of ``match_length`` words, or the root if none does."""
        window_state = self._nearest[state]
        return (
            window_state
            if min(self._length[window_state], self._window) <= match_length
            else self._nearest[self._suffix[window_state]]
        )

    def _items_at(self, states: Iterable[int]) -> set[int]:
        """Return the item ids for the given window states and for any shorter windows that are their suffixes."""
        seen: set[int] = set()
        for state in states:
            while state != _ROOT and state not in seen:
                seen.add(state)
                state = self._nearest[self._suffix[state]]
        return {item_id for state in seen for item_id in self._items[state]}
