"""A generalised suffix automaton: the minimal automaton for all substrings of a set of sequences.

It is built with the online algorithm of Blumer et al., "The Smallest Automaton Recognizing the
Subwords of a Text" (1985), restarted at the root for each sequence, and then packed into arrays.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the given integer sequences.

    Attributes:
        lengths: the length of the longest substring that leads to each state.
        links: each state's suffix link, the state of its longest suffix in a different state.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
        self.lengths = array("i", builder.lengths)
        self.links = array("i", builder.links)
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._symbols = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            for symbol, target in sorted(transitions.items()):
                self._symbols.append(symbol)
                self._targets.append(target)

    def stream(self, sequence: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        offsets = self._first_move
        symbols = self._symbols
        targets = self._targets
        state = match_length = 0
        for symbol in sequence:
            while True:
                end = offsets[state + 1]
                transition = bisect_left(symbols, symbol, offsets[state], end)
                if transition < end and symbols[transition] == symbol:
                    state = targets[transition]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = self.links[state]
                match_length = self.lengths[state]
            yield state, match_length


class _AutomatonBuilder:
    """Mutable representation of the automaton, used during construction."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]

    def extend(self, last_state: int, symbol: int) -> int:
        """Append a symbol to the prefix ending in ``last_state`` and return the resulting state."""
        if symbol in self.moves[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add({}, self.lengths[last_state] + 1, ROOT)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also holds longer substrings."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), length, self.links[target])
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], length: int, suffix_link: int) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(suffix_link)
        return len(self.moves) - 1
