"""A suffix automaton over word sequences."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Holds every run of words of the sequences added so far, in linear space."""

    def __init__(self) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, words: Sequence[Hashable]) -> None:
        """Add a sequence; runs never reach from one sequence into another."""
        last = 0
        for word in words:
            known = self._next[last].get(word)
            if known is not None:
                last = self._exact(last, word, known)
                continue
            new, state = self._state({}, self._length[last] + 1), last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            self._link[new] = 0 if state < 0 else self._exact(state, word, self._next[state][word])
            last = new

    def _state(self, following: dict[Hashable, int], length: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(0)
        return len(self._next) - 1

    def _exact(self, state: int, word: Hashable, target: int) -> int:
        """The state of the longest run of ``state`` followed by ``word``, split off if need be."""
        if self._length[target] == self._length[state] + 1:
            return target
        split = self._state(dict(self._next[target]), self._length[state] + 1)
        self._link[split], self._link[target] = self._link[target], split
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = split
            state = self._link[state]
        return split

    def matching_statistics(self, words: Sequence[Hashable]) -> list[int]:
        """For each word, the length of the longest run ending there that the automaton holds."""
        found, state, length = [], 0, 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            target = self._next[state].get(word)
            state, length = (0, 0) if target is None else (target, length + 1)
            found.append(length)
        return found

    def matched_spans(self, words: Sequence[Hashable], threshold: int) -> list[tuple[int, int]]:
        """Maximal spans ``start, stop`` covered by held runs of at least ``threshold`` words."""
        spans: list[tuple[int, int]] = []
        for at, length in enumerate(self.matching_statistics(words), 1):
            if length >= threshold:
                start = at - length
                if spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans
