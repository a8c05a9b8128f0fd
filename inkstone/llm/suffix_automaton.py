"""Suffix automaton over words: which parts of a text occur in the texts it was built from."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """The smallest automaton that accepts every run of words of the texts added so far."""

    def __init__(self):
        self.steps: list[dict[Hashable, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]

    def add(self, words: Sequence[Hashable]) -> None:
        """Add a text; time and memory grow with its number of words."""
        state = 0
        for word in words:
            state = self._extend(state, word)

    def matching_lengths(self, words: Sequence[Hashable]) -> Iterator[int]:
        """After each word, the length of the longest run ending there that occurs in the texts added."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for word in words:
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield length

    def _extend(self, last: int, word: Hashable) -> int:
        steps, links, lengths = self.steps, self.links, self.lengths
        known = steps[last].get(word)
        if known is not None:
            return known if lengths[known] == lengths[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, lengths[last] + 1)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            known = steps[state][word]
            links[new] = known if lengths[known] == lengths[state] + 1 else self._split(state, word, known)
        return new

    def _split(self, state: int, word: Hashable, known: int) -> int:
        """Part the runs of ``known`` that are one word longer than those of ``state`` from the longer ones."""
        part = self._state(dict(self.steps[known]), self.links[known], self.lengths[state] + 1)
        self.links[known] = part
        while state >= 0 and self.steps[state].get(word) == known:
            self.steps[state][word] = part
            state = self.links[state]
        return part

    def _state(self, steps: dict[Hashable, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1
