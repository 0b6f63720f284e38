"""A suffix automaton over word sequences, and matching statistics on it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of consecutive words of the sequences added."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, steps: dict, link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for the shorter runs that ``word`` leads to from ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Iterable) -> None:
        last = 0
        for word in words:
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state != -1 and word not in self.steps[state]:
                self.steps[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word, self.steps[state][word])
            last = new

    def matches(self, words: Iterable) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the
        automaton recognises."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield length
