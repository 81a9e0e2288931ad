"""Generalised suffix automaton (Blumer et al., 1987) over a small set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the input sequences, using at most two states per token.

    A state represents substrings that share the same end positions. ``depth`` is the length of its
    longest substring, ``link`` is its suffix link, and ``moves`` holds its transitions.
    ``prefix_states[s][i]`` is the state reached after the first i + 1 tokens of sequence s.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        self.prefix_states: list[list[int]] = []
        for sequence in sequences:
            state = 0
            self.prefix_states.append(
                [state := self._extend(state, token) for token in sequence]
            )

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.depth[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors, excluding the root."""
        while state:
            yield state
            state = self.link[state]

    def _add_state(self, depth: int, link: int, transitions: dict[int, int]) -> int:
        self.depth.append(depth)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.depth) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state(self.depth[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition target, cloning it if its depth exceeds ``depth[state] + 1``."""
        target = self.moves[state][token]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            self.depth[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
