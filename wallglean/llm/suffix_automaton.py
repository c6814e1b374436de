"""Word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each passage."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

_ROOT = 0

# Words are never empty, so this separator prevents matches from spanning passages.
_SEPARATOR = b""


@dataclass
class SuffixAutomaton:
    """Suffix automaton stored as per-state transitions, suffix links, longest match lengths and first document ids."""

    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int | None] = field(default_factory=lambda: [None])
    lengths: list[int] = field(default_factory=lambda: [0])
    first_ids: list[int | None] = field(default_factory=lambda: [None])
    last: int = _ROOT

    def add(self, words: Iterable[bytes], doc_id: int) -> None:
        """Add a passage. Passages must be added in ascending order of `doc_id`."""
        for word in (*words, _SEPARATOR):
            self._extend(word, doc_id)

    def _new_state(
        self, transitions: dict[bytes, int], link: int, length: int, first_id: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.first_ids.append(first_id)
        return len(self.moves) - 1

    def _extend(self, word: bytes, doc_id: int) -> None:
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = self.last
        self.last = new_state = self._new_state({}, _ROOT, lengths[state] + 1, doc_id)
        while state is not None and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state is None:
            return
        dest = links[new_state] = transitions[state][word]
        if lengths[dest] > lengths[state] + 1:
            clone = self._new_state(
                transitions[dest].copy(),
                links[dest],
                lengths[state] + 1,
                self.first_ids[dest],
            )
            links[dest] = links[new_state] = clone
            while state is not None and transitions[state][word] == dest:
                transitions[state][word] = clone
                state = links[state]

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, considering only documents before `doc_id`."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        first_ids = self.first_ids
        state, length = _ROOT, 0
        for word in words:
            while (next_state := transitions[state].get(word)) is None or first_ids[
                next_state
            ] >= doc_id:
                if state == _ROOT:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = next_state, length + 1
            yield length

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        return cls(**pickle.loads(data))
