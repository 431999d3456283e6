"""A word-level suffix automaton (Blumer et al., 1985) that tracks where each substring's first occurrence ends."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

# A word's position in the corpus: (document id, word offset within the document).
Position = tuple[int, int]

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""

# Passages are indexed in chunks of this many windows. Chunks with no new windows are skipped.
CHUNK_WINDOWS = 1024


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every contiguous word sequence in the indexed passages.

    The first four lists have one entry per state. ``firsts`` holds positions in the concatenated passages, where the
    passage at corpus position ``places[i]`` begins at ``offsets[i]``.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    firsts: list[int]
    places: list[Position]
    offsets: list[int]

    @classmethod
    def build(
        cls, passages: Iterable[tuple[Position, Sequence[bytes]]]
    ) -> "SuffixAutomaton":
        """Index passages in corpus order, in time and space linear in the number of words."""
        automaton = cls([{}], [-1], [0], [-1], [], [])
        for corpus_position, words in sorted(dict(passages).items()):
            automaton.append(corpus_position, words)
        return automaton

    @classmethod
    def of_windows(
        cls,
        passages: Iterable[tuple[Position, Sequence[bytes]]],
        width: int,
        chunk_windows: int = CHUNK_WINDOWS,
    ) -> "SuffixAutomaton":
        """Index at least the first occurrence of each ``width``-word window, skipping repeated chunks to save space."""
        automaton = cls.build([])
        for (doc_id, start), words in sorted(dict(passages).items()):
            for chunk_start in range(0, len(words) - width + 1, chunk_windows):
                chunk = words[chunk_start : chunk_start + chunk_windows + width - 1]
                window_matches = islice(
                    automaton.matching_statistics(chunk, width), width - 1, None
                )
                if any(length < width for length, _ in window_matches):
                    automaton.append((doc_id, start + chunk_start), chunk)
        return automaton

    def append(self, corpus_position: Position, words: Sequence[bytes]) -> None:
        """Add a passage, which must start later in the corpus than all previously added passages."""
        transitions, links, lengths, first_ends, corpus_positions, offsets = self
        # The state that accepts all the text so far is the newest one, unless a clone was created after it.
        last = max(range(len(transitions))[-2:], key=lengths.__getitem__)
        corpus_positions.append(corpus_position)
        offsets.append(lengths[last])
        for position, word in enumerate([*words, _SEPARATOR], lengths[last]):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]

    def matching_statistics(
        self, words: Iterable[bytes], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(length, first end position)`` of the longest match ending at each word, up to ``max_length``."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        first_ends = self.firsts
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            if state and length < max_length:
                length += 1
            elif state and lengths[links[state]] == max_length:
                state = links[state]
            yield length, first_ends[state]

    def place_of(self, position: int) -> Position:
        """Convert a position in the concatenated passages to a corpus position."""
        passage_idx = bisect_right(self.offsets, position) - 1
        doc_id, start = self.places[passage_idx]
        return doc_id, start + position - self.offsets[passage_idx]
