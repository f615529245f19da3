"""A word-level suffix automaton that tracks which substrings occur more than once."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985) from passages and their counts.

    It has at most two states per word, and matches never cross passage boundaries.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._repeated = [True]
        state = 0
        for separator, (words, copies) in enumerate(passages):
            state = self._extend(state, words, repeated=copies > 1)
            state = self._extend(state, [separator], repeated=False)

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word.

        Only sequences that were indexed at least twice count as matches.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        is_repeated = self._repeated
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield match_length if is_repeated[state] else length[link[state]]

    def _extend(
        self, last_state: int, words: Iterable[Hashable], repeated: bool
    ) -> int:
        transitions = self._moves
        link = self._link
        length = self._length
        is_repeated = self._repeated
        for word in words:
            new_state = len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[last_state] + 1)
            is_repeated.append(repeated)
            state = last_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = self._state_of_suffix(state, word)
            last_state = new_state
        return last_state

    def _state_of_suffix(self, state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``word``.

        The returned state is created by cloning if necessary, and is marked as repeated.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            self._repeated[target] = True
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        self._repeated.append(True)
        link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone


def maximal_spans(
    matching_statistics: Iterable[int], min_words: int
) -> list[tuple[int, int]]:
    """Return maximal matches of at least ``min_words`` as ``[start, end)``. Spans may overlap."""
    end_by_start = {
        end - match_length: end
        for end, match_length in enumerate(matching_statistics, 1)
        if match_length >= min_words
    }
    return list(end_by_start.items())
