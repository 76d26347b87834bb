"""A generalised suffix automaton over words (Blumer et al., 1985), stored in flat arrays for cheap broadcasting."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain


class SuffixAutomaton:
    """Matches any contiguous word sequence in the given items and indexes the item windows ending in each state.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Words are integer ids.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        transitions, links, lengths = _build_automaton(items)
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._move_offsets, self._move_words, self._move_targets = _flatten_pairs(
            [sorted(t.items()) for t in transitions]
        )

        state_windows = [[] for _ in links]
        for item_no, item in enumerate(items):
            width = min(window, len(item))
            for state in {
                state for state, length in self.stream(item, width) if length == width
            }:
                state_windows[state].append((width, item_no))
        self._window_offsets, self._window_widths, self._window_items = _flatten_pairs(
            list(map(sorted, state_windows))
        )

        # Output links: for each state, the nearest suffix-link ancestor in which a window ends, or 0 if there is none.
        self._shorter = array("i", [0]) * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            self._shorter[state] = (
                links[state]
                if state_windows[links[state]]
                else self._shorter[links[state]]
            )

    def stream(
        self, words: Iterable[int], limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at ``limit`` words."""
        offsets = self._move_offsets
        labels = self._move_words
        links = self._links
        lengths = self._lengths
        state = length = 0
        for word in words:
            while True:
                end = offsets[state + 1]
                index = bisect_left(labels, word, offsets[state], end)
                if index < end and labels[index] == word:
                    state = self._move_targets[index]
                    length = length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            if limit and length > limit:
                state = links[state] if lengths[links[state]] >= limit else state
                length = limit
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the width and item number of every window that is a suffix of the given match."""
        while state:
            for index in range(
                self._window_offsets[state], self._window_offsets[state + 1]
            ):
                if self._window_widths[index] > length:
                    break
                yield self._window_widths[index], self._window_items[index]
            state = self._shorter[state]


def _flatten_pairs(
    pair_lists: Sequence[Sequence[tuple[int, int]]],
) -> tuple[array, array, array]:
    """Flatten lists of pairs into three arrays: list offsets, first elements and second elements."""
    values = array("i", chain.from_iterable(chain.from_iterable(pair_lists)))
    return (
        array("i", accumulate(map(len, pair_lists), initial=0)),
        values[0::2],
        values[1::2],
    )


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build each state's transitions, suffix link and maximum length. Each item is inserted from the root."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths
