"""Find the maximal repetitions in a sequence using a suffix automaton with suffix links stored in a link-cut tree.

The states on the path from a prefix to the root of the suffix-link tree represent that prefix's suffixes. Each state
is coloured with the end position of its strings' last occurrence, and states of the same colour form a path.
Appending a word recolours the path to the root, which is the link-cut tree's `access` operation. It visits one path
segment per earlier position where some suffix last ended, O(log n) amortized. If the distance to that position is at
most the segment's longest string length, the two occurrences are adjacent or overlap, so a square (tandem repeat)
ends at the new word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_NONE = -1


class Run(NamedTuple):
    """A repetition of `length` words from `start` with smallest period `period`, not extendable on either side."""

    start: int
    length: int
    period: int


class _SuffixAutomaton:
    """Suffix automaton in which state `k` is the prefix of `k` words and clones are numbered after the prefixes.

    Transitions between consecutive prefixes are implicit.
    """

    def __init__(self, words: Sequence[int]) -> None:
        self._words = words
        self._arcs: dict[int, dict[int, int]] = defaultdict(dict)
        self.longest = list(range(len(words) + 1))
        self.link = [_NONE] * (len(words) + 1)

    def append(self, end: int) -> int:
        """Add the prefix of `end` words. Return the state that was cloned to create its suffix link, or `_NONE`."""
        words = self._words
        arcs = self._arcs
        link = self.link
        word, state = words[end - 1], link[end - 1]
        while state != _NONE:
            target = (
                state + 1
                if state < end and words[state] == word
                else arcs[state].setdefault(word, end)
            )
            if target != end:
                break
            state = link[state]
        else:
            link[end] = 0
            return _NONE
        if self.longest[target] == self.longest[state] + 1:
            link[end] = target
            return _NONE

        clone = len(link)
        self.longest.append(self.longest[state] + 1)
        link.append(link[target])
        arcs[clone] = arcs.get(target, {}) | (
            {words[target]: target + 1} if target < end else {}
        )
        link[target] = link[end] = clone
        while state in arcs and arcs[state].get(word) == target:
            arcs[state][word] = clone
            state = link[state]
        return target


class _LastOccurrenceTree:
    """Link-cut tree over suffix links. Each same-colour path is a splay tree whose root stores the colour."""

    def __init__(self, states: int) -> None:
        # The extra slot is a sentinel for the `_NONE` index.
        self._parent, self._left, self._right = (
            [_NONE] * (states + 1) for _ in range(3)
        )
        self._colour = [0] * (states + 1)

    def insert_above(self, state: int, clone: int) -> None:
        """Insert `clone` between `state` and its suffix link, with the same colour as `state`."""
        left_child = self._left[clone] = self._left[state]
        self._parent[left_child] = self._left[state] = clone
        self._parent[clone] = state

    def _rotate(self, node: int, parent: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        if left[parent] == node:
            subtree = left[parent] = right[node]
            right[node] = parent
        else:
            subtree = right[parent] = left[node]
            left[node] = parent
        parents[subtree], parents[parent], parents[node] = parent, node, grandparent

    def _splay(self, node: int) -> int:
        """Make `node` the root of its splay tree, and return the tree's colour."""
        parents = self._parent
        left = self._left
        right = self._right
        root = node
        while (is_left := left[parent := parents[node]] == node) or right[
            parent
        ] == node:
            root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                root = grandparent
                if (left[grandparent] == parent) == is_left:
                    self._rotate(parent, grandparent)
                else:
                    self._rotate(node, parent)
            self._rotate(node, parents[node])
        return self._colour[root]

    def access(self, end: int, link: int) -> list[tuple[int, int]]:
        """Attach prefix `end` under `link`, recolour its path, and return each old segment's last state and colour."""
        parents = self._parent
        right = self._right
        colour = self._colour
        parents[end], child, segments = link, end, []
        while (state := parents[child]) != _NONE:
            previous_end = self._splay(state)
            segments.append((state, previous_end))
            colour[right[state]], right[state], child = previous_end, child, state
        colour[child] = end
        return segments


def find_maximal_runs(
    words: Sequence[int], min_length: int = 2, min_repeats: int = 2
) -> Iterator[Run]:
    """Yield each run of at least `min_length` words and `min_repeats` periods once, ordered by end position.

    A square is extended left using its segment's longest string, the longest common suffix of the two end positions.
    It is detected again at each subsequent word that continues the period, and is reported only at the last one.
    """
    automaton = _SuffixAutomaton(words)
    last_occurrences = _LastOccurrenceTree(2 * len(words) + 1)
    longest, link = automaton.longest, automaton.link
    for end in range(1, len(words) + 1):
        if (cloned := automaton.append(end)) != _NONE:
            last_occurrences.insert_above(cloned, link[end])
        for state, previous_end in last_occurrences.access(end, link[end]):
            period = end - previous_end
            if period <= longest[state] and (
                end == len(words) or words[end] != words[previous_end]
            ):
                length = longest[state] + period
                if length >= max(min_length, min_repeats * period):
                    yield Run(end - length, length, period)
