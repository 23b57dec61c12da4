"""Represent the normalized, pre-tokenized form of every prefix of text chunks as a forest with one node per byte.

Most prefixes are normalized and split the same way as the start of the full chunk, so a chunk is a single path. Where
they differ, such as after the `e` of a decomposed `\u00e9` or the `'r` of `we're`, a short branch stores the difference.
Branch length is bounded: for a prefix that ends deep in a run of combining marks, the forest stores only the stem up
to the first mark, and `mark_runs` tracks the remainder.
"""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from ledgerkit.llm.arrays import positions_in_rows
from ledgerkit.llm.vocabulary import Vocabulary

# Truncating text can only shift a word boundary next to an apostrophe or within a run of whitespace.
_UNSTABLE_PATTERN = re.compile(r"'|.\s", re.DOTALL)
# The boundary shifts by less than the length of the longest contraction, such as 'll.
_REACH = 3
# A letter composes with at most three marks, so one of the first four in a combining class remains and blocks the rest.
_MARKS_PER_CLASS = 4
# Marks with the lowest and highest combining class.
_FIRST_MARK, _LAST_MARK = "\u0334", "\u0345"


class _Prefix(NamedTuple):
    """A normalized prefix: the first `length` characters of the normalized chunk, then `rest`, then combining marks."""

    length: int
    rest: str = ""
    marks: str = ""
    surplus: str = ""


class MarkedPrefix(NamedTuple):
    """A prefix, at index `number`, that extends past its node into a run of combining marks."""

    number: int
    # The first few marks of each combining class in the run, normalized. The node ends with the first of them.
    marks: str
    # Marks beyond the per-class limit that the prefix's last character adds to the run.
    surplus: str


class PrefixForest(NamedTuple):
    """Arrays indexed by node. Node 0 is the empty prefix, and parents precede their children."""

    byte: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    starts_word: np.ndarray
    in_word: np.ndarray
    # For each character in the chunks, the node of the prefix that ends at that character.
    prefix_nodes: np.ndarray
    mark_runs: list[list[MarkedPrefix]]


def _is_combining_mark(char: str, normalize: Callable[[str], str]) -> bool:
    """Return whether the tokenizer treats `char` as a combining mark.

    Python may recognize marks that are too new for the tokenizer, which treats them as letters.
    """
    pairs = (char + _FIRST_MARK, _LAST_MARK + char)
    return bool(unicodedata.combining(char)) and any(
        normalize(pair) != pair for pair in pairs
    )


def _normalized_prefixes(
    chunk: str, normalized: str, normalize: Callable[[str], str]
) -> Iterator[_Prefix]:
    """Yield each normalized prefix of `chunk`, given the `normalized` form of the full chunk.

    Only the trailing cluster (a letter and its marks) is renormalized, and it retains only as many marks per class
    as can affect the letter. The cost per prefix therefore does not grow with the length of the trailing mark run.
    """
    normalized_chars = {char: normalize(char) for char in set(chunk)}
    if "".join(map(normalized_chars.get, chunk)) == normalized:
        yield from map(
            _Prefix, accumulate(len(normalized_chars[char]) for char in chunk)
        )
        return
    combining_marks = {
        char
        for char in normalized_chars
        if _is_combining_mark(normalized_chars[char][0], normalize)
    }
    offset = 0
    cluster = ""
    normalized_cluster = ""
    class_counts = Counter()
    n_surplus = 0
    for char in chunk:
        retained, surplus = char, ""
        if char in combining_marks:
            retained = ""
            for mark in normalized_chars[char]:
                class_counts[combining_class := unicodedata.combining(mark)] += 1
                if class_counts[combining_class] > _MARKS_PER_CLASS:
                    surplus += mark
                else:
                    retained += mark
            n_surplus += len(surplus)
        if retained:
            extended = normalize(cluster + retained)
            if (
                char not in combining_marks
                and extended == normalized_cluster + normalized_chars[char]
            ):
                offset += len(normalized_cluster) + n_surplus
                cluster = char
                normalized_cluster = normalized_chars[char]
                class_counts = Counter()
                n_surplus = 0
            elif extended != normalized_cluster:
                cluster = cluster + retained
                normalized_cluster = extended
            stem = (
                _stem(normalized_cluster)
                if class_counts.total() > _MARKS_PER_CLASS
                else normalized_cluster
            )
            head = (
                (offset + len(stem), "")
                if normalized.startswith(stem, offset)
                else (offset, stem)
            )
        yield _Prefix(
            *head,
            (
                normalized_cluster[len(stem) - 1 :]
                if class_counts.total() > _MARKS_PER_CLASS
                else ""
            ),
            surplus,
        )


def _stem(cluster: str) -> str:
    """Truncate a normalized cluster after its first mark. All later marks belong to the same word as that mark."""
    return cluster[
        : next(
            end for end, char in enumerate(cluster, 1) if unicodedata.combining(char)
        )
    ]


class _TextBranches:
    """Concatenated text branches, each attached to an earlier parent character. Character 0 is the root."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = vocabulary.split
        self.texts = [" "]
        self.size = 1
        self.links: list[int] = []
        self.words: list[int] = []
        self.continuations: list[int] = []
        self.prefix_ends: list[int] = []
        self.mark_runs: list[list[MarkedPrefix]] = []

    def add(self, text: str, parent: int = 0, root: int = 0) -> int:
        """Add a branch under `parent` and return the index just before its first character.

        `parent` is a character in the branch that starts after index `root`.
        """
        start = self.size
        for _, (word_start, word_end) in self._split(text):
            self.words += start + word_start, start + word_end
        if text:
            self.links += start, parent, root
            self.texts.append(text)
            self.size += len(text)
        return start - 1

    def add_prefixes(
        self, prefixes: Iterator[_Prefix], normalized: str, root: int
    ) -> None:
        """Record the last character index and any trailing marks for each prefix of the branch `normalized`."""
        word_starts = [0, *(start for _, (start, _) in self._split(normalized))]
        previous = _Prefix(-1)
        for prefix in prefixes:
            if prefix.marks:
                if not previous.marks:
                    self.mark_runs.append([])
                self.mark_runs[-1].append(
                    MarkedPrefix(len(self.prefix_ends), prefix.marks, prefix.surplus)
                )
            has_same_end = prefix[:2] == previous[:2]
            self.prefix_ends.append(
                self.prefix_ends[-1]
                if has_same_end
                else self._end(prefix, normalized, root, word_starts)
            )
            previous = prefix

    def _end(
        self, prefix: _Prefix, normalized: str, root: int, word_starts: list[int]
    ) -> int:
        lookback_start = max(0, prefix.length - _REACH)
        if not prefix.rest and not _UNSTABLE_PATTERN.search(
            normalized, lookback_start, prefix.length
        ):
            return root + prefix.length
        word_start = word_starts[bisect_right(word_starts, lookback_start) - 1]
        # Deep inside a word, two characters of context are enough to determine how it continues.
        branch_start = (
            word_start if lookback_start - word_start < _REACH else lookback_start - 1
        )
        if branch_start != word_start:
            self.continuations.append(self.size)
        self.add(
            normalized[branch_start : prefix.length] + prefix.rest,
            *((root + branch_start, root) if branch_start else ()),
        )
        return self.size - 1


def build_prefix_forest(chunks: list[str], vocabulary: Vocabulary) -> PrefixForest:
    """Build the prefix forest for `chunks`, treating special tokens as ordinary text."""
    branches = _TextBranches(vocabulary)
    for chunk in chunks:
        normalized = vocabulary.normalize(chunk)
        root = branches.add(normalized)
        if (
            len(normalized) == len(chunk)
            and not _UNSTABLE_PATTERN.search(chunk)
            and unicodedata.is_normalized("NFC", chunk)
        ):
            branches.prefix_ends += range(root + 1, branches.size)
        else:
            branches.add_prefixes(
                _normalized_prefixes(chunk, normalized, vocabulary.normalize),
                normalized,
                root,
            )

    text_bytes = np.frombuffer("".join(branches.texts).encode(), np.uint8)
    first_byte = np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))
    last_byte = first_byte[1:] - 1
    starts, parents, roots = np.array([0, 0, 0, *branches.links]).reshape(-1, 3).T
    parent_nodes = np.arange(-1, len(text_bytes) - 1)
    parent_nodes[first_byte[starts]] = last_byte[parents]
    lengths = np.diff(first_byte[starts], append=len(text_bytes))
    depth = positions_in_rows(lengths) + np.repeat(
        last_byte[parents] - last_byte[roots], lengths
    )

    word_starts, word_ends = (
        first_byte[np.array(branches.words, np.int64)].reshape(-1, 2).T
    )
    start_flags, end_flags = np.zeros((2, len(text_bytes) + 1), np.int8)
    start_flags[word_starts], end_flags[word_ends] = 1, 1
    in_word = np.cumsum(start_flags - end_flags)[:-1] > 0
    start_flags[first_byte[branches.continuations]] = 0
    prefix_nodes = last_byte[branches.prefix_ends]
    return PrefixForest(
        text_bytes,
        parent_nodes,
        depth,
        start_flags[:-1] > 0,
        in_word,
        prefix_nodes,
        branches.mark_runs,
    )
