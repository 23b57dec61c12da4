"""Count tokens for every prefix of a run of combining marks, in time linear in the run length.

Unicode normalization sorts a run by combining class, so a new mark can be inserted in the middle of the normalized
text and shift everything after it. Within each combining class, however, the marks are append-only. The dynamic
programming algorithm therefore runs forward as a state machine with a small state, and each class's run caches its
progress by entry state. Each prefix then costs one step per combining class.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

from ledgerkit.llm.automaton import TokenAutomaton

# A candidate start for the last token: (bytes read since, automaton state at that position, preceding token count).
Opening = tuple[bytes, int, int]
# All candidate starts, with counts relative to the token count of the bytes read so far.
State = tuple[Opening, ...]


class _CombiningClassRun:
    def __init__(self) -> None:
        self.marks: list[str] = []
        # Maps each entry state to (number of marks read, resulting state, number of tokens added).
        self.progress: dict[State, tuple[int, State, int]] = {}


class MarkRunCounter:
    """Resumes token counting mid-word. `inner` holds the word-internal tokens and `final` the word-final ones."""

    def __init__(
        self,
        inner: dict[bytes, int],
        final: dict[bytes, int],
        automaton: TokenAutomaton,
    ) -> None:
        self._inner = inner
        self._final = final
        self._automaton = automaton
        self._beginnings = {
            token[:length]
            for token in (*inner, *final)
            for length in range(len(token) + 1)
        }
        self.longest_token = max(map(len, self._beginnings))
        self._read = lru_cache(2**14)(self._read_anew)

    def _last_token(
        self, candidates: Iterable[Opening], token_ids: dict[bytes, int]
    ) -> tuple[int, int]:
        return next(
            (token_ids[suffix], prev_count + 1)
            for suffix, state, prev_count in candidates
            if suffix in token_ids and self._automaton.has_arc(state, token_ids[suffix])
        )

    def _settled(self, candidates: list[Opening]) -> tuple[State, int]:
        token_id, count = self._last_token(candidates, self._inner)
        viable = (
            (suffix, state, prev_count - count)
            for suffix, state, prev_count in candidates
            if suffix in self._beginnings
        )
        return (*viable, (b"", self._automaton.target[token_id], 0)), count

    def _read_anew(self, state: State, marks: str) -> tuple[State, int]:
        total = 0
        for byte in marks.encode():
            state, n_added = self._settled(
                [(suffix + bytes([byte]), *rest) for suffix, *rest in state]
            )
            total += n_added
        return state, total

    def _read_lane(
        self, entry_state: State, class_run: _CombiningClassRun
    ) -> tuple[State, int]:
        n_read, state, total = class_run.progress.get(entry_state) or (
            0,
            entry_state,
            0,
        )
        for mark in class_run.marks[n_read:]:
            state, n_added = self._read(state, mark)
            total += n_added
        class_run.progress[entry_state] = len(class_run.marks), state, total
        return state, total

    def counts(
        self, prefixes: Iterable[tuple[list[Opening], str, str]]
    ) -> Iterator[int]:
        """Yield the token count of each prefix of a run, given as (candidates after stem, marks, overflow marks)."""
        class_runs = defaultdict(_CombiningClassRun)
        cache_key = None
        for candidates, marks, overflow_marks in prefixes:
            for mark in overflow_marks:
                class_runs[unicodedata.combining(mark)].marks.append(mark)
            if cache_key != (cache_key := (candidates, marks, len(class_runs))):
                stem_result = self._settled(candidates)
                segments = _build_normalized_segments(marks, class_runs)
            state, count = stem_result
            for segment in segments:
                state, n_added = (
                    self._read if isinstance(segment, str) else self._read_lane
                )(state, segment)
                count += n_added
            yield count + self._last_token(state, self._final)[1]


def _build_normalized_segments(
    marks: str, class_runs: dict[int, _CombiningClassRun]
) -> list[str | _CombiningClassRun]:
    """Insert each class run after the `marks` of its combining class, skipping `marks[0]`, which ends the stem."""
    end_offsets = {
        unicodedata.combining(mark): end for end, mark in enumerate(marks, 1)
    }
    segments, start = [], 1
    for combining_class in sorted(class_runs, key=end_offsets.get):
        segments += (
            marks[start : end_offsets[combining_class]],
            class_runs[combining_class],
        )
        start = end_offsets[combining_class]
    return [*segments, marks[start:]]
