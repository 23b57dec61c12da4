"""Detect and collapse consecutively repeated word sequences in text.

Looping generated text, keyword stuffing and scraped widgets all appear as runs: word sequences that repeat with a
fixed period, which may be one word or thousands. The `squares` module finds all such runs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_list_array, lengths_to_offsets, split_words
from ledgerkit.llm.frames import sanitize_text, with_computed_columns
from ledgerkit.llm.squares import Run, find_maximal_runs

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a qualifying run: at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run repeats its period at least twice, not {self.min_repeats} times"
            )

    @property
    def recurring_window(self) -> int:
        """The largest width, in words, at which every window in a qualifying run recurs one period earlier or later."""
        periods = range(1, max(self.min_words, 1) + 1)
        return min(
            max(self.min_words, self.min_repeats * period) - 2 * period + 1
            for period in periods
        )


def _find_recurring_ranges(
    word_ids: np.ndarray, row_ids: np.ndarray, width: int
) -> list[list[int]]:
    """Return the maximal ranges of `word_ids` in which every window of `width` words recurs in the same row.

    Every run is fully contained in one range, so one automaton per range finds the same runs as one for the whole
    text, using far less memory. Windows are compared by hash; a collision can only extend a range.
    """
    n_windows = max(len(word_ids) - width + 1, 0)
    hashes = row_ids[:n_windows].astype(np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_FACTOR + word_ids[offset : offset + n_windows]
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_recurring = np.zeros(n_windows, np.int8)
    is_recurring[order[duplicates]] = is_recurring[order[duplicates + 1]] = 1
    is_recurring &= row_ids[:n_windows] == row_ids[width - 1 :]
    extends_range = (
        is_recurring[1:] & is_recurring[:-1] & (np.diff(row_ids[:n_windows]) == 0)
    )
    first_windows, last_windows = (
        np.flatnonzero(is_recurring > np.pad(extends_range, pad)[:n_windows])
        for pad in ((1, 0), (0, 1))
    )
    return np.stack([first_windows, last_windows + width], axis=1).tolist()


def _find_and_collapse_runs(texts: pa.Array, rule: RunRule) -> tuple:
    words, counts = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.uint64)
    offsets = lengths_to_offsets(counts)
    row_ids = np.repeat(np.arange(len(texts)), counts)
    runs = [[] for _ in counts]
    keep_mask = np.ones(len(word_ids), bool)
    for first, stop in _find_recurring_ranges(word_ids, row_ids, rule.recurring_window):
        row = row_ids[first]
        offset_in_row = first - int(offsets[row_ids[first]])
        for start, length, period in find_maximal_runs(
            word_ids[first:stop].tolist(), rule.min_words, rule.min_repeats
        ):
            runs[row].append(Run(offset_in_row + start, length, period))
            keep_mask[first + start + period : first + start + length] = False
    kept_words = to_list_array(
        words.filter(keep_mask).dictionary_decode(),
        lengths_to_offsets(keep_mask)[offsets],
    )
    return (
        counts,
        [
            sorted(row_runs, key=lambda run: (run.start, run.period))
            for row_runs in runs
        ],
        pc.binary_join(kept_words, " "),
    )


def with_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `runs` sorted by start and period, and `collapsed`, the text with each run cut to one period.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based `start` word index, a
    `length` in words and its smallest `period`. Runs may overlap and nest; `collapsed` drops every word after the
    first period of any run and joins the rest with single spaces.

    Null or blank text has no runs and collapses to an empty string. A text of n words takes O(n log n) time and O(n)
    memory. Rows are processed independently without a shuffle, so duplicates are retained and empty input yields
    empty output. Other columns are preserved unless they share an output column's name.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        partial(_find_and_collapse_runs, rule=rule),
        _RESULT_SCHEMA,
    )


def strongest_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best.period > best["length"] * run.period, run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), max_by_ratio)
