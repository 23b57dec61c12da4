"""Compute exact token counts for every prefix of a text using dynamic programming.

Dropping the last token of a BPE encoding yields the encoding of the shorter text. A prefix's count is therefore
one more than the count at the start of its last token, and that token is the only one ending there that can
follow the last token of the shorter prefix. With the counts precomputed, token budget and truncation queries are
array lookups.
"""

from collections import defaultdict
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_list_array, lengths_to_offsets
from ledgerkit.llm.automaton import TokenAutomaton
from ledgerkit.llm.frames import WorkerSingleton, sanitize_text, with_computed_columns
from ledgerkit.llm.mark_runs import MarkRunCounter, Opening
from ledgerkit.llm.prefix_forest import PrefixForest, build_prefix_forest
from ledgerkit.llm.vocabulary import (
    ChunkMapper,
    Vocabulary,
    bytes_to_unicode,
    read_tokenizer,
)

# DP table row indices: the prefix ends mid-word, or the prefix is treated as the complete text.
_GOES_ON, _ENDS = 0, 1
# Minimum number of prefixes at one depth to vectorize. Below this, a plain loop is faster.
_ARRAY_WIDTH = 96


class _SuffixTrie(NamedTuple):
    """A trie of reversed token bytes. A node's child for a given byte is `children[base[node] + byte]`."""

    base: np.ndarray
    children: np.ndarray
    token: np.ndarray


def _build_token_lookups(
    vocabulary: Vocabulary, is_usable: list[bool]
) -> list[dict[bytes, int]]:
    """Build a bytes-to-token-ID lookup for each DP table row: word-internal tokens and word-final tokens."""
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    word_end = vocabulary.word_end
    lookups: list[dict[bytes, int]] = [{}, {}]
    for token, token_id in vocabulary.ids.items():
        for row in [int(token.endswith(word_end))] if word_end else [_GOES_ON, _ENDS]:
            if is_usable[token_id]:
                lookups[row][
                    bytes(map(char_to_byte.get, token.removesuffix(word_end)))
                ] = token_id
    return lookups


def _build_suffix_trie(lookups: list[dict[bytes, int]]) -> _SuffixTrie:
    """Build a suffix trie with one root per DP table row, using the row index as the root's node ID."""
    edges: dict[int, dict[int, int]] = defaultdict(dict)
    tokens = [-1, -1]
    for root, lookup in enumerate(lookups):
        for token_bytes, token in lookup.items():
            node = root
            for byte in reversed(token_bytes):
                node = edges[node].setdefault(byte, len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            tokens[node] = token
    base = np.zeros(len(tokens), np.int64)
    children = []
    for node, out_edges in edges.items():
        base[node] = len(children) - min(out_edges)
        children += (
            out_edges.get(byte, 0) for byte in range(min(out_edges), max(out_edges) + 1)
        )
    return _SuffixTrie(base, np.array(children, np.int32), np.array(tokens))


class _DPTable(NamedTuple):
    """Dynamic programming arrays, indexed by prefix forest node."""

    counts: np.ndarray
    # The last token, assuming the word continues.
    last_token: np.ndarray
    # The automaton state and token count before the node's byte, assuming a token starts there.
    states: np.ndarray
    before: np.ndarray


class _PrefixCounter:
    """Per-worker prefix token counter that holds the lookup tables and caches counts by chunk."""

    def __init__(self, tokenizer_json: str) -> None:
        self._vocabulary = vocabulary = Vocabulary(tokenizer_json)
        self._automaton = automaton = TokenAutomaton(
            max(vocabulary.ids.values()) + 1, vocabulary.merges
        )
        self._trie = _build_suffix_trie(
            _build_token_lookups(vocabulary, automaton.is_usable)
        )
        self._missing = np.frombuffer(automaton.missing, np.uint8)
        self._target = np.array(automaton.target)
        self._column_byte = np.array(automaton.column_byte)
        self._column_bit = np.array(automaton.column_bit, np.uint8)
        self._chunks = ChunkMapper(self._steps)

    @cached_property
    def _mark_runs(self) -> MarkRunCounter:
        return MarkRunCounter(
            *_build_token_lookups(self._vocabulary, self._automaton.is_usable),
            self._automaton,
        )

    def _last_tokens(
        self, forest: PrefixForest, states: np.ndarray, end_nodes: np.ndarray, root: int
    ) -> np.ndarray:
        """Return the last token of each prefix in `end_nodes` and the node of that token's first byte."""
        result = np.empty((2, len(end_nodes)), np.int64)
        pending = np.arange(len(end_nodes))
        trie_nodes = np.full(len(end_nodes), root)
        start_nodes = end_nodes
        while len(pending):
            trie_nodes = self._trie.children[
                self._trie.base[trie_nodes] + forest.byte[start_nodes]
            ]
            tokens = self._trie.token[trie_nodes]
            no_arc = (
                self._missing[states[start_nodes] + self._column_byte[tokens]]
                & self._column_bit[tokens]
            )
            is_match = (tokens >= 0) & (no_arc == 0)
            hits = np.flatnonzero(is_match)
            misses = np.flatnonzero(~is_match)
            result[0, pending[hits]], result[1, pending[hits]] = (
                tokens[hits],
                start_nodes[hits],
            )
            pending = pending[misses]
            trie_nodes = trie_nodes[misses]
            start_nodes = forest.parent[start_nodes[misses]]
        return result

    def _fill_level(
        self, forest: PrefixForest, table: _DPTable, nodes: np.ndarray
    ) -> None:
        """Fill the DP table for nodes at the same depth using vectorized operations."""
        counts, last_token, states, counts_before = table
        parents = forest.parent[nodes]
        in_word = forest.in_word[nodes]
        continues_word = in_word & ~forest.starts_word[nodes]
        states[nodes] = np.where(
            continues_word, self._target[last_token[parents]], TokenAutomaton.START
        )
        counts[_ENDS, nodes] = counts_before[nodes] = counts[
            np.where(continues_word, _GOES_ON, _ENDS), parents
        ]
        nodes = nodes[in_word]
        for row in (_ENDS, _GOES_ON):
            last_token[nodes], start_nodes = self._last_tokens(
                forest, states, nodes, row
            )
            counts[row, nodes] = counts_before[start_nodes] + 1

    def _fill_in_turn(
        self, forest: PrefixForest, table: _DPTable, nodes: np.ndarray
    ) -> None:
        """Apply the `_fill_level` recurrence sequentially. Used for the tails of a few very long chunks."""
        counts, last_token, states, counts_before = map(memoryview, table)
        byte, parent, _, starts_word, in_word = map(memoryview, forest[:5])
        base, children, token_at = map(memoryview, self._trie)
        target = self._automaton.target
        has_arc = self._automaton.has_arc
        for node in memoryview(nodes):
            parent_node = parent[node]
            continues_word = in_word[node] and not starts_word[node]
            states[node] = (
                target[last_token[parent_node]]
                if continues_word
                else TokenAutomaton.START
            )
            counts[_ENDS, node] = counts_before[node] = counts[
                _GOES_ON if continues_word else _ENDS, parent_node
            ]
            for row in (_ENDS, _GOES_ON) if in_word[node] else ():
                start_node = node
                trie_node = children[base[row] + byte[node]]
                while (token := token_at[trie_node]) < 0 or not has_arc(
                    states[start_node], token
                ):
                    start_node = parent[start_node]
                    trie_node = children[base[trie_node] + byte[start_node]]
                last_token[node], counts[row, node] = (
                    token,
                    counts_before[start_node] + 1,
                )

    def _table(self, forest: PrefixForest) -> _DPTable:
        last_token, before = np.zeros((2, len(forest.byte)), np.int32)
        table = _DPTable(
            np.zeros((2, len(before)), np.int32),
            last_token,
            np.zeros(len(before), np.int64),
            before,
        )
        nodes_by_depth = np.argsort(forest.depth, kind="stable")
        level_sizes = np.bincount(forest.depth)
        offsets = lengths_to_offsets(level_sizes)
        n_filled = 0
        for depth in np.flatnonzero(level_sizes >= _ARRAY_WIDTH):
            self._fill_in_turn(forest, table, nodes_by_depth[n_filled : offsets[depth]])
            n_filled = offsets[depth + 1]
            self._fill_level(forest, table, nodes_by_depth[offsets[depth] : n_filled])
        self._fill_in_turn(forest, table, nodes_by_depth[n_filled:])
        return table

    def _counts(self, forest: PrefixForest) -> np.ndarray:
        """Return the token count of each prefix."""
        table = self._table(forest)

        @lru_cache(1)
        def get_token_starts(node: int) -> list[Opening]:
            candidates, suffix = [], b""
            while len(suffix) < self._mark_runs.longest_token:
                suffix = bytes([forest.byte[node]]) + suffix
                candidates.insert(
                    0, (suffix, int(table.states[node]), int(table.before[node]))
                )
                if forest.starts_word[node]:
                    break
                node = forest.parent[node]
            return candidates

        counts = table.counts[_ENDS, forest.prefix_nodes]
        for run in forest.mark_runs:
            prefixes = (
                (get_token_starts(forest.prefix_nodes[index]), marks, surplus)
                for index, marks, surplus in run
            )
            counts[[prefix.number for prefix in run]] = list(
                self._mark_runs.counts(prefixes)
            )
        return counts

    def _steps(self, chunks: list[str]) -> pa.ListArray:
        """Return per-character token count deltas for each chunk. Deltas can be negative."""
        segments, special_spans = [], []
        for chunk in chunks:
            *splits, remainder = self._vocabulary.specials.split(chunk)
            for index in range(0, len(splits), 2):
                text, special_token = splits[index : index + 2]
                segments.append(text + special_token)
                special_spans.append((len(segments), len(special_token)))
            if remainder:
                segments.append(remainder)
        forest = build_prefix_forest(segments, self._vocabulary)
        counts = self._counts(forest)
        offsets = lengths_to_offsets([*map(len, segments)])
        deltas = np.diff(counts, prepend=0).astype(np.int16)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        # A special token counts as ordinary text until its last character, then collapses to a single token.
        for end, length in special_spans:
            deltas[offsets[end] - 1] = (
                1 - deltas[offsets[end] - length : offsets[end] - 1].sum()
            )
        return to_list_array(deltas, lengths_to_offsets([*map(len, chunks)]))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        deltas, offsets = self._chunks(texts)
        output_offsets = offsets + np.arange(len(offsets))
        counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        counts -= np.repeat(counts[output_offsets[:-1]], np.diff(output_offsets))
        return to_list_array(counts, output_offsets)


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `prefix_tokens`, an array whose element `n` is the token count of the text's first `n` code points.

    Special tokens in the text are recognized, but none are added. Null or empty text yields `[0]`.
    Rows are processed independently, so duplicates are preserved and empty input yields empty output. An existing
    `prefix_tokens` column is replaced and other columns are preserved. Time and memory are linear in text length,
    even for very long words or runs of combining marks.
    """
    counter = WorkerSingleton(
        docs.sparkSession,
        _PrefixCounter,
        read_tokenizer(docs.sparkSession, tokenizer_path),
    )
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [counter.get()(texts)],
        "prefix_tokens array<int>",
    )


def total_tokens(counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts_col, -1).cast("long")


def tokens_in_prefix(length: Column | int, counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the first `length` code points, or of the full text if it is shorter."""
    return F.get(
        counts_col,
        F.greatest(F.lit(0), F.least(F.lit(length), F.size(counts_col) - 1)).cast(
            "int"
        ),
    ).cast("long")


def longest_prefix_within(
    budget: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the code point length of the longest prefix with at most `budget` tokens, or null if `budget` < 0."""
    from_end = F.array_position(
        F.reverse(F.transform(counts_col, lambda count: count <= budget)), True
    )
    return F.size(counts_col) - F.when(total_tokens(counts_col) <= budget, 1).otherwise(
        F.when(F.lit(budget) >= 0, from_end)
    )
