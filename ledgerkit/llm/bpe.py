"""Byte-level BPE encoding and decoding with a tokenization automaton.

All operators work row by row without a shuffle. Other columns are preserved, and output columns overwrite columns of
the same name. Null text is treated as empty, duplicate rows are each encoded, and empty input produces empty
output. Runtime is linear in text length, regardless of word length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_list_array, unpack_list_array, to_python_strings
from ledgerkit.llm.automaton import TokenAutomaton
from ledgerkit.llm.frames import WorkerSingleton, sanitize_text, with_computed_columns
from ledgerkit.llm.vocabulary import (
    ChunkMapper,
    Vocabulary,
    bytes_to_unicode,
    read_tokenizer,
)

_NO_TOKEN = -1


class _Codec:
    """A per-worker BPE encoder and decoder that holds the automaton and its token strings."""

    def __init__(self, definition: str) -> None:
        self._vocabulary = vocabulary = Vocabulary(definition)
        if vocabulary.word_end:
            raise ValueError(
                "tokenizers that mark word ends drop white space, so their tokens cannot be decoded"
            )
        n_tokens = max([*vocabulary.ids.values(), *vocabulary.special_ids.values()]) + 1
        self._automaton = TokenAutomaton(n_tokens, vocabulary.merges)
        usable_tokens = {
            label: token
            for label, token in vocabulary.ids.items()
            if self._automaton.is_usable[token]
        }
        self._label_prefixes = {
            label[:n]: _NO_TOKEN
            for label in usable_tokens
            for n in range(1, len(label))
        } | usable_tokens

        byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        token_bytes = {
            token: label.translate(byte_decoder).encode("latin-1")
            for label, token in vocabulary.ids.items()
        }
        token_bytes |= {
            token: text.encode() for text, token in vocabulary.special_ids.items()
        }
        # All unknown ids map to one extra, empty label.
        self._labels = pa.array(
            [token_bytes.get(token, b"") for token in range(n_tokens + 1)], pa.binary()
        )
        self._chunks = ChunkMapper(
            lambda chunks: pa.array(
                [*map(self._encode_chunk, chunks)], pa.list_(pa.int32())
            )
        )

    def _accepted_path(self, word: str) -> list[int]:
        """Find the unique accepted token sequence for `word` by backtracking, trying the longest match first.

        Each prefix of the word also has a unique path, so no position is visited twice.
        """
        lookup_token = self._label_prefixes.get
        has_arc = self._automaton.has_arc
        target = self._automaton.target
        path: list[int] = []
        stack: list[tuple[int, int, int, int]] = []
        position, state = 0, TokenAutomaton.START
        while position < len(word):
            depth = len(path)
            for end in range(position + 1, len(word) + 1):
                if (token := lookup_token(word[position:end])) is None:
                    break
                if token != _NO_TOKEN:
                    stack.append((depth, state, token, end))
            depth, state, token, position = stack.pop()
            while not has_arc(state, token):
                depth, state, token, position = stack.pop()
            path[depth:] = (token,)
            state = target[token]
        return path

    def _encode_chunk(self, chunk: str) -> list[int]:
        vocabulary, ids = self._vocabulary, []
        for part in vocabulary.specials.split(chunk):
            if part in vocabulary.special_ids:
                ids.append(vocabulary.special_ids[part])
                continue
            for word, _ in vocabulary.split(vocabulary.normalize(part)):
                ids += self._accepted_path(word)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(*self._chunks(texts))

    def decode(self, sequences: pa.ListArray) -> list[str]:
        ids, offsets = unpack_list_array(sequences)
        unknown_id = len(self._labels) - 1
        labels = self._labels.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
        )
        return [
            text.decode(errors="replace")
            for text in to_python_strings(
                pc.binary_join(to_list_array(labels, offsets), b"")
            )
        ]


def _load_codec(df: DataFrame, tokenizer_path: str) -> WorkerSingleton[_Codec]:
    return WorkerSingleton(
        df.sparkSession, _Codec, read_tokenizer(df.sparkSession, tokenizer_path)
    )


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a `token_ids` column, without truncation or padding. Special tokens are recognized but never inserted."""
    codec = _load_codec(docs, tokenizer_path)
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [codec.get().encode(texts)],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the concatenated token strings, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _load_codec(df, tokenizer_path)
    return with_computed_columns(
        df,
        F.col(token_ids_col),
        lambda ids: [codec.get().decode(ids)],
        "decoded string",
        2**20,
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and then `decode` in a single pass, to check that tokenization is lossless for a corpus."""
    codec = _load_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        ids = codec.get().encode(texts)
        return ids, codec.get().decode(ids)

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )
