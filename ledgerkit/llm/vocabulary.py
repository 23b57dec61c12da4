"""Load tokenizer files and cache per-word results so that each distinct word is processed only once."""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerkit.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    balanced_slices,
    unpack_list_array,
    to_python_strings,
)
from ledgerkit.paths import ClusterPath

# Supported tokenizers pre-tokenize with either the byte-level default or this pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_MULTIBYTE_SPACES = [
    space.encode() for space in map(chr, range(0x80, 0x3001)) if space.isspace()
]
# After a letter, these characters always start a new word, and no following character can combine with them.
_PUNCTUATION = b'!"#$%&()*+,-./:;?]'
_NEW_CHUNK_BYTES = 2**17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the file URI of tokenizer `name` in the local `folder`, which defaults to `$TOKENIZER_DIR`."""
    return f"file://{Path(folder or os.environ['TOKENIZER_DIR'], name).resolve()}"


def _steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _is_supported(step: dict) -> bool:
    match step:
        case {"type": "NFC" | "Lowercase"} | {
            "type": "ByteLevel",
            "add_prefix_space": False,
        }:
            return True
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
            "invert": True,
        }:
            return pattern == _WORD_PATTERN
    return False


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a byte-level BPE tokenizer's JSON. Other tokenizers are rejected because their tokens may span words."""
    tokenizer_json = ClusterPath(spark, path).read_text()
    config = json.loads(tokenizer_json)
    steps = _steps(config["normalizer"], "normalizers") + _steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    options = [
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        x[name]
        for x in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    options += [
        len(_find_chunk_starts(*unpack_binary_array(pa.array([x["content"]])))) > 2
        for x in config["added_tokens"]
    ]
    is_byte_bpe = (
        config["model"]["type"] == "BPE" and steps and steps[-1]["type"] == "ByteLevel"
    )
    n_splits = sum(
        step["type"] == "Split" or step.get("use_regex", False) for step in steps
    )
    if (
        not is_byte_bpe
        or n_splits != 1
        or any(options)
        or not all(map(_is_supported, steps))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def bytes_to_unicode() -> str:
    """Return each byte's vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    placeholders = map(chr, range(256, 512))
    return "".join(
        x if x.isprintable() and x != " " else next(placeholders)
        for x in map(chr, range(256))
    )


class Vocabulary:
    """A tokenizer's token IDs, BPE merges, normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_vocab_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self.normalize: Callable[[str], str] = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        # Splits normalized text into words in the `bytes_to_unicode` alphabet, each with its character offsets.
        self.split: Callable[[str], list[tuple[str, tuple[int, int]]]] = (
            tokenizer.pre_tokenizer.pre_tokenize_str
        )


def _find_chunk_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: text starts, starts of whitespace runs, and punctuation after a letter."""
    # Each bit is one boundary type. Split between two bytes when their left and right masks share a bit.
    left_mask, right_mask = np.zeros((2, 256), np.uint8)
    left_mask[33:], right_mask[list(string.whitespace.encode())] = 0b01, 0b01
    left_mask[list(string.ascii_letters.encode())], right_mask[list(_PUNCTUATION)] = (
        0b11,
        0b10,
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = left_mask[data[:-1]] & right_mask[data[1:]]
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_start[
        after_multibyte[
            np.isin(
                suffixes, [int.from_bytes(space[-2:]) for space in _MULTIBYTE_SPACES]
            )
        ]
    ] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class ChunkMapper:
    """Maps each chunk to a list of numbers with `compute` and concatenates the lists for each text.

    A chunk is typically one word with its leading whitespace. Results are cached in Arrow arrays capped at
    roughly `memory_bytes`, so only the worker's cache misses are processed in Python.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.ListArray],
        memory_bytes: int = 64 * 2**20,
    ) -> None:
        self._compute = compute
        self._memory_bytes = memory_bytes
        self._known = self._computed(pa.array([], pa.binary()))

    def _computed(self, chunks: pa.Array) -> pa.Table:
        return pa.table(
            {
                "chunk": chunks,
                "numbers": self._compute(to_python_strings(chunks.view(pa.string()))),
            }
        )

    def _results(self, distinct_chunks: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._known["chunk"], value_set=distinct_chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        uncached = distinct_chunks.take(misses)
        slices = balanced_slices(
            pc.binary_length(uncached).to_numpy(), _NEW_CHUNK_BYTES
        )
        computed = [self._computed(uncached[chunk_slice]) for chunk_slice in slices]
        results = pa.concat_tables([self._known.filter(indices.is_valid()), *computed])
        self._known = (
            results
            if self._known.nbytes > self._memory_bytes
            else pa.concat_tables([self._known, *computed])
        )
        return (
            results["numbers"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all `texts` and each text's offset into them."""
        data, text_offsets = unpack_binary_array(texts)
        starts = _find_chunk_starts(data, text_offsets)
        chunks = to_binary_array(data, starts).dictionary_encode()
        values, chunk_offsets = unpack_list_array(
            self._results(chunks.dictionary).take(chunks.indices)
        )
        return values, chunk_offsets[np.searchsorted(starts, text_offsets)]
