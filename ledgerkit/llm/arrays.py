"""Executor-side NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened value's index within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group whole rows into contiguous slices of roughly equal total size, as close to `target_size` as possible."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / target_size)), endpoint=False
    )
    return starmap(
        slice,
        pairwise(
            sorted({*np.searchsorted(offsets, split_points).tolist(), len(sizes)})
        ),
    )


def count_active_sequences(lengths: np.ndarray) -> list[int]:
    """Count the sequences still active at each time step. `lengths` must be sorted in descending order."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat `values` and row `offsets`, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary_array(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values, viewed as `dtype`, and offsets of an Arrow string or binary array with no nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_python_strings(texts: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list, ten times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase the ASCII letters in `texts`, then apply `split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` on ASCII whitespace, and return the flattened words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    words = pc.ascii_split_whitespace(trimmed.filter(has_words))
    counts = np.zeros(len(texts), np.int64)
    counts[has_words] = pc.list_value_length(words).to_numpy()
    return words.flatten().dictionary_encode(), counts
