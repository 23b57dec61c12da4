"""Detect and redact personally identifiable information (PII) with a character-level BiLSTM-CRF.

The tagger processes every character. Each text is split into overlapping windows that are decoded independently,
and their spans are then reconciled across the whole text. Spans matched by the strict patterns are always kept.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import (
    unpack_binary_array,
    balanced_slices,
    lengths_to_offsets,
    positions_in_rows,
    to_python_strings,
)
from ledgerkit.llm.frames import bounded_sample, sanitize_text, with_computed_columns
from ledgerkit.llm.pii_patterns import PII_KINDS, Span, certain_spans
from ledgerkit.llm.tagger import Tagger, decode, fit, encode_symbols

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
EXAMPLE_CHARS = 64
MAX_EXAMPLES = 30_000
WINDOW_CHARS = 1024
# Windows overlap by twice this margin. Each window's predictions are used only up to the midpoint of an overlap.
MARGIN_CHARS = 48
_CHARS_PER_BATCH = 2**20


def train_tagger(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = 2000
) -> Tagger:
    """Train a tagger on at most `max_examples` chunks of labelled text, each `EXAMPLE_CHARS` characters long.

    `labelled_docs` has `text`, and `spans` with `kind`, `start` and `end` in code points. Spans with null fields or
    an unknown kind are ignored. Raises `ValueError` if no spans remain.
    """
    text = sanitize_text("text")
    offset = F.col("offset")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(EXAMPLE_CHARS)
    )
    chunks = labelled_docs.select(
        text.alias("text"), "spans", F.explode(offsets).alias("offset")
    ).select(
        F.substring("text", offset + 1, EXAMPLE_CHARS).alias("text"),
        F.filter(
            "spans",
            lambda x: x.kind.isin(*PII_KINDS)
            & (x.end > offset)
            & (x.start < offset + EXAMPLE_CHARS),
        ),
        offset,
    )
    examples = bounded_sample(
        chunks.toDF("text", "spans", "offset"), ["text"], max_examples
    )
    tags = np.zeros((len(examples), EXAMPLE_CHARS), np.int16)
    for row, example in zip(tags, examples, strict=True):
        for span in example.spans or ():
            span_tags = row[
                max(span.start - example.offset, 0) : span.end - example.offset
            ]
            span_tags[:] = 2 * PII_KINDS.index(span.kind) + 2
            span_tags[:1] -= 1
    if not tags.any():
        raise ValueError("there are no labelled spans to learn from")
    padded = "".join(example.text.ljust(EXAMPLE_CHARS) for example in examples).encode()
    return fit(
        encode_symbols(np.frombuffer(padded, np.uint8)).reshape(tags.shape).T,
        tags.T,
        len(PII_KINDS),
        steps,
    )


def _tags_to_spans(tags: np.ndarray, offset: int) -> Iterator[Span]:
    kinds = (tags.astype(np.int64) - 1) // 2
    boundaries = [
        *np.flatnonzero((tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)).tolist(),
        len(tags),
    ]
    for start, end in zip(boundaries, boundaries[1:], strict=False):
        if kinds[start] >= 0:
            yield Span(offset + start, int(kinds[start]), offset + end)


def _predict_window_spans(model: Tagger, texts: pa.Array) -> dict[int, list[Span]]:
    """Return predicted spans by row, keeping those that overlap their window's core (the window minus its margins)."""
    symbols = encode_symbols(unpack_binary_array(texts)[0])
    char_counts = pc.utf8_length(texts).to_numpy()
    stride = WINDOW_CHARS - 2 * MARGIN_CHARS
    window_counts = -(-char_counts // stride)
    rows = np.repeat(np.arange(len(char_counts)), window_counts)
    core_starts = positions_in_rows(window_counts) * stride
    starts = np.maximum(core_starts - MARGIN_CHARS, 0)
    lengths = (
        np.minimum(core_starts + stride + MARGIN_CHARS, char_counts[rows]) - starts
    )
    symbol_offsets = lengths_to_offsets(char_counts)[rows] + starts
    length_order = np.argsort(-lengths, kind="stable")

    spans_by_row = defaultdict(list)
    for windows in (
        length_order[batch]
        for batch in balanced_slices(lengths[length_order], _CHARS_PER_BATCH)
    ):
        for index, tags in decode(
            model, symbols, symbol_offsets[windows], lengths[windows]
        ).items():
            window = windows[index]
            spans = _tags_to_spans(tags, int(starts[window]))
            spans_by_row[rows[window]] += (
                x
                for x in spans
                if x.end > core_starts[window]
                and x.start < core_starts[window] + stride
            )
    return spans_by_row


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans, taking the kind of the longer span at each merge."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.start <= merged[-1].end:
            last = merged.pop()
            span = Span(
                last.start,
                max(last, span, key=lambda x: x.end - x.start).kind,
                max(last.end, span.end),
            )
        merged.append(span)
    return merged


def _reconcile_spans(
    text: str, pattern_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    """Return `pattern_spans` plus the parts of `predicted_spans` that they do not cover."""
    spans = list(pattern_spans)
    is_uncovered = np.ones(len(text) if predicted_spans else 0, np.int8)
    for span in pattern_spans:
        is_uncovered[span.start : span.end] = 0
    for span in _merge_spans(predicted_spans):
        boundaries = span.start + np.flatnonzero(
            np.diff(is_uncovered[span.start : span.end], prepend=0, append=0)
        )
        spans += (
            Span(start, span.kind, end)
            for start, end in boundaries.reshape(-1, 2).tolist()
        )
    return sorted(spans)


def _detect_spans(
    texts: pa.Array, model: Tagger
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    predicted_spans = _predict_window_spans(model, texts)
    for row, text in enumerate(to_python_strings(texts)):
        pattern_spans = certain_spans(text)
        yield text, pattern_spans, _reconcile_spans(
            text, pattern_spans, predicted_spans.get(row, [])
        )


def _compute_span_columns(texts: pa.Array, model: Tagger) -> list[list[list[tuple]]]:
    _, *columns = zip(*_detect_spans(texts, model), strict=True)
    return [
        [[(PII_KINDS[x.kind], x.start, x.end) for x in spans] for spans in column]
        for column in columns
    ]


def _redact_texts(texts: pa.Array, model: Tagger) -> list[list[str]]:
    results = []
    for text, _, spans in _detect_spans(texts, model):
        parts, position = [], 0
        for span in _merge_spans(spans):
            parts += text[position : span.start], f"[{PII_KINDS[span.kind].upper()}]"
            position = span.end
        results.append("".join([*parts, text[position:]]))
    return [results]


def find_personal_data(
    docs: DataFrame, model: Tagger, text_col: str = "text"
) -> DataFrame:
    """Add `certain_spans`, the strict pattern matches, and `spans`, those matches plus the tagger's predictions.

    Each span has a `kind`, and `start` and `end` in code points. Spans are sorted by start, then in `PII_KINDS`
    order. Predicted spans have no minimum length; if one overlaps a pattern match, its remainder is listed separately.
    Null or empty text has no spans, and long text is never truncated. Rows are processed independently, so
    duplicates are retained and empty input yields empty output. Other columns are preserved unless they share an
    output column's name.
    """
    schema = f"certain_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        partial(_compute_span_columns, model=model),
        schema,
    )


def redact(docs: DataFrame, model: Tagger, text_col: str = "text") -> DataFrame:
    """Replace spans detected by `find_personal_data` with placeholders such as `[EMAIL]`. Null text becomes empty."""
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        partial(_redact_texts, model=model),
        f"`{text_col}` string",
    )
