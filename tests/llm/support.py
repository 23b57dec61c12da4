"""Shared inputs and pure-Python reference implementations for the corpus tests. All texts are synthetic."""

import os
import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "É é\xa0nbsp\x1cfs",
    "日本語 😀\x00",
    "word " * 30_000,
]

# Text fragments that trigger edge cases in tokenizer normalization, splitting and merging.
_TRICKY_FRAGMENTS = (
    *(
        "a",
        "e",
        "r",
        "l",
        "s",
        "the",
        "tion",
        "'",
        "'re",
        "'ll",
        "!",
        "!!!",
        "1",
        "23",
        "</w>",
        ">",
        "=",
        "\x00",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x1c",
        "\x85",
        "\u200b",
        "é",
        "日本",
        "😀",
        "İ",
        "Σ",
        "\u212b",
    ),
    *(
        "\u0301",
        "\u0323",
        "\u0338",
        "J\u030c",
        "\u1100",
        "\u1161",
        "\u11a8",
        "क\u093c",
        "\u0f71\u0f72",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        ".",
        "),",
        "\u0958",
        "\u0344",
        "\u3000",
    ),
)


def generate_tricky_texts(count: int) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(_TRICKY_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def read_sample_texts(samples: Path, scale: str = "sf0.001") -> list[str]:
    return pq.read_table(samples / scale / "documents.parquet")["text"].to_pylist()


def prose(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with IDs starting at 0, plus `conflicting_columns` and a column whose name needs quoting."""
    extra_columns = [*conflicting_columns, "a.b c"]
    schema = ", ".join(
        [
            "doc_id long, text string, lang string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    rows = [(doc_id, text, "en", *extra_columns) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).coalesce(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {id_: min(component) for id_, component in components.items()}


def find_runs_brute_force(
    sequence: list, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, by checking every period at every position."""
    periods = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        match_mask = bytes(
            a == b for a, b in zip(sequence, sequence[period:], strict=False)
        )
        for match in re.finditer(b"\x01+", match_mask):
            if len(match[0]) + period >= max(min_length, min_repeats * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(sequence: list[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(sequence) if index not in dropped_indices
    )
