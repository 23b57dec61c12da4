import os
import time
import tracemalloc
import unicodedata
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from ledgerkit.llm import token_counts
from ledgerkit.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ledgerkit.llm.token_counts import (
    longest_prefix_within,
    tokens_in_prefix,
    total_tokens,
    with_prefix_counts,
)
from ledgerkit.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    read_sample_texts,
    generate_tricky_texts,
)

ACCENTS = [
    chr(code_point)
    for code_point in range(0x300, 0x370)
    if unicodedata.combining(chr(code_point))
]
ALL_MARKS = [
    chr(code_point)
    for code_point in range(0x1F000)
    if unicodedata.combining(unicodedata.normalize("NFD", chr(code_point))[0])
]


def counts(tokenizer, texts):
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_prefix_counts_match_reference_tokenizer(spark, samples, name):
    texts = [*generate_tricky_texts(2000), "a" * 200, " " * 50 + "x", "e\u0301" * 60]
    texts += [text[:300] for text in read_sample_texts(samples)[:20]]
    tokenizer = load_reference_tokenizer(name)
    for row in with_prefix_counts(
        documents(spark, texts), resolve_tokenizer_path(name)
    ).collect():
        assert row.prefix_tokens == counts(
            tokenizer, [row.text[:n] for n in range(len(row.text) + 1)]
        ), row.text


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def in_one_task(request):
    counter = token_counts._PrefixCounter(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    )
    return lambda texts: counter(pa.array(texts)), load_reference_tokenizer(
        request.param
    )


def test_prefix_counts_within_combining_mark_sequences(in_one_task):
    count_prefixes, tokenizer = in_one_task
    rng, texts = Random(0), []
    bases = ["", "  ", "x's", *"aEéệİαᾅ!' =1क\u0958لก\u1100"]
    mark_sets = [ACCENTS, ALL_MARKS, "\u0301\u0323", "\u0e38\u0e48"]
    mark_sets += ["\u0313\u0301\u0345\u0344", "\u064e\u064f\u0650\u0651"]
    for marks in mark_sets * 40:
        clusters = (
            rng.choice(bases) + "".join(rng.choices(marks, k=rng.randrange(30)))
            for _ in range(3)
        )
        texts.append("".join(clusters) + rng.choice(["", "<|endoftext|>", "s"]))
    for text, prefix_counts in zip(
        texts, count_prefixes(texts).to_pylist(), strict=True
    ):
        assert prefix_counts == counts(
            tokenizer, [text[:n] for n in range(len(text) + 1)]
        ), ascii(text)


@pytest.mark.parametrize(
    "text",
    [
        "e" + "\u0301\u0323" * 25_000,
        "a" + "".join(Random(0).choices(ACCENTS, k=50_000)),
        "".join(map(chr, Random(0).choices(range(0x4E00, 0x9FA0), k=350_000))),
    ],
    ids=["100 KB of two marks", "100 KB of mixed marks", "1 MB without spaces"],
)
def test_very_long_words_are_processed_within_time_limit(in_one_task, text):
    count_prefixes, tokenizer = in_one_task
    start_time = time.process_time()
    (prefix_counts,) = count_prefixes([text])
    assert time.process_time() - start_time < 30
    lengths = [len(text) // 3, len(text)]
    assert [prefix_counts[n].as_py() for n in lengths] == counts(
        tokenizer, [text[:n] for n in lengths]
    )


def test_memory_usage_is_linear_in_combining_mark_count(in_one_task):
    count_prefixes, _ = in_one_task
    count_prefixes(["o" + "\u0301\u0323" * 9])
    tracemalloc.start()
    count_prefixes(["o" + "\u0301\u0323" * 5000])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * 2**20


def test_total_tokens_for_edge_case_and_duplicate_texts(spark, samples):
    texts = [*EDGE_CASE_TEXTS, "one", "x" * 5000, *read_sample_texts(samples)]
    counts_df = with_prefix_counts(
        documents(spark, texts, "prefix_tokens"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    totals = [total for (total,) in counts_df.select(total_tokens()).collect()]
    assert totals == counts(
        load_reference_tokenizer(WORD_TOKENIZER), [text or "" for text in texts]
    )


def test_token_budget_lookups_handle_non_monotonic_counts(spark):
    counts_df = spark.createDataFrame(
        [([0, 1, 2, 3, 2, 3, 4],)], "prefix_tokens array<int>"
    )
    assert counts_df.select(
        [longest_prefix_within(n) for n in (-1, 0, 1, 2, 3, 9)]
    ).first() == (None, 0, 1, 4, 5, 6)
    assert counts_df.select(
        [tokens_in_prefix(n) for n in (-1, 0, 3, 4, 99)]
    ).first() == (0, 0, 3, 2, 4)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_prefix_counts(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )
