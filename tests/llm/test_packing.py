import bisect
import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest

from ledgerkit.llm.packing import (
    pack_best_fit,
    tokenize_into_pieces,
    build_training_sequences,
)
from ledgerkit.llm.queries import WORD_TOKENIZER
from ledgerkit.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    read_sample_texts,
    generate_tricky_texts,
)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence, asserting that each sequence's pieces are contiguous and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces)
        for _, pieces in itertools.groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for sequence_id, pieces in enumerate(sequences):
        *offsets, total = itertools.accumulate(
            (row.length for row in pieces), initial=0
        )
        assert (
            [row.offset for row in pieces] == offsets
            and total <= capacity
            and pieces[0].sequence_id == sequence_id
        )
    return sequences


def pack_lengths(spark, lengths, capacity):
    pieces_df = spark.createDataFrame(
        [(n, 0, 0, 0) for n in lengths], "length int, key int, size int, offset int"
    )
    rows = pack_best_fit(pieces_df, capacity).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    return [
        [row.length for row in pieces]
        for pieces in validate_and_group_sequences(rows, capacity)
    ]


def test_assigns_each_piece_to_best_fitting_sequence(spark):
    assert pack_lengths(spark, [60, 70, 80, 29, 28, 15], 100) == [
        [80, 15],
        [70, 29],
        [60, 28],
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(512, 1 + int(Random(seed).lognormvariate(4.3, 1)))
            for seed in range(5000)
        ],
        [*[300] * 40, 200, *[1] * 9000, *[512] * 100],
        [*[100] * 3000, *range(1, 513)],
        [Random(seed).randint(62, 187) for seed in range(3000)],
        [7],
        [],
    ],
    ids=["long tail", "dust", "one hot length", "no short ones", "one", "none"],
)
def test_sequence_count_is_close_to_sequential_best_fit(
    spark, as_on_a_cluster, lengths
):
    assert len(pack_lengths(spark, lengths, 512)) <= 1.005 * sequential_best_fit(
        lengths, 512
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_lengths(spark, [5, length], 10)


def test_sequences_preserve_all_document_tokens(spark, samples):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        "one",
        *generate_tricky_texts(500),
        *read_sample_texts(samples),
    ]
    packed_df = pack_best_fit(
        tokenize_into_pieces(
            documents(spark, texts, "piece", "start", "n"),
            resolve_tokenizer_path(WORD_TOKENIZER),
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in build_training_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    restored_tokens = [[] for _ in texts]
    validate_and_group_sequences(rows, 4096)
    for row in rows:
        assert row.start == len(restored_tokens[row.doc_id]) == 4096 * row.piece
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    expected = load_reference_tokenizer(WORD_TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored_tokens == [[*encoding.ids, 1] for encoding in expected]
