import itertools
import json
from random import Random

import pyarrow as pa
import pytest

from ledgerkit.llm.automaton import TokenAutomaton
from ledgerkit.llm.bpe import decode, encode, round_trip
from ledgerkit.llm.queries import BYTE_TOKENIZER
from ledgerkit.llm.vocabulary import ChunkMapper, read_tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    read_sample_texts,
    generate_tricky_texts,
)


def reference_bpe_merge(symbols, merges):
    tokens = list(symbols)
    for left, right, merged in merges:
        for index in range(len(tokens)):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
    return tuple(tokens)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_acceptance_matches_reference_bpe(seed):
    rng = Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 8:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(len(vocab), merges)
    for tokens in itertools.product(range(len(vocab)), repeat=3):
        states = [automaton.START, *(automaton.target[token] for token in tokens[:-1])]
        accepted = all(automaton.is_usable[token] for token in tokens) and all(
            map(automaton.has_arc, states, tokens)
        )
        assert accepted == (
            reference_bpe_merge(sum((vocab[token] for token in tokens), ()), merges)
            == tokens
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before any merge"):
        TokenAutomaton(4, [(2, 0, 3), (0, 1, 2)])


def test_round_trip_matches_reference_ids_and_restores_text(spark, samples):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "-" * 50_000,
        *generate_tricky_texts(3000),
        *read_sample_texts(samples),
    ]
    rows = round_trip(
        documents(spark, texts, "token_ids", "Decoded"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    ).collect()
    expected = load_reference_tokenizer(BYTE_TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [row.token_ids for row in rows] == [encoding.ids for encoding in expected]
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = Random(0)
    sequences = [
        [],
        [50256, 99_999],
        *(rng.choices(range(400), k=6) for _ in range(300)),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in decode(
            df.coalesce(1), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
    ]
    assert decoded == [
        *load_reference_tokenizer(BYTE_TOKENIZER).decode_batch(
            sequences, skip_special_tokens=False
        ),
        "",
        "a",
    ]


def test_encode_returns_no_rows_for_empty_input(spark):
    assert (
        encode(documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
        == []
    )


def test_rejects_tokenizer_without_word_splitting(spark, tmp_path):
    definition = json.loads(
        read_tokenizer(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain"):
        read_tokenizer(spark, resolve_tokenizer_path("unsplit.json", tmp_path))


def test_chunk_mapper_results_are_independent_of_cache_state():
    def get_chunk_lengths(chunks):
        return pa.array([[len(chunk)] for chunk in chunks], pa.list_(pa.int32()))

    small_cache_mapper = ChunkMapper(get_chunk_lengths, memory_bytes=40)
    for text in ["a bb ccc", "dddd bb a", "ccc ccc eeeee", "", "a bb"]:
        assert (
            small_cache_mapper(pa.array([text]))[0].tolist()
            == ChunkMapper(get_chunk_lengths)(pa.array([text]))[0].tolist()
        )
