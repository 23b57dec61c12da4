import itertools
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import language_model
from ledgerkit.llm.hmm import Hmm, expected_counts, log10_likelihoods
from ledgerkit.llm.language_model import END_TOKEN, ModelSize, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_words, read_sample_texts

SMALL_MODEL_SIZE = ModelSize(states=2, words=3, classes=1, passes=2, min_count=2)


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_state_paths(segment):
    rng = np.random.default_rng(0)
    model = Hmm(rng.random(3), rng.random((3, 3)), rng.random((3, 4))).normalized(0)
    sequences = [rng.integers(4, size=length) for length in (1, 7, 2, 6)]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        weights = model.start[paths[:, 0]] * model.emission[paths, symbols].prod(axis=1)
        weights *= model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(math.log10(weights.sum()))
        weights /= weights.sum()
        np.add.at(counts.start, paths[:, 0], weights)
        np.add.at(counts.transition, (paths[:, :-1], paths[:, 1:]), weights[:, None])
        np.add.at(counts.emission, (paths, symbols), weights[:, None])

    args = (
        model,
        np.concatenate(sequences),
        np.cumsum([0, *map(len, sequences)]),
        segment,
    )
    assert log10_likelihoods(*args) == pytest.approx(likelihoods)
    for actual, expected in zip(expected_counts(*args), counts, strict=True):
        assert actual == pytest.approx(expected)


def test_base_scores_are_exact_and_model_beats_baseline_on_held_out_text(
    spark, samples, monkeypatch
):
    monkeypatch.setattr(language_model, "_COMMON_SHARE", 2**-13)
    texts = [
        *read_sample_texts(samples),
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 99,
        "x" * 99,
    ]
    docs = documents(spark, texts, "score", "held_out", "row")
    rows = score_documents(docs, F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
    tokenized_docs = [[*lower_words(text), END_TOKEN] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 5 != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(rows, tokenized_docs, strict=True):
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0
    assert sum(row.score - 0.98 * row.base_score for row in rows if row.held_out) > 0


def forward_backward(model, symbols):
    forward = [model.start * model.emission[:, symbols[0]]]
    backward = [np.ones(len(model.start))]
    for forward_symbol, backward_symbol in zip(
        symbols[1:], symbols[:0:-1], strict=True
    ):
        forward.append(
            forward[-1] @ model.transition * model.emission[:, forward_symbol]
        )
        backward.insert(
            0, model.transition @ (model.emission[:, backward_symbol] * backward[0])
        )
    return np.array(forward), np.array(backward)


def test_scores_match_single_process_baum_welch(spark):
    rng = Random(0)
    texts = [
        rng.choices("abcd", [9, 5, 0.3, 0.3], k=rng.randint(0, 12)) + [END_TOKEN]
        for _ in range(60)
    ]
    counts = Counter(itertools.chain(*texts[10:]))
    # The three most frequent tokens map to symbols 1 to 3. All others, including the unknown token, share class 0.
    word_to_symbol = {
        word: symbol for symbol, (word, _) in enumerate(counts.most_common(3), 1)
    }
    sequences = [[word_to_symbol.get(word, 0) for word in text] for text in texts]
    symbol_counts = np.bincount(np.concatenate(sequences[10:]))
    emission_noise = np.random.default_rng(0).gamma(1.0, size=(2, 4))
    model = Hmm(
        np.ones(2), 1 + 40 * np.eye(2), symbol_counts * emission_noise
    ).normalized(0.25)
    for _ in range(SMALL_MODEL_SIZE.passes):
        start, transition, emission = map(np.zeros_like, model)
        for symbols in sequences[10:]:
            forward, backward = forward_backward(model, symbols)
            forward /= forward[-1].sum()
            start += forward[0] * backward[0]
            transition += model.transition * (
                forward[:-1].T @ (backward * model.emission[:, symbols].T)[1:]
            )
            np.add.at(emission.T, symbols, forward * backward)
        model = Hmm(start, transition, emission).normalized(0.25)

    class_total = symbol_counts[0] + 0.5 * (len(counts) - len(word_to_symbol) + 1)
    within_class_probs = [
        math.prod(
            (counts[word] + 0.5) / class_total
            for word in text
            if word not in word_to_symbol
        )
        for text in texts
    ]
    expected = np.log10(
        [forward_backward(model, symbols)[0][-1].sum() for symbols in sequences]
    ) + np.log10(within_class_probs)
    scored_df = score_documents(
        documents(spark, map(" ".join, texts)), F.col("doc_id") < 10, SMALL_MODEL_SIZE
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-5)


def test_single_state_word_probabilities_sum_to_one(spark):
    rng, vocabulary = Random(0), list("abcdef")
    texts = [
        "",
        *vocabulary,
        "unseen",
        *(" ".join(rng.choices(vocabulary, k=9)) for _ in range(20)),
    ]
    single_state_size = ModelSize(states=1, words=3, classes=1, passes=1)
    scored_df = score_documents(
        documents(spark, texts), F.col("doc_id") < 8, single_state_size
    )
    end_prob, *word_and_end_probs = (
        10**row.score for row in scored_df.where("held_out").orderBy("doc_id").collect()
    )
    assert end_prob + sum(word_and_end_probs) / end_prob == pytest.approx(1)


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "b")], "doc_id long, text string"
    )
    scored_df = score_documents(docs, F.col("doc_id") > 1, SMALL_MODEL_SIZE).select(
        "doc_id", "held_out", "n_known", "train_tokens"
    )
    assert Counter(scored_df.collect()) == {(1, False, 3, 8): 2, (None, False, 2, 8): 1}
    untrained_rows = score_documents(docs, F.lit(True), SMALL_MODEL_SIZE).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score) for row in untrained_rows
    ] == [(0, 0, pytest.approx(0))] * 3
    assert score_documents(docs.limit(0), F.lit(False), SMALL_MODEL_SIZE).isEmpty()
