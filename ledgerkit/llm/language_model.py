"""Score documents with a hidden Markov language model trained on the corpus using Baum-Welch.

Each state emits a symbol: either one of the most frequent words or a suffix-based class of the remaining words.
Within a class, a word's probability is proportional to its smoothed count in the training corpus. The model thus
supports any vocabulary size, while the parameters sent to tasks and the counts they return stay fixed in size.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    to_python_strings,
)
from ledgerkit.llm.frames import (
    iter_slices,
    use_small_batches,
    sanitize_text,
    with_computed_columns,
)
from ledgerkit.llm.hmm import Hmm, expected_counts, log10_likelihoods
from ledgerkit.scratch import materialize, materialize_with_cleanup

# End-of-text token. It cannot collide with a word because words contain no whitespace.
END_TOKEN = "\n"
_SMOOTHING = 0.5
_SUFFIX_CHARS = 3
# Broadcast the counts of words that make up at least this fraction of all tokens, which bounds the broadcast size.
# The remaining words use a shuffle join, which therefore has no hot keys.
_COMMON_SHARE = 2**-20
# Longer words are replaced by their 128-bit hash, which also bounds the size of each word.
_WORD_BYTES = 32


@dataclass(frozen=True)
class ModelSize:
    """Hyperparameters: the number of hidden states, word symbols, word class symbols and Baum-Welch iterations."""

    states: int = 8
    words: int = 2048
    classes: int = 2048
    passes: int = 6
    # Minimum count for a word to get its own symbol; the model would overfit on rarer words.
    min_count: int = 20


class _Lexicon(NamedTuple):
    """Common words and their training counts, most frequent first. The first `n_own` have their own symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    classes: int


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the token dictionary, each token's index into it, and per-text offsets."""
    words, counts = split_lowercase_words(texts)
    dictionary = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    is_long = pc.greater(pc.binary_length(dictionary), _WORD_BYTES)
    hashes = [
        f" {xxhash.xxh3_128_hexdigest(word.encode())}"
        for word in to_python_strings(dictionary.filter(is_long))
    ]
    dictionary = pc.replace_with_mask(
        dictionary, is_long, pa.array(hashes, pa.string())
    )
    return (
        dictionary,
        np.insert(words.indices.to_numpy(), np.cumsum(counts), len(dictionary) - 1),
        lengths_to_offsets(counts + 1),
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        dictionary, token_ids, offsets = _tokenize(chunk["text"])
        is_training = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = [
            np.bincount(ids, minlength=len(dictionary))
            for ids in (token_ids[is_training], token_ids)
        ]
        yield pa.record_batch([dictionary, *counts], ["word", "count", "seen"])


def _assign_word_classes(words: pa.Array, classes: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    class_ids = [
        zlib.crc32(suffix.encode()) % classes
        for suffix in to_python_strings(suffixes.dictionary)
    ]
    return np.array(class_ids, np.int64)[suffixes.indices.to_numpy()]


def _build_lexicon(
    vocabulary: DataFrame, size: ModelSize
) -> tuple[_Lexicon, np.ndarray, np.ndarray]:
    """Return the lexicon of common words, and the total and distinct training token counts for each symbol."""
    word_class = F.crc32(F.right("word", F.lit(_SUFFIX_CHARS))) % size.classes
    totals = np.zeros((size.classes, 3), np.int64)
    class_stats = vocabulary.groupBy(word_class).agg(
        F.sum("count"), F.count_if(F.col("count") > 0), F.sum("seen")
    )
    for class_id, *sums in class_stats.collect():
        totals[class_id] = sums
    token_counts, distinct_counts, corpus_counts = totals.T

    is_common = F.col("seen") >= _COMMON_SHARE * int(corpus_counts.sum())
    common = (
        vocabulary.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = common["word"].combine_chunks().cast(pa.string())
    counts = common["count"].to_numpy()
    top_counts = counts[counts >= size.min_count][: size.words]
    top_class_ids = _assign_word_classes(words[: len(top_counts)], size.classes)
    np.subtract.at(token_counts, top_class_ids, top_counts)
    np.subtract.at(distinct_counts, top_class_ids, 1)
    return (
        _Lexicon(words, counts, len(top_counts), size.classes),
        np.append(token_counts, top_counts),
        np.append(distinct_counts, top_counts > 0),
    )


def _encode_texts(texts: pa.Array, shared: Broadcast) -> tuple:
    lexicon = _Lexicon(*shared.value)
    dictionary, token_ids, offsets = _tokenize(texts)
    ranks = (
        pc.index_in(dictionary, value_set=lexicon.words)
        .fill_null(len(lexicon.words))
        .to_numpy()
    )
    symbols = np.where(
        ranks < lexicon.n_own,
        lexicon.classes + ranks,
        _assign_word_classes(dictionary, lexicon.classes),
    )
    log_counts = np.append(np.log10(lexicon.counts + _SMOOTHING), 0)[ranks]
    is_known = np.append(lexicon.counts > 0, 0)[ranks]
    is_rare = (ranks == len(lexicon.words))[token_ids]
    return (
        to_binary_array(symbols.astype(np.uint16)[token_ids], offsets),
        np.diff(offsets),
        np.add.reduceat(is_known[token_ids], offsets[:-1]),
        np.add.reduceat(log_counts[token_ids], offsets[:-1]),
        to_list_array(
            dictionary.take(token_ids[is_rare]), lengths_to_offsets(is_rare)[offsets]
        ),
    )


def _run_partition_e_step(
    batches: Iterable[pa.RecordBatch], model: Hmm
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's expected counts: one column per state, one row per start, transition or emission event."""
    totals = np.zeros_like(np.column_stack(model))
    # Single precision is sufficient for counts and twice as fast. Scoring uses double precision.
    model = Hmm(*(probabilities.astype(np.float32) for probabilities in model))
    for symbols in (
        batch[0][row_slice] for batch in batches for row_slice in iter_slices(batch[0])
    ):
        totals += np.column_stack(
            expected_counts(model, *unpack_binary_array(symbols, np.uint16))
        )
    nonzero_events = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        [nonzero_events, *totals[:, nonzero_events]],
        ["event", *(f"state_{state}" for state in range(len(totals)))],
    )


def baum_welch(
    sequences: DataFrame, symbol_counts: np.ndarray, states: int, passes: int
) -> Hmm:
    """Fit an HMM to a single column of 16-bit symbols, summing expected counts across partitions in each iteration.

    Initializing with strong self-transitions and randomly perturbed emissions separates the states in a few iterations.
    """
    noise = np.random.default_rng(0).gamma(1.0, size=(states, len(symbol_counts)))
    prior = _SMOOTHING / states
    model = Hmm(
        np.ones(states), 1 + 20 * states * np.eye(states), symbol_counts * noise
    ).normalized(prior)
    state_columns = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["event long", *(f"{name} double" for name in state_columns)])
    for _ in range(passes):
        partial_counts = sequences.mapInArrow(
            partial(_run_partition_e_step, model=model), schema
        )
        totals = np.zeros_like(np.column_stack(model))
        for event, *counts in (
            partial_counts.groupBy("event").sum(*state_columns).collect()
        ):
            totals[:, event] = counts
        model = Hmm(
            totals[:, 0], totals[:, 1 : 1 + states], totals[:, 1 + states :]
        ).normalized(prior)
    return model


def _train_and_score(docs: DataFrame, held_out: Column, size: ModelSize) -> DataFrame:
    docs = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    counts_by_word = (
        docs.drop("doc_id")
        .mapInArrow(_count_partition, "word string, count long, seen long")
        .groupBy("word")
    )
    vocabulary = materialize(
        counts_by_word.agg(F.sum("count").alias("count"), F.sum("seen").alias("seen")),
        "vocabulary",
    )
    lexicon, token_counts, distinct_counts = _build_lexicon(vocabulary, size)

    encode = partial(
        _encode_texts, shared=docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    )
    schema = "symbols binary, n_tokens long, n_known long, log_counts double, rare array<string>"
    encoded = with_computed_columns(docs, F.col("text"), encode, schema).drop("text")
    encoded = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )
    model = baum_welch(
        encoded.where("not held_out").select("symbols"),
        token_counts,
        size.states,
        size.passes,
    )

    # P(word) = P(symbol) * smoothed word count / smoothed symbol count. The log word counts are added below.
    has_unknown = np.arange(len(token_counts)) < size.classes
    scaled_model = model._replace(
        emission=model.emission
        / (token_counts + _SMOOTHING * (distinct_counts + has_unknown))
    )

    def compute_log_likelihoods(symbols: pa.Array) -> list[np.ndarray]:
        return [
            log10_likelihoods(scaled_model, *unpack_binary_array(symbols, np.uint16))
        ]

    scored = with_computed_columns(
        encoded, F.col("symbols"), compute_log_likelihoods, "likelihood double"
    )
    count = F.col("count")
    rare_stats = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.count_if(count > 0).alias("rare_known"),
        F.sum(F.log10(count + _SMOOTHING)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    log_normalizer = math.log10(
        token_counts.sum() + _SMOOTHING * (distinct_counts.sum() + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (log_counts + F.col("likelihood")).alias("score"),
    )


def score_documents(
    docs: DataFrame, held_out: Column, size: ModelSize = ModelSize()
) -> DataFrame:
    """Train on the rows that are not `held_out`, and return every row's log10 probability as `score`.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The result also includes
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and `base_score` from an
    add-half unigram model. Null or empty text yields only the end token, and a null `held_out` is treated as false.
    Duplicate rows are each counted and scored. Other columns are ignored, and empty input returns an empty result.
    """
    if size.words + size.classes > 2**16:
        raise ValueError("a model has at most 65,536 symbols")
    use_small_batches(docs.sparkSession)
    return materialize_with_cleanup(
        partial(_train_and_score, docs, held_out, size), "scores"
    )
