import itertools
from collections import Counter
from random import Random

import pytest

from ledgerkit.llm import spelling
from ledgerkit.llm.spelling import (
    VariantRule,
    extract_alphabetic_words,
    find_spelling_variants,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def cluster_spellings_brute_force(counts, rule):
    counts = {
        word: n
        for word, n in counts.items()
        if n >= rule.min_count and len(word or "") >= rule.min_letters
    }
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda x: (-counts[x], x))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= rule.dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            x,
            parents.get(x),
            find_root(x),
            counts[x],
            len(neighbors[x]),
            counts.get(parents.get(x)),
        )
        for x in sorted(counts)
    ]


def test_variants_match_brute_force(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", 60)
    monkeypatch.setattr(spelling, "_SHARD_LETTERS", 2**12)
    rng = Random(0)
    rule = VariantRule(min_letters=1, min_count=2, dominance=2)
    words = [
        "".join(x)
        for length in range(8)
        for x in itertools.product("ab", repeat=length)
    ]
    words += [
        "commonstem" + "".join(rng.choices("aé😀￮", k=rng.randint(2, 4)))
        for _ in range(400)
    ]
    words += [
        "z" * 5000,
        "z" * 5001,
        "z" * 2500 + "y" + "z" * 2499,
        "y" + "z" * 4999,
        None,
    ]
    counts = Counter({word: rng.choice([1, 2, 2, 3, 4, 4, 8, 20]) for word in words})
    counts |= {"chain" + "x" * i: 2**i for i in range(1, 9)}
    words_df = spark.createDataFrame(
        [(word, 0, 0) for word in counts.elements()], "word string, n int, root int"
    )
    assert sorted(
        find_spelling_variants(words_df, rule).collect()
    ) == cluster_spellings_brute_force(counts, rule)


def test_variants_with_ties_chains_and_transpositions(spark):
    counts = {
        "Because": 200,
        "becauze": 20,
        "becauzed": 2,
        "becuase": 2,
        "bicause": 21,
        "becaus": 5,
        "becaust": 1,
    }
    counts |= {"walking": 20, "talking": 20, "balking": 2}
    texts = [f"{word}, " * n for word, n in counts.items()]
    assert sorted(
        find_spelling_variants(
            extract_alphabetic_words(
                documents(spark, texts + EDGE_CASE_TEXTS, "word", "n")
            )
        ).collect()
    ) == [
        ("balking", "talking", "talking", 2, 2, 20),
        ("because", None, "because", 200, 2, None),
        ("becauze", "because", "because", 20, 2, 200),
        ("becauzed", "becauze", "because", 2, 1, 20),
        ("becuase", None, "becuase", 2, 0, None),
        ("bicause", None, "bicause", 21, 1, None),
        ("talking", None, "talking", 20, 2, None),
        ("walking", None, "walking", 20, 2, None),
    ]


def test_words_are_maximal_runs_of_latin_letters(spark):
    words_df = extract_alphabetic_words(
        documents(spark, ["ÉCOLE don't x2×y Łódź", None, "a" * 100_000]), min_letters=2
    )
    assert [row.word for row in words_df.collect()] == [
        "École",
        "don",
        "×y",
        "ód",
        "a" * 100_000,
    ]


def test_empty_input_returns_no_variants_and_invalid_rule_raises(spark):
    assert (
        find_spelling_variants(extract_alphabetic_words(documents(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="more frequent"):
        VariantRule(dominance=1)
