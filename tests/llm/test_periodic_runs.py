import itertools
from random import Random

import pytest

from ledgerkit.llm.periodic_runs import RunRule, strongest_run, with_periodic_runs
from ledgerkit.llm.squares import find_maximal_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collapsed,
    documents,
    prose,
    find_runs_brute_force,
    words,
)


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        for _ in range(rng.randint(1, 2))
    )
    return [word for part in parts for word in part[: len(part) - rng.randint(0, 1)]]


def test_finds_each_maximal_run_exactly_once():
    rng = Random(0)
    sequences = [
        list(x)
        for length in range(12)
        for x in itertools.product((0, 1), repeat=length)
    ]
    sequences += [rng.choices(range(rng.randint(2, 4)), k=80) for _ in range(200)]
    for sequence in [
        *sequences,
        fibonacci_word(1000),
        [n.bit_count() % 2 for n in range(512)],
    ]:
        assert sorted(find_maximal_runs(sequence)) == sorted(
            find_runs_brute_force(sequence, 2, 2)
        ), sequence


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(9, 3)], ids=str)
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    rng = Random(1)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(generate_nested_repeats(rng))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        *["a a a"] * 3,
        "a " * 5,
        "a " * 6,
        "a b " * 4,
        "a b " * 3 + "a",
    ]
    rows = with_periodic_runs(
        documents(spark, texts, "runs", "collapsed", "word"), rule
    ).collect()
    assert [row.word for row in rows] == ["word"] * len(texts)
    for row in rows:
        runs = find_runs_brute_force(words(row.text), rule.min_words, rule.min_repeats)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words(row.text)),
            runs,
            collapsed(words(row.text), runs),
        )


def test_handles_very_long_texts_and_periods(spark):
    passage = " ".join(prose(Random(2), 20_000))
    rows = with_periodic_runs(
        documents(spark, ["go " * 200_000, f"Start {f'{passage} ' * 5}End"])
    ).collect()
    expected = [
        ([(0, 200_000, 1)], "go"),
        ([(1, 100_000, 20_000)], f"Start {passage} End"),
    ]
    assert [(row.runs, row.collapsed) for row in rows] == expected


def test_strongest_run_returns_first_run_with_highest_exponent(spark):
    texts = ["a b " * 6 + "c " * 6, "a b " * 6 + "c " * 7, "no run"]
    strongest_runs = with_periodic_runs(documents(spark, texts)).select(strongest_run())
    assert [run for (run,) in strongest_runs.collect()] == [
        (0, 12, 2),
        (12, 7, 1),
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert with_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
