import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm.quality import (
    RiskControl,
    Rule,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    apply_quality_rules,
    join_labels,
    with_text_metrics,
)
from ledgerkit.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_synthetic_holdout(spark, groups):
    """Build labelled documents with text metrics from (language, label, document count, word suffix) groups."""
    rng = Random(0)
    doc_specs = [
        (lang, quality, suffix)
        for lang, quality, count, suffix in groups
        for _ in range(count)
    ]
    rows = [
        (n, f"{suffix} ".join(prose(rng, 30)), lang, quality)
        for n, (lang, quality, suffix) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )
    return with_text_metrics(join_labels(docs, docs.union(docs)))


def test_text_metrics_match_reference(spark, samples):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r",
        "x " * 8,
        "x " * 9,
        *read_sample_texts(samples),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#\v"], [9, 3, 1, 1], k=40))
        for _ in range(100)
    ]
    metrics_df = with_text_metrics(
        documents(spark, texts, "n_words", "_measures")
    ).select(METRIC_COLUMNS)
    assert metrics_df.collect() == [reference_quality_metrics(text) for text in texts]


@pytest.mark.parametrize(("k", "n"), [(0, 1), (0, 59), (3, 200), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, k, n):
    expected = Fraction(
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
    )
    assert spark.range(1).select(binomial_cdf(F.lit(k), F.lit(n), 0.05)).first()[
        0
    ] == pytest.approx(float(expected))


def test_applies_only_cutoffs_certified_within_each_stratum(spark):
    groups = [
        ("en", 1, 150, ""),
        (None, 1, 150, ""),
        ("few", 1, 10, ""),
        ("code", 1, 100, ""),
        ("code", 1, 50, "&&"),
    ]
    holdout = make_synthetic_holdout(
        spark, groups + [(lang, 0, 60, "###") for lang in ("en", None, "few", "code")]
    )
    rejected = (
        apply_quality_rules(holdout, calibrate(holdout))
        .where("not kept")
        .groupBy("lang", "quality", "failed_rule")
    )
    assert set(rejected.count().collect()) == {
        ("en", 0, "symbols", 60),
        (None, 0, "symbols", 60),
    }


def reference_calibration(symbol_counts, error_probability):
    """Return the certified level with the fewest errors. Levels 1 to 4 allow 24, 16, 8 and 0 symbols in 32 words."""
    good, bad = symbol_counts
    errors_by_level = {}
    for level in (1, 2, 3, 4):
        n_good_rejected, n_bad_rejected = (
            sum(count > 32 - 8 * level for count in counts) for counts in (good, bad)
        )
        p_value = sum(
            math.comb(len(good), k) * 0.05**k * 0.95 ** (len(good) - k)
            for k in range(n_good_rejected + 1)
        )
        if p_value <= error_probability:
            errors_by_level[level] = n_good_rejected + len(bad) - n_bad_rejected
    return min(errors_by_level, key=errors_by_level.get, default=None)


def test_calibration_and_filtering_match_reference_with_ties_at_cutoffs(spark):
    strata = {
        "at the cutoff": ([8] * 150, [8, 9, 17] * 5),
        "equally good levels": ([3] * 150, [25] * 9),
        "a few are lost": ([2] * 198 + [16, 17], [12] * 20),
        "too many are lost": ([2] * 130 + [12] * 20, [12, 20] * 30),
        "too few labels": ([0] * 40, [30] * 9),
    }
    rng = Random(0)
    risk_control = RiskControl(
        rules=(Rule("symbols", "n_symbols / n_words", 1.0, 0.0),), levels=4
    )
    doc_specs = [
        (lang, 1 - is_bad, n)
        for lang, counts in strata.items()
        for is_bad in (0, 1)
        for n in counts[is_bad]
    ]
    rows = [
        (doc_id, " ".join(prose(rng, 32)) + "#" * spec[2], *spec)
        for doc_id, spec in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int, symbols int"
    )
    cutoffs = calibrate(with_text_metrics(join_labels(docs, docs)), risk_control)
    levels = {
        lang: reference_calibration(counts, 0.1 / len(strata))
        for lang, counts in strata.items()
    }
    assert list(levels.values()) == [3, 1, 3, 2, None]
    assert {row.stratum[2:-2]: row.level for row in cutoffs.collect()} == {
        x: n for x, n in levels.items() if n
    }
    expected = [row for row in rows if row[4] <= 32 - 8 * (levels[row[2]] or 0)]
    assert sorted(drop_low_quality(docs, docs, risk_control).collect()) == expected


def test_calibration_applies_bonferroni_correction_and_ignores_duplicates(spark):
    # Zero errors in 50 gives a p-value of 0.077: significant at 0.1 (one stratum), but not at 0.05 (two strata).
    holdout = make_synthetic_holdout(spark, [("en", 1, 50, ""), ("de", 1, 50, "")])
    assert calibrate(holdout.where("lang = 'en'")).first().p_value == pytest.approx(
        0.95**50
    )
    assert calibrate(holdout.union(holdout)).isEmpty()
    assert calibrate(holdout, RiskControl(strata=())).first().n_good == 100


def test_risk_guarantee_holds_on_unseen_labels(spark, samples, as_on_a_cluster):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    cutoffs = calibrate(
        with_text_metrics(join_labels(docs, labels.where("doc_id % 2 = 0")))
    )
    result_df = apply_quality_rules(
        with_text_metrics(docs.join(labels, "doc_id")), cutoffs
    )
    unseen_by_quality = result_df.where("doc_id % 2 = 1 and not base_failed").groupBy(
        "quality"
    )
    keep_rates = dict(unseen_by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_applies_only_base_rules_without_labels(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "### ".join(prose(Random(0), 20))],
        "kept",
        "stratum",
        "level",
        "is_good",
    )
    docs = docs.union(docs.withColumn("doc_id", F.lit(None)))
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    cutoffs = calibrate(with_text_metrics(join_labels(docs, labels)))
    result_df = apply_quality_rules(with_text_metrics(docs), cutoffs).select(
        "kept", "failed_rule"
    )
    assert Counter(result_df.collect()) == {
        (False, "base"): 2 * len(EDGE_CASE_TEXTS),
        (True, None): 2,
    }
    assert apply_quality_rules(with_text_metrics(docs.limit(0)), cutoffs).isEmpty()
