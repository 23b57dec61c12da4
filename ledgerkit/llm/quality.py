"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

The rules are tightened together over a predefined grid of strictness levels, so all labelled documents serve as
a holdout set. For each stratum and level, an exact binomial test checks whether the false rejection rate could
exceed the limit. That rate is non-decreasing in the level, so the tests within a stratum form a fixed sequence
and need no multiple-testing correction; a Bonferroni correction is applied across strata. The guarantee holds for
all certified levels simultaneously, so we can select the one with the fewest misclassifications. This is the
"Learn then Test" procedure of Angelopoulos et al. (2021).

All logic uses Spark SQL expressions, and computing the metrics does not shuffle any text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.fetching import filter_rows
from ledgerkit.llm.frames import materialize_and_count, sanitize_text
from ledgerkit.operators.skew import join_lookup
from ledgerkit.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """Rejects a document when the SQL expression `signal` crosses a cutoff between `lenient` and `strict`."""

    name: str
    signal: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 1.0, 0.1),
    Rule("capitals", "n_capital_words / n_words", 1.0, 0.3),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 1.0, 0.3),
    # Vocabulary growth slows with length, so cap the word count at 1,000 to avoid penalizing long documents.
    Rule(
        "few_distinct_words",
        "ln(n_distinct_words) / ln(least(n_words, 1000))",
        0.4,
        0.75,
    ),
    Rule("long_words", "word_chars / n_words", 30.0, 10.0),
    Rule("short_words", "word_chars / n_words", 1.0, 3.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: with `confidence`, reject at most `max_false_rejection` of good documents per stratum."""

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    strata: tuple[str, ...] = ("lang",)
    rules: tuple[Rule, ...] = RULES
    levels: int = 20


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _words(text: Column) -> Column:
    """Split `text` on ASCII whitespace. Splitting on a single character is twice as fast as matching a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows that begin at the sorted positions `starts`."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, index - 1))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _find_repeated_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows in `ordered`, a sorted array of (window, start)."""

    def is_repeated(entry: Column, index: Column) -> Column:
        return entry.window.isin(
            F.get(ordered, index - 1).window, F.get(ordered, index + 1).window
        )

    return F.sort_array(F.filter(ordered, is_repeated).start)


def _hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of `REPEAT_WINDOW` words by repeatedly doubling the width."""

    def combine_hashes(hashes: Column, width: int) -> Column:
        count = F.size(hashes) - width
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, 1 + width, count),
            lambda a, b: F.xxhash64(a, b),
        )

    for power in range(REPEAT_WINDOW.bit_length() - 1):
        words = _evaluate_once(words, partial(combine_hashes, width=2**power))
    return words


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        n_covered = _evaluate_once(
            _evaluate_once(F.sort_array(indexed), _find_repeated_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), 0
        ).otherwise(n_covered)

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        _evaluate_once(_hash_windows(words), count_from_windows),
    ).otherwise(0)


def _measures(text: Column, words: Column, lines: Column) -> Column:
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}{2}\S*+")),
    }
    return F.struct(
        *[metric.cast("long").alias(name) for name, metric in metrics.items()]
    )


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repetition and capitalization counts, and flag short or repetitive text as `base_failed`.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts the words covered by any 8-gram that occurs more than once.
    """

    def compute_metrics(text: Column) -> Column:
        nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return _evaluate_once(
            _words(text),
            lambda words: _evaluate_once(
                nonblank_lines, lambda lines: _measures(text, words, lines)
            ),
        )

    # Wrapping the metrics in a generator computes them once, even if a downstream filter references several of them.
    df = docs.withColumn(
        "_measures",
        F.explode(F.transform(F.array(sanitize_text(text_col)), compute_metrics)),
    )
    df = df.withColumns(
        {
            name: F.col("_measures")[name]
            for name in df.schema["_measures"].dataType.names
        }
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return df.drop("_measures").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _with_rejection_level(metrics: DataFrame, control: RiskControl) -> DataFrame:
    """Add `stratum`, `rejected_from` (the lowest rejecting level) and `worst_rule` (the first rule to reject)."""
    margins = [
        F.struct(
            ((F.expr(rule.signal) - rule.lenient) / (rule.strict - rule.lenient)).alias(
                "margin"
            ),
            F.lit(rule.name).alias("rule"),
        )
        for rule in control.rules
    ]
    worst = F.when(~F.col("base_failed"), F.array_min(F.array(*margins)))
    level = F.greatest(
        F.lit(1),
        F.least(F.lit(control.levels + 1), F.floor(worst.margin * control.levels) + 1),
    )
    stratum = F.to_json(
        F.array(*[F.col(name).cast("string") for name in control.strata]).cast(
            "array<string>"
        )
    )
    return metrics.withColumns(
        {"stratum": stratum, "rejected_from": level, "worst_rule": worst.rule}
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `successes` in `trials`, summing in log space to avoid underflow."""
    log_odds = math.log(probability) - math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        term = acc.term + F.log((trials - k + 1) / k) + log_odds
        total = F.greatest(acc.total, term) + F.log1p(F.exp(-F.abs(acc.total - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    counts = F.when(successes > 0, F.sequence(F.lit(1), successes)).otherwise(F.array())
    return F.exp(
        F.aggregate(
            counts,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        ).total
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled documents, with `is_good` set to true if any of a document's labels is good.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Labels with a null in either column are ignored.
    A large label table causes `docs` to be shuffled, so pass metrics rather than full text.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("is_good")
    )
    return materialize_and_count(doc_labels, "labels").onto(
        docs.drop("is_good"), "doc_id"
    )


def calibrate(holdout: DataFrame, control: RiskControl = RiskControl()) -> DataFrame:
    """Return the selected `level`, `cutoffs` and test statistics for each certified `stratum`.

    `holdout` needs the columns added by `with_text_metrics` and `join_labels`. Duplicate documents count once, and
    documents that fail the base rules are excluded. Strata with too few good documents to support the guarantee
    are omitted. Ties in accuracy are broken by choosing the most lenient level.
    """
    scored = _with_rejection_level(holdout, control).where(~F.col("base_failed"))
    is_good = F.col("is_good")
    deduplicated = scored.groupBy("doc_id", "stratum", is_good).agg(
        F.min("rejected_from").alias("level")
    )
    counts = deduplicated.groupBy("stratum", "level")
    counts = materialize(
        counts.agg(
            F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad")
        ),
        "holdout",
    )
    strata = counts.select("stratum").distinct()
    alpha = (1 - control.confidence) / max(1, strata.count())

    level_grid = strata.select(
        "stratum",
        F.explode(F.sequence(F.lit(1), F.lit(control.levels + 1))).alias("level"),
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = Window.partitionBy("stratum").orderBy("level")
    level_stats = (
        level_grid.join(counts, ["stratum", "level"], "left")
        .fillna(0)
        .select(
            "stratum",
            "level",
            F.sum("good").over(stratum_window).alias("n_good"),
            F.sum("good").over(cumulative_window).alias("good_rejected"),
            F.sum("bad").over(stratum_window).alias("n_bad"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        )
        .where(F.col("level") <= control.levels)
        .where(F.col("good_rejected") < control.max_false_rejection * F.col("n_good"))
        .withColumn(
            "p_value",
            binomial_cdf(
                F.col("good_rejected"), F.col("n_good"), control.max_false_rejection
            ),
        )
    )
    error_rank_window = stratum_window.orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), "level"
    )
    strictness = F.col("level") / control.levels
    cutoffs = [
        (rule.lenient + (rule.strict - rule.lenient) * strictness).alias(rule.name)
        for rule in control.rules
    ]
    best_levels = (
        level_stats.where(F.col("p_value") <= alpha)
        .withColumns(
            {
                "rank": F.row_number().over(error_rank_window),
                "cutoffs": F.struct(*cutoffs),
            }
        )
        .where("rank = 1")
    )
    return materialize(best_levels.drop("rank"), "cutoffs")


def apply_quality_rules(
    metrics: DataFrame, calibration: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Add `stratum`, `kept` and `failed_rule` ("base", a rule name or null) to the output of `with_text_metrics`.

    `calibration` is the output of `calibrate`; strata missing from it are checked against the base rules only.
    Null text fails the base rules, a null in a stratum column forms its own stratum, and a signal exactly at its
    cutoff passes. All rows are evaluated, including duplicates and rows without an id. Other columns are preserved
    unless they share a name with a result column. Empty input produces empty output.
    """
    levels = calibration.select("stratum", F.col("level").alias("_level"))
    scored = join_lookup(
        _with_rejection_level(metrics.drop("_level"), control),
        levels,
        ["stratum"],
        ["doc_id"],
        "left",
    )
    is_rejected = F.col("rejected_from") <= F.col("_level")
    failed_rule = F.when(F.col("base_failed"), "base").when(
        is_rejected, F.col("worst_rule")
    )
    result = scored.withColumns(
        {"failed_rule": failed_rule, "kept": failed_rule.isNull()}
    )
    return result.drop("_level", "rejected_from", "worst_rule")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules` with cutoffs calibrated on `labels`, preserving all columns.

    Metrics are computed once per text. Only the metrics are joined to the labels and cutoffs, regardless of how
    large those tables are.
    """

    def evaluate_quality(df: DataFrame) -> DataFrame:
        required_cols = [
            F.col("row")[name].alias(name)
            for name in ("doc_id", "text", *control.strata)
        ]
        metrics = materialize(
            with_text_metrics(df.select("address", *required_cols)).drop("text"),
            "measures",
        )
        return apply_quality_rules(
            metrics, calibrate(join_labels(metrics, labels), control), control
        )

    return filter_rows(docs, evaluate_quality)
