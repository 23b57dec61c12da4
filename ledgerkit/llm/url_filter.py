"""Allow or block pages by URL using explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams, so it needs no vocabulary and can generalize from a
small labelled dataset, e.g. from `best-casino.example` to `casino4u.test`. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.frames import ascii_lower, sanitize_text
from ledgerkit.operators.skew import join_lookup
from ledgerkit.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = ("host", "path")
_NGRAM_LENGTHS = (3, 4, 5)
_OUTPUT_COLUMNS = (*_URL_PARTS, "rule", "verdict", "block_probability")
_ROWS_PER_TRAINING_TASK = 200_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: number of hash buckets, L2 regularization strength and maximum iterations."""

    buckets: int = 2**17
    penalty: float = 2e-3
    passes: int = 25


def _parse_url(url_col: str) -> list[Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path` without query or fragment."""
    host, path = (
        F.regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Add `grams`: host and path n-grams, prefixed by URL part because a word can be a weaker signal in a path."""

    def extract_ngrams(part: str) -> Column:
        padded = F.concat(F.lit(" "), F.lower(part), F.lit(" "))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
                for n in _NGRAM_LENGTHS
            )
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(part), ngram))

    return urls.withColumn("grams", F.concat(*map(extract_ngrams, _URL_PARTS)))


def train_url_model(
    labelled_urls: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PipelineModel:
    """Train a persistable model on each `url` in `labelled_urls` whose `verdict` is `allow` or `block`.

    Rows with any other verdict or no host are ignored, and examples are deduplicated. Both classes must be present.
    """
    examples = labelled_urls.where(F.col("verdict").isin(ALLOW, BLOCK))
    examples = examples.select(
        *_parse_url("url"), (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    with scratch_scope():
        examples = materialize(examples.where("host != ''").distinct(), "examples")
        class_counts = dict(examples.groupBy("label").count().collect())
        if len(class_counts) < 2:
            raise ValueError(
                "the labelled addresses must include both allowed and blocked ones"
            )
        examples = examples.coalesce(
            sum(class_counts.values()) // _ROWS_PER_TRAINING_TASK + 1
        )
        # Use binary, unscaled features so that a long path cannot outweigh the host.
        hashing_tf = HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=config.buckets,
            binary=True,
        )
        classifier = LogisticRegression(
            regParam=config.penalty, maxIter=config.passes, standardization=False
        )
        return PipelineModel(
            [hashing_tf, classifier.fit(hashing_tf.transform(_with_ngrams(examples)))]
        )


def _with_longest_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as `fits`, using one lookup join per distinct DNS label count in the rules."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    rules_by_host = rules.where(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).groupBy(host.alias("suffix"))
    rules_by_host = materialize(
        rules_by_host.agg(F.collect_set(rule).alias("rules")), "rules"
    )

    label_count = F.size(F.split("suffix", r"\."))
    urls = urls.withColumn(
        "fits", F.lit(None).cast(rules_by_host.schema["rules"].dataType.elementType)
    )
    for (n_labels,) in rules_by_host.select(label_count).distinct().collect():
        keyed = urls.withColumn("suffix", F.substring_index("host", ".", -n_labels))
        joined = join_lookup(
            keyed,
            rules_by_host.where(label_count == n_labels),
            ["suffix"],
            _URL_PARTS,
            "left",
        )
        matching_rules = F.filter(
            "rules", lambda candidate: F.col("path").startswith(candidate.path)
        )
        urls = joined.withColumn(
            "fits", F.greatest("fits", F.array_max(matching_rules))
        ).drop("suffix", "rules")
    return urls


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: PipelineModel,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the `verdict` and the model's `block_probability`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix, and
    is named like `example.org/news/`. The longest match takes precedence, with ties going to block rules. Rules
    without a host or a valid verdict are ignored, and a null path matches any path. If no rule matches, a page is
    blocked when its probability exceeds `threshold`.

    A URL that is null or lacks `://` gets an empty host and path and is classified by the model. URLs are never
    truncated. Every row is classified, including duplicates, and empty input yields empty output. Input columns are
    preserved unless they share an output column's name, and are shuffled only if the rules are too large to broadcast.
    """
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    urls = _with_longest_matching_rule(
        pages.select(F.struct(*other_cols).alias("page"), *_parse_url(url_col)), rules
    )
    probability = vector_to_array(F.col("probability"))[1].alias("block_probability")
    scored = model.transform(_with_ngrams(urls)).select(
        "page", *_URL_PARTS, "fits", probability
    )
    verdict = F.coalesce(
        "fits.verdict",
        F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return scored.select(
        "page.*",
        *_URL_PARTS,
        "fits.rule",
        verdict.alias("verdict"),
        "block_probability",
    )
