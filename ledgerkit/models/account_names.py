"""Predict an account's P&L role from its name.

The model is naive Bayes over hashed character n-grams, which is robust to typos, numeric prefixes and
compound words. It trains in a single pass, and its size is independent of the number of training examples.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.sinks.tables import Output

_NGRAM_LENGTHS = (3, 5, 8)
_NUM_HASH_FEATURES = 2**16


def _with_char_ngrams(accounts: DataFrame) -> DataFrame:
    """Add `runs`: the account name's character n-grams, after normalizing case, punctuation and whitespace."""
    normalized = F.trim(
        F.regexp_replace(F.lower("account"), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    padded = F.concat(F.lit(" "), normalized, F.lit(" "))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}}))"), 1)
        for length in _NGRAM_LENGTHS
    ]
    return accounts.withColumn("runs", F.concat(*ngrams))


@dataclass(frozen=True)
class RoleModel:
    """A trained account role classifier. Create one with `train` or `load`."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> "RoleModel":
        """Train on at least one row of `account` and non-null `account_role`. Rows are not deduplicated."""
        pipeline = Pipeline(
            stages=[
                StringIndexer(
                    inputCol="account_role",
                    outputCol="label",
                    stringOrderType="alphabetAsc",
                ),
                HashingTF(
                    inputCol="runs",
                    outputCol="features",
                    numFeatures=_NUM_HASH_FEATURES,
                    binary=True,
                ),
                NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
            ]
        )
        indexer, hashing_tf, classifier = pipeline.fit(
            _with_char_ngrams(examples.select("account", "account_role"))
        ).stages
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="suggested_role", labels=indexer.labels
        )
        return cls(PipelineModel([hashing_tf, classifier, label_decoder]))

    @classmethod
    def load(cls, path: str) -> "RoleModel":
        """Load a model written to `path` by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, out: Output, name: str) -> None:
        """Save the model as `name` in the output folder, overwriting any existing model."""
        self.pipeline.write().overwrite().save(out.claim(name))

    def suggest(self, accounts: DataFrame) -> DataFrame:
        """Add `suggested_role`, predicted from the `account` column only."""
        return self.pipeline.transform(_with_char_ngrams(accounts)).select(
            *accounts.columns, "suggested_role"
        )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of suggestions `checked` against a known role and their `accuracy`."""
    is_correct = (F.col("suggested_role") == F.col("account_role")).cast("double")
    return suggestions.agg(
        F.count(is_correct).alias("checked"), F.avg(is_correct).alias("accuracy")
    )
