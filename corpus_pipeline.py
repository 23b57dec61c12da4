"""Training corpus pipeline: filter, deduplicate, redact and pack raw documents into sequences.

Every stage takes the session, the previous stage's output and the data directory. Texts are never truncated, and
empty input produces empty output. Extra columns, regardless of name, pass through unchanged until the packing
stage. The filtering stages select rows by id and do not shuffle the text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.cli import main
from ledgerkit.llm.near_duplicates import drop_near_duplicates
from ledgerkit.llm.pii import redact, train_tagger
from ledgerkit.llm.pii_examples import generate_synthetic_examples
from ledgerkit.llm.quality import drop_low_quality
from ledgerkit.llm.queries import packing_plan
from ledgerkit.llm.shards import write_token_shards
from ledgerkit.scratch import materialize_with_cleanup
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return documents that pass the quality rules, with thresholds calibrated on the `labels` table.

    Null and empty texts are dropped. A null `lang` is its own stratum. Duplicate and null-id rows are also evaluated.
    """
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Rows sharing an id are reduced to one. Rows with a null id or no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    Null text becomes an empty string. No rows are added or dropped.
    """
    return redact(docs, train_tagger(generate_synthetic_examples(docs))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str, with_tokens: bool = False
) -> DataFrame:
    """Tokenize the documents and return the sequence and offset of each chunk.

    Null or empty text becomes a single separator token. Duplicate and null-id rows are packed normally.
    """
    return packing_plan(docs, with_tokens=with_tokens)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet for the next stage.

    Returns the position of each chunk. If `out_dir` is set, the cleaned `documents`, token `sequences` and `shards`
    index are published there as one release, replacing the output of any previous run.
    """
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (pack_stage_name, pack_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize_with_cleanup(partial(stage, spark, docs, data_dir), name)
    chunks = materialize_with_cleanup(
        partial(pack_stage, spark, docs, data_dir, with_tokens=bool(out_dir)),
        pack_stage_name,
    )
    if out_dir:
        with ReleaseStore(Output(spark, out_dir)).replacing(
            "the training corpus"
        ) as release:
            release.write("documents", docs)
            write_token_shards(chunks, release)
    return chunks.drop("token_ids")


if __name__ == "__main__":
    main(functions=[run])
