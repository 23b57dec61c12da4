"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.bpe import round_trip
from ledgerkit.llm.extraction import extract_main_text
from ledgerkit.llm.frames import sanitize_text
from ledgerkit.llm.language_model import score_documents
from ledgerkit.llm.near_duplicates import find_near_duplicate_groups
from ledgerkit.llm.packing import pack_best_fit, tokenize_into_pieces
from ledgerkit.llm.periodic_runs import strongest_run, with_periodic_runs
from ledgerkit.llm.pii import find_personal_data, train_tagger
from ledgerkit.llm.pii_examples import generate_synthetic_examples
from ledgerkit.llm.pii_patterns import PII_KINDS
from ledgerkit.llm.quality import (
    calibrate,
    apply_quality_rules,
    join_labels,
    with_text_metrics,
)
from ledgerkit.llm.spelling import (
    VariantRule,
    extract_alphabetic_words,
    find_spelling_variants,
)
from ledgerkit.llm.subspace_join import group_similar_vectors
from ledgerkit.llm.token_counts import (
    longest_prefix_within,
    total_tokens,
    with_prefix_counts,
)
from ledgerkit.llm.url_filter import classify_urls, train_url_model
from ledgerkit.llm.vocabulary import resolve_tokenizer_path
from ledgerkit.llm.warc import read_archives, write_archives
from ledgerkit.scratch import materialize, new_scratch_path
from ledgerkit.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes quality rules calibrated on the labelled subset."""
    metrics = with_text_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    metrics = materialize(metrics.drop("text"), "measures")
    result = apply_quality_rules(
        metrics, calibrate(join_labels(metrics, read_table(spark, data_dir, "labels")))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result.select("doc_id", *metric_cols, "base_failed", "kept", "failed_rule")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a corpus language model, holding out 20% of documents from training."""
    return score_documents(
        read_table(spark, data_dir, "documents"),
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1,
    )


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_certain_spans(kind: str) -> Column:
    return (
        F.size(F.filter("certain_spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the spans confirmed by pattern matching."""
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(
        docs, train_tagger(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(_count_certain_spans, PII_KINDS),
        F.sha2(_format_spans("certain_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, with_tokens: bool = False
) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each piece's position and token checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return pack_best_fit(pieces if with_tokens else pieces.drop("token_ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "template_chars", "markup_chars"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the new directory `out_dir` and return the records read back from it."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    tokenized = round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count, whether it exceeds `limit`, and how many characters fit in `limit` tokens."""
    docs = read_table(spark, data_dir, "documents")
    return with_prefix_counts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        longest_prefix_within(limit).cast("long").alias("chars_within_limit"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count, its group, and whether deduplication keeps the embedding."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str, rules_path: str | None = None
) -> DataFrame:
    """Return whether each page URL is allowed by a rules table, falling back to a model trained on labelled URLs."""
    empty_rules = spark.createDataFrame([], "host string, path string, verdict string")
    rules = spark.read.parquet(rules_path) if rules_path else empty_rules
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules, train_url_model(spark.read.parquet(labels_path)))


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words, the strongest run, and the text with all runs collapsed."""
    docs_with_runs = with_periodic_runs(read_table(spark, data_dir, "documents"))
    return docs_with_runs.select(
        "doc_id", "n_words", "runs", strongest_run().alias("strongest"), "collapsed"
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words that meet the minimum length to the much more frequent words they likely misspell."""
    docs = read_table(spark, data_dir, "documents")
    rule = VariantRule()
    return find_spelling_variants(
        extract_alphabetic_words(docs, rule.min_letters), rule
    )
