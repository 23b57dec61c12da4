import hashlib
import re
import zlib
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from ledgerkit.cli import main
from ledgerkit.llm import queries, queries_sql
from ledgerkit.llm.__main__ import QUERIES
from ledgerkit.llm.shards import unpack_sequences
from ledgerkit.scratch import materialize, scratch_scope
from ledgerkit.sinks.releases import ReleaseStore
from ledgerkit.sources.tables import read_table
from tests.llm.support import documents, load_reference_tokenizer, prose

# Synthetic documents: text with PII, its near-duplicate, spam, clean text and a null.
_WORDS = prose(Random(0), 200)
PII_TEXT = " ".join(["Write to jo@example.org at 192.0.2.1", *_WORDS[:100]])
TEXTS = [PII_TEXT, PII_TEXT + " more", "spam " * 50, " ".join(_WORDS[100:]), None]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS, "source", "n_chars", "kept").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql", "name"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, "pages"),
        (queries.duplicate_documents, queries_sql.DUPLICATE_DOCUMENTS_SQL, "documents"),
        (
            queries.duplicate_embeddings,
            queries_sql.DUPLICATE_EMBEDDINGS_SQL,
            "embeddings",
        ),
    ],
    ids=["pages", "documents", "embeddings"],
)
def test_queries_match_reference_sql(spark, samples, tmp_path, query, sql, name):
    source_df = read_table(spark, str(samples / "sf0.001"), name)
    duplicates_df = source_df.limit(20).withColumn(
        source_df.columns[0], -1 - source_df[0]
    )
    source_df.union(duplicates_df).write.parquet(str(tmp_path / f"{name}.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/{name}.parquet/*.parquet").create_view(name)
    result_df = query(spark, str(tmp_path))
    expected = connection.sql(sql)
    assert (result_df.columns, sorted(result_df.collect())) == (
        expected.columns,
        sorted(expected.fetchall()),
    )


def test_document_queries_return_expected_digests_and_counts(spark, data_dir):
    def query_first_doc(query, **options):
        return query(spark, data_dir, **options).where("doc_id = 0").first()

    spans = "email:9:23,ip:27:36"
    assert query_first_doc(queries.personal_data) == (
        0,
        1,
        1,
        0,
        0,
        sha256(spans),
        spans,
    )
    token_ids = load_reference_tokenizer(queries.BYTE_TOKENIZER).encode(PII_TEXT).ids
    assert query_first_doc(queries.token_digests) == (
        0,
        len(token_ids),
        sha256(",".join(map(str, token_ids))),
        sha256(PII_TEXT),
    )
    n_tokens = len(load_reference_tokenizer(queries.WORD_TOKENIZER).encode(PII_TEXT))
    assert query_first_doc(queries.token_budgets, limit=2) == (
        0,
        len(PII_TEXT),
        n_tokens,
        True,
        len("Write to "),
    )
    assert query_first_doc(queries.language_scores).held_out == (
        zlib.crc32(b"0") % 5 == 1
    )
    assert query_first_doc(queries.quality_verdicts).kept


def test_pipeline_applies_all_stages_and_saves_outputs(spark, data_dir, out):
    expected_texts = {
        0: PII_TEXT.replace("jo@example.org", "[EMAIL]").replace("192.0.2.1", "[IP]"),
        3: TEXTS[3],
    }
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    checksums = {
        doc_id: zlib.crc32(np.array([*tokenizer.encode(text).ids, 1], "<u4"))
        for doc_id, text in expected_texts.items()
    }
    with scratch_scope():
        rows = corpus_pipeline.run(spark, data_dir, out.folder).collect()
    assert {row.doc_id: row.ids_crc32 for row in rows} == checksums
    assert [row.sequence_id for row in rows] == [0, 0]

    release = ReleaseStore(out).get()
    assert (
        dict(release.read("documents").select("doc_id", "text").collect())
        == expected_texts
    )
    assert (
        dict(
            unpack_sequences(release.read("sequences"))
            .select("doc_id", "ids_crc32")
            .collect()
        )
        == checksums
    )
    assert release.read("shards").first().n_tokens == sum(row.length for row in rows)


def exchanged_columns(plan):
    """Return the names of the columns and nested fields that a physical plan shuffles or broadcasts."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    node_columns = (
        re.findall(r"(\w+):", plan.schema().catalogString())
        if plan.nodeName().endswith("Exchange")
        else ()
    )
    return set(node_columns).union(
        *(
            exchanged_columns(plan.children().apply(i))
            for i in range(plan.children().size())
        )
    )


def test_filter_stages_do_not_shuffle_text_when_lookups_cannot_be_broadcast(
    spark, data_dir, as_on_a_cluster, monkeypatch
):
    exchanged = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        exchanged.update(
            exchanged_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    docs_df = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
    assert sorted(row.doc_id for row in docs_df.collect()) == [0, 3]
    assert {"doc_id", "shingles"} <= exchanged and "text" not in exchanged


def test_repeated_runs_and_word_variants_on_full_table(spark, data_dir):
    repetitive_df = queries.repeated_runs(spark, data_dir).where(
        "strongest is not null"
    )
    assert repetitive_df.collect() == [(2, 50, [(0, 50, 1)], (0, 50, 1), "spam")]
    variants_df = queries.word_variants(spark, data_dir)
    assert variants_df.where("word = 'example'").first() == (
        "example",
        None,
        "example",
        2,
        0,
        None,
    )


def run_pipeline_stages(spark, docs_df, data_dir):
    return [
        docs_df := materialize(stage(spark, docs_df, data_dir), name)
        for name, stage in corpus_pipeline.STAGES
    ]


def test_stages_handle_nulls_duplicates_long_texts_and_column_name_collisions(
    spark, data_dir
):
    long_text = " ".join(prose(Random(1), 50_000))
    rows = [
        (1, long_text, None, None, "x"),
        (1, long_text, None, None, "x"),
        (None, PII_TEXT, "en", 7, None),
        (2, "", "", 0, ""),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars long, document string"
    )
    docs_df = docs_df.selectExpr(
        "*", "document kept", "document n_words", "document length", "document `a.b`"
    )
    *cleaned_dfs, packed_df = run_pipeline_stages(spark, docs_df, data_dir)
    assert [(df.columns, df.count()) for df in cleaned_dfs] == [
        (docs_df.columns, count) for count in (3, 2, 2)
    ]
    assert cleaned_dfs[-1].where("doc_id = 1").first() == (
        1,
        long_text,
        None,
        len(long_text),
        *"xxxxx",
    )
    n_tokens = len(load_reference_tokenizer(queries.WORD_TOKENIZER).encode(long_text))
    assert (
        sum(row.length for row in packed_df.where("doc_id = 1").collect())
        == n_tokens + 1
    )


def test_stages_accept_an_empty_table(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents").limit(0)
    assert all(df.isEmpty() for df in run_pipeline_stages(spark, docs_df, data_dir))


def test_cli_saves_query_result(spark, data_dir, tmp_path):
    main(["token_budgets", data_dir, "--limit", "2", "--save", str(tmp_path)], QUERIES)
    assert (
        spark.read.parquet(str(tmp_path / "token_budgets")).where("over_limit").count()
        == 4
    )
