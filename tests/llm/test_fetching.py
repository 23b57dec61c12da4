from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import fetching
from ledgerkit.llm.fetching import rows_with, rows_without
from ledgerkit.llm.frames import materialize_and_count


@pytest.fixture
def stored_docs(spark, tmp_path):
    """Return a DataFrame of three Parquet files, two bitmap pages each. A third of the IDs are equal; some are null."""
    doc_id_expr = "case when id % 3 = 0 then 7 when id % 100 != 1 then id end doc_id"
    spark.range(0, 120_000, 1, 3).selectExpr(
        doc_id_expr, "id file", "0 _metadata", "1 `a.b`"
    ).write.parquet(f"{tmp_path}/d")
    return spark.read.parquet(f"{tmp_path}/d")


@pytest.fixture
def sevens(spark):
    return materialize_and_count(spark.range(0, 200_000, 7).toDF("doc_id"), "ids")


def assert_split_matches_filter(docs, multiples_of_seven):
    is_match = F.coalesce(F.col("doc_id") % 7 == 0, F.lit(False))
    for filter_fn, expected_df in (
        (rows_with, docs.where(is_match)),
        (rows_without, docs.where(~is_match)),
    ):
        tables = filter_fn(docs, multiples_of_seven).toArrow(), expected_df.toArrow()
        assert tables[0].column_names == docs.columns
        assert Counter(tables[0]["file"].to_numpy()) == Counter(
            tables[1]["file"].to_numpy()
        )


def test_filters_rows_by_position_in_file_batches(
    stored_docs, sevens, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(fetching, "_PAGES_PER_PORTION", 4)
    assert_split_matches_filter(stored_docs.where("file % 11 != 0"), sevens)


def test_materializes_rows_without_unique_file_position(spark, stored_docs, sevens):
    assert_split_matches_filter(
        spark.range(50).selectExpr("id doc_id", "id file"), sevens
    )
    exploded_df = stored_docs.where("file < 50").select(
        F.explode(F.array("file", F.col("file") + 1)).alias("doc_id")
    )
    assert_split_matches_filter(exploded_df.withColumn("file", F.col("doc_id")), sevens)
    assert rows_without(stored_docs.limit(0), sevens).isEmpty()
