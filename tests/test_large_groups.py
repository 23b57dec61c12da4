"""Tests that skew-aware operators match plain windows and joins while spreading hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerkit.operators import skew
from ledgerkit.operators.ordering import fill_down, number_rows, sort_into_ranges
from ledgerkit.operators.skew import (
    aggregate_partitioned,
    join_lookup,
    with_group_aggregates,
)
from tests.support.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which belong to one entity."""
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 'big', concat('small-', id % 101)) AS entity",
        "id - 50 AS row_idx",
        "if(id % 977 < 3, concat('unit-', id), NULL) AS label",
        "id % 3 AS amount",
    )


def largest_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("block_rows", [1, 64, 100_000])
def test_fill_down_is_independent_of_block_size(rows, block_rows):
    expected_label = F.last("label", ignorenulls=True).over(
        Window.partitionBy("entity").orderBy("row_idx")
    )
    assert_same_rows(
        fill_down(rows, "label", ["entity"], block_rows),
        rows.withColumn("label", expected_label),
    )


def test_fill_down_avoids_partition_skew(rows):
    assert (
        largest_share(
            fill_down(rows, "label", ["entity"], 64).where("label IS NOT NULL")
        )
        < 0.3
    )


def test_number_rows_matches_window_and_avoids_skew_with_many_ties(rows):
    order = [F.desc("amount"), "label", "row_idx"]
    expected_position = F.row_number().over(
        Window.partitionBy("entity").orderBy(*order)
    )
    assert_same_rows(
        number_rows(rows, ["entity"], order),
        rows.withColumn("position", expected_position),
    )
    assert (
        largest_share(
            sort_into_ranges(rows, ["entity", *order]).where("sort_index >= 0")
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup = spark.sql(
        "VALUES ('big', 1), ('big', 2), ('small-7', 3), ('absent', 4), (NULL, 5)"
    ).toDF("entity", "note")
    assert_same_rows(
        join_lookup(rows, lookup, ["entity"], ["row_idx"], how),
        rows.join(lookup, "entity", how),
    )


def test_salted_join_avoids_partition_skew(rows):
    lookup = rows.groupBy("entity").agg(F.max("amount").alias("largest"))
    assert largest_share(join_lookup(rows, lookup, ["entity"], ["row_idx"])) < 0.3


def test_group_aggregates_match_window_and_avoid_partition_skew(rows):
    result_df = with_group_aggregates(
        rows, ["entity"], ["row_idx"], total=F.sum("amount")
    )
    assert_same_rows(
        result_df,
        rows.withColumn("total", F.sum("amount").over(Window.partitionBy("entity"))),
    )
    assert largest_share(result_df) < 0.3


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 150)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.usefixtures("many_partitions")
def test_group_aggregate_parallelism_scales_with_shuffle_partitions(rows):
    result_df = with_group_aggregates(
        rows, ["entity"], ["row_idx"], total=F.sum("amount")
    )
    actual = result_df.select(
        "entity", "row_idx", "total", F.spark_partition_id().alias("task")
    ).collect()
    expected_totals = Counter()
    for row in rows.collect():
        expected_totals[row.entity] += row.amount
    assert sorted(row.row_idx for row in actual) == list(range(-50, 5950))
    assert all(row.total == expected_totals[row.entity] for row in actual)
    assert len({row.task for row in actual if row.entity == "big"}) > 90


@pytest.mark.parametrize(("heavy_rows", "shuffles"), [(4000, 1), (2000, 2)])
def test_pre_aggregates_before_repartitioning_only_when_skewed(
    rows, monkeypatch, capsys, heavy_rows, shuffles
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", heavy_rows)
    totals = aggregate_partitioned(
        rows, ["entity", "label"], ["entity"], F.sum("amount")
    )
    totals.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert_same_rows(totals, rows.groupBy("entity", "label").sum("amount"))
