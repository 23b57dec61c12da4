"""Tests for table storage: overwrite and merge semantics, and recovery from interrupted writes."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerkit.jobs.loading import check_ledger, load_ledger
from ledgerkit.jobs.reporting import report_from_ledger
from ledgerkit.paths import ClusterPath
from ledgerkit.schemas import (
    ACTUALS,
    FACT_KEYS,
    TIMESTAMP_NTZ,
    MissingColumnsError,
    conform_to_schema,
    table_schema,
)
from ledgerkit.scratch import (
    materialize,
    new_scratch_path,
    materialize_with_cleanup,
    scratch_scope,
)
from ledgerkit.sinks import merging
from ledgerkit.sinks.merging import (
    MergedTable,
    partition_by_company,
    partition_by_month,
)
from ledgerkit.sinks.tables import Output
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.stops import stopping_at
from tests.support.tables import day, fact, line, table

NAMES = [None, "", " a ", "null", "NA", 'say "hi", ok', "a\nb", "a\r\nb", "a\rb"]
NAMES += ["back\\", '\\"', '""', "#first", "\ufeff🌱"]


@settings(max_examples=5, deadline=None, database=None)
@given(names=st.lists(st.text(' ",\\\r\n\t#a'), min_size=60))
@example(names=NAMES)
def test_names_round_trip_through_csv(spark, names):
    facts = [fact("2024-01", "0.0001", unit=name, entity=name) for name in names]
    assert_same_rows(
        Output(spark).write("facts", table(spark, "facts", facts), "csv"), facts
    )


def test_rerun_overwrites_report_unless_schema_validation_fails(spark, out):
    ledger = table(spark, "ledger", [line("2024-01-31", 1), line("2024-02-01", 2)])
    budgets = table(spark, "budgets", [])
    report_from_ledger(ledger, budgets, out)
    Path(out.folder, "notes.txt").write_text("not ours")
    report = report_from_ledger(ledger, budgets, out, "csv", as_of=day("2024-01"))

    with pytest.raises(
        MissingColumnsError, match="ledger lacks required columns: amount"
    ):
        report_from_ledger(ledger.drop("amount"), budgets, out)
    with pytest.raises(
        MissingColumnsError, match="budgets lacks required columns: budget"
    ):
        report_from_ledger(ledger, budgets.drop("budget"), out)
    assert not list(Path(out.folder).rglob("*.parquet"))
    assert Path(out.folder, "notes.txt").exists()
    assert {
        name: collect_rows(df.select("revenue")) for name, df in report.items()
    } == dict.fromkeys(report, [(1,)])


def test_unmanaged_folder_is_never_overwritten(spark, out):
    unmanaged_file = Path(out.path("documents"), "letter.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not ours")
    with pytest.raises(FileExistsError, match="use another output folder"):
        out.write("documents", spark.range(1))
    assert unmanaged_file.exists()


def test_quarantined_and_invalid_lines_are_written_with_reasons(spark, out):
    lines = [
        line(None, 1, None),
        line("2024-01-01", 2, None),
        *[line("2024-01-01", None)] * 2,
        line("2024-01-01", 4),
    ]
    ledger = table(spark, "ledger", lines)
    load_ledger(ledger, out)
    check_ledger(ledger, out)
    quarantine = spark.read.parquet(out.path("quarantine"))
    assert_same_rows(
        quarantine.select("amount", "reason"), [(1, "no_date"), (2, "no_account")]
    )
    assert_same_rows(
        spark.read.parquet(out.path("faulty_lines")).select("copies", "reasons"),
        [
            (1, ["no_date", "no_account"]),
            (1, ["no_account"]),
            (2, ["no_amount", "repeated"]),
        ],
    )
    with pytest.raises(MissingColumnsError, match="memo"):
        check_ledger(ledger.drop("memo"), out)


def test_timestamps_are_read_as_utc(spark):
    timestamps = spark.sql("SELECT TIMESTAMP '2024-01-31 23:30:00Z' AS saved_at")
    assert collect_rows(
        conform_to_schema(timestamps, table_schema(saved_at=TIMESTAMP_NTZ), "files")
    ) == [(dt.datetime(2024, 1, 31, 23, 30),)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        files = materialize(outer_df, "inside").inputFiles()
    assert files and not any(ClusterPath(spark, file).exists() for file in files)
    assert outer_df.count() == 3


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3), "step"))
        return intermediates[0].where("id > 0")

    assert materialize_with_cleanup(build, "result").count() == 2
    assert not any(
        ClusterPath(spark, file).exists() for file in intermediates[0].inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert new_scratch_path(configured_session, "output").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "output")


@pytest.fixture
def stored(spark, out):
    target = MergedTable(out, "figures", ACTUALS, partition_by_month(1))
    rows = [fact("2024-01", 1), fact("2024-02", 2, unit=None), fact("2024-03", 3)]
    target.upsert(table(spark, "facts", rows), FACT_KEYS)
    return target


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(spark, out, stored):
    january_partition = Path(out.path("figures"), "part=2024-01-b0")
    files_before = set(january_partition.iterdir())
    changes = table(
        spark,
        "facts",
        [fact("2024-02", 20, unit=None), fact("2024-03", None), fact("2024-04", 4)],
    )
    stored.upsert(changes, FACT_KEYS, delete_where=F.col("value").isNull())
    assert set(january_partition.iterdir()) == files_before
    assert_same_rows(stored.read().select("value"), [(1,), (20,), (4,)])
    assert_same_rows(
        spark.read.parquet(out.path("figures")).drop("part"), stored.read()
    )


def test_single_company_upsert_writes_one_file_and_preserves_other_buckets(spark, out):
    target = MergedTable(out, "figures", ACTUALS, partition_by_month(4))
    target.upsert(
        table(
            spark,
            "facts",
            [fact("2024-01", 1, entity=f"company-{n}") for n in range(40)],
        ),
        FACT_KEYS,
    )
    names_before = {file.name for file in Path(out.folder).rglob("*.parquet")}
    live_files_before = set(Path(out.path("figures")).rglob("*.parquet"))

    target.upsert(
        table(spark, "facts", [fact("2024-01", 2, entity="company-7")]), FACT_KEYS
    )
    assert (
        len(
            [
                file
                for file in Path(out.folder).rglob("*.parquet")
                if file.name not in names_before
            ]
        )
        == 1
    )
    assert len({file.parent for file in live_files_before if not file.exists()}) == 1
    assert target.read().agg(F.sum("value")).first()[0] == 41


def test_large_partition_is_written_by_multiple_tasks(spark, out, monkeypatch):
    monkeypatch.setattr(merging, "_ROWS_PER_TASK", 100)
    target = MergedTable(out, "figures", ACTUALS, partition_by_company())
    target.upsert(
        table(spark, "facts", [fact("2024-01", 1, unit=str(n)) for n in range(400)]),
        FACT_KEYS,
    )
    assert len(target.read().inputFiles()) == 4


def test_merged_table_rejects_overwrite_and_partitioning_change(spark, out, stored):
    with pytest.raises(FileExistsError):
        out.write("figures", spark.range(1))
    with pytest.raises(FileExistsError):
        MergedTable(out, "figures", ACTUALS, partition_by_company())
    assert stored.read().count() == 3


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy(*FACT_KEYS)
        .agg(F.sum("value").alias("value"))
    )


@pytest.mark.parametrize(
    "move",
    [1, 2, 3, 4, 6],
    ids=["unnoted", "noted", "amid a swap", "between swaps", "swapped"],
)
def test_interrupted_merge_is_applied_exactly_once(spark, out, stored, move):
    changes = table(spark, "facts", [fact("2024-01", 10), fact("2024-03", 10)])
    with stopping_at(ClusterPath, "move_to", call=move):
        stored.merge(changes, add_up, batch="march/1")
    if move == 2:
        # Simulate corruption from an interruption partway through replacing this partition.
        for file in Path(out.path("figures"), "part=2024-03-b0").glob("*.parquet"):
            file.write_bytes(b"")
    for _ in range(2):
        stored.merge(changes, add_up, batch="march/1")
    assert_same_rows(stored.read().select("value"), [(11,), (2,), (13,)])


@pytest.mark.parametrize("retained", [0, 2])
def test_retention_prunes_journal_but_keeps_entries_from_other_writers(
    spark, out, stored, retained
):
    target = MergedTable(
        out, "figures", ACTUALS, partition_by_month(1), retained_merges=retained
    )
    for value in (10, 20, 30, 40):
        target.upsert(table(spark, "facts", [fact("2024-01", value)]), FACT_KEYS)
    versions = spark.read.parquet(
        *map(str, Path(out.path("figures.journal")).rglob("*.parquet"))
    )
    assert_same_rows(versions.select("value"), [(1,), *[(20,), (30,)][:retained]])
    assert_same_rows(target.read().select("value"), [(40,), (2,), (3,)])


def test_keyed_merge_passes_only_candidate_rows_to_callback(spark, out):
    target = MergedTable(out, "figures", ACTUALS, partition_by_month(1))
    unchanged_rows = [fact("2024-01", 1, unit=str(number)) for number in range(400)]
    target.upsert(
        table(spark, "facts", [*unchanged_rows, fact("2024-01", 1, unit=None)]),
        FACT_KEYS,
    )

    def check_candidates_and_sum(stored, changes):
        assert_same_rows(stored, [fact("2024-01", 1, unit=None)])
        return add_up(stored, changes)

    target.merge(
        table(spark, "facts", [fact("2024-01", 2, unit=None)]),
        check_candidates_and_sum,
        keys=FACT_KEYS,
    )
    assert_same_rows(target.read(), [*unchanged_rows, fact("2024-01", 3, unit=None)])


def test_saturated_key_filter_loses_no_rows_and_copied_files_are_compacted(
    spark, out, monkeypatch
):
    for name, value in {
        "_SIEVE_WORDS": 1,
        "_ROWS_PER_TASK": 300,
        "_FILES_GROWTH": 2,
    }.items():
        monkeypatch.setattr(merging, name, value)
    target = MergedTable(out, "figures", ACTUALS, partition_by_month(1))
    file_counts = []
    for value, units in [(1, range(400)), (2, range(380, 420)), (None, range(40))]:
        changes = table(
            spark, "facts", [fact("2024-01", value, unit=str(unit)) for unit in units]
        )
        target.upsert(changes, FACT_KEYS, delete_where=F.col("value").isNull())
        file_counts.append(len(target.read().inputFiles()))
    assert file_counts[0] == file_counts[2] == 2 < file_counts[1]
    assert_same_rows(
        target.read(),
        [fact("2024-01", 1 + (unit >= 380), unit=str(unit)) for unit in range(40, 420)],
    )
