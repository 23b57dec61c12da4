"""Read XLSX files and decode them into DataFrames of rows and cells."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerkit.formats.tasks import decode_workbooks
from ledgerkit.functions.file_names import parse_entity_from_path
from ledgerkit.operators.ordering import row_block_id
from ledgerkit.operators.skew import join_lookup
from ledgerkit.paths import ClusterPath
from ledgerkit.schemas import LONG, TEXT, WORKBOOKS, conform_to_schema, table_schema
from ledgerkit.sources.folders import FileTree, version_id
from ledgerkit.sources.tables import read_table, table_path

_FILE_COLUMNS = ("workbook_id", "entity", "file_path", "saved_at")
_CELL = table_schema(col_idx=LONG, cell_type=TEXT, cell_text=TEXT)
_DECODED = table_schema(damage=TEXT, sheet=TEXT, row_idx=LONG, cells=ArrayType(_CELL))
_EXTENSION = ".xlsx"


def _as_workbooks(files: DataFrame) -> DataFrame:
    """Map files to the workbooks schema, using the file stem as the company.

    Re-saving a file changes its ID, so it is treated as a new delivery.
    """
    workbooks = files.select(
        version_id().alias("workbook_id"),
        parse_entity_from_path("path").alias("entity"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("saved_at"),
        "content",
    )
    return conform_to_schema(workbooks, WORKBOOKS, "workbooks")


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all XLSX files in `folder`, including empty and hidden ones, into the workbooks schema."""
    return _as_workbooks(FileTree(spark, folder, _EXTENSION).read())


def read_written_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_workbook_folder`, for a folder that tasks wrote and can therefore list and read directly."""
    return _as_workbooks(FileTree(spark, folder, _EXTENSION).read_listed())


def unwatched_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files currently in `folder` that `watch_workbook_folder` skips, such as empty and hidden ones."""
    return _as_workbooks(FileTree(spark, folder, _EXTENSION).skipped())


def watch_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the XLSX files arriving in `folder`. Spark only detects new paths, so each version needs a unique path."""
    return _as_workbooks(FileTree(spark, folder, _EXTENSION).watch(files_per_batch))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the workbooks table in `data_dir`, falling back to a recursive read of XLSX files if it is missing."""
    if not ClusterPath(spark, table_path(data_dir, "workbooks")).exists():
        files = read_workbook_folder(spark, data_dir)
        if files.drop("content").isEmpty():
            raise FileNotFoundError(
                f"{data_dir} holds neither a workbooks table nor XLSX files"
            )
        return files
    workbooks = read_table(spark, data_dir, "workbooks")
    # Spark sizes partitions by bytes, but a compressed workbook costs far more to process than its size suggests.
    cores = spark.sparkContext.defaultParallelism
    return (
        workbooks.repartition(cores, "workbook_id")
        if len(workbooks.inputFiles()) < cores
        else workbooks
    )


def read_new_workbooks(
    spark: SparkSession, data_dir: str, known_ids: DataFrame
) -> DataFrame:
    """Like `read_workbooks`, but exclude any `workbook_id` in the materialized `known_ids`. May return no rows."""
    known_ids = known_ids.select("workbook_id")
    if ClusterPath(spark, table_path(data_dir, "workbooks")).exists():
        return join_lookup(
            read_table(spark, data_dir, "workbooks"),
            known_ids,
            ["workbook_id"],
            ["file_path"],
            "left_anti",
        )
    return _as_workbooks(FileTree(spark, data_dir, _EXTENSION).read_except(known_ids))


def decode(workbooks: DataFrame, sheets: Collection[str] | None = None) -> DataFrame:
    """Decode workbooks, optionally only the given `sheets`. Other sheets are still checked for corruption.

    Each non-empty sheet row becomes a record with `sheet`, `row_idx` and `cells`. To represent empty sheets and
    files, sheets also get marker records with a null `row_idx`, and files get marker records with a null `sheet`.
    Corruption may be detected after rows have been emitted, so materialize the result and check it with
    `get_file_statuses`.
    """
    schema = StructType([*(WORKBOOKS[name] for name in _FILE_COLUMNS), *_DECODED])
    sheet_names = None if sheets is None else frozenset(sheets)
    return conform_to_schema(workbooks, WORKBOOKS, "workbooks").mapInArrow(
        partial(decode_workbooks, sheets=sheet_names), schema
    )


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per file in `decoded`, with any decoding error in `damage`."""
    return decoded.where(F.col("sheet").isNull()).select(*_FILE_COLUMNS, "damage")


def extract_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in `decoded`, excluding files with any corruption."""
    corrupt_ids = decoded.where(F.col("damage").isNotNull()).select("workbook_id")
    valid_rows = join_lookup(
        decoded, corrupt_ids, ["workbook_id"], [row_block_id()], "left_anti"
    )
    return valid_rows.select(
        "workbook_id", "entity", "sheet", "row_idx", F.inline("cells")
    )
