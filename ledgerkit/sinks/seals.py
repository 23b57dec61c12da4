"""File checksums for verifying that a release has not changed since it was published.

A table with a missing file still reads without error, silently dropping some companies. Checksums are stored as a
table in the release itself, with one row per file. Files are listed and hashed as streams on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerkit.formats.folders import CHECKSUM_SCHEMA, ArrowFolder, checksum_files
from ledgerkit.paths import resolve_task_uri
from ledgerkit.sinks.releases import Draft, Release
from ledgerkit.sources.folders import FileTree

CHECKSUM_TABLE = "checksums"
# Exclude the checksum table itself, plus the marker and sidecar files that readers ignore.
_EXCLUDED_PATH_PATTERN = f"^{CHECKSUM_TABLE}/|(^|/)[_.]"
_BYTES_PER_TASK = 2**30
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**20


def _compute_checksums(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        FileTree(spark, folder)
        .listing()
        .where(~F.col("name").rlike(_EXCLUDED_PATH_PATTERN))
    )
    cost_bytes = (
        files_df.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    repartitioned_df = files_df.repartition(
        max(spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK),
        "name",
    )
    checksum_fn = partial(
        checksum_files, folder=ArrowFolder(resolve_task_uri(spark, folder))
    )
    return repartitioned_df.mapInArrow(checksum_fn, from_arrow_schema(CHECKSUM_SCHEMA))


def write_checksums(draft: Draft) -> DataFrame:
    """Write and return the `name`, `size` and `sha256` of every file in a release. Call after all other writes."""
    return draft.write(CHECKSUM_TABLE, _compute_checksums(draft.spark, draft.folder))


def find_checksum_mismatches(release: Release) -> DataFrame:
    """Return the files that do not match the release's stored checksums, or no rows if all match.

    Each row has the file's `name`, its `problem` (`missing`, `altered` or `unexpected`), the recorded `sealed_size`
    and the current `size`. This detects accidental damage, such as from an incomplete copy or a lifecycle expiration
    rule. It does not protect against tampering that also rewrites the checksums.
    """
    expected_df = release.read(CHECKSUM_TABLE).toDF(
        "name", "sealed_size", "sealed_sha256"
    )
    expected = F.col("sealed_sha256")
    actual = F.col("sha256")
    problem = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    joined_df = expected_df.join(
        _compute_checksums(expected_df.sparkSession, release.folder), "name", "full"
    )
    return joined_df.where(~expected.eqNullSafe(actual)).select(
        "name", problem.alias("problem"), "sealed_size", "size"
    )
