"""Recursively list and read files on any file system that the session is configured for.

Contents are read with Spark's `binaryFile` reader. That reader silently skips empty and hidden files, so a
breadth-first listing is used to find those. Each level's subfolders are distributed across tasks and their
entries are materialized to a table. Each task lists only the folders assigned to it.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerkit.formats.folders import (
    ENTRY_SCHEMA,
    FILE_SCHEMA,
    ArrowFolder,
    list_children,
    read_files,
)
from ledgerkit.operators.skew import join_lookup
from ledgerkit.paths import ClusterPath, UnreachablePathError, resolve_task_uri
from ledgerkit.schemas import LONG, TEXT, table_schema
from ledgerkit.scratch import materialize
from ledgerkit.sources.tables import UNLIMITED_FILE_AGE

BINARY_FILE = table_schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)
# Paths that Spark treats as hidden or still being copied, and paths with a colon, which Hadoop cannot open.
_UNREADABLE_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_/|:"
# Caps both the size of the new-file prefilter (one byte per slot) and the slot indices collected to the driver.
_MOST_SIEVE_SLOTS = 2**20
_FILTER_SLOTS_PER_FILE = 1024
_BYTES_PER_TASK = 16 * 2**20
# Per-file overhead added to the file size. Spark's default of 4 MB would launch a task for every few small files.
_FILE_OPEN_COST_BYTES = 2**13


def version_id() -> Column:
    """Identify a file version by hashing the path, modification time and length of a `binaryFile` row."""
    return F.xxhash64("path", "modificationTime", "length")


def _is_skipped() -> Column:
    return (F.col("size") == 0) | F.col("name").rlike(_UNREADABLE_PATH_PATTERN)


def _build_file_prefilter(target_files: DataFrame) -> Column:
    """Build a file metadata predicate that matches all materialized `target_files`, with few false positives."""
    num_slots = min(
        _FILTER_SLOTS_PER_FILE * target_files.count() + 1, _MOST_SIEVE_SLOTS
    )

    def hash_to_slot(*columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(num_slots)).cast("int")

    slot_mask = bytearray(num_slots)
    for (slot,) in (
        target_files.select(hash_to_slot("modificationTime", "length"))
        .distinct()
        .collect()
    ):
        slot_mask[slot] = 1
    position = (
        hash_to_slot("_metadata.file_modification_time", "_metadata.file_size") + 1
    )
    return F.substring(F.lit(bytes(slot_mask)), position, 1) == F.lit(b"\x01")


class FileTree:
    """Recursive reader for the files under `folder`, optionally filtered by a case-insensitive `extension`.

    A landing folder can change during a read, as uploads are renamed or deleted. Files that disappear after being
    listed are ignored. Any other error fails the job.

    Tasks access the folder through its resolved mount target. If only the session's Hadoop client can open it,
    listing falls back to that client, one page of entries at a time. This is slower but returns the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str, extension: str = "") -> None:
        self._spark = spark
        self._root = ClusterPath(spark, folder)
        self._extension = extension.lower()
        if not self._root.exists():
            raise FileNotFoundError(f"there is no folder {folder}")
        try:
            self._in_tasks = ArrowFolder(resolve_task_uri(spark, folder))
        except UnreachablePathError:
            self._in_tasks = None

    def read(self) -> DataFrame:
        """Return one row per file, in the `binaryFile` schema."""
        readable = self._readable(self._spark.read)
        entries = self.listing()
        return self._together(
            readable.coalesce(self._tasks_for(entries)), entries.where(_is_skipped())
        )

    def read_listed(self) -> DataFrame:
        """Like `read`, but tasks open the listed files directly, so the driver does not build a file index."""
        return self._with_contents(self.listing()) if self._in_tasks else self.read()

    def read_except(self, known_versions: DataFrame) -> DataFrame:
        """Like `read`, but exclude files whose `version_id` is in the single-column DataFrame `known_versions`.

        Paths, modification times and sizes are compared first. A known file is opened only if it collides with a
        new file in the prefilter. The false positive rate is about 0.1% for up to a thousand new files.
        """
        known_versions = known_versions.toDF("version")
        version = version_id().alias("version")
        files = self._readable(self._spark.read)
        new_files = files.select(version, "modificationTime", "length").join(
            known_versions, "version", "left_anti"
        )
        new_files = materialize(new_files, "new-files")
        candidates = files.where(_build_file_prefilter(new_files)).select("*", version)
        readable = join_lookup(
            candidates, new_files.select("version"), ["version"], ["path"], "left_semi"
        ).drop("version")
        skipped = (
            self._skipped_entries()
            .select("*", *self._described())
            .select(*ENTRY_SCHEMA.names, version)
        )
        return self._together(
            readable,
            skipped.join(known_versions, "version", "left_anti").drop("version"),
        )

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream incoming files, excluding those returned by `skipped`."""
        reader = self._spark.readStream.schema(BINARY_FILE)
        return self._readable(
            reader.options(
                maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=files_per_batch
            )
        )

    def skipped(self) -> DataFrame:
        """Read the files currently in the folder that Spark's reader skips."""
        return self._with_contents(self._skipped_entries())

    def listing(self) -> DataFrame:
        """Return metadata for all files, without their contents."""
        return reduce(DataFrame.union, self.levels()).where("not is_folder")

    def levels(self) -> Iterator[DataFrame]:
        """Yield one materialized listing per depth, with columns `name`, `is_folder`, `modified_ms` and `size`."""
        spark = self._spark
        list_entries = partial(list_children, extension=self._extension)
        max_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        parents = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
        while True:
            entries = materialize(
                self._apply(list_entries, parents, ENTRY_SCHEMA), "listing"
            )
            yield entries
            subfolders = entries.where("is_folder").select("name")
            if not (num_subfolders := subfolders.count()):
                return
            parents = subfolders.repartition(min(num_subfolders, max_tasks), "name")

    def _readable(self, reader) -> DataFrame:
        extension_glob = "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char
            for char in self._extension
        )
        reader = reader.options(
            pathGlobFilter=f"*{extension_glob}",
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )
        files = reader.load(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._root.qualified()), "binaryFile"
        )
        # Filtering on the metadata column prunes files before they are opened.
        return files.where(
            ~self._below_root("_metadata.file_path").rlike(_UNREADABLE_PATH_PATTERN)
        ).select(BINARY_FILE.names)

    def _below_root(self, uri: str) -> Column:
        depth = urlsplit(self._root.uri()).path.rstrip("/").count("/")
        return F.regexp_replace(uri, f"^[^:]+:(//[^/]*)?+(/[^/]+){{{depth}}}", "")

    def _skipped_entries(self) -> DataFrame:
        return self.listing().where(_is_skipped())

    def _tasks_for(self, entries: DataFrame) -> int:
        total_cost_bytes = (
            entries.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        cores = self._spark.sparkContext.defaultParallelism
        return cores * (total_cost_bytes // (cores * _BYTES_PER_TASK) + 1)

    def _with_contents(self, entries: DataFrame) -> DataFrame:
        repartitioned = entries.repartition(self._tasks_for(entries), "name")
        return self._apply(read_files, repartitioned, FILE_SCHEMA).select(
            *self._described(), "content"
        )

    def _described(self) -> list[Column]:
        """Return expressions that map a listing entry to the `binaryFile` metadata columns."""
        path = F.concat(F.lit(f"{self._root.qualified().rstrip('/')}/"), "name").alias(
            "path"
        )
        return [
            path,
            F.timestamp_millis("modified_ms").alias("modificationTime"),
            F.col("size").alias("length"),
        ]

    def _together(self, readable: DataFrame, skipped: DataFrame) -> DataFrame:
        return (
            readable
            if skipped.isEmpty()
            else readable.union(self._with_contents(skipped))
        )

    def _apply(
        self,
        func: Callable[..., Iterator[pa.RecordBatch]],
        rows: DataFrame,
        output_schema: pa.Schema,
    ) -> DataFrame:
        spark = self._spark
        schema = from_arrow_schema(output_schema)
        if self._in_tasks:
            return rows.mapInArrow(partial(func, folder=self._in_tasks), schema)
        row_batches = (
            pa.RecordBatch.from_pylist([row.asDict()]) for row in rows.toLocalIterator()
        )
        pages = (
            spark.createDataFrame(pa.table(page), schema)
            for page in func(row_batches, folder=self._root)
        )
        return reduce(
            DataFrame.union,
            (materialize(page, "page") for page in pages),
            spark.createDataFrame([], schema),
        )
