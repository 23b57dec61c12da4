"""Merge changes into a partitioned Parquet table, with crash recovery and safe replays.

A merge reads and rewrites only the affected partitions. Their new contents are staged once in the table's journal,
and a journal entry marks them as pending. Each is then swapped with the live partition using two renames, which
can be retried until all succeed. Replaced partitions are kept in `<name>.journal/merges/<id>/replaced` for the
number of subsequent merges set by the table's retention policy.
"""

import json
import math
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerkit.functions.bits import BIT_SET_SIZE, bit_set, has_bit
from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.schemas import TEXT, conform_to_schema
from ledgerkit.scratch import materialize, scratch_scope
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_if_present

Combine = Callable[[DataFrame, DataFrame], DataFrame]

PARTITION_COLUMN = "part"
COMPANY_BUCKETS = 64
MONTH_BUCKETS = 4
RETENTION_SETTING = "spark.ledgerkit.retainedMerges"
_RETAINED_MERGES = 10
_ROWS_PER_TASK = 2_000_000
_SIEVE_WORDS = 2**19
# Compact partitions once their file count reaches this multiple of the target count.
_FILES_GROWTH = 4


def partition_by_company(buckets: int = COMPANY_BUCKETS) -> str:
    """Return a SQL partition expression that hashes each company into one of `buckets` buckets, e.g. `part=b7`."""
    if buckets < 1:
        raise ValueError(f"a table needs at least one bucket, not {buckets}")
    return f"concat('b', pmod(xxhash64(entity), {buckets:d}))"


def partition_by_month(buckets: int = MONTH_BUCKETS) -> str:
    """Return a SQL expression that partitions by month and company bucket, e.g. `part=2025-01-b7`.

    Use it when changes are concentrated in a few months.
    """
    return f"concat(date_format(date, 'yyyy-MM-'), {partition_by_company(buckets)})"


def anti_join_on_keys(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose `keys` have no match in `changes`, using null-safe equality."""
    keys_df = changes.select([F.col(key).alias(f"_{key}") for key in keys])
    return rows.join(
        keys_df,
        reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]),
        "left_anti",
    )


def _split_by_bloom_filter(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into possible matches and definite non-matches for the `keys` in `changes`.

    Uses a broadcast Bloom filter of bounded size, in which each change sets two bits of a single word.
    """
    key_cols = [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    word_index = F.pmod(F.xxhash64(*key_cols), F.lit(_SIEVE_WORDS)).alias("_word")
    bit1, bit2 = (
        F.pmod(F.xxhash64(*key_cols, F.lit(seed)), F.lit(BIT_SET_SIZE)).cast("int")
        for seed in (1, 2)
    )
    bloom_filter_df = changes.groupBy(word_index).agg(
        bit_set(bit1).bitwiseOR(bit_set(bit2)).alias("_bits")
    )
    joined_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = (has_bit("_bits", bit1) & has_bit("_bits", bit2)).eqNullSafe(True)
    return joined_df.where(might_match).select(rows.columns), joined_df.where(
        ~might_match
    ).select(rows.columns)


class MergedTable:
    """A merge target table `name` in an output directory, journaled in `<name>.journal`. Single writer only.

    `partition_expr` is the SQL expression for a row's partition value, from `partition_by_month()` or
    `partition_by_company()`. Like the schema, it cannot change after the first write.

    Partition versions replaced by the last `retained_merges` merges are retained; the default comes from the
    session's `RETENTION_SETTING`. Older versions are deleted if this instance wrote them, which bounds the size of a
    stream's journal. Pre-existing versions, at most one per partition, are left for the directory's owner to clean up.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        schema: StructType,
        partition_expr: str,
        retained_merges: int | None = None,
    ) -> None:
        if retained_merges is None:
            retained_merges = int(
                out.spark.conf.get(RETENTION_SETTING, str(_RETAINED_MERGES))
            )
        if retained_merges < 0:
            raise ValueError(f"cannot retain {retained_merges} merges")
        usage = f"merged into; {schema.simpleString()} partitioned by {partition_expr}"
        self._path = out.claim(name, usage)
        self._journal = out.claim(f"{name}.journal", usage)
        self._spark = out.spark
        self._schema = schema
        self._partition = F.expr(partition_expr)
        self._stored_schema = StructType([*schema, StructField(PARTITION_COLUMN, TEXT)])
        self._pending = self._note("pending.json")
        self._retained_merges = retained_merges
        self._own_partitions: set[str] = set()
        self._own_versions: deque[list[ClusterPath]] = deque()

    def read(self) -> DataFrame:
        """Read the table. A merge that is in progress, or interrupted and not yet resumed, may be partially visible."""
        return read_if_present(self._spark, self._path, self._stored_schema).drop(
            PARTITION_COLUMN
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Combine,
        batch: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

        Pass a `batch` ID if the merge is not idempotent; a batch that was already applied is skipped.
        Pass `keys` if a change affects only rows with the same key values; most other rows then bypass `merge_fn`.
        """
        batch = batch or uuid.uuid4().hex
        self._publish_pending()
        if self._receipt(batch).exists():
            return
        merge_id = uuid.uuid4().hex
        with scratch_scope():
            staging_dir = self._merge_folder(merge_id, "staged")
            affected_partitions = self._stage(
                materialize(changes, "changes"), merge_fn, keys, staging_dir
            )
        temp_path = self._note("draft.json")
        temp_path.write_text(
            json.dumps(
                {"batch": batch, "id": merge_id, "partitions": affected_partitions}
            )
        )
        temp_path.move_to(self._pending)
        self._publish_pending()
        self._apply_retention(merge_id, affected_partitions)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        delete_where: Column | None = None,
    ) -> None:
        """Upsert `changes` by `keys`. Changes matching `delete_where` are applied as deletes."""

        def apply_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            upserts_df = (
                source_df if delete_where is None else source_df.where(~delete_where)
            )
            return anti_join_on_keys(target_df, source_df, keys).unionByName(
                upserts_df.select(target_df.columns)
            )

        self.merge(changes, apply_changes, keys=keys)

    def _stage(
        self,
        changes: DataFrame,
        merge_fn: Combine,
        keys: Sequence[str],
        staging_dir: str,
    ) -> list[str]:
        """Stage the new contents of the partitions affected by `changes` and return their directory names."""
        change_counts = {
            f"{PARTITION_COLUMN}={name}": n
            for name, n in changes.groupBy(self._partition).count().collect()
        }
        if not change_counts:
            return []
        live_paths = [
            subpath(self._path, name)
            for name in change_counts
            if self._place(self._path, name).exists()
        ]
        target_df = self._spark.read.schema(self._schema).parquet(*live_paths)
        candidate_df, unchanged_df = (
            _split_by_bloom_filter(target_df, changes, keys)
            if keys and live_paths
            else (target_df, None)
        )
        merged_df = conform_to_schema(
            merge_fn(candidate_df, changes), self._schema, "the merged table"
        )

        existing_count = target_df.count() if live_paths else 0
        total_count = sum(change_counts.values()) + existing_count
        num_tasks = max(
            math.ceil(total_count / _ROWS_PER_TASK),
            min(len(change_counts), self._spark.sparkContext.defaultParallelism),
        )
        if unchanged_df is None:
            output_df = self._dealt(merged_df, num_tasks)
        elif existing_count > _ROWS_PER_TASK and len(
            target_df.inputFiles()
        ) < _FILES_GROWTH * max(len(live_paths), num_tasks):
            # Unchanged rows are already partitioned, so skip the shuffle. This adds files until a later merge compacts.
            output_df = self._dealt(merged_df, num_tasks).union(
                unchanged_df.withColumn(PARTITION_COLUMN, self._partition)
            )
        else:
            output_df = self._dealt(merged_df.union(unchanged_df), num_tasks)
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(staging_dir)
        for empty_partition in (
            name
            for name in change_counts
            if not self._place(staging_dir, name).exists()
        ):
            target_df.limit(0).write.parquet(subpath(staging_dir, empty_partition))
        return sorted(change_counts)

    def _dealt(self, rows: DataFrame, num_tasks: int) -> DataFrame:
        """Repartition by range so small partitions stay in one file and large ones split across tasks by row hash."""
        row_hash = F.xxhash64(*rows.columns)
        return rows.withColumn(PARTITION_COLUMN, self._partition).repartitionByRange(
            num_tasks, PARTITION_COLUMN, row_hash
        )

    def _publish_pending(self) -> None:
        if not self._pending.exists():
            return
        entry = json.loads(self._pending.read_text())
        for name in entry["partitions"]:
            staged = self._place(self._merge_folder(entry["id"], "staged"), name)
            live = self._place(self._path, name)
            if staged.exists():
                if live.exists():
                    live.move_to(
                        self._place(self._merge_folder(entry["id"], "replaced"), name)
                    )
                staged.move_to(live)
        self._pending.move_to(self._receipt(entry["batch"]))

    def _apply_retention(
        self, merge_id: str, affected_partitions: Sequence[str]
    ) -> None:
        replaced = {
            name: self._place(self._merge_folder(merge_id, "replaced"), name)
            for name in affected_partitions
        }
        owned_paths = [
            replaced.pop(name)
            for name in self._own_partitions.intersection(affected_partitions)
        ]
        has_preexisting_data = any(version.exists() for version in replaced.values())
        self._own_versions.append(
            owned_paths
            if has_preexisting_data
            else [self._place(self._merge_folder(merge_id))]
        )
        self._own_partitions.update(affected_partitions)
        while len(self._own_versions) > self._retained_merges:
            for version in self._own_versions.popleft():
                version.remove()

    def _merge_folder(self, merge_id: str, *names: str) -> str:
        return subpath(self._journal, "merges", merge_id, *names)

    def _place(self, folder: str, *names: str) -> ClusterPath:
        return ClusterPath(self._spark, subpath(folder, *names))

    def _note(self, *names: str) -> ClusterPath:
        return self._place(self._journal, *names)

    def _receipt(self, batch: str) -> ClusterPath:
        return self._note("applied", f"batch-{quote(batch, safe='')}.json")
