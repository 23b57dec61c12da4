"""Archive every delivered workbook in a table that all reports can read.

An inbox keeps no history: controllers overwrite last month's file, so a corrupt file can replace a valid one.
It is also slow, as every run opens every file. The archive ingests each version once, compacts the many small files
into a few Parquet files, and is itself a data directory with a `workbooks` table.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerkit.operators.skew import with_group_aggregates
from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.schemas import LONG, TEXT, WORKBOOKS, table_schema
from ledgerkit.scratch import scratch_scope
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import read_if_present
from ledgerkit.sources.workbooks import read_new_workbooks

_ARCHIVE_SCHEMA = StructType(
    [*WORKBOOKS, *table_schema(size=LONG, sha256=TEXT, intake=LONG)]
)
_INTAKE_PARTITION_PREFIX = "intake="


class WorkbookArchive:
    """The append-only `workbooks` table of an output directory. Concurrent writers are not supported.

    Each run that finds new files adds one numbered `intake` partition. It is written to a staging directory and then
    renamed into the table, so the commit is atomic on file systems with atomic directory renames.
    """

    def __init__(self, out: Output) -> None:
        self._spark = out.spark
        self._table = out.claim("workbooks.parquet", "every delivered workbook")
        self._staging = out.claim("_intakes", "intakes that are being written")

    def read(self) -> DataFrame:
        """Read the archived workbooks with their `size`, `sha256` and `intake` number."""
        return read_if_present(self._spark, self._table, _ARCHIVE_SCHEMA)

    def take_in(self, data_dir: str) -> int:
        """Ingest new workbooks from an inbox or data directory, and return the number added.

        Invalid files are archived too, so that they get a validation result. Safe to retry after an interruption.
        """
        partition_path = ClusterPath(
            self._spark,
            subpath(
                self._table, f"{_INTAKE_PARTITION_PREFIX}{self._last_intake() + 1}"
            ),
        )
        staging_path = ClusterPath(
            self._spark, subpath(self._staging, uuid.uuid4().hex)
        )
        try:
            added_count = self._write_new(data_dir, staging_path.qualified())
            if partition_path.exists():
                raise FileExistsError(
                    f"another job has added to {self._table} meanwhile; run this one again"
                )
            if added_count:
                staging_path.move_to(partition_path)
            return added_count
        finally:
            staging_path.remove()

    def log(self) -> DataFrame:
        """Return metadata per file. `resend_of` links a company's duplicate file to its original, and is otherwise null.

        The original is the earliest saved file with identical bytes, with ties broken by lowest id. No content is read.
        """
        files = self.read().drop("content")
        original_id = F.min(F.struct("saved_at", "workbook_id")).workbook_id
        files = with_group_aggregates(
            files, ["entity", "sha256"], ["workbook_id"], resend_of=original_id
        )
        return files.withColumn("resend_of", F.nullif("resend_of", "workbook_id"))

    def _write_new(self, data_dir: str, path: str) -> int:
        """Write new workbooks to `path` and return their count. Null content is sized and hashed as an empty file."""
        content = F.coalesce("content", F.lit(b""))
        with scratch_scope():
            new_workbooks = read_new_workbooks(self._spark, data_dir, self.read()).hint(
                "rebalance", "workbook_id"
            )
            new_workbooks.withColumns(
                {"size": F.length(content).cast(LONG), "sha256": F.sha2(content, 256)}
            ).write.parquet(path)
        return self._spark.read.schema(WORKBOOKS).parquet(path).count()

    def _last_intake(self) -> int:
        table_path = ClusterPath(self._spark, self._table)
        names = (
            (entry.name for entry in table_path.children())
            if table_path.exists()
            else ()
        )
        return max(
            (
                int(name.removeprefix(_INTAKE_PARTITION_PREFIX))
                for name in names
                if name.startswith(_INTAKE_PARTITION_PREFIX)
            ),
            default=0,
        )
