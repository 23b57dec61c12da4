"""Incremental jobs that merge newly delivered workbooks into the stored fact tables.

Both jobs are idempotent and can be rerun on the full set of delivered files. Files are logged as
processed only after they are merged, and merging a file twice is a no-op, so the next run recovers
from a failure at any point.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.headings import OK
from ledgerkit.operators.skew import join_lookup
from ledgerkit.operators.versions import (
    VERSION_COLUMNS,
    get_latest_files,
    newest_months,
)
from ledgerkit.paths import subpath
from ledgerkit.schemas import (
    ACTUALS,
    FACT_KEYS,
    LINE_KEYS,
    LONG,
    TIMESTAMP_NTZ,
    TEXT,
    TOTAL,
    table_schema,
)
from ledgerkit.scratch import materialize, scratch_scope
from ledgerkit.settings import DEFAULT_TEMPLATE, SheetTemplate
from ledgerkit.sinks.merging import COMPANY_BUCKETS, MergedTable, partition_by_company
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.deliveries import Delivery, all_versions
from ledgerkit.sources.tables import read_if_present

FILE_LOG_SCHEMA = table_schema(
    workbook_id=LONG,
    entity=TEXT,
    file_path=TEXT,
    saved_at=TIMESTAMP_NTZ,
    verdict=TEXT,
    damage=TEXT,
)
CURRENT_ACTUALS_SCHEMA = table_schema(ACTUALS, workbook_id=LONG)
HISTORY_SCHEMA = table_schema(
    ACTUALS, value=TOTAL, workbook_id=LONG, saved_at=TIMESTAMP_NTZ
)


class FileLog:
    """An append-only log of processed files and their validation results, with one row per file."""

    def __init__(self, out: Output, name: str) -> None:
        self._spark = out.spark
        self._path = out.path(name)

    def read(self) -> DataFrame:
        """Return the files logged so far."""
        return read_if_present(self._spark, self._path, FILE_LOG_SCHEMA).select(
            FILE_LOG_SCHEMA.names
        )

    def unlisted(self, files: DataFrame) -> DataFrame:
        """Return the `files` that have not been logged yet."""
        return files.join(self.read().select("workbook_id"), "workbook_id", "left_anti")

    def add(self, files: DataFrame) -> None:
        """Append the `files` that have not been logged yet. Idempotent."""
        # Write to a new directory: append mode would also commit leftover files from an interrupted write.
        entry_path = subpath(self._path, f"entry=id-{uuid.uuid4().hex}")
        self.unlisted(files.select(FILE_LOG_SCHEMA.names)).hint(
            "rebalance"
        ).write.parquet(entry_path)


def _ingest_new_files(
    workbooks: DataFrame,
    log: FileLog,
    template: SheetTemplate,
    merge_fn: Callable[[Delivery], None],
) -> None:
    """Parse the files that are not in `log`, pass them to `merge_fn`, and then log them as processed."""
    with scratch_scope():
        new_files = materialize(
            log.unlisted(workbooks.select(*VERSION_COLUMNS)), "new-files"
        )
        min_saved_at, min_id = new_files.agg(
            F.min("saved_at").cast("string"), F.min("workbook_id")
        ).first()
        if min_id is None:
            return
        # These lower bounds let the scan skip the contents of old files; the semi join then keeps only the new ones.
        candidates = workbooks.where(F.col("workbook_id") >= min_id)
        candidates = candidates.where(
            F.col("saved_at") >= F.lit(min_saved_at).cast(TIMESTAMP_NTZ)
        )
        new_workbooks = join_lookup(
            candidates,
            new_files.select("workbook_id"),
            ["workbook_id"],
            ["workbook_id"],
            "left_semi",
        )
        delivery = all_versions(new_workbooks, template)
        merge_fn(delivery)
        log.add(delivery.verdicts())


def refresh_current_actuals(
    workbooks: DataFrame,
    out: Output,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Refresh the `actuals` table to hold exactly the facts of each company's latest valid file, and return it.

    Only the `buckets` that contain a company with a newer valid file are rewritten. Processed and rejected files
    are recorded in `actuals_files`.
    """
    actuals = MergedTable(
        out, "actuals", CURRENT_ACTUALS_SCHEMA, partition_by_company(buckets)
    )
    log = FileLog(out, "actuals_files")

    def merge_delivery(delivery: Delivery) -> None:
        logged_valid = log.read().where(F.col("verdict") == OK)
        latest = get_latest_files(
            logged_valid.unionByName(delivery.accepted.select(FILE_LOG_SCHEMA.names))
        ).select("workbook_id")
        updates = delivery.only(
            delivery.accepted.join(latest, "workbook_id", "left_semi")
        )

        def replace_companies(existing: DataFrame, companies: DataFrame) -> DataFrame:
            unchanged = join_lookup(
                existing, companies, ["entity"], LINE_KEYS, "left_anti"
            )
            return unchanged.unionByName(updates.facts().select(existing.columns))

        actuals.merge(updates.accepted.select("entity"), replace_companies)

    _ingest_new_files(workbooks, log, template, merge_delivery)
    return actuals.read()


def extend_history(
    workbooks: DataFrame,
    out: Output,
    template: SheetTemplate = DEFAULT_TEMPLATE,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Upsert rolling-window workbooks into the `history` table, and return it.

    All rows for a company-month come from the latest valid file that covers it, so months that have rolled off
    newer files are retained. A file spans many months, so the table is partitioned into `buckets` by company only.
    Processed and rejected files are recorded in `history_files`.
    """
    history = MergedTable(out, "history", HISTORY_SCHEMA, partition_by_company(buckets))

    def merge_delivery(delivery: Delivery) -> None:
        totals = (
            delivery.facts()
            .groupBy("workbook_id", *FACT_KEYS)
            .agg(F.sum("value").alias("value"))
        )
        versions = delivery.accepted.select(*VERSION_COLUMNS)
        history.merge(
            join_lookup(totals, versions, ["workbook_id"], spread_by=LINE_KEYS),
            newest_months,
        )

    _ingest_new_files(
        workbooks, FileLog(out, "history_files"), template, merge_delivery
    )
    return history.read()
