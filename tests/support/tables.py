"""Builders for test input rows and tables. All companies and amounts are synthetic."""

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerkit.schemas import ACTUALS, INPUT_SCHEMAS

Amount = int | str | Decimal | None


def day(text: str | None) -> dt.date | None:
    """Parse an ISO date such as `2024-02-29`; a month such as `2024-02` defaults to its first day."""
    return text and dt.date.fromisoformat(f"{text}-01"[:10])


def money(amount: Amount) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def line(
    date: str | None,
    amount: Amount,
    account: str | None = "Revenue",
    unit: str | None = "Retail",
    entity: str = "acme",
    booked: str = "2024-01-01",
    journal_id: int = 1,
    memo: str | None = None,
) -> tuple:
    """Build a row for the ledger table."""
    return (
        journal_id,
        entity,
        day(date),
        unit,
        account,
        money(amount),
        dt.datetime.fromisoformat(booked),
        memo,
    )


def fact(
    date: str,
    value: Amount,
    account: str = "Revenue",
    unit: str | None = "Retail",
    entity: str = "acme",
) -> tuple:
    return entity, day(date), unit, account, money(value)


def restatement(
    restatement_id: int,
    date: str,
    amount: Amount,
    issued_at: str,
    withdrawn: bool = False,
    account: str = "Revenue",
    unit: str | None = "Retail",
    entity: str = "acme",
) -> tuple:
    return (
        restatement_id,
        entity,
        day(date),
        unit,
        account,
        money(amount),
        withdrawn,
        dt.datetime.fromisoformat(issued_at),
    )


def workbook_row(
    workbook_id: int,
    content: bytes | None,
    entity: str = "acme",
    saved: str = "2024-03-01",
) -> tuple:
    """Build a row for the workbooks table."""
    return (
        workbook_id,
        entity,
        f"inbox/{workbook_id}/{entity}.xlsx",
        dt.datetime.fromisoformat(saved),
        content,
    )


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` with the named input table's schema, or the `ACTUALS` schema for `facts`."""
    schema = ACTUALS if table_name == "facts" else INPUT_SCHEMAS[table_name]
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_file(path: Path, table_name: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(INPUT_SCHEMAS[table_name], rows), path)
    return str(path)


def write_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each input table to `folder` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_file(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)
