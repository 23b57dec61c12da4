"""Schemas for the input tables that jobs read and the output tables that they maintain."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
# Timestamps are stored as timezone-naive UTC, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()
# Monetary values are decimals, so sums are deterministic regardless of partitioning. AMOUNT has one
# extra digit of precision because a value just below 1e16 rounds up to 1e16.
AMOUNT = DecimalType(21, 4)
TOTAL = DecimalType(38, 4)


def table_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields, with `columns` overriding or extending the optional `base` schema."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


LEDGER = table_schema(
    journal_id=LONG,
    entity=TEXT,
    posting_date=DATE,
    business_unit=TEXT,
    account=TEXT,
    amount=DecimalType(20, 4),
    booked_at=TIMESTAMP_NTZ,
    memo=TEXT,
)
BUDGETS = table_schema(
    entity=TEXT, business_unit=TEXT, account=TEXT, budget=DecimalType(20, 4)
)
WORKBOOKS = table_schema(
    workbook_id=LONG,
    entity=TEXT,
    file_path=TEXT,
    saved_at=TIMESTAMP_NTZ,
    content=BinaryType(),
)
SHEET_CELLS = table_schema(
    entity=TEXT, sheet=TEXT, row_idx=LONG, col_idx=LONG, cell_type=TEXT, cell_text=TEXT
)
RESTATEMENTS = table_schema(
    restatement_id=LONG,
    entity=TEXT,
    for_month=DATE,
    business_unit=TEXT,
    account=TEXT,
    amount=DecimalType(20, 4),
    withdrawn=BOOLEAN,
    issued_at=TIMESTAMP_NTZ,
)
COMPANIES = table_schema(
    entity=TEXT, company_name=TEXT, parent_entity=TEXT, sector=TEXT, scheme=TEXT
)
ROLE_SCHEMES = table_schema(scheme=TEXT, account=TEXT, account_role=TEXT)
ACCOUNT_LABELS = table_schema(
    label_id=LONG, entity=TEXT, account=TEXT, account_role=TEXT, opened_at=TIMESTAMP_NTZ
)
FISCAL_CALENDARS = table_schema(entity=TEXT, first_month=LONG)
FISCAL_BUDGETS = table_schema(BUDGETS, fiscal_year=LONG)

INPUT_SCHEMAS = {
    "ledger": LEDGER,
    "budgets": BUDGETS,
    "workbooks": WORKBOOKS,
    "sheet_cells": SHEET_CELLS,
    "restatements": RESTATEMENTS,
    "companies": COMPANIES,
    "role_schemes": ROLE_SCHEMES,
    "account_labels": ACCOUNT_LABELS,
    "fiscal_calendars": FISCAL_CALENDARS,
    "fiscal_budgets": FISCAL_BUDGETS,
}

# Long-format facts that every source is normalized to. `date` is the first day of the month.
ACTUALS = table_schema(
    entity=TEXT, date=DATE, business_unit=TEXT, account=TEXT, value=AMOUNT
)
BUDGET = table_schema(entity=TEXT, business_unit=TEXT, account=TEXT, budget=AMOUNT)
MONTHLY_PNL = table_schema(
    entity=TEXT,
    date=DATE,
    revenue=TOTAL,
    cogs=TOTAL,
    gross_profit=TOTAL,
    opex=TOTAL,
    ebitda=TOTAL,
    gross_margin=DOUBLE,
    ebitda_margin=DOUBLE,
)

# Grouping keys for each grain at which facts are aggregated.
COMPANY_MONTH_KEYS = ("entity", "date")
UNIT_KEYS = ("entity", "business_unit")
UNIT_MONTH_KEYS = ("entity", "date", "business_unit")
LINE_KEYS = ("entity", "business_unit", "account")
FACT_KEYS = ("entity", "date", "business_unit", "account")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if `df` is missing any of `columns`, before anything is computed or overwritten."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly."""
    require_columns(df, schema.names, table_name)
    source_schema = df.schema
    return df.select(
        [_cast_column(source_schema[field.name], field.dataType) for field in schema]
    )


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    column = F.col(source_field.name)
    if source_field.dataType == target_type:
        return column
    if source_field.dataType == TimestampType() and target_type == TIMESTAMP_NTZ:
        # A plain cast would convert using the session time zone instead of UTC.
        column = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(column),
            F.lit("1970-01-01").cast(TIMESTAMP_NTZ),
        )
    return column.cast(target_type).alias(source_field.name)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the last step before passing data to a chart or notebook."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
