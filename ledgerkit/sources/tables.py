"""Readers for the input tables in a data folder. Each table is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerkit.operators.ledger import postings
from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.schemas import COMPANIES, INPUT_SCHEMAS, conform_to_schema
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return subpath(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name`, validating it and casting it to its declared schema if it has one."""
    table = spark.read.parquet(table_path(data_dir, name))
    return (
        conform_to_schema(table, INPUT_SCHEMAS[name], name)
        if name in INPUT_SCHEMAS
        else table
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    if ClusterPath(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the companies table. If it is missing, the result is empty and reports show codes instead of names."""
    return read_if_present(spark, table_path(data_dir, "companies"), COMPANIES)


def read_roles(spark: SparkSession, data_dir: str) -> DataFrame | AccountRoles:
    """Read the role schemes table, falling back to the default roles if it is missing."""
    has_schemes = ClusterPath(spark, table_path(data_dir, "role_schemes")).exists()
    return read_table(spark, data_dir, "role_schemes") if has_schemes else DEFAULT_ROLES


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger in `data_dir` as long-format facts, one per valid journal line."""
    return postings(read_table(spark, data_dir, "ledger"))
