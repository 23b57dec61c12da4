"""Read and write tables in a job's output directory."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.scratch import new_scratch_path

FORMATS = ("parquet", "csv")

# RFC 4180 quoting, with whitespace preserved. An empty string is `""` and null is an unquoted empty field.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_format(file_format: str) -> None:
    """Raise ValueError if `file_format` is not a supported output format."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")


class Output:
    """An output directory with one subdirectory per table. Writing a table overwrites only that table.

    If `folder` is omitted, a new directory under the shared checkpoint directory is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = os.fspath(folder) if folder else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return subpath(self.folder, name)

    def claim(self, name: str, usage: str = "replaced whole") -> str:
        """Claim ownership of table `name` before overwriting it, and return its path.

        The first claim records the table's `usage` in a marker file. Existing data with no marker is external,
        and data marked with a different usage belongs to another job; both raise FileExistsError.
        """
        path = self.path(name)
        marker = ClusterPath(self.spark, subpath(self.folder, "_claims", name))
        if marker.exists() and marker.read_text() == usage:
            return path
        if ClusterPath(self.spark, path).exists():
            raise FileExistsError(
                f"{path} is not a table that this job keeps ({usage}); use another output folder"
            )
        marker.write_text(usage)
        return path

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write `df` as table `name` and read it back, so downstream steps do not recompute it."""
        require_format(file_format)
        options = _CSV_DIALECT if file_format == "csv" else {}
        df.write.save(self.claim(name), file_format, "overwrite", **options)
        return self.read(name, df.schema, file_format)

    def read(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read table `name` with the given schema."""
        reader = self.spark.read.schema(schema)
        if file_format == "parquet":
            return reader.parquet(self.path(name))
        # The CSV reader substitutes `nullValue` for unquoted empty fields, then treats every field equal to it
        # as null. With the default (an empty string), quoted empty strings would also be read as null.
        return reader.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        ).csv(self.path(name))
