"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from ledgerkit.llm.arrays import balanced_slices
from ledgerkit.operators import skew
from ledgerkit.scratch import materialize

Built = TypeVar("Built")

# Approximate input size that a task processes at a time, regardless of the session's Arrow batch size.
SLICE_BYTES = 4 * 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Overhead added to each row's size, so that short rows account for work done per row rather than per byte.
_ROW_BYTES = 256
# Per-row hash table overhead, on top of eight bytes per numeric column.
_HASHED_ROW_BYTES = 32
_ROWS_PER_TASK = 250_000


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z. Intended for short strings."""
    return F.when(
        text.rlike("[A-Z]"), F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(text)


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string, binary or list array into slices of whole rows, each about `target_size` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return balanced_slices(sizes.fill_null(0).to_numpy() + _ROW_BYTES, target_size)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of two slices, unless the session already sets a limit.

    With Spark's default, copies of a text batch use about 200 MB of off-heap memory per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using `compute_fn`, which maps a slice of `input_col` to one array per column.

    Existing columns with the same names are overwritten. Only `input_col` is sent to the Python workers.
    """
    use_small_batches(df.sparkSession)
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused across tasks. Sharing one allocator between Arrow and NumPy lets each slice's memory be released.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                columns = zip(compute_fn(batch[row_slice]), arrow_type, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(x, field.type) for x, field in columns], fields=arrow_type
                )
                pa.system_memory_pool().release_unused()

    result = F.arrow_udf(compute_batches, spark_type)(input_col)
    return df.withColumns({name: result[name] for name in spark_type.names})


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


class Stored(NamedTuple):
    """A numeric table that is cheap to read, with an upper bound on its row count that decides whether to broadcast it."""

    table: DataFrame
    rows: int

    def select(self, *columns: Column | str) -> "Stored":
        """Select `columns`, preserving the row count bound."""
        return Stored(self.table.select(*columns), self.rows)

    def onto(
        self,
        df: DataFrame,
        *join_keys: str,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join `df` to this table, using a broadcast join if the table is small enough and a shuffle join otherwise.

        If the join keys are skewed in `df`, `spread_by` names the column used to salt the shuffle join.
        """
        if (
            self.rows * (_HASHED_ROW_BYTES + 8 * len(self.table.columns))
            < skew.BROADCAST_BYTES
        ):
            return df.join(F.broadcast(self.table), list(join_keys), how)
        if spread_by:
            return skew.salted_join(df, self.table, join_keys, [spread_by], how)
        return df.join(self.table, list(join_keys), how)


def materialize_and_count(df: DataFrame, label: str) -> Stored:
    """Materialize `df` and count its rows."""
    materialized = materialize(df, label)
    return Stored(materialized, materialized.count())


def limit_partitions(df: DataFrame, input_rows: int) -> DataFrame:
    """Coalesce `df` to the default parallelism or the partition count needed for `input_rows`, whichever is larger.

    Shuffle partitions are sized for the full corpus. Without this, every small id-only step would write thousands of tiny files.
    """
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            input_rows // _ROWS_PER_TASK,
        )
    )


def bounded_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> list[Row]:
    """Collect up to `size` rows with the smallest hash of `key_cols`, so the sample is independent of partitioning."""
    normalized_hash = F.pmod(F.xxhash64(*key_cols), F.lit(2**52)) / 2**52
    candidates = df.where(normalized_hash <= (2 * size + 64) / max(df.count(), 1))
    return (
        candidates.orderBy(normalized_hash, F.xxhash64(*df.columns))
        .limit(size)
        .collect()
    )
