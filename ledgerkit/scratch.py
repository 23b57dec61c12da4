"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.session import get_checkpoint_dir

_scoped_paths: ContextVar[list[ClusterPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return subpath(
        get_checkpoint_dir(spark), "ledgerkit", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write `table` to Parquet and read it back to truncate its lineage. Use for results that are reused.

    Like a checkpoint, the written table survives executor loss. It also gives downstream steps
    column pruning, filter pushdown and accurate size statistics for join planning. It is deleted when
    the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, label)
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(ClusterPath(spark, path))
    table.write.parquet(path)
    if cleanup_paths is None:
        ClusterPath(spark, path).remove_at_exit()
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside the block.

    DataFrames derived from those tables are invalid afterwards, so write results inside the block.
    """
    cleanup_paths: list[ClusterPath] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            path.remove()


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn`, then immediately delete the intermediate tables it created."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, build_fn(), label)
