"""Streaming sources and helpers for starting and awaiting queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerkit.paths import ClusterPath, subpath
from ledgerkit.schemas import INPUT_SCHEMAS
from ledgerkit.scratch import scratch_scope
from ledgerkit.sinks.tables import Output
from ledgerkit.sources.tables import UNLIMITED_FILE_AGE, read_table, table_path


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the declared schema of input table `name`."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(folder)


def replay_table(
    data_dir: str, name: str, out: Output, num_batches: int = 3
) -> DataFrame:
    """Replay an input table in roughly `num_batches` micro-batches to backfill a streaming job.

    A folder is streamed in place, so each run picks up newly added files. A single-file table cannot grow; it is
    split once per output folder, and is rejected if the file has been replaced since then.
    """
    spark = out.spark
    folder = table_path(data_dir, name)
    table = read_table(spark, data_dir, name)
    source = ClusterPath(spark, folder)
    version = source.file_version()
    staging_dir = out.claim(
        f"{name}_inbox", f"a stream of {source.qualified()}, {version or 'a folder'}"
    )
    ClusterPath(spark, staging_dir).make_folder()
    if version:
        if not ClusterPath(spark, subpath(staging_dir, "_SUCCESS")).exists():
            rows_per_file = math.ceil(table.count() / num_batches)
            table.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(staging_dir)
        folder = staging_dir
        table = spark.read.schema(INPUT_SCHEMAS[name]).parquet(staging_dir)
    return read_table_stream(
        spark, folder, name, max(1, math.ceil(len(table.inputFiles()) / num_batches))
    )


def start(
    writer: DataStreamWriter, out: Output, name: str, every: str | None
) -> StreamingQuery:
    """Start `writer` with its checkpoint location next to table `name`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", out.path(f"{name}.checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream: DataFrame,
    merge: Callable[[DataFrame], None],
    out: Output,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call `merge` on the new or changed rows of each micro-batch. A batch may be replayed after a restart."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            merge(batch_df)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(merge_batch),
        out,
        name,
        every,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
