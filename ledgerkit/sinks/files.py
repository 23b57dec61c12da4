"""Write one file per company from the executors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerkit.formats.tasks import WRITE_RESULT_SCHEMA, FileSerializer, deliver_files
from ledgerkit.paths import ClusterPath, subpath, resolve_task_uri
from ledgerkit.sinks.releases import Release
from ledgerkit.sinks.tables import Output


def require_file_access(out: Output) -> None:
    """Fail fast if tasks cannot write to the output directory, before anything is computed or overwritten."""
    resolve_task_uri(out.spark, out.folder)


def files_folder(out: Output | Release, name: str) -> str:
    """Return the directory where `write_files` stores the files listed in table `name`."""
    return subpath(out.path(name), "files")


def write_files(
    out: Output,
    name: str,
    df: DataFrame,
    order_by: Sequence[Column | str],
    payload: Sequence[str],
    pack: FileSerializer,
) -> DataFrame:
    """Write one file per `file_name` in `df`; return the stored listing of `entity`, `file_name`, `size`, `warning`.

    Each file's rows are sorted by `order_by` and streamed to the `pack` serializer as tuples of the `payload` columns.
    If `order_by` is empty, each row is a whole file. Files are stored under the listing table's directory, so they are
    overwritten with it and covered by its `_SUCCESS` marker. A null `file_name` is listed with a `warning` and no size.
    """
    files_dir = files_folder(out, name)
    sorted_df = (
        df.repartition("entity").sortWithinPartitions("entity", *order_by)
        if order_by
        else df
    )
    write_results_df = sorted_df.select("entity", "file_name", *payload).mapInArrow(
        partial(
            deliver_files, folder_uri=resolve_task_uri(out.spark, files_dir), pack=pack
        ),
        from_arrow_schema(WRITE_RESULT_SCHEMA),
    )
    listing_df = out.write(name, write_results_df)
    # No task runs for empty input, but readers should still find an empty directory.
    ClusterPath(out.spark, files_dir).make_folder()
    return listing_df
