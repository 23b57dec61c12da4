"""Document filtering based on joins and aggregations, without shuffling the document text.

Joining to a large table would shuffle all the text. Instead, the filter is evaluated on a few columns plus
each row's address (its file and row index). The result is a bitmap with one bit per row, which is broadcast for a
second scan of the files. 32 MB of bitmaps cover about 250 million rows; larger tables are processed in sequential
batches of whole files, so the broadcast size does not grow with the data.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.frames import Stored
from ledgerkit.scratch import materialize

# Spark's bitmaps hold 2**15 bits each.
_PAGE_BITS = 15
_PAGES_PER_PORTION = 8000


def _with_row_address(docs: DataFrame) -> DataFrame:
    """Return each `row` as a struct with its `address`: the `file`, and the `page` and `bit` in that file's bitmap."""
    metadata = docs.metadataColumn("_metadata")
    address = F.struct(
        F.xxhash64(metadata["file_path"]).alias("file"),
        F.shiftright(metadata["row_index"], _PAGE_BITS).alias("page"),
        (metadata["row_index"] % 2**_PAGE_BITS).alias("bit"),
    )
    return docs.select(F.struct("*").alias("row"), address.alias("address"))


def filter_rows(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `docs` selected by `filter_fn`, with all their columns.

    `filter_fn` receives each `row` as a struct with its `address`, and must return every `address` once with a boolean
    `kept` column; null counts as false. `docs` must be deterministic across reads. If its rows do not each map to a
    unique position in a Parquet file, they are first materialized to Parquet.
    """
    try:
        rows = _with_row_address(docs)
    except AnalysisException:
        rows = _with_row_address(materialize(docs, "documents"))
    bitmaps = _build_bitmaps(filter_fn(rows))
    if not bitmaps.where("is_ambiguous").isEmpty():
        rows = _with_row_address(materialize(docs, "documents"))
        bitmaps = _build_bitmaps(filter_fn(rows))
    return _fetch_by_bitmap(rows.select("row", "address.*"), bitmaps)


def _build_bitmaps(row_flags: DataFrame) -> DataFrame:
    bitmaps = row_flags.select("address.*", "kept").groupBy("file", "page")
    bitmaps = bitmaps.agg(
        F.bitmap_construct_agg(F.when(F.col("kept"), F.col("bit"))).alias("wanted"),
        (F.bitmap_count(F.bitmap_construct_agg("bit")) < F.count("*")).alias(
            "is_ambiguous"
        ),
    )
    return materialize(bitmaps, "positions")


def _fetch_by_bitmap(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    byte = F.conv(
        F.hex(F.substring("wanted", F.shiftright("bit", 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_selected = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    n_batches = bitmaps.count() // _PAGES_PER_PORTION + 1

    def fetch_batch(index: int) -> DataFrame:
        in_batch = F.pmod("file", F.lit(n_batches)) == index
        batch_bitmaps = bitmaps.where(in_batch & (F.bitmap_count("wanted") > 0))
        return (
            rows.where(in_batch)
            .join(F.broadcast(batch_bitmaps), ["file", "page"])
            .where(is_selected)
            .select("row.*")
        )

    if n_batches == 1:
        return fetch_batch(0)
    return reduce(
        DataFrame.union,
        [materialize(fetch_batch(index), "portion") for index in range(n_batches)],
    )


def _filter_by_id(docs: DataFrame, ids: Stored, listed: bool) -> DataFrame:
    (join_key,) = ids.table.columns
    lookup = ids.select(F.col(join_key).alias("id"), F.lit(True).alias("is_listed"))

    def flag_rows(rows: DataFrame) -> DataFrame:
        keyed = rows.select("address", F.col("row")[join_key].alias("id"))
        joined = lookup.onto(keyed, "id", how="left", spread_by="address")
        return joined.select(
            "address", (F.col("is_listed").isNotNull() == listed).alias("kept")
        )

    return filter_rows(docs, flag_rows)


def rows_with(docs: DataFrame, ids: Stored) -> DataFrame:
    """Semi join `docs` to `ids` on the only column of `ids`. Null keys never match, and duplicate rows are preserved."""
    return _filter_by_id(docs, ids, listed=True)


def rows_without(docs: DataFrame, ids: Stored) -> DataFrame:
    """Anti join `docs` to `ids`, returning the rows that `rows_with` excludes."""
    return _filter_by_id(docs, ids, listed=False)
