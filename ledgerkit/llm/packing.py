"""Pack tokenized documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass applies one step of best-fit decreasing to all pieces in parallel. A gap is the free space in a sequence.

1. Unplaced pieces and open gaps are range-partitioned and sorted together by descending size.
2. A scan in that order pushes gaps onto a stack, and each piece pops the top one: the smallest gap it fits in. The
   stack height at any row is a prefix sum, so each range partition can compute its part of the scan independently.
3. Pieces competing for the same gap are assigned by rank, each one level further down the stack. A shuffle by level
   co-locates each piece with its gap.
4. The largest unmatched pieces open new sequences, and a shuffle by sequence updates offsets and gaps.

Only keys and sizes are shuffled. Between passes, the driver collects one count per size and range, never the pieces.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerkit.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from ledgerkit.llm.frames import WorkerSingleton, sanitize_text, with_computed_columns
from ledgerkit.llm.vocabulary import ChunkMapper, read_tokenizer
from ledgerkit.operators.ordering import sort_into_ranges
from ledgerkit.scratch import materialize, materialize_with_cleanup

ID_BYTES = 4
# Delimiter for encoding many chunks as one string. It contains a chunk boundary, so it never occurs inside a chunk.
_CHUNK_END = "\x7f "
# Each pass opens this fraction of the lower bound on new sequences, and defers the smaller pieces to fill them.
_MIN_OPEN_FRACTION = 0.7
# The final pass opens sequences for all remaining pieces once that increases the total by at most this fraction.
_TOLERANCE = 0.0005


def _make_chunk_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([_CHUNK_END])

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        (encoding,) = tokenizer.encode_batch_fast(
            [_CHUNK_END.join([*chunks, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        chunk_ends = np.flatnonzero(ids == tokenizer.token_to_id(_CHUNK_END))
        return to_list_array(
            np.delete(ids, chunk_ends),
            lengths_to_offsets(np.diff(chunk_ends, prepend=-1) - 1),
        )

    return ChunkMapper(encode_chunks)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, separator_id: int = 1
) -> DataFrame:
    """Tokenize each document, append `separator_id`, and split it into `capacity`-token pieces if it is too long.

    Returns `doc_id`, the `piece` index, its `start` and `length`, and its `token_ids` as little-endian 32-bit
    integers. Null or empty text yields only the separator. Duplicate rows and rows with a null ID are processed
    normally, and other columns are ignored.
    """
    encoder = WorkerSingleton(
        docs.sparkSession,
        _make_chunk_encoder,
        read_tokenizer(docs.sparkSession, tokenizer_path),
    )

    def tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        ids, offsets = encoder.get()(texts)
        ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        return np.diff(offsets), to_binary_array(ids, offsets)

    tokens = with_computed_columns(
        docs.select("doc_id", "text"),
        sanitize_text("text"),
        tokenize_batch,
        "n long, ids binary",
    )
    start = F.col("start")
    starts = F.posexplode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(capacity))).alias(
        "piece", "start"
    )
    return tokens.select("doc_id", starts, "n", "ids").select(
        "doc_id",
        "piece",
        start,
        F.least(F.col("n") - start, F.lit(capacity)).alias("length"),
        F.substring("ids", start * ID_BYTES + 1, capacity * ID_BYTES).alias(
            "token_ids"
        ),
    )


@dataclass
class _SizeRun:
    """A run of consecutive pieces or gaps of the same size within one range partition."""

    sort_range: int
    size: int
    is_gap: bool
    rows: int
    first_index: int
    # Stack height before the run, and the minimum height reached after it.
    height: int = 0
    floor: int = 0
    # Segment ID, incremented whenever the stack is empty. A piece never takes a gap from an earlier segment.
    stretch: int = 0
    # For gaps, the number of pieces each gap can hold. For pieces, the number that fit in a new sequence.
    per_row: int = 1
    # Unmatched pieces fill `free_places` slots in the sequence before `next_sequence`, then open new sequences.
    next_sequence: int = 0
    free_places: int = 0

    @property
    def unmatched(self) -> int:
        return 0 if self.is_gap else max(0, self.rows - self.height)


def _compute_stack_heights(runs: list[_SizeRun]) -> None:
    """Set the stack heights in place. A gap that fits the largest unplaced piece n times is pushed n times."""
    max_piece_size = max(run.size for run in runs if not run.is_gap)
    height = 0
    segment_id = 0
    for run in runs:
        segment_id += height == 0
        run.height, run.stretch, run.per_row = (
            height,
            segment_id,
            max(1, run.size // max_piece_size),
        )
        height = (
            height + run.rows * run.per_row if run.is_gap else max(0, height - run.rows)
        )
    for run in reversed(runs):
        run.floor, height = height, min(height, run.height)


def _assign_new_sequences(runs: list[_SizeRun], capacity: int, n_opened: int) -> int:
    """Assign unmatched pieces to new sequences in order, and return the total sequence count if all were opened."""
    free_slots = 0
    for run in filter(lambda run: run.unmatched, runs):
        run.next_sequence, run.free_places, run.per_row = (
            n_opened,
            free_slots,
            capacity // run.size,
        )
        n_new = -(-max(0, run.unmatched - free_slots) // run.per_row)
        n_opened = n_opened + n_new
        free_slots = free_slots + n_new * run.per_row - run.unmatched
    return n_opened


def _count_sequences_to_open(
    runs: list[_SizeRun], capacity: int, n_opened: int, upper_bound: int
) -> int:
    # For any size threshold, tokens in pieces at least that large that overflow gaps that large need new sequences.
    excess = max(
        accumulate(
            (run.rows * (-run.size if run.is_gap else run.size) for run in runs),
            initial=0,
        )
    )
    lower_bound = math.ceil(excess / capacity)
    if upper_bound <= lower_bound + _TOLERANCE * (n_opened + lower_bound):
        return upper_bound
    # Start with the longest pieces, which share the same count per sequence. If only one or two fit, they leave
    # large gaps, so defer all other pieces to try those gaps first.
    unmatched_runs = [run for run in runs if run.unmatched]
    min_per_row = unmatched_runs[0].per_row
    n_for_longest = math.ceil(
        sum(run.unmatched for run in unmatched_runs if run.per_row == min_per_row)
        / min_per_row
    )
    return (
        n_for_longest
        if min_per_row <= 2
        else max(
            min(n_for_longest, lower_bound), math.ceil(_MIN_OPEN_FRACTION * lower_bound)
        )
    )


def _run_packing_pass(
    sorted_df: DataFrame, runs: list[_SizeRun], capacity: int, n_opened: int
) -> DataFrame:
    """Return all pieces, with `sequence_id` and `offset` if placed, and `free` space on one row per open sequence."""
    plan = sorted_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([vars(run) for run in runs])
    )
    # The plan is small enough to broadcast: at most two runs per size, plus one per range partition.
    joined = sorted_df.join(F.broadcast(plan), ["sort_range", "size", "is_gap"])
    key, size, is_gap, height, per_row = map(
        F.col, ["key", "size", "is_gap", "height", "per_row"]
    )
    rank = F.col("sort_index") - F.col("first_index")

    top = height + (rank + 1) * per_row
    levels = F.when(
        is_gap, F.sequence(F.greatest(top - per_row, "floor") + 1, top)
    ).otherwise(F.array(height - rank))
    stack_entries = joined.where(
        F.when(is_gap, top > F.col("floor")).otherwise(rank < height)
    ).select(key, size, is_gap, "stretch", F.explode(levels).alias("level"))
    # Gaps and pieces alternate within a level, at most once per size.
    previous_gap = F.lag(key).over(
        Window.partitionBy("stretch", "level").orderBy(size.desc(), is_gap.desc())
    )
    matched = stack_entries.select(
        key, size, is_gap, previous_gap.alias("sequence_id")
    ).where(~is_gap)

    overflow = rank - height - F.col("free_places")
    new_sequence = F.col("next_sequence") + F.when(overflow < 0, -1).otherwise(
        F.call_function("div", overflow, per_row)
    )
    remaining = joined.where(is_gap | (rank >= height))
    remaining = remaining.select(
        key,
        size,
        is_gap,
        F.when(is_gap, key).otherwise(new_sequence).alias("sequence_id"),
    )
    is_open = F.col("sequence_id") < n_opened

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        is_gap.desc(), size.desc(), key
    )
    end_offset = F.sum(F.when(is_gap, capacity - size).otherwise(size)).over(
        sequence_window
    )
    free_space = F.when(
        F.lead(key).over(sequence_window).isNull(), capacity - end_offset
    )
    updated = matched.union(remaining.where(is_open)).withColumns(
        {"offset": end_offset - size, "free": free_space}
    )
    return updated.unionByName(
        remaining.where(~is_open).drop("sequence_id"), allowMissingColumns=True
    )


def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute the `sequence_id` and `offset` for each (`key`, `size`) row of `pieces`."""
    state = pieces.withColumn("is_gap", F.lit(False))
    n_opened = 0
    placements = [
        pieces.select(
            "key", F.col("key").alias("sequence_id"), F.col("size").alias("offset")
        ).limit(0)
    ]
    while True:
        sorted_df = materialize(
            sort_into_ranges(state, [F.desc("size"), F.desc("is_gap"), "key"]), "sorted"
        )
        run_stats = sorted_df.groupBy("sort_range", "size", "is_gap").agg(
            F.count("*"), F.min("sort_index")
        )
        runs = sorted(
            (_SizeRun(*row) for row in run_stats.collect()),
            key=lambda run: run.first_index,
        )
        if not runs:
            return placements[0]
        if not 0 < runs[-1].size <= runs[0].size <= capacity:
            raise ValueError(f"every length must be between 1 and {capacity}")
        _compute_stack_heights(runs)
        max_sequences = _assign_new_sequences(runs, capacity, n_opened)
        n_opened += _count_sequences_to_open(
            runs, capacity, n_opened, max_sequences - n_opened
        )
        pass_result = materialize(
            _run_packing_pass(sorted_df, runs, capacity, n_opened), "pass"
        )
        placements.append(
            pass_result.where("not is_gap")
            .select("key", "sequence_id", "offset")
            .dropna()
        )
        if n_opened == max_sequences:
            return reduce(DataFrame.union, placements)
        min_piece_size = min(run.size for run in runs if run.unmatched)
        gaps = pass_result.where(F.col("free") >= min_piece_size).select(
            "sequence_id", "free", F.lit(True)
        )
        state = (
            pass_result.where("sequence_id is null")
            .select("key", "size", "is_gap")
            .union(gaps)
        )


def pack_best_fit(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add a zero-based `sequence_id` and a contiguous `offset` to rows whose `length` is between 1 and `capacity`.

    A null or out-of-range length raises an error. Every row is placed, including duplicates, and ties in length are
    broken by input order. Other columns are preserved unless they share an output column's name. Empty input
    yields empty output.
    """
    payload = F.struct("*").alias("piece")
    size = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size")
    keyed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("key"), size, payload
    )
    keyed = materialize(keyed, "pieces")
    placements = materialize_with_cleanup(
        partial(_compute_placements, keyed.select("key", "size"), capacity),
        "placements",
    )
    return keyed.join(placements, "key").select("piece.*", "sequence_id", "offset")


def build_training_sequences(
    packed_pieces: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Aggregate `pack_best_fit` output to one row per `sequence_id`, with its `length` and ordered `token_ids`.

    `pieces` lists each piece's `offset`, `length`, `doc_id` and `piece`, so a trainer can mask attention between
    documents. Duplicate pieces and pieces with a null ID are retained. Other columns are dropped, except
    `passthrough_cols`, which must be constant within a sequence. Empty input yields empty output.
    """
    ordered_token_ids = F.sort_array(
        F.collect_list(F.struct("offset", "token_ids"))
    ).token_ids
    return packed_pieces.groupBy(*passthrough_cols, "sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            ordered_token_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("token_ids"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
        ).alias("pieces"),
    )
