"""Token shards: packed sequences stored in training order in Parquet files of roughly equal size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.packing import ID_BYTES, build_training_sequences
from ledgerkit.sinks.tables import Output


def write_token_shards(
    packed: DataFrame, out: Output, shard_tokens: int = 2**26, seed: int = 0
) -> DataFrame:
    """Write packed token pieces to the `sequences` table and return its index table, `shards`.

    `packed` is the materialized output of `pack_best_fit`. Packing assigns sequence ids by piece length, so sequences
    are partitioned into shards and sorted within them by a hash of their id and `seed`. This makes any slice of a
    shard an unbiased sample of the corpus. The tokens are shuffled once, and the same input produces the same shards.

    Each row of `sequences` has a `shard` and the columns from `build_training_sequences`. The index is built from the
    written data and lists each `shard` with its `file_name`, `n_sequences`, `n_pieces`, `n_tokens` and `checksum` (the
    sum of its sequences' CRC-32 values). Duplicate pieces and pieces without an id are preserved. Empty input
    produces two empty tables.
    """
    n_shards = max(
        1, math.ceil((packed.agg(F.sum("length")).first()[0] or 0) / shard_tokens)
    )
    shuffle_key = F.xxhash64("sequence_id", F.lit(seed))
    sharded = packed.withColumn(
        "shard", F.pmod(shuffle_key, F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    written = out.write(
        "sequences",
        build_training_sequences(sharded, "shard").sortWithinPartitions(
            "shard", shuffle_key
        ),
    )
    index = written.groupBy("shard", F.col("_metadata.file_name")).agg(
        F.count("*").alias("n_sequences"),
        F.sum(F.size("pieces")).alias("n_pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum(F.crc32("token_ids")).alias("checksum"),
    )
    return out.write("shards", index)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` into one row per piece, with its position, `token_ids` and `ids_crc32` checksum."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_offset, n_bytes = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    token_ids = F.substring("token_ids", byte_offset + 1, n_bytes)
    return pieces.withColumns({"token_ids": token_ids, "ids_crc32": F.crc32(token_ids)})
