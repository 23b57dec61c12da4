import zlib
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ledgerkit.llm.shards import unpack_sequences, write_token_shards

PIECES_SCHEMA = "sequence_id long, offset long, length long, doc_id long, piece int, token_ids binary"


def test_shards_round_trip_all_pieces_and_match_index(spark, out):
    rng = Random(0)
    spans = [
        (sequence_id, offset, length)
        for sequence_id in range(200)
        for offset, length in ((0, 5), (5, 3))
    ]
    pieces = [
        (*span, rng.choice([None, 1, 2]), 0, rng.randbytes(4 * span[2]))
        for span in spans
    ]
    pieces_df = spark.createDataFrame(
        rng.sample(pieces, len(pieces)), PIECES_SCHEMA
    ).selectExpr("*", "'clash' shard")
    shard_index = write_token_shards(pieces_df, out, shard_tokens=400).collect()

    unpacked_df = unpack_sequences(spark.read.parquet(out.path("sequences")))
    assert (
        unpacked_df.select(pieces_df.columns[:-1])
        .orderBy("sequence_id", "offset")
        .collect()
        == pieces
    )
    assert sorted(shard.shard for shard in shard_index) == [0, 1, 2, 3]
    for shard in shard_index:
        columns = pq.read_table(
            Path(out.path("sequences"), shard.file_name)
        ).to_pydict()
        assert (
            30
            < shard.n_sequences
            == len(columns["length"])
            == shard.n_pieces / 2
            == shard.n_tokens / 8
        )
        assert shard.checksum == sum(map(zlib.crc32, columns["token_ids"]))
        assert columns["sequence_id"] != sorted(columns["sequence_id"])


def test_empty_input_produces_no_shards(spark, out):
    assert write_token_shards(spark.createDataFrame([], PIECES_SCHEMA), out).isEmpty()
