"""Group rare spelling variants in a corpus under frequent words at edit distance one.

A single insertion, deletion or substitution changes a word's letter-count vector by a squared distance of at most
two. For a block of words of length L and L + 1, a Gram matrix yields all pairwise distances in one matrix
multiplication, and the few remaining candidate pairs are then verified letter by letter.

Millions of words can share a length, so each length is partitioned further without losing any pairs. An edit falls
in one third of the shorter word and both words match outside that third, so the remainder is the blocking key.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import lengths_to_offsets, to_python_strings
from ledgerkit.llm.frames import ascii_lower, materialize_and_count, sanitize_text
from ledgerkit.llm.tiles import Tile, compare_in_tiles
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import LONG, TEXT, table_schema
from ledgerkit.scratch import materialize, materialize_with_cleanup

_NUM_PARTS = 3
# Average number of words per block. Blocks skewed by a common stem are split into tiles.
_BLOCK_WORDS = 2048
# Each shard of a skewed block holds up to this many letters and at most 2,048 words.
_SHARD_LETTERS = 2**18
_WORD_ROW_WEIGHT = 2**7
_VERIFY_BATCH_LETTERS = 2**22
# Up to this word length, float32 represents every squared distance exactly.
_SINGLE_PRECISION_LETTERS = 2000
_NEIGHBOURS_SCHEMA = table_schema(word=TEXT, n_near=LONG, best=TEXT, best_n=LONG)


@dataclass(frozen=True)
class VariantRule:
    """Which words are compared, and how many times more frequent a word must be to be another's proper form."""

    min_letters: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.min_letters < 1 or self.min_count < 1 or self.dominance < 2:
            raise ValueError(
                f"words need a letter and an occurrence, and a form must be more frequent: {self}"
            )


def extract_alphabetic_words(
    docs: DataFrame, min_letters: int = 1, text: str = "text"
) -> DataFrame:
    """Return one `word` row per maximal run of at least `min_letters` characters in A-Z, a-z or U+00C0 to U+00FF.

    Only A-Z are lowercased. Null text yields no rows. The text column is dropped and other columns are repeated.
    """
    tokens = F.regexp_extract_all(
        sanitize_text(text), F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters:d},}}"), 0
    )
    return (
        docs.withColumn("word", F.explode(tokens))
        .drop(text)
        .withColumn("word", ascii_lower(F.col("word")))
    )


def _blocks(vocabulary: DataFrame) -> DataFrame:
    """Assign each word a `group` per part, as a primary row at its own `length` and a secondary row at one less."""
    roles = [(extra, part) for extra in (0, 1) for part in range(_NUM_PARTS)]
    roles = F.array(
        *(
            F.struct(F.lit(extra).alias("extra"), F.lit(part).alias("part"))
            for extra, part in roles
        )
    )
    extra = F.col("extra")
    part = F.col("part")
    length = F.col("length")
    entries = vocabulary.select("word", "n", F.inline(roles)).withColumn(
        "length", F.length("word") - extra
    )
    sizes = (
        entries.where(part == 0)
        .groupBy("length")
        .agg(F.count("*").alias("words"), F.min(extra).alias("extra"))
    )
    n_blocks = F.ceil(F.col("words") / _BLOCK_WORDS).alias("blocks")
    sizes = materialize_and_count(
        sizes.where(extra == 0).select(length, n_blocks), "sizes"
    )

    start, end = (
        F.floor(length.cast("long") * bound / _NUM_PARTS).cast("int")
        for bound in (part, part + 1)
    )
    blocking_key = F.xxhash64(F.left("word", start), F.right("word", length - end))
    group = F.struct(length, part, F.pmod(blocking_key, "blocks").alias("block")).alias(
        "group"
    )
    is_primary = (extra == 0).alias("is_primary")
    return sizes.onto(entries, "length", spread_by="word").select(
        group, F.col("word").alias("id"), "n", is_primary
    )


def _encode_letters(words: pa.Array, width: int) -> np.ndarray:
    """Encode each word as a row of `width` 1-based letter codes. Shorter words are padded with a trailing 0."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join(to_python_strings(words)).encode("utf-32-le"), np.uint32
    )
    codes = np.cumsum(np.bincount(code_points) > 0, dtype=np.uint32)
    return np.insert(
        codes[code_points], lengths_to_offsets(lengths)[1:][lengths < width], 0
    ).reshape(-1, width)


def _find_pairs_by_letter_counts(
    letters: np.ndarray, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's row pairs whose letter-count vectors have a squared distance of at most two."""
    n_words = len(letters)
    n_letters = int(letters.max()) + 1
    flat_indices = np.arange(n_words)[:, None] * n_letters + letters
    counts = np.bincount(flat_indices.ravel(), minlength=n_words * n_letters).reshape(
        n_words, -1
    )[:, 1:]
    counts = counts.astype(
        np.float32 if letters.shape[1] <= _SINGLE_PRECISION_LETTERS else np.float64
    )
    half_norms = np.einsum("ij,ij->i", counts, counts) / 2
    # |a - b|^2 <= 2 is equivalent to a.b - |b|^2 / 2 >= |a|^2 / 2 - 1.
    gram = counts[: tile.n_left] @ counts[tile.first_right :].T
    gram -= half_norms[tile.first_right :]
    left, right = np.divmod(
        np.flatnonzero(gram >= half_norms[: tile.n_left, None] - 1),
        max(gram.shape[1], 1),
    )
    right += tile.first_right
    return left[left < right], right[left < right]


def _is_one_edit_in_part(
    shorter: np.ndarray, other: np.ndarray, part: int
) -> np.ndarray:
    """Flag row pairs at edit distance one whose first mismatch is in `part`, so only one block reports each pair."""
    length = shorter.shape[1] - 1
    differs = shorter != other
    first_mismatch = differs.argmax(axis=1)
    differs_shifted = (shorter[:, :-1] != other[:, 1:]) & (
        np.arange(length) >= first_mismatch[:, None]
    )
    is_one_edit = np.where(
        other[:, -1] > 0, ~differs_shifted.any(axis=1), differs.sum(axis=1) == 1
    )
    edit_pos = np.minimum(first_mismatch, length - 1)
    return (
        is_one_edit
        & (length * part // _NUM_PARTS <= edit_pos)
        & (edit_pos < length * (part + 1) // _NUM_PARTS)
    )


def _find_neighbours_in_tile(tile: Tile) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours in the tile."""
    words = tile.rows["id"].chunk(0)
    counts = tile.rows["n"].chunk(0)
    group = tile.rows["group"][0].as_py()
    letters = _encode_letters(words, group["length"] + 1)
    left, right = _find_pairs_by_letter_counts(letters, tile)
    is_match = np.zeros(len(left), bool)
    batch_size = max(1, _VERIFY_BATCH_LETTERS // letters.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        is_match[batch] = _is_one_edit_in_part(
            letters[left[batch]], letters[right[batch]], group["part"]
        )
    src = np.append(left[is_match], right[is_match])
    dst = np.append(right[is_match], left[is_match])

    by_count = pc.sort_indices(
        tile.rows.select(["n", "id"]), [("n", "descending"), ("id", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(words), len(words))
    np.minimum.at(best_rank, src, np.argsort(by_count)[dst])
    matched, n_near = np.unique(src, return_counts=True)
    best = by_count[best_rank[matched]]
    return pa.table(
        [words.take(matched), n_near, words.take(best), counts.take(best)],
        _NEIGHBOURS_SCHEMA.names,
    )


def _with_canonical_forms(vocabulary: DataFrame, dominance: int) -> DataFrame:
    weight = F.length("id") + _WORD_ROW_WEIGHT
    schema = _NEIGHBOURS_SCHEMA.simpleString()
    neighbours = compare_in_tiles(
        _blocks(vocabulary), weight, _SHARD_LETTERS, _find_neighbours_in_tile, schema
    )
    sort_key = F.when(
        F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("minus_n"), "best")
    )
    words = vocabulary.unionByName(neighbours, allowMissingColumns=True).groupBy("word")
    words = words.agg(
        F.max("n").alias("n"),
        F.sum("n_near").alias("n_near"),
        F.min(sort_key).alias("near"),
    )
    canonical = F.when(-F.col("near.minus_n") >= dominance * F.col("n"), F.col("near"))
    n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
    return words.select(
        "word",
        canonical.best.alias("form"),
        "n",
        n_near,
        (-canonical.minus_n).alias("form_n"),
    )


def _group_variants(words: DataFrame, rule: VariantRule) -> DataFrame:
    counts = (
        words.select(sanitize_text("word").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    is_eligible = (
        F.when(F.col("n") >= rule.min_count, F.length("word")) >= rule.min_letters
    )
    forms = materialize(
        _with_canonical_forms(
            materialize(counts.where(is_eligible), "vocabulary"), rule.dominance
        ),
        "forms",
    )

    def advance_roots(df: DataFrame, pointers: DataFrame) -> DataFrame:
        lookup = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        return join_lookup(df, lookup, ["root"], ["word"], "left").withColumn(
            "root", F.coalesce("further", "root")
        )

    # Resolve roots by pointer jumping. Only canonical forms that are themselves variants can extend a chain.
    edges = forms.where("form is not null").select("word", F.col("form").alias("root"))
    pointers = materialize(
        edges.join(edges.select(F.col("root").alias("word")).distinct(), "word"),
        "jumps",
    )
    while (
        not (advanced := advance_roots(pointers, pointers))
        .where("further is not null")
        .isEmpty()
    ):
        pointers = materialize(advanced.drop("further"), "jumps")
    resolved = advance_roots(
        forms.withColumn("root", F.coalesce("form", "word")), pointers
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_spelling_variants(
    words: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Return one row per distinct word that satisfies `rule`, with its canonical form.

    The input has one row per `word` occurrence, as produced by `extract_alphabetic_words`.

    `n` is the word's frequency and `n_near` is the number of eligible words that differ from it by exactly one
    inserted, deleted or substituted code point. The most frequent of these, with ties broken by code-point order, is
    its canonical `form` if its frequency `form_n` is at least `dominance` times `n`; otherwise both are null. `root`
    is the last word in the chain of canonical forms, or the word itself if `form` is null.

    Null and empty words are dropped, and words of any length or script are compared in full. Every row is counted,
    including duplicates. Other columns are ignored, and empty input produces empty output.
    """
    return materialize_with_cleanup(partial(_group_variants, words, rule), "variants")
