import itertools
import uuid
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerkit.llm import set_search
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.minhash import compute_shingle_sets, compute_signatures
from ledgerkit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    prose,
    smallest_reachable,
)


def cluster_duplicates_brute_force(texts):
    shingle_sets = [
        {tuple(x[n : n + 5]) for n in range(max(len(x) - 4, bool(x)))}
        for x in map(lower_words, texts)
    ]
    shingle_sets = [set(map(hash, shingles)) for shingles in shingle_sets]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in smallest_reachable(range(len(texts)), edges).items()
    ]


def replace_random_words(rng, original, n_edits):
    replacements = dict(
        zip(rng.sample(range(len(original)), n_edits), prose(rng, n_edits), strict=True)
    )
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(original)
    )


@pytest.mark.parametrize("n_words", [8, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    rng, texts = Random(0), []
    for words in (prose(rng, n_words) for _ in range(100)):
        texts += " ".join(words[: -n_words // 4]), " ".join(words[n_words // 4 :])
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 1), 160)
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


def test_groups_match_all_pairs_comparison(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(set_search, "_SHARD_SHINGLES", 2**16)
    monkeypatch.setattr(set_search, "_FIRST_HUBS", 32)
    rng = Random(0)
    original, shared_prefix, long_doc, threshold_doc = (
        prose(rng, n) for n in (100, 60, 400, 12)
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(200)]
    texts += [
        " ".join(shared_prefix + prose(rng, rng.randint(5, 40))) for _ in range(100)
    ]
    texts += [" ".join(long_doc[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(threshold_doc),
        " ".join(threshold_doc[:10]),
        " ".join(threshold_doc[3:]),
        "ONE",
        "two\nwords",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts, "kept", "shingles", "root")
    )
    assert sorted(groups.collect()) == cluster_duplicates_brute_force(texts)


def test_near_duplicate_cluster_needs_few_comparisons_and_repeats_none(
    spark, tmp_path, monkeypatch
):
    original_overlaps = set_search._overlaps

    def overlaps_spy(sets, left, right):
        np.save(
            tmp_path / uuid.uuid4().hex, np.sort(sets["id"].to_numpy()[[left, right]].T)
        )
        return original_overlaps(sets, left, right)

    monkeypatch.setattr(set_search, "_overlaps", overlaps_spy)
    rng = Random(0)
    original = prose(rng, 200)
    texts = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(2000)
    ]
    assert sorted(
        find_near_duplicate_groups(documents(spark, texts)).collect()
    ) == cluster_duplicates_brute_force(texts)
    pairs = np.concatenate([np.load(file) for file in tmp_path.iterdir()])
    assert len(np.unique(pairs, axis=0)) == len(pairs) < 0.1 * 2000 * 1999 / 2


def test_links_bucket_members_dissimilar_to_bucket_centre(spark):
    # With a single band of width 1, most texts share one LSH bucket, whose centre is the prefix-only text.
    rng = Random(3)
    shared_prefix = prose(rng, 300)
    texts = [" ".join(shared_prefix)]
    for suffix in (prose(rng, 110) for _ in range(10)):
        texts += " ".join(shared_prefix + suffix), " ".join(shared_prefix + suffix[:-1])
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(bands=1, band_width=1)
    )
    assert sorted(groups.collect()) == cluster_duplicates_brute_force(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", "y"),
        (None, "a b", None),
        (3, None, "z"),
        (4, None, "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count string").select(
        "count", "doc_id", "text"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert deduplicated_df.select("doc_id", "text", "count").orderBy(
        "doc_id"
    ).collect() == [rows[3], rows[0], *rows[4:]]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_connected_components_of_long_paths_stars_and_loops(spark):
    shuffled_nodes = Random(0).sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled_nodes),
        *((999, n) for n in range(500, 600)),
    ]
    edges += [(-5, -5), (-7, -8), (-8, -7)]
    roots = smallest_reachable(itertools.chain(*edges), edges)
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(actual.table.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
