"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from airshed.llm.arrays import lengths_to_offsets
from airshed.llm.count_tree import CountTree, SetVectors, build_count_vectors
from airshed.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from airshed.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets: dict, percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= percent * union
    ]


def compute_expected_components(texts: list, similarity: SimilarityConfig) -> Counter:
    shingle_sets = {
        doc_id: build_shingles(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    labels = list(shingle_sets)
    for a, b, _, _ in find_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def make_edge_case_texts() -> list:
    base = generate_prose(1, 200)
    boilerplate = generate_prose(2, 80)
    long_text = generate_prose(3, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é É",
        "é é",
        long_text,
        make_near_duplicate(long_text, 0, 100),
        base,
        base.upper(),
        base,
    ]
    texts += [make_near_duplicate(base, n, 1 + n % 6) for n in range(40)]
    texts += [f"{boilerplate} {generate_prose(100 + n, 2 + 2 * n)}" for n in range(15)]
    chain_words = generate_prose(4, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 140, 7)]
    # Boundary cases: overlaps of 17/20 and 16/20 shingles are exactly at and just below the 85% threshold.
    return texts + [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (23, 20, 23, 19))
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 50)]
)
def test_components_match_brute_force(spark, similarity):
    texts = make_edge_case_texts()
    assert to_multiset(
        jaccard_components(
            with_conflicting_columns(make_documents(spark, texts)), similarity
        )
    ) == compute_expected_components(texts, similarity)


def test_components_match_with_small_tiles_and_broadcast_disabled(strained):
    texts = make_edge_case_texts()
    similarity = SimilarityConfig(4, 85)
    assert to_multiset(
        jaccard_components(make_documents(strained, texts), similarity, tile_sets=3)
    ) == compute_expected_components(texts, similarity)


def test_links_include_all_similar_pairs_of_distinct_texts(spark):
    texts = make_edge_case_texts()
    shingle_sets = [build_shingles(text, 4) for text in texts]
    links_df, members_df = jaccard_links(
        make_documents(spark, texts), SimilarityConfig(4, 85), tile_sets=7
    )
    assert to_multiset(links_df) == Counter(
        find_similar_pairs(
            {shingle_sets.index(shingles): shingles for shingles in shingle_sets}, 85
        )
    )
    assert to_multiset(members_df) == Counter(
        (doc_id, shingle_sets.index(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_prose(seed, 150) for seed in range(4))
    rows = [
        (5, a),
        (3, make_near_duplicate(a, 0, 1)),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (8, None),
        (9, None),
        (10, ""),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_input(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    sets = [np.flatnonzero(rng.random(400) < 0.9 - 0.1 * (i % 7)) for i in range(300)]
    sizes = np.array([len(members) for members in sets])
    labels = np.arange(300) // 20
    points = SetVectors(
        build_count_vectors(np.concatenate(sets), lengths_to_offsets(sizes)),
        sizes,
        labels,
    )
    actual = np.hstack(
        list(CountTree(points).search(points, np.full(300, 5), np.full(300, 290), 85))
    )
    overlap = np.minimum(points.vectors[:, None], points.vectors).sum(axis=2)
    expected = (100 * overlap >= 85 * (sizes[:, None] + sizes - overlap)) & (
        labels[:, None] != labels
    )
    expected[:, :5] = expected[:, 290:] = False
    assert 0 < expected.mean() < 0.1
    assert sorted(actual.T.tolist()) == np.argwhere(expected).tolist()
