"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm.decontamination import WuManber, decontaminate, find_contamination
from airshed.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    ngram_index = defaultdict(set)
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for start in range(max(len(item) - 9, bool(item))):
            ngram_index[item[start : start + 10]].add(item_id)
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngram_index:
                matched_positions.update(range(start, start + length))
                matched_ids |= ngram_index[words[start : start + length]]
    return (
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions),
    )


@pytest.mark.parametrize("shard_bytes", [2**23, 500])
def test_search_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)
    long_item = generate_prose(1, 40)
    ten_word_item = generate_prose(2, 10)
    items = [
        (9, long_item),
        (10, long_item),
        (10, ten_word_item),
        (3, "Two, words"),
        (None, "one"),
        (4, None),
        (5, "?!"),
        (6, "äö 中文"),
    ]
    items += [(100 + n, " ".join(rng.choices("xy", k=9 + n))) for n in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("xy", k=rng.randint(0, 300))) for _ in range(30)),
    ]
    texts += [
        generate_prose(3, 20_000) + " " + long_item.upper().replace(" ", "_-"),
        generate_prose(1, 9),
        generate_prose(1, 10),
        ten_word_item,
        ten_word_item,
    ]
    texts += [" ".join(ten_word_item.split()[:5]), " ".join(ten_word_item.split()[5:])]
    docs = with_conflicting_columns(
        create_small_df(spark, [(text,) for text in texts], "text string")
    ).coalesce(1)
    rows = find_contamination(
        docs,
        create_small_df(spark, items * 2, BENCHMARK_SCHEMA),
        shard_bytes=shard_bytes,
    ).collect()
    actual = [
        (
            row.text,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (text, *compute_expected_contamination(text, items)) for text in texts
    )


def test_wu_manber_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (1000, 10)))
    assert matcher.shifts.mean() > 7


def test_empty_benchmark_or_corpus_has_no_matches(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    assert to_multiset(
        decontaminate(docs, create_small_df(spark, [], BENCHMARK_SCHEMA))
    ) == to_multiset(docs)
    assert (
        find_contamination(
            make_documents(spark, []),
            create_small_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
