"""Test the quality rules against a pure Python reference implementation. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from airshed.llm.quality_rules import js_distance, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(session):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", " \n", "\r\n", "#<É🙂 "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(150)),
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        generate_prose(1, 19),
        generate_prose(1, 20),
        f"{generate_prose(1, 15)} {generate_prose(2, 70)} {generate_prose(1, 15)}",
    ]
    texts += [
        generate_prose(3, 30_000) + " " + generate_prose(3, 100),
        generate_prose(4, 30),
        generate_prose(4, 30),
    ]
    ids = [None, *range(len(texts) - 3), 7, 7]
    langs = rng.choices(["en", "de", None], k=len(texts))
    quality_df = evaluate_quality(
        with_conflicting_columns(make_documents(session, texts, ids, langs))
    )
    assert to_multiset(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in zip(ids, texts)
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_outlier_histograms_unless_sample_is_too_small(spark):
    good_texts = [generate_prose(seed, 30 + 5 * seed) for seed in range(100)]
    long_word_text = " ".join(
        word for word in generate_prose(200, 900).split() if len(word) > 5
    )
    outlier_texts = [
        generate_prose(201, 200).upper(),
        generate_prose(202, 200).replace(" ", "### "),
        long_word_text,
    ]
    exempt_texts = [generate_prose(203, 21).upper(), generate_prose(204, 200).upper()]
    texts = good_texts + outlier_texts + exempt_texts
    langs = ["en"] * 104 + ["rare"]
    rows = (
        evaluate_quality(make_documents(spark, texts, langs=langs))
        .sort("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 100 + [False] * 3 + [True] * 2
    assert [(row.character_distance, row.word_distance) for row in rows[-2:]] == [
        (None, None)
    ] * 2


def test_js_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1).select(*(js_distance(lit(p), lit(q)) for p, q in pairs)).first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
