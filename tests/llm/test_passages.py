"""Tests for shared passage detection against a brute-force n-gram count. All texts are synthetic."""

import random
from collections import Counter

import pytest

from airshed.llm import queries
from airshed.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_repeats import compute_expected_deduplication


def find_shared_passages(texts: list, window: int) -> list[tuple[tuple[int, int], ...]]:
    """Return each text's maximal word spans covered by ``window``-word n-grams that also occur in another text."""
    words_by_doc = [(text or "").encode().lower().split() for text in texts]
    ngrams_by_doc = [
        [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    results = []
    for ngrams in ngrams_by_doc:
        spans = []
        for start in (
            start for start, ngram in enumerate(ngrams) if doc_frequency[ngram] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start,
                    start + window,
                )
            )
        results.append(tuple(spans))
    return results


def make_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def test_reports_passages_below_removal_threshold(spark, tmp_path):
    texts = [
        f"{delimiter} {make_numbered_words(prefix, size)} {delimiter}"
        for prefix, size in (("a", 51), ("b", 50))
        for delimiter in "<["
    ]
    texts.append(f"{make_numbered_words('c', 60)} | {make_numbered_words('c', 60)}")
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_multiset(
        queries.repeated_bytes(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_shared_words",
    )
    assert actual == Counter([(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)])


def test_passages_match_brute_force(session):
    common = make_numbered_words("a", 55)
    base = generate_prose(1, 900)
    repeated = generate_prose(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        make_near_duplicate(base, 1, 6),
        make_near_duplicate(base, 2, 9),
        generate_prose(3, 20_000),
        "ab " * 140,
        "ab " * 51,
    ]
    texts += [
        f"{generate_prose(10 + n, n)} {common} {generate_prose(40 + n, 40)}"
        for n in range(20)
    ]
    texts += [
        common.upper().replace(" ", " \n"),
        f"{common} | {common}",
        f"{repeated} | {repeated}",
        "cd " * 300,
    ]
    halves = make_numbered_words("b", 80).split(" b40 ")
    texts += [
        halves[0],
        f"b40 {halves[1]}",
        make_numbered_words("b", 80),
        generate_prose(4, 100),
        make_numbered_words("c", 52),
        make_numbered_words("c", 52),
    ]
    ids = [*range(len(texts) - 5), None, None, 7, 99, 99]
    rows = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(session, texts, ids)), passage_words=51
    ).collect()
    expected = Counter(
        zip(
            ids,
            texts,
            compute_expected_deduplication(texts, 400),
            find_shared_passages(texts, 51),
        )
    )
    assert expected == Counter(
        (
            row.doc_id,
            row.text,
            (bytes(row.kept_bytes), len(row.removed_spans)),
            tuple(map(tuple, row.shared_passages)),
        )
        for row in rows
    )


@pytest.mark.parametrize("window", [1, 4, 11])
def test_short_passages_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)] + [
        "x y"
    ]
    rows = (
        remove_duplicate_substrings(make_documents(spark, texts), passage_words=window)
        .sort("doc_id")
        .collect()
    )
    assert [
        tuple(map(tuple, row.shared_passages)) for row in rows
    ] == find_shared_passages(texts, window)


@pytest.mark.parametrize("texts", [[], [None, "", "two words"]])
def test_texts_shorter_than_window_have_no_passages(spark, texts):
    rows = remove_duplicate_substrings(
        make_documents(spark, texts), passage_words=51
    ).collect()
    assert [row.shared_passages for row in rows] == [[]] * len(texts)
