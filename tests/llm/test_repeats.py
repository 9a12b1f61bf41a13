"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.arrays import lengths_to_offsets
from airshed.llm.repeats import remove_duplicate_substrings
from airshed.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)


def compute_expected_deduplication(
    texts: list, window_size: int
) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + window_size]
        for text in encoded_texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded_texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = True
        results.append(
            (
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_arrays = [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in texts
    ]
    expected = [
        offset + start
        for offset, suffix_array in zip(offsets, suffix_arrays)
        for start in suffix_array
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize("max_pieces", [64, 2])
def test_deduplication_matches_brute_force(session, max_pieces):
    passage = generate_prose(1, 200)
    base_text = generate_prose(2, 900)
    accented_text = "é" * 150 + generate_prose(3, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        make_near_duplicate(base_text, 1, 6),
        make_near_duplicate(base_text, 2, 9),
        generate_prose(4, 20_000),
        "ab" * 200,
        "ab " * 140,
    ]
    texts += [
        f"{generate_prose(10 + n, 40)} {passage} {generate_prose(40 + n, 40)}"
        for n in range(20)
    ]
    texts += [
        f"{delimiter}{generate_prose(seed, 99)[:size]}{delimiter}"
        for seed, size in ((5, 399), (6, 400))
        for delimiter in "<["
    ]
    texts += [
        generate_prose(7, 90) + " | " + generate_prose(7, 90),
        generate_prose(8, 99)[:250],
        generate_prose(8, 99)[250:],
        generate_prose(8, 99),
    ]
    texts += [
        accented_text + "ä",
        accented_text + "ö",
        generate_prose(9, 100),
        generate_prose(9, 100),
    ]
    ids = [None, None, *range(len(texts) - 5), 7, 99, 99]
    rows = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(session, texts, ids)),
        max_pieces=max_pieces,
    ).collect()
    expected = Counter(zip(ids, texts, compute_expected_deduplication(texts, 400)))
    assert (
        Counter(
            (row.doc_id, row.text, (bytes(row.kept_bytes), len(row.removed_spans)))
            for row in rows
        )
        == expected
    )
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace")
        and row.start == "extra"
        for row in rows
    )


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)] + [
        "xy"
    ]
    rows = (
        remove_duplicate_substrings(make_documents(spark, texts), window)
        .sort("doc_id")
        .collect()
    )
    assert [
        (row.kept_bytes, len(row.removed_spans)) for row in rows
    ] == compute_expected_deduplication(texts, window)


@pytest.mark.parametrize("window", [3, 16, 40, 400])
def test_duplicate_spans_extend_to_edit_boundaries(spark, window):
    texts = [
        make_near_duplicate(generate_prose(seed, 300), seed, n_edits)
        for seed in range(40)
        for n_edits in (0, 1 + seed % 9)
    ]
    rows = (
        remove_duplicate_substrings(make_documents(spark, texts), window)
        .sort("doc_id")
        .collect()
    )
    assert [
        (row.kept_bytes, len(row.removed_spans)) for row in rows
    ] == compute_expected_deduplication(texts, window)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
