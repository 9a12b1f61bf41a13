"""Test the corpus jobs on the full sample tables against brute-force results or held-out labels."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.shingles import SimilarityConfig
from tests.llm.corpus import to_multiset
from tests.llm.test_decontamination import compute_expected_contamination
from tests.llm.test_jaccard import compute_expected_components
from tests.llm.test_passages import find_shared_passages
from tests.llm.test_personal_data import base_spans
from tests.llm.test_quality_rules import METRIC_COLUMNS, compute_expected_metrics
from tests.llm.test_repeats import compute_expected_deduplication


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed and sorted by the IDs in the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_sentencepiece_round_trips_every_document(spark, sample_dir):
    expected = Counter(
        (doc_id, True) for doc_id in column(sample_dir, "documents", "text")
    )
    assert (
        to_multiset(
            queries.sentencepiece_ids(spark, sample_dir), "doc_id", "round_trip"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "label", "verdict"),
    [
        (queries.toxicity_scores, "toxic", "toxic"),
        (queries.quality_scores, "quality", "predicted"),
    ],
)
def test_classifier_accuracy_on_held_out_labels(spark, sample_dir, job, label, verdict):
    labels = column(sample_dir, "labels", label)
    predictions = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row[verdict] == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 50


def test_near_duplicate_groups(spark, sample_dir):
    ids, texts = zip(*column(sample_dir, "documents", "text").items())
    expected = Counter(
        (ids[index], size, ids[first_index])
        for index, size, first_index in compute_expected_components(
            texts, SimilarityConfig(4, 85)
        )
    )
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == expected


def test_quality_verdicts(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    labels = column(sample_dir, "labels", "quality")
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts.items()
    )
    passing_rows = quality_df.filter("NOT base_failed").collect()
    is_correct = [
        row.kept == labels[row.doc_id] for row in passing_rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_repeated_bytes(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    n_shared_bytes = dict(
        zip(
            texts,
            (
                sum(end - start for start, end in spans)
                for spans in find_shared_passages(texts.values(), 51)
            ),
        )
    )
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes),
            n_shared_bytes[doc_id],
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(
            texts.items(), compute_expected_deduplication(texts.values(), 400)
        )
    )
    assert to_multiset(queries.repeated_bytes(spark, sample_dir)) == expected


def test_warc_round_trip(spark, sample_dir):
    pages = column(sample_dir, "pages", "html")
    expected = Counter(
        (page_id, len(html.encode()), sha256(html)) for page_id, html in pages.items()
    )
    assert (
        to_multiset(
            queries.warc_round_trip(spark, sample_dir),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )


def test_personal_data_spans(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        spans = base_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            serialized_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )
    assert not texts


def test_benchmark_contamination(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    benchmark_items = list(column(sample_dir, "benchmark", "text").items())
    for row in queries.benchmark_contamination(spark, sample_dir).collect():
        n_words, hits, matches, contaminated = compute_expected_contamination(
            texts.pop(row.doc_id), benchmark_items
        )
        assert row[1:] == (
            n_words,
            len(hits),
            len(matches),
            sha256(",".join(matches)),
            contaminated,
        )
    assert not texts
