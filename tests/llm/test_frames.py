"""Tests for the sparse join and the Bloom filter that keeps unmatched documents out of its shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from airshed.llm.frames import with_bloom_filter_flag, sparse_join
from airshed.runtime import create_small_df
from tests.llm.corpus import to_multiset, make_documents, with_conflicting_columns


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "notes", [{}, {None: "never", 2: "two", 3: None, 9: "no such row"}]
)
def test_sparse_join_matches_regular_join(session, how, notes):
    ids = [None, 1, 2, 2, 3, 4]
    docs = with_conflicting_columns(
        make_documents(session, [None, "", "a", "a", "b", "c"], ids)
    )
    joined_df = sparse_join(
        docs,
        col("doc_id"),
        create_small_df(session, [*notes.items()], "key long, note string"),
        how,
    )
    assert joined_df.columns == [*docs.columns, "note"]
    matched = [doc_id for doc_id in ids if doc_id and doc_id in notes]
    unmatched = [
        (doc_id, None) for doc_id in ids if doc_id not in matched and how == "left"
    ]
    assert to_multiset(joined_df, "doc_id", "note") == Counter(
        [(doc_id, notes[doc_id]) for doc_id in matched] + unmatched
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = with_bloom_filter_flag(
        spark.range(400_000), col("id"), spark.range(200_000), "passes"
    ).filter("passes")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 200000)", "count_if(id >= 200000)"
    ).first()
    assert true_positives == 200_000
    assert false_positives < 200
