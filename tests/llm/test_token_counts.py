"""Test the incremental token rollup against independently computed totals."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from airshed.llm.token_counts import (
    WHITESPACE_VERSION,
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    codec,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import SimulatedJobFailure, collect_sorted_rows, stopping_at


def test_counts_edge_case_rows_with_each_tokenizer(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
    rollup = TokenRollup(spark, str(tmp_path))
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), [None] * len(texts))
    )
    rollup.commit(insert_deltas(count_tokens(docs_df, codec())), 0)
    contents = [text or "" for text in texts]
    expected_token_counts = {
        WHITESPACE_VERSION: sum(len(text.encode().split()) for text in contents),
        codec().version: sum(
            map(
                len,
                SentencePieceProcessor(model_proto=codec().content).encode(contents),
            )
        ),
    }
    n_bytes = len("".join(contents).encode())
    assert to_multiset(rollup.totals()) == Counter(
        ("web", None, version, len(texts), n_tokens, n_bytes)
        for version, n_tokens in expected_token_counts.items()
    )


def test_commits_are_idempotent_and_ordered(spark, tmp_path):
    def make_counts(*texts, lang="en"):
        return count_tokens(make_documents(spark, texts, langs=[lang] * len(texts)))

    def collect_totals(after_batch=None):
        return collect_sorted_rows(
            rollup.totals(after_batch), "lang", "n_docs", "n_tokens"
        )

    rollup = TokenRollup(spark, str(tmp_path))
    assert collect_totals() == []
    assert rollup.commit(
        insert_deltas(make_counts("a b c", "d e").union(make_counts("f", lang="fr"))), 0
    )
    deltas_df = update_deltas(
        make_counts("d e"), make_counts("d e f g", lang="de")
    ).union(delete_deltas(make_counts("f", lang="fr")))
    with stopping_at(str(tmp_path)), pytest.raises(SimulatedJobFailure):
        rollup.commit(deltas_df, 1)
    assert rollup.commit(deltas_df, 1) and not rollup.commit(deltas_df, 1)
    assert rollup.commit(insert_deltas(make_counts()), 2) and not rollup.commit(
        deltas_df, 1
    )
    with pytest.raises(ValueError, match="before batch 4"):
        rollup.commit(deltas_df, 4)
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(deltas_df, 3)
    assert rollup.next_batch() == 3
    assert (collect_totals(0), collect_totals()) == (
        [("en", 2, 5), ("fr", 1, 1)],
        [("de", 1, 4), ("en", 1, 3)],
    )


def test_commits_streaming_micro_batches(spark, tmp_path):
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    for texts in (["a b"], ["c", "d e f"]):
        make_documents(spark, texts).write.mode("append").parquet(f"{tmp_path}/landing")
        deltas_df = insert_deltas(
            count_tokens(
                spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(f"{tmp_path}/landing")
            )
        )
        writer = deltas_df.writeStream.foreachBatch(rollup.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert collect_sorted_rows(rollup.totals(), "n_docs", "n_tokens") == [(3, 6)]
