"""End-to-end pipeline tests with known cases for each stage. The insults and the email address are synthetic."""

from collections import Counter

import pytest

from airshed.runtime import create_small_df
from airshed.sources.versions import read_published
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import SimulatedJobFailure, stopping_at


def write_data_dir(spark, data_dir, docs, label_rows=(), benchmark_rows=()) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_failure(spark, tmp_path):
    clean = [
        *enumerate(
            [
                *(generate_prose(n, 150) for n in range(100)),
                *EDGE_CASE_TEXTS,
                generate_prose(100, 20_000),
            ]
        ),
        (None, generate_prose(101, 50)),
    ]
    toxic = [
        (200 + n, f"{generate_prose(200 + n, 60)} You idiot, you utter idiot.")
        for n in range(30)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (301, make_near_duplicate(clean[2][1], 0, 2)),
    ]
    leak_and_pii = [
        (400, f"{generate_prose(400, 90)} {generate_prose(999, 12)}"),
        (500, "Write to someone@example.org today."),
    ]
    ids, texts = zip(*clean, *toxic, *duplicates, *leak_and_pii)
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids, [None] * len(ids))
    )
    label_rows = [(n, 0) for n in range(80)] + [(200 + n, 1) for n in range(20)]
    data_dir = write_data_dir(
        spark, tmp_path, docs, label_rows, [(1, generate_prose(999, 30))]
    )
    out_dir = f"{tmp_path}/out"

    with stopping_at(f"{out_dir}/decontamination"), pytest.raises(SimulatedJobFailure):
        run(spark, data_dir, out_dir)
    result = run(spark, data_dir, out_dir)
    assert to_multiset(result, "doc_id", "text") == Counter(
        [*clean, (500, "Write to [EMAIL] today.")]
    )
    assert result.filter(
        "NOT round_trip OR n_chars IS DISTINCT FROM length(text)"
    ).isEmpty()
    assert set(
        to_multiset(result, "`a.b`", "version", "count", "row", "spans", "toxic")
    ) == {("extra",) * 6}
    stage_outputs = [
        read_published(spark, f"{out_dir}/{name}") for name, _ in STAGES[:-1]
    ]
    assert [df.count() - len(clean) for df in stage_outputs] == [5, 2, 1, 1]
    assert all(df.columns == docs.columns for df in stage_outputs)
    assert not list(tmp_path.glob("out/*/version=1"))


def test_empty_input(spark, tmp_path):
    assert (
        run(spark, write_data_dir(spark, tmp_path, make_documents(spark, []))).collect()
        == []
    )
