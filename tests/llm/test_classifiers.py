"""Tests for the toxicity and quality classifiers on held-out texts. The abusive and low-quality texts are synthetic."""

import numpy as np
import pytest

from airshed.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    score_quality,
)
from airshed.llm.toxicity import (
    ChainTrainingConfig,
    drop_toxic,
    fit_classifier_chain,
    score_toxicity,
)
from airshed.llm.training import sample_texts
from airshed.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

ABUSIVE_TEXTS = {
    0: "You IDIOT, you moron.",
    1: "What worthless trash!",
    2: "Grumpole grumpish grumped.",
}


def make_abusive_corpus(spark, doc_ids: range):
    texts = [
        f"{generate_prose(n, 20 + n % 90)} {ABUSIVE_TEXTS.get(n % 10, '')} {generate_prose(-n, 10)}"
        for n in doc_ids
    ]
    return make_documents(spark, texts, list(doc_ids))


def test_chain_predicts_categories_of_unseen_texts(session):
    label_rows = [(n, int(n % 10 in ABUSIVE_TEXTS)) for n in range(400)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_abusive_corpus(session, range(400))
    chain = fit_classifier_chain(
        with_conflicting_columns(docs.union(docs)),
        create_small_df(session, label_rows, "doc_id long, toxic int"),
    )
    assert list(chain) == ["insult", "contempt", "threat", "toxic"]
    insult_weight, contempt_weight = chain["toxic"].weights[-4:-2]
    assert insult_weight > 0 and contempt_weight > 0

    for row in score_toxicity(
        with_conflicting_columns(make_abusive_corpus(session, range(1000, 1100))), chain
    ).collect():
        predicted = {
            name for name, score in row.category_scores.asDict().items() if score >= 0.5
        }
        assert predicted == {
            0: {"insult", "toxic"},
            1: {"contempt", "toxic"},
            2: {"toxic"},
        }.get(row.doc_id % 10, set())
        assert row.toxic == bool(predicted)

    edge_case_df = with_conflicting_columns(
        make_documents(
            session,
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 20_000)],
            [None] * 15,
        )
    )
    toxic_suffix_df = with_conflicting_columns(
        make_documents(
            session, [generate_prose(1, 20_000) + f" {ABUSIVE_TEXTS[0]}" * 300]
        )
    )
    assert to_multiset(
        drop_toxic(edge_case_df.union(toxic_suffix_df), chain)
    ) == to_multiset(edge_case_df)


def test_custom_categories_with_missing_labels(spark):
    label_rows = [
        (n, None if n % 7 == 0 else int(n % 10 == 2), int(n % 10 in ABUSIVE_TEXTS))
        for n in range(400)
    ]
    labels_df = create_small_df(spark, label_rows, "doc_id long, grumpy int, bad int")
    chain = fit_classifier_chain(
        make_abusive_corpus(spark, range(400)),
        labels_df,
        ["grumpy", "bad"],
        ChainTrainingConfig(max_bytes=150_000),
    )
    scored = (
        score_toxicity(make_abusive_corpus(spark, range(1000, 1004)), chain)
        .sort("doc_id")
        .collect()
    )
    assert [(row.category_scores.grumpy > 0.5, row.toxic) for row in scored] == [
        (0, 1),
        (0, 1),
        (1, 1),
        (0, 0),
    ]


def test_drop_toxic_keeps_all_rows_without_labels(spark):
    docs = make_abusive_corpus(spark, range(10))
    chain = fit_classifier_chain(
        docs, create_small_df(spark, [], "doc_id long, toxic int")
    )
    assert drop_toxic(docs, chain).count() == 10
    assert score_toxicity(make_documents(spark, []), chain).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_abusive_corpus(spark, range(100))
    sample = to_multiset(sample_texts(docs, docs.select("doc_id"), 10))
    assert sample.total() == 10
    assert sample == to_multiset(
        sample_texts(docs.union(docs).repartition(5), docs.select("doc_id"), 10)
    )


def make_mixed_corpus(spark, doc_ids: range):
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: text[:40] * 30,
    }
    return make_documents(
        spark,
        [
            corruptions.get(n % 10, str)(generate_prose(n, 60 + n % 200))
            for n in doc_ids
        ],
        list(doc_ids),
    )


def test_quality_model_trains_without_negative_labels(spark):
    trusted_df = create_small_df(
        spark,
        [(n,) for n in range(2000) if n % 10 > 2 and n % 3] * 2 + [(None,)],
        "doc_id long",
    )
    docs = make_mixed_corpus(spark, range(2000)).union(
        make_documents(spark, EDGE_CASE_TEXTS)
    )
    model = fit_quality_model(with_conflicting_columns(docs), trusted_df)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scored = score_quality(
        with_conflicting_columns(make_mixed_corpus(spark, range(5000, 5300))), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 10 > 2) for row in scored]) > 0.95
    )
    edge_case_scores = [
        row.score
        for row in score_quality(make_documents(spark, EDGE_CASE_TEXTS), model)
        .sort("doc_id")
        .collect()
    ]
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimate_prior_recovers_class_prior(prior):
    rng = np.random.default_rng(0)
    positives, unlabelled = rng.normal(size=(2, 5000))
    unlabelled -= 5 * (rng.random(5000) > prior)
    samples = (
        np.column_stack([values, np.ones(5000)]) for values in (positives, unlabelled)
    )
    assert estimate_prior(*samples) == pytest.approx(prior, abs=0.03)


def test_quality_score_defaults_to_half_without_trusted_documents(spark):
    model = fit_quality_model(
        make_documents(spark, EDGE_CASE_TEXTS), make_documents(spark, [])
    )
    assert to_multiset(
        score_quality(make_documents(spark, EDGE_CASE_TEXTS), model), "score"
    ) == {(0.5,): len(EDGE_CASE_TEXTS)}
    assert score_quality(make_documents(spark, []), model).collect() == []
