"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative labels.

Training minimises the non-negative risk from Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", 2017. The class prior is estimated as in Garg et al., "Mixture proportion estimation and
PU learning: a modern approach", 2021.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from airshed.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    build_shingle_sets,
    split_words,
    to_utf8_buffers,
)
from airshed.llm.frames import with_text_columns
from airshed.llm.training import minimise_with_adam, sample_texts, sigmoid

# Each byte is assigned to the last class that lists it. The first class is the default, covering non-ASCII bytes.
_BYTE_CLASSES = (
    "",
    string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_BYTE_CLASSES += (" \t", "\n\r", ".", ",;:", "!?")
_REPEAT_NGRAM_SIZES = (1, 2, 4)
_THRESHOLDS_PER_FEATURE = 24


class QualityModel(NamedTuple):
    """A logistic model over binarised text features, with one weight per feature threshold in ``steps``."""

    steps: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a quality score from 0 to 1 for each text. Higher is better."""
        return sigmoid(
            _binarize_features(extract_text_features(texts), self.steps) @ self.weights
        )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_rows: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model using the ``docs`` whose ``doc_id`` is in ``trusted`` as positives and all ``docs`` as unlabelled.

    At most ``max_rows`` texts are sampled from each set, and only their small feature vectors are collected to the
    driver. ``prior`` is the fraction of high-quality texts in ``docs``, if known. If either sample is empty, the
    model scores every text as ``prior``, or 0.5 if no prior is given.
    """
    positives = _sample_features(docs, trusted, max_rows)
    unlabelled = _sample_features(docs, docs, max_rows)
    if not len(positives) or not len(unlabelled):
        prior = 0.5 if prior is None else prior
        return QualityModel(
            np.empty((0, positives.shape[1])),
            np.array([2 * np.arctanh(2 * prior - 1)]),
            prior,
        )
    thresholds = np.quantile(
        unlabelled, np.linspace(0.02, 0.98, _THRESHOLDS_PER_FEATURE), axis=0
    )
    positives = _binarize_features(positives, thresholds)
    unlabelled = _binarize_features(unlabelled, thresholds)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(
        thresholds,
        minimise_nnpu_risk(positives, unlabelled, prior).astype(np.float64),
        prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from the full text alone. A null text is treated as empty.

    Duplicate rows get identical results. Other columns are preserved unless an output column has the same name.
    Empty input produces empty output.
    """
    return with_text_columns(docs, lambda texts: [model.score(texts)], "score double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: byte class ratios, word length statistics, repetition ratios and log word count."""
    data, offsets = to_utf8_buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_index, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_index
    bin_indices = (
        offsets_to_parent_indices(offsets) * len(_BYTE_CLASSES) + byte_to_class[data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(-1, len(_BYTE_CLASSES))
    features = list(class_counts.T / np.maximum(np.diff(offsets), 1))

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    for word_values in (words.lengths <= 3, words.lengths):
        features.append(
            np.diff(lengths_to_offsets(word_values)[words.offsets])
            / np.maximum(n_words, 1)
        )
    for tokens, ngram_sizes in (
        (words, _REPEAT_NGRAM_SIZES),
        (split_words(texts, b"\n"), (1,)),
    ):
        hashes = tokens.hashes()
        counts = np.diff(tokens.offsets)
        for ngram_size in ngram_sizes:
            n_ngrams = np.maximum(counts - ngram_size + 1, counts > 0)
            features.append(
                (n_ngrams - np.diff(build_shingle_sets(tokens, ngram_size, hashes)[1]))
                / np.maximum(n_ngrams, 1)
            )
    return np.column_stack([*features, np.log1p(n_words)])


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior, the fraction of unlabelled rows that are positive.

    A classifier is trained to separate the two samples. Its top-scoring rows are assumed to be all positive, so the
    prior is the fraction of unlabelled rows above a score threshold divided by the fraction of positives above it.
    The threshold is chosen to minimise an upper bound on that ratio.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    target_recalls = np.linspace(0.1, 0.99, 90)
    ratios = np.zeros(len(target_recalls))
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            positives[1 - fold :: 2], unlabelled[1 - fold :: 2]
        )
        thresholds = np.quantile(positives[fold::2] @ weights, 1 - target_recalls)
        fractions_above = [
            (sample[fold::2] @ weights >= thresholds[:, None]).mean(axis=1)
            for sample in (unlabelled, positives)
        ]
        ratios += fractions_above[0] / fractions_above[1] / 2
    margins = (len(positives) ** -0.5 + len(unlabelled) ** -0.5) / target_recalls
    return float(ratios[np.argmin(ratios + margins)].clip(0.01, 0.99))


def minimise_nnpu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk on the unlabelled rows minus the positives' contribution, clamped at zero
    because it only goes negative when the model overfits. The objective is non-convex, so several learning rates
    are tried and the best result is returned.
    """
    penalty = _l2_penalty(positives, 0.05)

    def risk(weights):
        positive_term = prior * sigmoid(positives @ weights).mean()
        return (
            prior
            - positive_term
            + max(0, sigmoid(unlabelled @ weights).mean() - positive_term)
            + penalty @ weights**2 / 2
        )

    def gradient(weights):
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ positives
            / len(positives)
        )
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores)
        ) @ unlabelled / len(unlabelled) - positive_grad
        return (
            penalty * weights
            - positive_grad
            + negative_grad
            * (unlabelled_scores.mean() >= prior * positive_scores.mean())
        )

    initial_weights = _fit_logistic_regression(positives, unlabelled)
    initial_weights[-1] -= np.quantile(unlabelled @ initial_weights, 1 - prior)
    return min(
        (
            minimise_with_adam(gradient, initial_weights, steps=400, rate=learning_rate)
            for learning_rate in (0.005, 0.015, 0.05)
        ),
        key=risk,
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that treats the unlabelled rows as negatives."""
    penalty = _l2_penalty(positives, 1.5)

    def gradient(weights):
        samples = ((positives, 1), (unlabelled, 0))
        return penalty * weights + sum(
            (sigmoid(features @ weights) - label) @ features / len(features)
            for features, label in samples
        )

    return minimise_with_adam(gradient, np.zeros_like(penalty), steps=200, rate=0.02)


def _l2_penalty(positives: np.ndarray, strength: float) -> np.ndarray:
    """Return per-weight L2 coefficients, scaled by 1/sqrt(n) to track sampling noise. The intercept is unpenalised."""
    return np.append(
        np.full(positives.shape[1] - 1, strength / np.sqrt(len(positives))), 0
    ).astype(np.float32)


def _binarize_features(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return indicators for features below each lower threshold or above each upper one, plus an intercept column."""
    lower, upper = np.array_split(thresholds, 2)
    indicators = [features < threshold for threshold in lower] + [
        features > threshold for threshold in upper
    ]
    return np.hstack([*indicators, np.ones((len(features), 1), bool)]).astype(
        np.float32
    )


def _sample_features(
    docs: DataFrame, eligible_docs: DataFrame, max_rows: int
) -> np.ndarray:
    n_features = extract_text_features(pa.array([""])).shape[1]

    def featurise(texts):
        return [
            list_array(
                extract_text_features(texts).ravel(),
                n_features * np.arange(len(texts) + 1),
            )
        ]

    sampled = sample_texts(docs, eligible_docs.select("doc_id").distinct(), max_rows)
    with_features = with_text_columns(sampled, featurise, "measures array<double>")
    table = (
        with_features.select(xxhash64("text").alias("lot"), "measures")
        .toArrow()
        .sort_by("lot")
    )
    return flatten_lists(table["measures"].combine_chunks())[0].reshape(-1, n_features)
