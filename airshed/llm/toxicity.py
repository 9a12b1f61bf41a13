"""Toxicity scoring with a chain of linear classifiers, one per category.

Each link takes the words of a text and the probabilities from the preceding links as features (Read et al.,
"Classifier chains for multi-label classification", 2011). Training uses out-of-fold probabilities, so each link
learns how reliable the preceding ones are on unseen texts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from airshed.llm.arrays import (
    ASCII_SEPARATORS,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from airshed.llm.frames import release_memory, with_text_columns
from airshed.llm.training import minimise_with_adam, sample_texts, sampling_key, sigmoid
from airshed.runtime import checkpoint

# Common English keywords that indicate which category a toxic text belongs to.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "threat": (
        "beat",
        "destroy",
        "hurt",
        "kill",
        "murder",
        "shoot",
        "stab",
        "strangle",
    ),
}
# Prefixes of these byte lengths are features alongside whole words, to generalise to unseen inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A word or stem yields one feature for each (count, relative frequency) threshold it reaches in a text.
_FREQUENCY_LEVELS = ((1, 0.0), (2, 0.004), (2, 0.01), (4, 0.02))
# Critical value of the G-test at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
# Minimum ratio of a feature's rate in positives to its rate in negatives. Excludes words that only identify a language.
_MIN_LIFT = 4


class ChainTrainingConfig(NamedTuple):
    """The chain is fitted on a random sample of at most ``max_rows`` labelled texts and ``max_bytes`` of text."""

    max_rows: int = 10_000
    max_bytes: int = 30_000_000
    folds: int = 3
    features_per_link: int = 1000
    penalty: float = 0.1


class _SparseFeatures(NamedTuple):
    """A sparse binary feature matrix in CSR layout, with one row per text."""

    offsets: np.ndarray
    columns: np.ndarray
    names: pa.Array

    def restricted(self, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into ``names`` of each entry whose feature is in ``names``."""
        name_indices = pc.index_in(self.names, names).fill_null(-1).to_numpy()
        entries = np.flatnonzero((name_indices >= 0)[self.columns])
        return np.searchsorted(self.offsets, entries, "right") - 1, name_indices[
            self.columns[entries]
        ].astype(np.int64)


class Link(NamedTuple):
    """A logistic regression model. ``weights`` covers the ``features``, the preceding links and the intercept."""

    features: pa.Array
    weights: np.ndarray

    def predict(
        self, matrix: _SparseFeatures, previous_scores: np.ndarray
    ) -> np.ndarray:
        """Return the probability of this link's category for each text."""
        return sigmoid(
            _compute_margins(
                self.weights, *matrix.restricted(self.features), previous_scores
            )
        )


def assign_categories(
    labelled: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Derive category labels from ``toxic``: a toxic text gets each category for which it contains a keyword."""
    words = split(lower("text"), r"\P{L}+")
    return labelled.withColumns(
        {
            name: col("toxic") * arrays_overlap(words, lit(list(terms))).cast("int")
            for name, terms in keywords.items()
        }
    )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | None = None,
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> dict[str, Link]:
    """Fit one link per category, in order. ``categories`` names binary (0/1) columns of ``labels``.

    Without ``categories``, ``labels`` only needs a ``toxic`` column, and the chain covers the categories from
    ``assign_categories`` followed by ``toxic``. A null label excludes the text from that link's training. Conflicting
    labels for a ``doc_id`` resolve to the maximum. A link with no positive examples predicts nearly 0.
    """
    label_columns = list(categories or ["toxic"])
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.max(col(name).cast("int")).alias(name) for name in label_columns)
    )
    sample = checkpoint(
        sample_texts(
            docs, doc_labels.dropna("all", subset=label_columns), config.max_rows
        )
    )
    sample = _limit_by_bytes(sample, config.max_bytes)
    if not categories:
        sample = assign_categories(sample)
        categories = [*CATEGORY_KEYWORDS, "toxic"]
    chain = _fit_chain_links(
        *_collect_training_data(sample, categories, config.folds), categories, config
    )
    release_memory()
    return chain


def score_toxicity(
    docs: DataFrame, chain: Mapping[str, Link], threshold: float = 0.5
) -> DataFrame:
    """Add ``category_scores`` (one field per link), ``score`` (the last link's score) and ``toxic``.

    A text is toxic if its score is at least ``threshold``. Texts are not truncated, and null text is treated as empty.
    Duplicate rows get identical results. Other columns pass through unless an output column has the same name.
    Empty input gives empty output.
    """
    vocabulary = pc.unique(pa.concat_arrays([link.features for link in chain.values()]))

    def score_batch(texts):
        matrix = _matrix(_extract_features(texts, vocabulary))
        scores = np.empty((len(texts), 0))
        for link in chain.values():
            scores = np.column_stack([scores, link.predict(matrix, scores)])
        return pa.StructArray.from_arrays(list(scores.T), list(chain)), scores[:, -1]

    fields = ", ".join(f"`{name}`: double" for name in chain)
    scored = with_text_columns(
        docs, score_batch, f"category_scores struct<{fields}>, score double"
    )
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, chain: Mapping[str, Link], threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``chain`` classifies as toxic, leaving the rest unchanged."""
    wrapped = docs.select("text", struct("*").alias("document"))
    return (
        score_toxicity(wrapped, chain, threshold)
        .filter("NOT toxic")
        .select("document.*")
    )


def _limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the first texts in sampling order whose cumulative size is within ``max_bytes``."""
    size = zeroifnull(octet_length("text"))
    sample = sample.filter(size <= max_bytes)
    sorted_sizes = (
        sample.select(sampling_key().alias("lot"), size.alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    overflow_keys = sorted_sizes["lot"].to_numpy()[
        sorted_sizes["size"].to_numpy().cumsum() > max_bytes
    ]
    return (
        sample.filter(sampling_key() < int(overflow_keys[0]))
        if len(overflow_keys)
        else sample
    )


def _collect_training_data(
    sample: DataFrame, categories: Sequence[str], num_folds: int
) -> tuple[_SparseFeatures, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels (-1 for null) and fold ids. Duplicate texts share a fold."""
    fold = pmod(xxhash64("text"), lit(num_folds)).alias("fold")
    rows = sample.orderBy(sampling_key()).select(
        "text", fold, array(*categories).alias("marks")
    )
    table = (
        with_text_columns(
            rows, lambda texts: [_extract_features(texts)], "features array<int>"
        )
        .drop("text")
        .toArrow()
    )
    labels = (
        pc.list_flatten(table["marks"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )
    return _matrix(table["features"].combine_chunks()), labels, table["fold"].to_numpy()


def _fit_chain_links(
    matrix: _SparseFeatures,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> dict[str, Link]:
    release_memory()
    chain = {}
    previous_scores = np.empty((len(fold_ids), 0))
    for name, targets in zip(categories, labels.T):
        chain[name] = _fit_chain_link(matrix, previous_scores, targets, config)
        if name != categories[-1]:
            out_of_fold_scores = np.zeros(len(fold_ids))
            for fold in range(config.folds):
                link = _fit_chain_link(
                    matrix,
                    previous_scores,
                    np.where(fold_ids == fold, -1, targets),
                    config,
                )
                out_of_fold_scores[fold_ids == fold] = link.predict(
                    matrix, previous_scores
                )[fold_ids == fold]
            previous_scores = np.column_stack([previous_scores, out_of_fold_scores])
    return chain


def _extract_features(texts: pa.Array, vocabulary: pa.Array | None = None) -> pa.Array:
    """Return each text's distinct features, encoded as a hash with the frequency level in its low bits.

    If ``vocabulary`` is given, features outside it may be omitted.
    """
    words = split_words(texts, ASCII_SEPARATORS)
    word_rows = offsets_to_parent_indices(words.offsets)
    hashes, rows = [words.hashes()], [word_rows]
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(words.lengths >= length)
        hashes.append(mix64(words.packed(words.starts[long_words], length)))
        rows.append(word_rows[long_words])
    hashes = (np.concatenate(hashes) >> 35).astype(np.int32)
    rows = np.concatenate(rows)
    if vocabulary is not None:
        in_vocabulary = np.flatnonzero(
            pc.is_in(
                hashes,
                pc.divide(vocabulary, pa.scalar(len(_FREQUENCY_LEVELS), pa.int32())),
            )
        )
        hashes = hashes[in_vocabulary]
        rows = rows[in_vocabulary]
    entries, counts = np.unique(
        rows << 32 | hashes * len(_FREQUENCY_LEVELS), return_counts=True
    )
    freqs = counts / np.diff(words.offsets)[entries >> 32]
    by_level = [
        entries[(counts >= min_count) & (freqs >= min_freq)] + level
        for level, (min_count, min_freq) in enumerate(_FREQUENCY_LEVELS)
    ]
    entries = np.sort(np.concatenate(by_level))
    return list_array(
        entries.astype(np.int32),
        np.searchsorted(entries, np.arange(len(texts) + 1) << 32),
    )


def _matrix(feature_lists: pa.Array) -> _SparseFeatures:
    encoded = feature_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    return _SparseFeatures(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def _compute_margins(
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    previous_scores: np.ndarray,
) -> np.ndarray:
    link_weights = weights[len(weights) - 1 - previous_scores.shape[1] : -1]
    return (
        np.bincount(rows, weights[columns], len(previous_scores))
        + previous_scores @ link_weights
        + weights[-1]
    )


def _fit_chain_link(
    matrix: _SparseFeatures,
    previous_scores: np.ndarray,
    targets: np.ndarray,
    config: ChainTrainingConfig,
) -> Link:
    """Fit an L2-regularised logistic regression on the texts whose target is 0 or 1."""
    features = _select_features(matrix, targets, config.features_per_link)
    rows, columns = matrix.restricted(features)
    initial_weights = np.append(
        np.zeros(len(features) + previous_scores.shape[1]), -4.0
    )

    def compute_gradient(weights):
        errors = (
            sigmoid(_compute_margins(weights, rows, columns, previous_scores)) - targets
        ) * (targets >= 0)
        loss_gradient = np.concatenate(
            [
                np.bincount(columns, errors[rows], len(features)),
                errors @ previous_scores,
                [errors.sum()],
            ]
        )
        return loss_gradient + config.penalty * (weights - initial_weights)

    return Link(
        features,
        minimise_with_adam(compute_gradient, initial_weights, steps=300, rate=0.2),
    )


def _select_features(
    matrix: _SparseFeatures, targets: np.ndarray, limit: int
) -> pa.Array:
    """Select up to ``limit`` features that are significantly more frequent in positives, ranked by G statistic."""
    class_sizes = np.array([(targets == 1).sum(), (targets == 0).sum()])
    if not class_sizes.all():
        return matrix.names.take(np.empty(0, np.int64))
    lengths = np.diff(matrix.offsets)
    doc_counts = np.zeros((2, len(matrix.names)), np.int64)
    for counts, target in zip(doc_counts, (1, 0)):
        np.add.at(counts, matrix.columns[(targets == target).repeat(lengths)], 1)
    candidates = np.flatnonzero(
        (doc_counts[0] > 1)
        & (doc_counts[0] * class_sizes[1] > _MIN_LIFT * doc_counts[1] * class_sizes[0])
    )
    observed = np.stack(
        [doc_counts[:, candidates], class_sizes[:, None] - doc_counts[:, candidates]]
    )
    expected = (
        observed.sum(axis=1, keepdims=True) * (class_sizes / class_sizes.sum())[:, None]
    )
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=(0, 1)
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:limit]
    return matrix.names.take(
        candidates[top_indices[g_statistic[top_indices] >= _CHI2_CRITICAL_VALUE]]
    )
