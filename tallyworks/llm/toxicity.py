"""Toxicity scoring with logistic regression trained by FTRL-proximal.

The features are hashed unigrams, bigrams and skip-grams, with counts capped at two, plus stems that occur
frequently in a text. Stems generalise across inflected forms, and their density distinguishes sustained
abuse from an isolated mention.

Each feature has its own learning rate, and L1 regularisation sets uninformative weights to exactly zero
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Only nonzero weights are sent to executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyworks.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices, runs
from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.llm.sampling import (
    compute_class_sizes,
    sample_per_label,
    sampling_columns,
)
from tallyworks.llm.texts import Words, iter_cell_chunks, apply_arrow_udf, sanitise_text
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize

# Weights are stored sparsely, so the hash space can be large enough to make collisions negligible even in long texts.
_FEATURE_BITS = 48
_FEATURE_MASK = (1 << _FEATURE_BITS) - 1
_PREFILTER_SLOTS = 1 << 18
_MAX_SKIP = 1
# Stemming by truncation needs no language-specific rules.
_STEM_LENGTHS = (4, 6)
# A repeated stem emits one feature per threshold that its density (occurrences / words in the text) reaches.
_DENSITY_THRESHOLDS = (0.005, 0.01)
_MIN_DOCUMENT_FREQUENCY = 2


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-proximal optimiser. ``l1`` and ``l2`` are the regularisation strengths per pass over the sample."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.15
    l2: float = 0.01
    passes: int = 4

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_weights: int,
    ) -> np.ndarray:
        """Fit weights to sparse ``(indices, values)`` examples. The last weight is not regularised."""
        z = np.zeros(num_weights)
        grad_sq_sums = np.zeros(num_weights)
        is_regularised = np.arange(num_weights) < num_weights - 1

        def compute_weights(indices: np.ndarray | slice, epoch: int) -> np.ndarray:
            penalty_scale = epoch * is_regularised[indices]
            thresholded_z = z[indices] - z[indices].clip(
                -self.l1 * penalty_scale, self.l1 * penalty_scale
            )
            return -thresholded_z / (
                (self.beta + np.sqrt(grad_sq_sums[indices])) / self.alpha
                + self.l2 * penalty_scale
            )

        for epoch in range(1, self.passes + 1):
            for (indices, values), label in zip(examples, labels.tolist()):
                weights = compute_weights(indices, epoch)
                old_sums = grad_sq_sums[indices]
                gradient = (_sigmoid(weights @ values) - label) * values
                grad_sq_sums[indices] = new_sums = old_sums + gradient * gradient
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
        return compute_weights(slice(None), self.passes)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model holding the nonzero weights, sorted by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    sample_rows: int = 3000,
    sample_bytes: int = 10 << 20,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Train a model on the documents whose ``label_col`` is 0 or 1, ignoring the rest.

    Labels come from ``docs`` or, if provided, from ``labels`` joined on ``id_col``. If a document has
    conflicting rows in ``labels``, the toxic label takes precedence. Only sampled texts are shuffled.

    Each class contributes at most ``sample_rows`` distinct, untruncated texts and about ``sample_bytes``,
    which also bounds the model size. The intercept is adjusted to the class priors of all labelled
    documents. If either class is missing, the model predicts the smoothed toxic rate for every text.
    """
    labelled_df = _select_labelled_rows(docs, labels, id_col, text_col, label_col)
    class_sizes = compute_class_sizes(labelled_df, most_labels=2)
    clean_count, toxic_count = (
        class_sizes[label].rows if label in class_sizes else 0 for label in (0, 1)
    )
    if not (clean_count and toxic_count):
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            math.log((toxic_count + 1) / (clean_count + 1)),
        )

    def train(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
        model = _train(
            sample["text"],
            sample["label"].to_numpy(),
            optimiser,
            math.log(toxic_count / clean_count),
        )
        return pa.table(
            {
                "features": [model.features],
                "weights": [model.weights],
                "intercept": [model.intercept],
            }
        )

    # The broadcast holds at most 2 * ``sample_rows`` digests.
    sample_keys_df = broadcast(
        materialize(
            sample_per_label(labelled_df, class_sizes, sample_rows, sample_bytes)
        )
    )
    texts_df = docs.select(sanitise_text(text_col).alias("text"))
    sample_df = (
        texts_df.select("text", *sampling_columns("text"))
        .join(sample_keys_df, ["size", "draw"])
        .distinct()
    )
    model_schema = "features array<long>, weights array<double>, intercept double"
    [model_row] = sample_df.groupBy().applyInArrow(train, model_schema).collect()
    return ToxicityModel(
        np.array(model_row.features, np.int64),
        np.array(model_row.weights),
        model_row.intercept,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null texts and texts without words are scored on the intercept alone. A known word contributes
    regardless of text length; an unseen inflection contributes only if its stem reaches a density threshold.
    Rows are scored independently. Input columns are preserved unless an added column has the same name.
    """
    scored_df = pack_row(
        docs,
        score=apply_arrow_udf(
            partial(_score, model), "double", sanitise_text(text_col)
        ),
    )
    return unpack_row(
        scored_df, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def _select_labelled_rows(
    docs: DataFrame,
    labels: DataFrame | None,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return the ``label`` and ``sampling_columns`` of each document labelled 0 or 1."""
    label = col(label_col).try_cast("int")
    join_key = col(id_col).cast("long")
    digest_cols = sampling_columns(sanitise_text(text_col))
    if labels is None:
        return materialize(
            docs.filter(label.isin(0, 1)).select(label.alias("label"), *digest_cols)
        )
    doc_labels_df = materialize(
        labels.filter(label.isin(0, 1))
        .groupBy(join_key.alias("id"))
        .agg(F.max(label).alias("label"))
    )
    return lookup_join(
        materialize(docs.select(join_key.alias("id"), *digest_cols)),
        doc_labels_df,
        ["id"],
        "inner",
    ).drop("id")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hash and text index of every feature occurrence."""
    words = Words.of_letters(texts, digits=True)
    hashes = words.hashes()
    text_indices = offsets_to_row_indices(words.offsets)
    features = [hashes]
    feature_text_indices = [text_indices]
    for distance in range(1, _MAX_SKIP + 2):
        is_same_text = text_indices[distance:] == text_indices[:-distance]
        features.append(
            mix64(
                hashes[:-distance] * GOLDEN_GAMMA
                + hashes[distance:]
                + np.uint64(distance)
            )[is_same_text]
        )
        feature_text_indices.append(text_indices[distance:][is_same_text])
    for stems in words.stems(_STEM_LENGTHS):
        for stem_features, stem_text_indices in _iter_density_features(
            stems, np.diff(words.offsets)
        ):
            features.append(stem_features)
            feature_text_indices.append(stem_text_indices)
    return _truncate_hashes(np.concatenate(features)), np.concatenate(
        feature_text_indices
    )


def _iter_density_features(
    stems: Words, word_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``_DENSITY_THRESHOLDS``, yield the hashes and text indices of the repeated stems that reach it."""
    keys, counts = np.unique(
        offsets_to_row_indices(stems.offsets) << _FEATURE_BITS
        | _truncate_hashes(stems.hashes()),
        return_counts=True,
    )
    hashes = (keys & _FEATURE_MASK).view(np.uint64)
    text_indices = keys >> _FEATURE_BITS
    for level, threshold in enumerate(_DENSITY_THRESHOLDS):
        is_dense = counts >= np.maximum(threshold * word_counts[text_indices], 2)
        yield mix64(hashes[is_dense] * GOLDEN_GAMMA + np.uint64(level)), text_indices[
            is_dense
        ]


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _cap_feature_occurrences(
    features: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort occurrences by text and feature, keeping at most two per (text, feature) pair."""
    keys = np.sort(text_indices << _FEATURE_BITS | features)
    keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
    return keys & _FEATURE_MASK, keys >> _FEATURE_BITS


def _iter_text_features(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each text's sorted features. They are three times the text's size, so they are recomputed, not cached."""
    for chunk in (
        texts[chunk_slice].combine_chunks() for chunk_slice in iter_cell_chunks(texts)
    ):
        features, text_indices = _cap_feature_occurrences(*_extract_features(chunk))
        yield from np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(chunk)))
        )


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``features`` found in the sorted ``vocabulary``, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, features)
    found = (
        vocabulary.take(indices, mode="clip") == features
        if len(vocabulary)
        else np.zeros(len(features), bool)
    )
    return found, indices[found]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    features, text_indices = _extract_features(texts)
    # Very few features have a weight, and a bitmap prefilter rejects the rest faster than binary search.
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[model.features & (_PREFILTER_SLOTS - 1)] = True
    is_candidate = prefilter[features & (_PREFILTER_SLOTS - 1)]
    features, text_indices = _cap_feature_occurrences(
        features[is_candidate], text_indices[is_candidate]
    )
    found, weight_indices = _lookup_features(model.features, features)
    return pa.array(
        _sigmoid(
            model.intercept
            + np.bincount(
                text_indices[found], model.weights[weight_indices], len(texts)
            )
        )
    )


def _select_frequent_features(texts: pa.ChunkedArray) -> np.ndarray:
    """Return the sorted features that occur in at least ``_MIN_DOCUMENT_FREQUENCY`` texts."""
    # One growing buffer is returned to the OS when freed; the worker would retain the memory of many small arrays.
    buffer = bytearray()
    for features in _iter_text_features(texts):
        buffer += features[runs(features)[:-1]].tobytes()
    all_features = np.frombuffer(buffer, np.int64)
    all_features.sort()
    lag = _MIN_DOCUMENT_FREQUENCY - 1
    frequent_features = all_features[lag:][all_features[lag:] == all_features[:-lag]]
    return frequent_features[runs(frequent_features)[:-1]]


def _train(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    optimiser: FtrlOptimiser,
    prior_log_odds: float,
) -> ToxicityModel:
    """Fit the model to ``texts`` in the given order.

    Each feature is scaled by its toxic-to-clean log-count ratio (Wang and Manning, "Baselines and
    Bigrams", 2012), so the many neutral words in a long text get very small gradient updates.
    """
    vocabulary = _select_frequent_features(texts)
    rows = [
        _lookup_features(vocabulary, features)[1].astype(np.int32)
        for features in _iter_text_features(texts)
    ]
    scales = _compute_log_count_ratios(rows, labels, len(vocabulary))
    # The last coordinate is the intercept, which is present in every example.
    scales = np.append(scales, 1.0)
    sparse_counts = (
        np.unique(np.append(row[scales[row] > 0], len(vocabulary)), return_counts=True)
        for row in rows
    )
    weights = scales * optimiser.fit(
        [(row, scales[row] * counts) for row, counts in sparse_counts],
        labels,
        len(scales),
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    sample_log_odds = math.log(
        (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    )
    return ToxicityModel(
        vocabulary[nonzero_indices],
        weights[nonzero_indices],
        float(weights[-1]) + prior_log_odds - sample_log_odds,
    )


def _compute_log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's toxic-to-clean log frequency ratio, shrunk towards 0 when the evidence is weak.

    Evidence is the log-likelihood ratio against equal frequencies, and the amount required grows with the
    number of features. Ratios are clipped at 0 so that words typical of clean texts cannot mask toxic ones.
    """
    counts = np.zeros((2, num_features))
    for row, label in zip(rows, labels.tolist()):
        counts[label, row] += 1
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 0.5) / (len(labels) + 1)
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    clean_freq, toxic_freq = counts / class_priors + 1
    return np.maximum(np.log(toxic_freq / clean_freq), 0) * _sigmoid(
        log_likelihood_ratio - math.log(num_features + 1) / 2
    )
