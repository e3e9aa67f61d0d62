"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams. Spherical
k-means fits several centroids per language to cover its scripts and styles, and a text is assigned the
language of the centroid with the highest cosine similarity.

A text is rejected if that similarity is too low. Short texts always score low: ``n`` n-grams sampled
from a language have a cosine similarity of about ``sqrt(n / (n + variety))`` to its mean, where
``variety`` is the language's effective number of n-grams. The rejection threshold is a fraction of that value.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyworks.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    runs,
    to_struct,
)
from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.llm.sampling import (
    compute_class_sizes,
    sample_per_label,
    sampling_columns,
)
from tallyworks.llm.texts import (
    SPACE,
    Words,
    limit_arrow_batch_size,
    iter_cell_chunks,
    apply_arrow_udf,
    sanitise_text,
)

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_K_MEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` has one row per feature and one column per entry of ``languages`` and ``variety``."""

    languages: list[str]
    variety: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    centroids_per_language: int = 4,
    sample_rows: int = 1000,
    sample_bytes: int = 4 << 20,
    most_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the documents that have a language label and at least one letter, ignoring the rest.

    Document frequencies and rejection thresholds use all such documents. Centroids are fitted on
    at most ``sample_rows`` distinct texts and about ``sample_bytes`` per language. Each centroid
    takes 256 KiB, so having more than ``most_languages`` languages raises an error.
    """
    labelled_df = docs.select(
        col(language_col).cast("string").alias("label"),
        sanitise_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(
        isnotnull("label") & col("text").rlike(r"\p{L}")
    ).select("*", *sampling_columns("text"))
    class_sizes = compute_class_sizes(labelled_df, most_languages)
    if not class_sizes:
        return LanguageModel(
            [],
            np.ones(0),
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros((_NUM_FEATURES, 0), np.float32),
        )

    limit_arrow_batch_size(docs.sparkSession)
    counts = labelled_df.mapInArrow(
        _count_per_language, "label string, feature int, texts long, times long"
    )
    counts = counts.groupBy("label", "feature").agg(
        F.sum("texts").alias("texts"), F.sum("times").alias("times")
    )
    counts = counts.toArrow().sort_by("feature")
    doc_freq = np.bincount(
        counts["feature"].to_numpy(), counts["texts"].to_numpy(), _NUM_FEATURES
    )
    idf = (
        1
        + np.log((1 + sum(size.rows for size in class_sizes.values())) / (1 + doc_freq))
    ).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        centroids = _spherical_k_means(
            group.sort_by("draw")["text"].combine_chunks(), idf, centroids_per_language
        )
        return pa.table(
            {
                "label": group["label"][: len(centroids)],
                "centroid": [row.tobytes() for row in centroids],
            }
        )

    sample_df = sample_per_label(labelled_df, class_sizes, sample_rows, sample_bytes)
    centroid_rows = sorted(
        sample_df.groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroid binary")
        .collect()
    )
    effective_feature_counts = {
        label: _compute_effective_feature_count(
            counts.filter(pc.field("label") == label), idf
        )
        for label in class_sizes
    }
    return LanguageModel(
        [row.label for row in centroid_rows],
        np.array([effective_feature_counts[row.label] for row in centroid_rows]),
        idf,
        np.column_stack(
            [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
        ),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    least_closeness: float = 0.35,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its cosine similarity ``score`` from 0 to 1, and ``rejected``.

    A text is rejected if its score is below ``least_closeness`` times the expected score for its number of
    distinct n-grams; ``lang_pred`` is still the nearest language. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. A model with no languages labels every text ``und`` but rejects
    only those that are null or have no letters. Ties go to the first language by name. Rows are classified
    independently, and other columns pass through unless they share a name with an added column.
    """
    classify = partial(_classify, model, least_closeness)
    prediction = apply_arrow_udf(
        classify,
        "language string, score double, rejected boolean",
        sanitise_text(text_col),
    )
    return unpack_row(
        pack_row(docs, outcome=prediction),
        lang_pred=col("outcome.language"),
        score=col("outcome.score"),
        rejected=col("outcome.rejected"),
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's hashed n-grams (n >= 2) of letters and word boundaries, returning features, counts and offsets."""
    words = Words.of_letters(texts)
    code_points = np.frombuffer(
        (" " + words.spaced()[0].decode()).encode("utf-32-le"), np.uint32
    )
    text_offsets = np.flatnonzero(code_points == SPACE)[words.offsets]
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], np.diff(text_offsets))
    hashes, keys = code_points * _HASH_MULTIPLIER, []
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[shift:]) * _HASH_MULTIPLIER
        ngram_keys = char_prefixes[: len(hashes)] | hashes >> (32 - _FEATURE_BITS)
        keys.append(
            np.where(
                char_prefixes[: len(hashes)] == char_prefixes[shift - 1 :],
                ngram_keys,
                row_prefixes[-1],
            )
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = runs(keys[: np.searchsorted(keys, row_prefixes[-1])])
    distinct_keys = keys[run_offsets[:-1]]
    return (
        (distinct_keys & (_NUM_FEATURES - 1)).astype(np.intp),
        np.diff(run_offsets),
        np.searchsorted(distinct_keys, row_prefixes),
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, offsets = _count_ngrams(texts)
    weights = counts.astype(np.float32) * idf[features]
    return (
        features,
        weights
        / np.repeat(np.sqrt(row_sums(weights * weights, offsets)), np.diff(offsets)),
        offsets,
    )


def _compute_cosine_similarities(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return np.array(
        [
            weights[start:stop] @ centroids.take(features[start:stop], axis=0)
            for start, stop in spans
        ]
    )


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[chunk] for chunk in iter_cell_chunks(texts))


def _count_per_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency and total occurrence count per language, for one partition."""
    doc_freq, term_freq = Counter(), Counter()
    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            for texts in _iter_text_chunks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                features, counts, _ = _count_ngrams(texts)
                doc_freq[label] += np.bincount(features, minlength=_NUM_FEATURES)
                term_freq[label] += np.bincount(features, counts, _NUM_FEATURES)
    for label in term_freq:
        seen = np.flatnonzero(term_freq[label]).astype(np.int32)
        columns = [
            pa.repeat(label, len(seen)),
            seen,
            doc_freq[label][seen],
            term_freq[label][seen].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["label", "feature", "texts", "times"])


def _compute_effective_feature_count(counts: pa.Table, idf: np.ndarray) -> float:
    term_freq = counts["times"].to_numpy()
    squared_idf = idf[counts["feature"].to_numpy()] ** 2
    probabilities = term_freq / term_freq.sum()
    return (
        float(probabilities @ squared_idf / (probabilities**2 @ squared_idf))
        if len(term_freq)
        else 1.0
    )


def _spherical_k_means(
    texts: pa.Array, idf: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return up to ``num_clusters`` unit-norm centroids, one per row.

    Clusters smaller than a third of the average size are dropped. Mixed-language and mislabelled texts
    would otherwise get their own centroid, which would attract texts in other languages.
    """
    tfidf_chunks = [
        _compute_tfidf_vectors(chunk, idf) for chunk in _iter_text_chunks(texts)
    ]
    features, weights = (
        np.concatenate([chunk[field] for chunk in tfidf_chunks]) for field in (0, 1)
    )
    offsets = counts_to_offsets(
        np.concatenate([np.diff(chunk[2]) for chunk in tfidf_chunks])
    )
    row_indices = offsets_to_row_indices(offsets)
    assignments = np.arange(len(texts)) % num_clusters
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.bincount(
            assignments[row_indices] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        )
        sums = sums.reshape(num_clusters, _NUM_FEATURES)[
            3 * num_clusters * np.bincount(assignments, minlength=num_clusters)
            >= len(texts)
        ]
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
        ).astype(np.float32)
        assignments = _compute_cosine_similarities(
            features, weights, offsets, centroids.T.copy()
        ).argmax(axis=1)
    return centroids


def _classify(
    model: LanguageModel, least_closeness: float, texts: pa.Array
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if not model.languages:
        return to_struct(
            language=pa.repeat(UNDETERMINED, len(texts)),
            score=np.zeros(len(texts)),
            rejected=~has_letter,
        )
    features, weights, offsets = _compute_tfidf_vectors(texts, model.idf)
    similarities = _compute_cosine_similarities(
        features, weights, offsets, model.centroids
    ).astype(np.float64)
    nearest = similarities.argmax(axis=1)
    score = np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0.0)
    ngram_counts = np.diff(offsets)
    expected_score = np.sqrt(ngram_counts / (ngram_counts + model.variety[nearest]))
    return to_struct(
        language=pa.array([*model.languages, UNDETERMINED]).take(
            np.where(has_letter, nearest, len(model.languages))
        ),
        score=score,
        rejected=~has_letter | (score < least_closeness * expected_score),
    )
