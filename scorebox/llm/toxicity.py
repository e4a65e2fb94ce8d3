"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

An n-gram's feature is its log-count ratio if the text contains it and zero otherwise. This scaling makes the
logistic regression regularize n-grams that naive Bayes finds discriminative less heavily than the rest.
Features aren't normalized by length, so an insult has the same weight in a long text as in a short one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from scorebox.llm.batches import map_slices, slice_batches, make_text_udf
from scorebox.llm.optimize import minimize, sigmoid
from scorebox.llm.ragged import (
    lengths_to_bounds,
    run_start_mask,
    from_lists,
    parent_indices,
    to_lists,
)
from scorebox.llm.steps import sample_labelled_documents, stored
from scorebox.llm.text import GOLDEN_GAMMA
from scorebox.sources.scratch import short_lived_scratch

# 6-grams distinguish a word that starts with a five-letter stem from one that merely contains it.
NGRAM_SIZES = (3, 4, 5, 6)
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS


def _extract_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, n-gram hash bucket) pairs, optionally filtered by `bucket_mask`.

    Texts are lowercased and padded with a space on each side, and line breaks are treated as spaces.
    """
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), 0x20
    )
    row_indices = parent_indices(lengths_to_bounds([len(text) for text in padded]))
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    pairs = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask[buckets])
            )
            starts = starts[row_indices[starts] == row_indices[starts + size - 1]]
            pairs.append(row_indices[starts] << _BUCKET_BITS | buckets[starts])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row index, feature index) pairs for matching n-grams. Feature indices refer to the sorted `buckets`."""
    bucket_mask = np.zeros(_BUCKETS, bool)
    bucket_mask[buckets] = True
    row_indices, matched_buckets = _extract_ngram_buckets(texts, bucket_mask)
    return row_indices, np.searchsorted(buckets, matched_buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram buckets in ascending order, with the log-count ratio and fitted weight of each."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        row_indices, features = _extract_features(texts, self.buckets)
        margins = np.bincount(
            row_indices, (self.ratios * self.weights)[features], len(texts)
        )
        return pa.array(sigmoid(margins + self.bias))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency among a partition's clean and toxic texts."""
    counts = np.zeros((2, _BUCKETS), np.int32)
    for batch in slice_batches(batches):
        row_indices, buckets = _extract_ngram_buckets(batch["text"])
        np.add.at(
            counts.reshape(-1),
            batch["label"].to_numpy()[row_indices] * _BUCKETS + buckets,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _select_discriminative_ngrams(
    examples: DataFrame, max_features: int, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest G statistic and their Laplace-smoothed log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket long, clean int, toxic int"
    )
    class_sums = [
        F.sum(class_name).alias(class_name) for class_name in ("clean", "toxic")
    ]
    counts = stored(partial_counts.groupBy("bucket").agg(*class_sums))
    totals = counts.agg(*class_sums, count("*").alias("seen")).first()
    if not (totals.clean and totals.toxic):
        return np.empty(0, np.int64), np.empty(0)

    def smoothed_log_prob(class_name: str) -> Column:
        return log((col(class_name) + 1) / (totals[class_name] + totals.seen))

    def g_statistic_term(class_name: str) -> Column:
        expected = (col("clean") + col("toxic")) * (
            totals[class_name] / (totals.clean + totals.toxic)
        )
        return when(
            col(class_name) > 0, 2 * col(class_name) * log(col(class_name) / expected)
        ).otherwise(0.0)

    g_statistic = g_statistic_term("clean") + g_statistic_term("toxic")
    top_buckets = (
        counts.where(g_statistic >= min_evidence)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
    )
    selected = (
        top_buckets.select(
            "bucket",
            (smoothed_log_prob("toxic") - smoothed_log_prob("clean")).alias("ratio"),
        )
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on `label, features` and return the weights followed by the bias."""
    features, bounds = from_lists(examples["features"])
    features, row_indices, labels = (
        features.to_numpy(),
        parent_indices(bounds),
        examples["label"].to_numpy(),
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(row_indices, (ratios * params[:-1])[features], len(labels))
            + params[-1]
        )
        errors = sigmoid(margins) - labels
        gradient = np.append(
            ratios * np.bincount(features, errors[row_indices], len(ratios)),
            errors.sum(),
        )
        loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    return minimize(loss_and_gradient, len(ratios) + 1)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 4_096,
    min_evidence: float = 20.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on up to `max_examples` labelled documents. `labels` has `doc_id, label`; any nonzero label is toxic.

    N-grams are counted on the executors. Up to `max_features` with a G statistic of at least `min_evidence` are kept,
    so that noise in a long text can't outweigh its few discriminative n-grams. Only each example's selected features
    are collected to the driver. With no labels every score is 0.5, and with one class every text scores as that class.
    """
    binary_labels = labels.select(
        "doc_id", col("label").cast("boolean").cast("int").alias("label")
    )
    with short_lived_scratch(documents.sparkSession):
        examples = sample_labelled_documents(documents, binary_labels, max_examples)
        buckets, ratios = _select_discriminative_ngrams(
            examples, max_features, min_evidence
        )

        def featurize(batch: pa.RecordBatch) -> dict:
            row_indices, features = _extract_features(batch["text"], buckets)
            feature_lists = to_lists(
                features.astype(np.int32),
                np.searchsorted(row_indices, np.arange(len(batch) + 1)),
            )
            return {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "features": feature_lists,
            }

        feature_table = map_slices(
            examples, featurize, "doc_id long, label int, features array<int>"
        ).toArrow()
    params = _fit_logistic_regression(feature_table.sort_by("doc_id"), ratios, penalty)
    return ToxicityModel(buckets, ratios, params[:-1], float(params[-1]))


def predict_probability(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty texts are scored as having no features."""
    return make_text_udf(model.probabilities, "double")(text)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` from `predict_probability` and `predicted` (1 if score >= 0.5) to every row, including duplicates."""
    scored_df = documents.withColumn("score", predict_probability("text", model))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring at most `threshold`, unchanged. By default, an untrained model drops nothing."""
    return documents.where(predict_probability("text", model) <= threshold)
