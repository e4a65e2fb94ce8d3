"""Document quality from a linear-chain conditional random field over lines (Lafferty, McCallum and Pereira, 2001).

Each line is labelled good or bad. Its emission score is linear in its own features and those of the adjacent lines,
and a transition matrix couples neighbouring labels. Forward-backward gives each line's marginal probability of being
good; the document's score is their length-weighted mean. With two labels, every message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from scorebox.llm.batches import map_slices, make_text_udf
from scorebox.llm.line_features import FEATURE_COUNT, extract_line_features
from scorebox.llm.optimize import minimize, sigmoid
from scorebox.llm.ragged import (
    run_start_mask,
    from_lists,
    parent_indices,
    to_lists,
    to_structs,
)
from scorebox.llm.steps import sample_labelled_documents
from scorebox.sources.scratch import short_lived_scratch

_DOCUMENTS_PER_CHAIN = 3
# Each pass takes one vectorized step per line of the longest text, so large batches amortize the cost.
_SLICE_BYTES = 1 << 21


class ChainBatch:
    """A batch of non-empty line sequences, processed together one position at a time."""

    def __init__(self, bounds: np.ndarray):
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        self.followers = np.delete(np.arange(bounds[-1]), self.firsts)
        lengths = np.diff(bounds)
        self._longest_first = np.argsort(-lengths)
        self._still_running = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the adjacent lines' features and a bias term. A missing neighbour is padded with the line itself."""
        prev_idx = np.arange(len(features)) - 1
        next_idx = np.arange(len(features)) + 1
        prev_idx[self.firsts], next_idx[self.lasts] = self.firsts, self.lasts
        return np.column_stack(
            [features, features[prev_idx], features[next_idx], np.ones(len(features))]
        )

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds that each line is good. Both include the line's own emission."""
        return self._sweep(emissions, transitions, self.firsts, 1), self._sweep(
            emissions, transitions.T, self.lasts, -1
        )

    def _sweep(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        starts: np.ndarray,
        step: int,
    ) -> np.ndarray:
        (bad_bad, bad_good), (good_bad, good_good) = transitions
        log_odds = emissions.copy()
        idx = starts[self._longest_first]
        for n_active in self._still_running:
            prev = log_odds[idx[:n_active]]
            idx = idx[:n_active] + step
            log_odds[idx] += np.logaddexp(bad_good, prev + good_good) - np.logaddexp(
                bad_bad, prev + good_bad
            )
        return log_odds


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature standardization, weights, and `transitions[from, to]` with 0 for bad and 1 for good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        features, lengths, bounds = extract_line_features(texts)
        chains = ChainBatch(bounds)
        line_to_doc = parent_indices(bounds)
        emissions = (
            chains.with_neighbours((features - self.centre) / self.scale) * self.weights
        ).sum(axis=1)
        forward, backward = chains.forward_backward(emissions, self.transitions)
        line_scores = sigmoid(forward + backward - emissions)
        scores = np.bincount(line_to_doc, line_scores * lengths) / np.maximum(
            np.bincount(line_to_doc, lengths), 1
        )
        return to_structs(score=scores, line_scores=to_lists(line_scores, bounds))


def chain_loss(
    params: np.ndarray, chains: ChainBatch, design: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient. `params` holds the weights, then the transitions."""
    emissions = design @ params[:-4]
    transitions = params[-4:].reshape(2, 2)
    forward, backward = chains.forward_backward(emissions, transitions)
    alpha = forward[chains.followers - 1]
    beta = backward[chains.followers]
    log_partition = np.logaddexp(transitions[0, 0], alpha + transitions[1, 0]).sum()
    log_partition += np.logaddexp(0, forward[chains.lasts]).sum()

    pair_scores = (
        np.stack([np.zeros(len(alpha)), beta, alpha, alpha + beta]) + params[-4:, None]
    )
    pair_odds = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_pairs = (pair_odds / pair_odds.sum(axis=0)).sum(axis=1)
    observed_pairs = np.bincount(
        2 * labels[chains.followers - 1] + labels[chains.followers], minlength=4
    )
    residuals = sigmoid(forward + backward - emissions) - labels
    loss = log_partition - emissions @ labels - params[-4:] @ observed_pairs
    return loss, np.concatenate([residuals @ design, expected_pairs - observed_pairs])


def _extract_training_lines(part: pa.RecordBatch) -> dict:
    features, _, bounds = extract_line_features(part["text"])
    line_to_doc = parent_indices(bounds)
    return {
        "doc_id": part["doc_id"].cast(pa.int64()).take(line_to_doc),
        "line": np.arange(len(line_to_doc)) - bounds[line_to_doc],
        "label": part["label"].take(line_to_doc),
        "features": to_lists(
            features.ravel(), np.arange(len(line_to_doc) + 1) * FEATURE_COUNT
        ),
    }


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_lines: int = 150_000,
    penalty: float = 3.0,
) -> LineModel:
    """Train the CRF on at most `max_examples` rows of `doc_id, label`, where any non-zero label means good.

    Features are extracted on the executors, and at most `max_lines` lines are collected. Each line inherits its
    document's label. Training chains concatenate a few unrelated documents; otherwise the label would never change
    within a chain and the CRF couldn't detect a bad span in a good text. Without labels every line scores 0.5.
    """
    binary_labels = labels.select(
        "doc_id", col("label").cast("boolean").cast("int").alias("label")
    )
    with short_lived_scratch(documents.sparkSession):
        examples = sample_labelled_documents(documents, binary_labels, max_examples)
        lines = map_slices(
            examples,
            _extract_training_lines,
            "doc_id long, line long, label int, features array<double>",
        )
        lines = (
            lines.orderBy(xxhash64("doc_id"), "doc_id", "line")
            .limit(max_lines)
            .toArrow()
        )
    if not len(lines):
        zeros = np.zeros(FEATURE_COUNT)
        return LineModel(
            zeros, zeros + 1, np.zeros(3 * FEATURE_COUNT + 1), np.zeros((2, 2))
        )

    features = from_lists(lines["features"])[0].to_numpy().reshape(-1, FEATURE_COUNT)
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    document_starts = np.flatnonzero(run_start_mask(lines["doc_id"].to_numpy()))
    chains = ChainBatch(np.append(document_starts[::_DOCUMENTS_PER_CHAIN], len(lines)))
    design = chains.with_neighbours((features - centre) / scale)
    line_labels = lines["label"].to_numpy()

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = chain_loss(params, chains, design, line_labels)
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    params = minimize(regularized_loss, design.shape[1] + 4, tolerance=1e-5)
    return LineModel(centre, scale, params[:-4], params[-4:].reshape(2, 2))


def score(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add `score`, `line_scores` and `predicted` to every row, including duplicates.

    `line_scores` holds the probability that each line of the full text is good, and `predicted` is 1 if the score is
    at least 0.5. Lines are weighted by non-whitespace character count; a null, empty or blank text scores 0.
    """
    prediction = make_text_udf(
        model.judge, "score double, line_scores array<double>", _SLICE_BYTES
    )("text")
    scored = documents.withColumns(
        {"score": prediction["score"], "line_scores": prediction["line_scores"]}
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
