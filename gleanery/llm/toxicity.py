"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A linear model scores each passage, and ordered thresholds map scores to grades:
``P(grade > k) = sigmoid(score - threshold[k])``. A text's score is the maximum over its passages. Weights are sparse
and non-negative, so appending harmless words cannot lower a grade.

Labels apply to whole texts, so training has two stages. An initial fit on whole texts finds the highest-scoring passage
of each toxic example, and the model is then refitted on those passages. Harmless examples are kept whole, since all
their passages are known to be harmless.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gleanery.llm.arrays import (
    counts_to_offsets,
    unique_per_list,
    from_binary,
    parent_indices,
    ranges,
    find_run_starts,
    to_binary,
)
from gleanery.llm.documents import select_texts
from gleanery.llm.sampling import bounded_sample
from gleanery.llm.tiles import Columns, columns_to_numpy, map_parts
from gleanery.llm.words import TokenizedTexts, plain, text_slices
from gleanery.operators.keys import count_per_key
from gleanery.operators.skew import broadcast_if_small
from gleanery.scratch import materialize, materialize_counted, scratch_scope

STEM_BYTES = 5
# Passages are sliding windows of 2 * STRIDE words, starting every STRIDE words.
STRIDE = 50
# The initial fit scales down the feature values of texts with more words than this.
LONG_TEXT_WORDS = 500
FEATURES_PER_STEP = 1000
MAX_SWEEPS, TOLERANCE = 2000, 1e-2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed ``features``, their ``weights``, and the ``thresholds`` between ascending ``grades``.

    ``settled`` indicates whether the fit converged.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    settled: bool = True

    def worst_passages(
        self, hashes: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and starting word offset of each text's highest-scoring passage.

        Takes the output of :func:`hash_word_features`. Ties go to the earliest passage.
        """
        n_passages = np.maximum(-(-n_words // STRIDE), 1)
        passage_offsets = counts_to_offsets(n_passages)[:-1]
        word_idx, feature_idx = _find_feature_occurrences(hashes, self.features)
        text_idx = (
            np.searchsorted(counts_to_offsets(n_words), word_idx, side="right") - 1
        )
        last_passage_idx = (
            passage_offsets[text_idx]
            + (word_idx - counts_to_offsets(n_words)[text_idx]) // STRIDE
        )
        has_previous = last_passage_idx > passage_offsets[text_idx]
        passage_idx = np.append(last_passage_idx, last_passage_idx[has_previous] - 1)
        feature_idx = np.append(feature_idx, feature_idx[has_previous])
        passage_idx, feature_idx, term_freqs = _count_index_pairs(
            passage_idx, feature_idx, len(self.features)
        )
        scores = np.bincount(
            passage_idx,
            np.sqrt(term_freqs) * self.weights[feature_idx],
            minlength=n_passages.sum(),
        )
        top_idx = np.lexsort((-scores, parent_indices(n_passages)))[passage_offsets]
        return scores[top_idx].astype(np.float64), (top_idx - passage_offsets) * STRIDE

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        return _sigmoid(
            self.worst_passages(*hash_word_features(texts))[0][:, None]
            - self.thresholds
        )


class FitResult(NamedTuple):
    """Solver output. ``pulls`` is the gradient of the log-likelihood with respect to each example's score."""

    weights: np.ndarray
    thresholds: np.ndarray
    pulls: np.ndarray
    settled: bool


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.3,
    min_support: int = 2,
    split_into: int = 1,
) -> SeverityModel:
    """Fit a severity model on ``labels``, which map ``doc_id`` to an integer ``grade`` (0 for harmless).

    Training uses a random sample of at most ``max_examples`` whole texts, deduplicated by text. Words and stems that
    occur in at least ``min_support`` toxic examples are candidate features. ``penalty`` is the L1 regularization
    strength. With binary labels, ``split_into`` bins the toxic examples into that many equal-sized grades by their
    maximum passage score in the initial fit.

    Labels with a null id, a null grade or no matching document are ignored. If an id or text has several grades, the
    highest is used. With a single distinct grade the model always predicts it, and with none it predicts 0.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = bounded_sample(
        labels_by_doc.agg(expr("bigint(max(grade)) AS grade")), max_examples, "doc_id"
    )
    with scratch_scope(documents.sparkSession):
        labelled = select_texts(documents).join(
            broadcast_if_small(*materialize_counted(sampled_labels)), "doc_id"
        )
        # Keep one text per id so that the sample cannot exceed max_examples.
        unique_docs = labelled.groupBy("doc_id", "grade").agg(
            F.max("text").alias("text")
        )
        unique_texts = unique_docs.groupBy("text").agg(
            F.max("grade").alias("grade"), F.min("doc_id").alias("id")
        )
        examples = materialize(
            unique_texts.mapInArrow(
                _hash_examples, "id bigint, grade bigint, hashes binary"
            )
        )
        ids, grades = columns_to_numpy(
            examples.select("id", "grade").toArrow().sort_by("id"), "id", "grade"
        )
        if len(np.unique(grades)) < 2:
            return SeverityModel(
                np.zeros(0, np.uint64),
                np.zeros(0),
                np.zeros(0),
                np.append(grades, 0)[:1],
            )

        initial_model = _fit_active_set(examples, ids, grades, penalty, min_support)
        passages = materialize(
            _select_most_toxic_passages(examples, initial_model, harmless=grades.min())
        )
        if split_into > 1 and np.array_equal(np.unique(grades), [0, 1]):
            (scores,) = columns_to_numpy(
                passages.select("id", "score").toArrow().sort_by("id"), "score"
            )
            bin_edges = np.quantile(
                scores[grades > 0], np.arange(1, split_into) / split_into
            )
            grades = grades * (1 + np.searchsorted(bin_edges, scores))
        model = _fit_active_set(passages, ids, grades, penalty, min_support)
    if not model.settled:
        log.warning("The severity model was still moving after %d sweeps.", MAX_SWEEPS)
    return model


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, n_words = hash_word_features(batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "grade": batch["grade"],
                "hashes": to_binary(hashes, 2 * n_words),
            }
        )


def _unpack_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = from_binary(batch["hashes"], np.uint64)
    return hashes, counts // 2


def _slice_hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, 2**23, column="hashes")


def _select_most_toxic_passages(
    examples: DataFrame, model: SeverityModel, harmless: int
) -> DataFrame:
    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_hash_batches(batches):
            hashes, n_words = _unpack_hashes(batch)
            scores, starts = model.worst_passages(hashes, n_words)
            is_toxic = batch["grade"].to_numpy() > harmless
            counts = 2 * np.where(
                is_toxic, np.minimum(n_words - starts, 2 * STRIDE), n_words
            )
            passage_hashes = to_binary(
                hashes[
                    ranges(
                        2 * (counts_to_offsets(n_words)[:-1] + starts * is_toxic),
                        counts,
                    )
                ],
                counts,
            )
            yield pa.record_batch(
                {"id": batch["id"], "score": scores, "hashes": passage_hashes}
            )

    return examples.mapInArrow(
        extract_passages, "id bigint, score double, hashes binary"
    )


def _fit_active_set(
    examples: DataFrame,
    ids: np.ndarray,
    grades: np.ndarray,
    penalty: float,
    min_support: int,
) -> SeverityModel:
    """Optimize over all features with an active-set method, collecting only the active features to the driver.

    Spark computes the gradient of every feature and compares it with the penalty. The features with the highest gain
    are added to the active set, ``FEATURES_PER_STEP`` at a time, until no remaining feature would improve the fit.
    """
    levels, outcomes = np.unique(grades, return_inverse=True)
    features, columns = np.zeros(0, np.uint64), []
    fit = fit_cumulative_logit(columns, outcomes, penalty)
    feature_values = materialize(
        _build_feature_values(examples, ids, outcomes > 0, min_support)
    )
    while len(
        new_features := _select_features_by_gain(
            feature_values, fit.pulls, penalty, features
        )
    ):
        new_values = feature_values.where(
            f"feature IN ({', '.join(f'{feature}L' for feature in new_features)})"
        ).toArrow()
        sorted_values = new_values.sort_by(
            [("feature", "ascending"), ("example", "ascending")]
        )
        feature, example, value = columns_to_numpy(
            sorted_values, "feature", "example", "value"
        )
        columns += zip(
            *(
                np.split(column, find_run_starts(feature)[1:])
                for column in (example, value)
            )
        )
        features = np.append(features, np.sort(new_features).view(np.uint64))
        fit = fit_cumulative_logit(columns, outcomes, penalty, start=fit)
    return SeverityModel(
        features[fit.weights > 0],
        fit.weights[fit.weights > 0],
        fit.thresholds,
        levels,
        fit.settled,
    )


def _build_feature_values(
    examples: DataFrame, ids: np.ndarray, is_toxic: np.ndarray, min_support: int
) -> DataFrame:
    """Build the sparse feature matrix as ``(feature, example, value)`` rows, where ``example`` indexes ``ids``.

    Features that occur in fewer than ``min_support`` toxic examples are dropped.
    """

    def compute_values(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes, n_words = _unpack_hashes(batch)
        features, term_freqs, counts = unique_per_list(hashes, 2 * n_words)
        example_idx = np.repeat(
            np.searchsorted(ids, batch["id"].to_numpy()).astype(np.int32), counts
        )
        length_norm = np.repeat(np.maximum(n_words / LONG_TEXT_WORDS, 1), counts)
        yield features.view(np.int64), example_idx, np.sqrt(
            term_freqs / length_norm
        ), is_toxic[example_idx]

    feature_values = map_parts(
        examples,
        _slice_hash_batches,
        compute_values,
        "feature bigint, example int, value double, is_toxic boolean",
    )
    frequent_features = (
        count_per_key(feature_values.where("is_toxic"), ["feature"], "n")
        .where(col("n") >= min_support)
        .drop("n")
    )
    return feature_values.join(
        broadcast_if_small(*materialize_counted(frequent_features)), "feature"
    ).drop("is_toxic")


def _select_features_by_gain(
    feature_values: DataFrame,
    score_gradients: np.ndarray,
    penalty: float,
    active_features: np.ndarray,
) -> np.ndarray:
    """Return the top inactive features whose gradient exceeds the penalty, ranked by the gain of a coordinate step."""

    def compute_gradients(batch: pa.RecordBatch) -> Iterator[Columns]:
        (example, value), encoded = (
            columns_to_numpy(batch, "example", "value"),
            batch["feature"].dictionary_encode(),
        )
        codes = encoded.indices.to_numpy()
        features = encoded.dictionary.to_numpy()
        is_new = ~np.isin(features, active_features.view(np.int64))
        yield features[is_new], np.bincount(codes, value * score_gradients[example])[
            is_new
        ], np.bincount(codes, value**2)[is_new]

    partial_sums = map_parts(
        feature_values,
        iter,
        compute_gradients,
        "feature bigint, slope double, weight double",
    ).groupBy("feature")
    totals = partial_sums.agg(
        (F.sum("slope") - penalty).alias("excess"), F.sum("weight").alias("weight")
    )
    # Cast gains to single precision so that summation order does not affect tie-breaking.
    ranked = totals.where(col("excess") > TOLERANCE).orderBy(
        expr("-float(excess * excess / weight)"), "feature"
    )
    return ranked.limit(FEATURES_PER_STEP).toArrow()["feature"].to_numpy()


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row, returning ``doc_id``, expected ``severity``, median ``grade``, ``p_toxic`` and ``toxic``.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true if the median grade is above 0. Null and
    empty texts have no features and get the minimum severity; long texts are not truncated. Rows are scored
    independently, so duplicates and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            exceedance_probs = model.exceedance(batch["text"])
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            grades = model.grades[(exceedance_probs > 0.5).sum(axis=1)]
            scores = {
                "severity": grade_probs @ model.grades,
                "grade": grades,
                "p_toxic": grade_probs @ (model.grades > 0),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scores, "toxic": grades > 0}
            )

    schema = (
        "doc_id bigint, severity double, grade bigint, p_toxic double, toxic boolean"
    )
    return select_texts(documents).mapInArrow(score_batches, schema)


def fit_cumulative_logit(
    columns: list[tuple[np.ndarray, np.ndarray]],
    outcomes: np.ndarray,
    penalty: float,
    start: FitResult | None = None,
) -> FitResult:
    """Fit weights and thresholds by cyclic coordinate descent with Newton steps.

    Each of ``columns`` is a sparse feature, given as ``(example indices, values)``. ``outcomes`` must contain each of
    0, 1, ... at least once. An example's outcome lies between two thresholds, and its likelihood is
    ``sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))``. ``start`` warm-starts the solver
    from an earlier fit on a prefix of ``columns``.
    """
    class_counts = np.bincount(outcomes)
    cumulative_probs = np.cumsum(class_counts)[:-1] / len(outcomes)
    thresholds = np.concatenate(
        [[-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf]]
    )
    weights = np.zeros(len(columns))
    scores = np.zeros(len(outcomes))
    if start:
        thresholds[1:-1], weights[: len(start.weights)] = (
            start.thresholds,
            start.weights,
        )
    for feature_idx in np.flatnonzero(weights):
        scores[columns[feature_idx][0]] += (
            weights[feature_idx] * columns[feature_idx][1]
        )
    converged = True
    for _ in range(MAX_SWEEPS):
        # Revisit zero-weight features only after the others have converged.
        is_full_sweep, max_step = converged, 0.0
        for feature_idx in (
            range(len(columns)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows, values = columns[feature_idx]
            row_scores = scores[rows]
            row_outcomes = outcomes[rows]
            p_below = _sigmoid(thresholds[row_outcomes] - row_scores)
            p_above = _sigmoid(row_scores - thresholds[row_outcomes + 1])
            gradient = values @ (p_above - p_below) + penalty
            curvature = (
                values**2 @ (p_below * (1 - p_below) + p_above * (1 - p_above)) + 1e-9
            )
            step = min(max(-gradient / curvature, -1.0, -weights[feature_idx]), 1.0)
            weights[feature_idx] += step
            scores[rows] += step * values
            max_step = max(max_step, abs(step))
        for threshold_idx in range(1, len(class_counts)):
            step = _threshold_step(
                thresholds, threshold_idx, scores, outcomes, class_counts
            )
            thresholds[threshold_idx] += step
            max_step = max(max_step, abs(step))
        converged = max_step < TOLERANCE
        if converged and is_full_sweep:
            break
    score_gradients = _sigmoid(thresholds[outcomes] - scores) - _sigmoid(
        scores - thresholds[outcomes + 1]
    )
    return FitResult(
        weights, thresholds[1:-1], score_gradients, bool(converged and is_full_sweep)
    )


def _threshold_step(
    thresholds: np.ndarray,
    idx: int,
    scores: np.ndarray,
    outcomes: np.ndarray,
    class_counts: np.ndarray,
) -> float:
    """Return the Newton step for one threshold, clipped to keep the thresholds ordered."""
    p_above = _sigmoid(scores[outcomes == idx - 1] - thresholds[idx])
    p_below = _sigmoid(thresholds[idx] - scores[outcomes == idx])
    gaps = np.diff(thresholds[idx - 1 : idx + 2])
    gap_gradients = 1 / np.expm1(np.minimum(gaps, 700))
    weighted_gap_gradients = class_counts[idx - 1 : idx + 1] * gap_gradients
    gradient = (
        p_below.sum()
        - p_above.sum()
        + weighted_gap_gradients[1]
        - weighted_gap_gradients[0]
    )
    curvature = (
        p_below @ (1 - p_below)
        + p_above @ (1 - p_above)
        + weighted_gap_gradients @ (1 + gap_gradients)
        + 1e-9
    )
    return float(
        np.clip(-gradient / curvature, -min(gaps[0] / 2, 1), min(gaps[1] / 2, 1))
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleaved word and stem hashes (two per word), and the word count of each text."""
    words = TokenizedTexts(plain(texts))
    return (
        np.column_stack([words.hashes, ~words.stem_hashes(STEM_BYTES)]).ravel(),
        words.per_text,
    )


def _find_feature_occurrences(
    hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature index of each occurrence of ``features`` in ``hashes``."""
    feature_idx = (
        pc.index_in(pa.array(hashes), pa.array(features)).fill_null(-1).to_numpy()
    )
    match_idx = np.flatnonzero(feature_idx >= 0)
    return match_idx // 2, feature_idx[match_idx].astype(np.int64)


def _count_index_pairs(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(row, column)`` pairs and their counts."""
    flat_idx, counts = np.unique(rows * n_columns + columns, return_counts=True)
    return *np.divmod(flat_idx, n_columns), counts
