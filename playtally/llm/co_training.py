"""Semi-supervised document classification by co-training two views (Blum and Mitchell, 1998).

A content and a metadata classifier (see ``page_features``) are first fit on the labelled documents.
In every round, each scores all unlabelled documents and adds its most confident predictions to the
other's training set as pseudo-labels. A labelled holdout set is used to calibrate both views and
fit their combination, so an uninformative view is never confident and gets no weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.logistic import LinearModel, fit_logistic, sigmoid
from playtally.llm.page_features import (
    NUM_LAYOUT_FEATURES,
    VIEWS_SCHEMA,
    metadata_width,
    page_views,
)
from playtally.llm.rows import with_computed_columns
from playtally.llm.steps import stored
from playtally.operators.joins import join_dimensions, union_all
from playtally.operators.sizing import with_merge_hint
from playtally.session import run_concurrently
from playtally.storage.scratch import materialize

CONTENT, METADATA = "content", "metadata"
# Values of the ``role`` column. Pseudo-labelled rows use the name of the view that trains on them.
TRAINING, CALIBRATION = "training", "calibration"
CALIBRATION_PENALTY = 2.0
# Targets are trained concurrently; the lock keeps only one sample in driver memory at a time.
_FIT_LOCK = Lock()


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters. The training matrix has at most ``max_labelled + 4 * exchanges * picks`` rows."""

    # Larger labelled sets are uniformly downsampled to this size.
    max_labelled: int = 20_000
    # One in every N labelled documents is held out for calibration.
    calibration_every: int = 4
    exchanges: int = 3
    # Maximum pseudo-labels per round, view and class, and their minimum predicted probability.
    picks: int = 500
    confidence: float = 0.95
    # Number of most discriminative terms to use as features for the content classifier.
    content_terms: int = 256
    penalty: float = 0.1
    categories: tuple[str, ...] = ("source", "lang")


class Classifier(NamedTuple):
    """The calibrated model for each view and the model that combines them."""

    categories: tuple[str, ...]
    terms: np.ndarray
    content: LinearModel
    metadata: LinearModel
    combination: LinearModel
    # Number of pseudo-labels each view was trained on.
    pseudo_labels: dict[str, int]

    def view_logits(
        self, terms: pa.Array, weights: pa.Array, metadata: pa.Array
    ) -> np.ndarray:
        content_logits = self.content(_build_content_matrix(self.terms, terms, weights))
        metadata_matrix = _to_dense_matrix(metadata, len(self.metadata.weights))
        return np.column_stack([content_logits, self.metadata(metadata_matrix)])


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> dict[str, Classifier]:
    """Train a classifier for each 0/1 column of ``labels`` in ``targets``, joining on ``doc_id``.

    Documents with a null id, a null label or tied labels are treated as unlabelled. Training rows
    are deduplicated by text. If there are no labels, every score is 0.5.
    """
    pages = docs.select(
        "doc_id", F.xxhash64("text").alias("key"), "text", *settings.categories
    )
    views = with_computed_columns(
        pages, partial(page_views, settings.categories), VIEWS_SCHEMA, ["doc_id", "key"]
    )
    with stored(views) as features:

        def train_target(target: str) -> Classifier:
            target_labels = labels.select("doc_id", F.col(target).alias("label"))
            return _co_train_target(features, target_labels, settings)

        return dict(
            zip(targets, run_concurrently(docs.sparkSession, train_target, targets))
        )


def classify(docs: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Add ``<target>_score``, the positive-class probability, for each classifier.

    ``<target>_content_score`` and ``<target>_metadata_score`` hold the per-view probabilities. Null
    text is treated as empty, and a null category as a regular value. No shuffle is required.
    """
    (categories,) = {classifier.categories for classifier in classifiers.values()}

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        views, columns = page_views(categories, batch), []
        for classifier in classifiers.values():
            logits = classifier.view_logits(*views)
            columns += [sigmoid(classifier.combination(logits)), *sigmoid(logits.T)]
        return columns

    suffixes = ("", f"_{CONTENT}", f"_{METADATA}")
    schema = ", ".join(
        f"{target}{suffix}_score double"
        for target in classifiers
        for suffix in suffixes
    )
    return with_computed_columns(docs, score_batch, schema)


def _co_train_target(
    features: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> Classifier:
    votes = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("vote"))
    )
    labelled = materialize(
        join_dimensions(features.select("doc_id", "key"), {"doc_id": votes}, "inner")
        .groupBy("key")
        .agg(F.avg("vote").alias("vote"))
        .where("vote != 0.5")
        .selectExpr("key", "int(vote > 0.5) AS label")
    )
    is_holdout = F.pmod("key", settings.calibration_every) == 0
    role = F.when(is_holdout, CALIBRATION).otherwise(TRAINING)
    sampled_labels = (
        labelled.orderBy("key").limit(settings.max_labelled).withColumn("role", role)
    )
    sample = _join_features(sampled_labels, features)
    classifier = _fit_classifier(sample, settings)
    for _ in range(settings.exchanges):
        used_keys = labelled.select("key").unionByName(sample.select("key"))
        pseudo_labels = _select_pseudo_labels(features, used_keys, classifier, settings)
        if pseudo_labels.isEmpty():
            break
        sample = sample.unionByName(_join_features(pseudo_labels, features))
        classifier = _fit_classifier(sample, settings)
    return classifier


def _join_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join one feature row to each label. The settings keep ``labels`` small enough to broadcast."""
    views = F.min(F.struct("doc_id", "metadata", "terms", "weights")).alias("views")
    joined = (
        features.join(F.broadcast(labels), "key").groupBy(*labels.columns).agg(views)
    )
    return materialize(joined.select(*labels.columns, "views.*"))


def _select_pseudo_labels(
    features: DataFrame,
    used_keys: DataFrame,
    classifier: Classifier,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Select each view's most confident unused texts per class, unless the other confidently disagrees."""

    def predict_probabilities(batch: pa.RecordBatch) -> np.ndarray:
        return sigmoid(
            classifier.view_logits(
                batch["terms"], batch["weights"], batch["metadata"]
            ).T
        )

    scored = with_computed_columns(
        features,
        predict_probabilities,
        "content double, metadata double",
        ["key"],
        "terms",
    )
    candidates = materialize(
        scored.groupBy("key")
        .agg(F.min(CONTENT).alias(CONTENT), F.min(METADATA).alias(METADATA))
        .join(with_merge_hint(used_keys), "key", "left_anti")
    )
    selections = []
    for teacher, student in ((CONTENT, METADATA), (METADATA, CONTENT)):
        for label in (0, 1):
            teacher_error, student_error = (
                F.abs(F.col(view) - label) for view in (teacher, student)
            )
            is_confident = (teacher_error <= 1 - settings.confidence) & (
                student_error < settings.confidence
            )
            top_rows = (
                candidates.where(is_confident)
                .orderBy(F.round(teacher_error, 9), "key")
                .limit(settings.picks)
            )
            selections.append(
                top_rows.selectExpr("key", f"{label} AS label", f"'{student}' AS role")
            )
    return materialize(union_all(selections))


def _select_top_terms(df: DataFrame, num_terms: int) -> np.ndarray:
    """Return the terms whose weights correlate most strongly with the label."""
    num_rows, positive_rate = df.selectExpr("count(*)", "nvl(avg(label), 0)").first()
    term_weights = df.select(F.inline(F.arrays_zip("terms", "weights")), "label")
    weight = F.col("weights").cast("double")
    covariance = F.sum(weight * (F.col("label") - positive_rate))
    variance = F.sum(weight * weight) - F.sum(weight) ** 2 / (num_rows + 1)
    strength = F.round(covariance**2 / variance, 6).alias("strength")
    top_terms = (
        term_weights.groupBy("terms")
        .agg(strength)
        .orderBy(F.desc("strength"), "terms")
        .limit(num_terms)
    )
    return np.array([row.terms for row in top_terms.collect()], np.int32)


def _build_content_matrix(
    selected_terms: np.ndarray, terms: pa.Array, weights: pa.Array
) -> np.ndarray:
    values, offsets = arrays.flatten_lists(terms)
    col_indices = pd.Index(selected_terms).get_indexer(values.to_numpy())
    matched = np.flatnonzero(col_indices >= 0)
    matrix = np.zeros((len(terms), len(selected_terms)), np.float32)
    row_indices = np.searchsorted(offsets, matched, "right") - 1
    matrix[row_indices, col_indices[matched]] = arrays.flatten_lists(weights)[
        0
    ].to_numpy()[matched]
    return matrix


def _to_dense_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return arrays.flatten_lists(lists)[0].to_numpy().reshape(len(lists), width)


def _fit_classifier(sample: DataFrame, settings: CoTrainingSettings) -> Classifier:
    content_sample = sample.where(F.col("role").isin(TRAINING, CONTENT))
    terms = _select_top_terms(content_sample, settings.content_terms)

    def filter_terms(batch: pa.RecordBatch) -> list[pa.Array]:
        values, offsets = arrays.flatten_lists(batch["terms"])
        matched = np.flatnonzero(pc.is_in(values, pa.array(terms)))
        columns = (values, arrays.flatten_lists(batch["weights"])[0])
        new_offsets = matched.searchsorted(offsets)
        return [
            arrays.build_list_array(column.take(matched), new_offsets)
            for column in columns
        ]

    passthrough_cols = ["key", "label", "role", METADATA]
    schema = "terms array<int>, weights array<float>"
    sparse_sample = with_computed_columns(
        sample, filter_terms, schema, passthrough_cols, "terms"
    )
    with _FIT_LOCK:
        return _fit_views(sparse_sample.toArrow().sort_by("key"), terms, settings)


def _fit_views(
    sample: pa.Table, terms: np.ndarray, settings: CoTrainingSettings
) -> Classifier:
    def build_dataset(view: str, *roles: str) -> tuple[np.ndarray, np.ndarray]:
        subset = sample.filter(pc.is_in(sample["role"], pa.array(roles)))
        if view == CONTENT:
            return (
                _build_content_matrix(terms, subset["terms"], subset["weights"]),
                subset["label"].to_numpy(),
            )
        return (
            _to_dense_matrix(subset[METADATA], metadata_width(settings.categories)),
            subset["label"].to_numpy(),
        )

    models, logits = {}, []
    for view in (CONTENT, METADATA):
        matrix, labels = build_dataset(view, TRAINING, view)
        scales = _compute_metadata_scales(matrix) if view == METADATA else 1
        uncalibrated = fit_logistic(matrix, labels, settings.penalty * scales**2)
        matrix, labels = build_dataset(view, CALIBRATION)
        models[view] = _calibrate(uncalibrated, matrix, labels)
        logits.append(models[view](matrix))
    # For independent views, the combined log odds are their sum minus the class prior log odds.
    independence_prior = LinearModel(
        np.ones(2), -np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    combined = fit_logistic(
        np.column_stack(logits), labels, CALIBRATION_PENALTY, independence_prior
    )
    pseudo_label_counts = {
        view: np.count_nonzero(pc.equal(sample["role"], view)) for view in models
    }
    return Classifier(
        settings.categories,
        terms,
        models[CONTENT],
        models[METADATA],
        combined,
        pseudo_label_counts,
    )


def _compute_metadata_scales(matrix: np.ndarray) -> np.ndarray:
    """Return the scale of each feature and the intercept, so that all are regularised equally."""
    scales = np.ones(matrix.shape[1] + 1)
    if len(matrix):
        scales[:NUM_LAYOUT_FEATURES] = np.maximum(
            matrix[:, :NUM_LAYOUT_FEATURES].std(axis=0), 0.05
        )
    return scales


def _calibrate(
    model: LinearModel, matrix: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling. With few calibration rows, the model is left nearly unchanged."""
    identity_prior = LinearModel(np.ones(1), 0.0)
    (slope,), shift = fit_logistic(
        model(matrix)[:, None], labels, CALIBRATION_PENALTY, identity_prior
    )
    return LinearModel(model.weights * slope, model.intercept * slope + shift)
