"""A quality classifier: ridge regression on random Fourier features, with isotonic calibration.

The features approximate a Gaussian kernel over the output of ``compute_text_statistics``. Each task
computes partial sums of the normal equations, so training uses every labelled document and only
one small matrix is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.llm.arrays import to_list_array
from tillwake.llm.tables import is_broadcastable, stored
from tillwake.llm.text_statistics import STATISTICS, compute_text_statistics

# For calibration, ridge scores are clipped to this range and grouped into bins of this width.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_STEP = 0.001

# Floor the standard deviation so that a near-constant ratio cannot turn normal texts into outliers.
_MIN_STDDEV = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a kernel with the given standard deviation per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        design = points @ np.pad(self.frequencies, ((0, 0), (0, 1)))
        design[:, :-1] += self.phases
        np.cos(design, out=design)
        design[:, :-1] *= np.sqrt(2 / len(self.phases))
        return design


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from the full text only. Null is scored as empty."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(6)
            )

        return predict_quality(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on every row of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Null ids and other
    label values are ignored, multiple labels for one id are averaged, and documents are not
    deduplicated. If there are no training examples, the model scores every text as 1.
    """
    examples = stored(_build_training_examples(docs, labels), "quality-examples")
    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    ]
    n_examples, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
    length_scales = (
        np.maximum([round(std or 0.0, 6) for std in stddevs], _MIN_STDDEV) * bandwidth
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)
    if not n_examples:
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))

    gram, moments = _compute_normal_equations(examples, features)
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = inverse @ moments
    score_bins = _compute_leave_one_out_scores(examples, features, weights, inverse)
    return QualityModel(features, weights, *fit_isotonic_regression(*score_bins))


def fit_isotonic_regression(
    scores: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) on ``scores`` in ascending order.

    Returns the mean score and mean outcome of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, outcomes * counts, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, outcome_sums, pool_sizes = np.transpose(pools)
    return score_sums / pool_sizes, outcome_sums / pool_sizes


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the statistics and label of each labelled document, without shuffling the text.

    A small label table is broadcast to filter the documents first. Otherwise, statistics are
    computed for all documents before the join.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return _matrix_to_list_array(compute_text_statistics(texts))

    label = F.col("label").cast("double")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    if is_broadcastable(doc_labels := stored(doc_labels, "labels")):
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(doc_labels), "doc_id"
        )
        return labelled_docs.select(statistics_udf("text").alias("statistics"), "label")
    doc_statistics = docs.select("doc_id", statistics_udf("text").alias("statistics"))
    return doc_statistics.join(doc_labels, "doc_id").select("statistics", "label")


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y by summing within each partition, then aggregating by matrix cell."""
    n_weights = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design = features(_list_array_to_matrix(batch["statistics"]))
            sums += design.T @ np.column_stack([design, batch["label"]])
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((n_weights, n_weights + 1))
    sums.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return sums[:, :-1], sums[:, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[np.ndarray]:
    """Bin the leave-one-out scores and return the mean score, mean label and count per bin.

    These scores have a closed form for ridge regression, so calibration needs no holdout set.
    """

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(_list_array_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (design @ weights - leverage * np.asarray(labels)) / (1 - leverage)
        return pa.array(scores.clip(*_SCORE_RANGE))

    score_bins = (
        examples.select(
            score_leave_one_out("statistics", "label").alias("score"), "label"
        )
        .groupBy(F.round(F.col("score") / _SCORE_STEP))
        .agg(
            F.avg("score").alias("score"),
            F.avg("label").alias("label"),
            F.count("*").alias("n"),
        )
        .toArrow()
        .sort_by("score")
    )
    return [score_bins[name].to_numpy() for name in ("score", "label", "n")]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _list_array_to_matrix(rows: pa.ListArray) -> np.ndarray:
    return np.asarray(rows.flatten()).reshape(len(rows), len(STATISTICS))
