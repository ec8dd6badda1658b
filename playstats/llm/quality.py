"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is modelled as a Gaussian over the statistics. Its covariance is shrunk towards the pooled covariance and
towards the diagonal (Friedman, "Regularized discriminant analysis", 1989) and factorised once. The score is the
posterior probability, computed from the difference of the two log densities.

Statistics and scores are column expressions, so they do not affect other columns and need no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.batches import (
    to_list_array,
    run_bounds,
    split_on_whitespace,
    text_bytes,
    text_slices,
)
from playstats.scratch import materialize, working_space

STATISTICS = (
    "log_words",
    "brevity",
    "log_word_length",
    "capitals",
    "digits",
    "pauses",
    "exclamations",
    "symbols",
    "stutter",
    "repetition",
    "commonest_word",
)

# Byte categories to count. All other bytes are lowercase letters or parts of non-ASCII characters.
_BYTE_KINDS = {
    "spaces": b" \t\n\v\f\r",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "pauses": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}

# Keeps a covariance positive definite when a statistic is constant in all examples.
_MIN_VARIANCE = 1e-4


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` of the full text as a feature array. Null text is treated as empty.

    Counts are log-transformed and ratios are square-root-transformed to make both closer to Gaussian.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_compute_statistics(texts[chunk]) for chunk in text_slices(texts)]
        )
        return to_list_array(features.ravel(), np.full(len(texts), len(STATISTICS)))

    return statistics(text)


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian for one class: its mean, the inverse Cholesky factor of its covariance, and its peak log density."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by both classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_peak - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted class densities for label 0 (``poor``) and label 1 (``good``)."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, from 0 to 1, for a ``text_statistics`` column."""

        @F.arrow_udf("double")
        def posterior(rows: pa.Array) -> pa.Array:
            features = _to_statistics_matrix(rows)
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0,
                        self.poor.log_density(features)
                        - self.good.log_density(features),
                    )
                )
            )

        return posterior(statistics)


def fit_quality_model(
    examples: DataFrame,
    statistics_column: str = "statistics",
    label_column: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the classifier on all rows labelled 0 or 1. Only the per-class moment sums are collected to the driver.

    Each class covariance is blended with the pooled covariance at weight ``pooling``, then with the overall variances
    at weight ``shrinkage``. Rows with a null in either column are ignored, and rows are not deduplicated. A class
    without examples falls back to the overall distribution, so every score is then the smoothed proportion of label 1,
    or 0.5 if there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    # Materialize the examples so that their statistics are computed once, in a separate stage.
    with working_space(examples.sparkSession):
        train_df = materialize(
            examples.select(statistics_column, label_column).toDF("statistics", "label")
        )
        moments = _class_moments(train_df)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall = _mean_and_covariance(moments.sum(axis=0))
    classes = [
        _mean_and_covariance(sums) if count else overall
        for sums, count in zip(moments, counts)
    ]
    pooled_covariance = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, classes)
    )
    variances = np.diag(np.maximum(overall[1].diagonal(), _MIN_VARIANCE))

    def shrink(covariance: np.ndarray) -> np.ndarray:
        return (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled_covariance
        ) + shrinkage * variances

    return QualityModel(
        *(
            ClassDensity.of(mean, shrink(cov), prior)
            for (mean, cov), prior in zip(classes, priors)
        )
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    features = _byte_shares(texts) | _word_statistics(texts)
    features["log_word_length"] = features["log_letters"] - features["log_words"]
    return np.column_stack([features[name] for name in STATISTICS])


def _byte_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    histograms = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    counts = {
        kind: histograms[:, list(byte_values)].sum(axis=1)
        for kind, byte_values in _BYTE_KINDS.items()
    }
    non_spaces = sizes - counts.pop("spaces")
    return {"log_letters": np.log1p(non_spaces)} | {
        kind: np.sqrt(n / (non_spaces + 1)) for kind, n in counts.items()
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    word_codes, _, word_counts = split_on_whitespace(texts)
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)
    doc_word_keys = doc_indices << 32 | word_codes
    adjacent_repeats = np.bincount(
        doc_indices[1:][doc_word_keys[1:] == doc_word_keys[:-1]], minlength=len(texts)
    )
    bounds = run_bounds(np.sort(doc_word_keys))
    distinct_counts = np.bincount(doc_indices[bounds[:-1]], minlength=len(texts))
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, doc_indices[bounds[:-1]], np.diff(bounds))
    return {
        "log_words": np.log1p(word_counts),
        "brevity": 1 / np.sqrt(word_counts + 1),
        "stutter": np.sqrt(adjacent_repeats / (word_counts + 1)),
        "repetition": np.log1p(word_counts) - np.log1p(distinct_counts),
        "commonest_word": np.sqrt(max_frequencies / (word_counts + 1)),
    }


def _to_statistics_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving the count, sums and second moments in one matrix."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.column_stack(
                [np.ones(len(batch)), _to_statistics_matrix(batch["statistics"])]
            )
            labels = batch["label"].to_numpy()
            partial_sums = np.ravel(
                [
                    features[labels == label].T @ features[labels == label]
                    for label in (0, 1)
                ]
            )
            yield pa.record_batch(
                {"cell": np.arange(len(partial_sums)), "value": partial_sums}
            )

    labelled_df = examples.filter("statistics IS NOT NULL AND label IN (0, 1)")
    sums_df = (
        labelled_df.mapInArrow(sum_moments, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, value in sums_df.collect():
        moments.flat[flat_index] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
