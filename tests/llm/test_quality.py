"""Tests for the quality classifier against a reference QDA formula and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstats.llm import queries
from playstats.llm.quality import STATISTICS, fit_quality_model, text_statistics
from tests.llm.corpus import DOC_SCHEMA, generate_text
from tests.support import create_df

EXAMPLE_SCHEMA = "statistics array<double>, quality int"


def test_computes_statistics_for_short_text(spark):
    (row,) = (
        create_df(spark, DOC_SCHEMA, [(1, "Go go go 42! #")])
        .select(text_statistics("text"))
        .collect()
    )
    fractions = {
        "capitals": 1 / 11,
        "digits": 2 / 11,
        "pauses": 0,
        "exclamations": 1 / 11,
        "symbols": 1 / 11,
    }
    fractions |= {"brevity": 1 / 6, "stutter": 1 / 6, "commonest_word": 2 / 6}
    ratios = {"log_words": 6, "log_word_length": 11 / 6, "repetition": 6 / 5}
    expected = {name: np.sqrt(x) for name, x in fractions.items()} | {
        name: np.log(x) for name, x in ratios.items()
    }
    assert dict(zip(STATISTICS, row[0])) == pytest.approx(expected)


def test_scores_match_regularized_qda_formula(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    classes = [
        rng.normal(0, 2, (40, num_features)),
        rng.normal(0.3, 1, (90, num_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    invalid_rows = [(None, 1), ([9.0] * num_features, None), ([9.0] * num_features, 2)]
    model = fit_quality_model(
        create_df(spark, EXAMPLE_SCHEMA, rows + invalid_rows),
        pooling=0.2,
        shrinkage=0.3,
    )

    points = np.concatenate(classes)
    priors = [41 / 132, 91 / 132]
    covariances = [np.cov(class_points.T, bias=True) for class_points in classes]
    pooled_covariance = priors[0] * covariances[0] + priors[1] * covariances[1]
    densities = []
    for class_points, covariance, prior in zip(classes, covariances, priors):
        covariance = 0.7 * (0.8 * covariance + 0.2 * pooled_covariance) + 0.3 * np.diag(
            points.var(axis=0)
        )
        centred = points - class_points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        score
        for (score,) in create_df(spark, EXAMPLE_SCHEMA, rows)
        .select(model.score("statistics"))
        .collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_scores_edge_case_texts_without_truncation(spark):
    # The spam examples are synthetic.
    spam_texts = [
        generate_text(seed).upper().replace(" ", "!! ") for seed in range(20)
    ] + ["buy " * n for n in range(30, 50)]
    train_rows = [(generate_text(seed, 40 + 30 * seed), 1) for seed in range(60)] + [
        (text, 0) for text in spam_texts
    ]
    train_df = create_df(spark, "text string, quality int", train_rows).withColumn(
        "statistics", text_statistics("text")
    )
    model = fit_quality_model(train_df)
    texts = [
        None,
        "",
        generate_text(99, 300),
        generate_text(99, 300),
        generate_text(99, 300) + " BUY!!" * 300_000,
    ]
    docs = create_df(
        spark, "text string, statistics string", [(text, "clash") for text in texts]
    )
    null_score, empty_score, good_score, duplicate_score, spam_suffix_score = (
        s for (s,) in docs.select(model.score(text_statistics("text"))).collect()
    )
    assert null_score == empty_score and 0 <= empty_score <= 1
    assert good_score == duplicate_score > 0.9 and spam_suffix_score < 0.1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([1, 1, 1], 4 / 5), ([0], 1 / 3)]
)
def test_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    rows = [([float(i)] * len(STATISTICS), label) for i, label in enumerate(labels)]
    model = fit_quality_model(create_df(spark, EXAMPLE_SCHEMA, rows))
    scored_df = create_df(spark, DOC_SCHEMA, [(1, "a b")]).select(
        model.score(text_statistics("text"))
    )
    assert scored_df.first()[0] == pytest.approx(score)


def test_held_out_accuracy(spark, sample_data):
    labels = queries.read_corpus(spark, sample_data, "labels")
    scored_rows = (
        queries.quality_scores(spark, sample_data).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data):
    statistics = queries.read_corpus(spark, sample_data).select(
        "doc_id", text_statistics("text").alias("statistics")
    )
    labels = queries.read_corpus(spark, sample_data, "labels")
    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - queries.is_held_out("doc_id").cast("int"))
    )
    baseline_model, flipped_model = (
        queries.train_quality_classifier(statistics, df)
        for df in (labels, flipped_labels)
    )
    assert baseline_model.poor.mean == pytest.approx(flipped_model.poor.mean)


def test_empty_tables(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
