"""Tests for the positive-unlabelled quality classifier. The high- and low-quality texts are synthetic."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from caderneta.llm import quality
from caderneta.llm.corpus import read_corpus_table
from caderneta.llm.jobs import is_held_out, quality_scores_job
from tests.llm.support import assert_columns_preserved, corpus, generate_text
from tests.support import assert_same_result, sorted_rows

HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 200)) for doc_id in range(600)
]
LOW_QUALITY_DOCS = [
    (
        doc_id,
        [
            "buy now " * (doc_id % 50 + 20),
            generate_text(doc_id, 80).replace(" ", "$$$ "),
        ][doc_id % 2],
    )
    for doc_id in range(600, 800)
]
EDGE_CASE_DOCS = [
    (800, None),
    (801, ""),
    (802, " \n"),
    (None, HIGH_QUALITY_DOCS[7][1]),
    HIGH_QUALITY_DOCS[8],
    (803, generate_text(803, 100_000)),
]


@pytest.fixture
def trusted(spark):
    ids = [*range(0, 600, 3), 0, None, 800, 10**9]
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_separates_low_quality_docs_without_negative_labels(spark, trusted):
    rows = sorted_rows(
        quality.score_quality(
            corpus(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS),
            trusted,
        )
    )
    scores = dict(rows)
    assert len(rows) == len(HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    assert (
        max(scores[doc_id] for doc_id, _ in LOW_QUALITY_DOCS)
        < 0.3
        < min(scores[doc_id] for doc_id, _ in HIGH_QUALITY_DOCS)
    )
    assert [scores[800], scores[801], scores[802], scores[None]] == [0, 0, 0, scores[7]]
    assert 0 <= scores[803] <= 1


def test_filter_preserves_high_quality_rows_when_fitted_on_sample(spark, trusted):
    docs = corpus(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS[:-1])
    filtered_rows = assert_columns_preserved(
        quality.filter_by_quality(docs, trusted, sample_rows=150), docs
    )
    assert sorted((row["doc_id"] for row in filtered_rows), key=str) == sorted(
        [*range(600), 8, None], key=str
    )


def test_features_include_end_of_long_text():
    text = generate_text(1, 50_000).encode()
    assert quality.extract_text_features(text) != quality.extract_text_features(
        text[:-1] + b"#"
    )


def test_handles_no_trusted_texts_and_empty_corpus(spark, trusted):
    assert sorted_rows(
        quality.score_quality(corpus(spark, [(1, "a b"), (800, None)]), trusted)
    ) == [(1, 0.5), (800, 0)]
    assert quality.filter_by_quality(corpus(spark, []), trusted).collect() == []


def test_estimates_class_prior_of_known_mixture():
    rng = np.random.default_rng(0)
    bin_edges = np.linspace(-8, 8, 200)
    mixture = np.concatenate([rng.normal(2, 1, 60_000), rng.normal(-2, 1, 40_000)])
    histograms = (
        np.histogram(scores, bin_edges)[0][::-1]
        for scores in (rng.normal(2, 1, 30_000), mixture)
    )
    assert quality.estimate_class_prior(*histograms) == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize("prior", [0.2, 0.95], ids=["risk positive", "risk negative"])
def test_gradient_matches_finite_differences_and_reverses_when_risk_is_negative(prior):
    logits = np.array([2.0, 0.5, 1.0, -1.0, -3.0, 0.3])

    def objective(values: np.ndarray) -> float:
        negative_risk = (
            np.logaddexp(0, values[2:]).mean()
            - prior * np.logaddexp(0, values[:2]).mean()
        )
        assert (negative_risk < 0) == (prior > 0.5)
        return (
            -negative_risk
            if negative_risk < 0
            else prior * np.logaddexp(0, -values[:2]).mean() + negative_risk
        )

    numerical_gradient = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert np.concatenate(
        quality.non_negative_risk_gradient(logits[:2], logits[2:], prior)
    ) == pytest.approx(numerical_gradient)


def test_classifies_held_out_documents_accurately(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (
        quality_scores_job(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        sorted_rows(held_out.groupBy("quality").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.995 and positive_rate_by_label[0] < 0.05


def test_scores_ignore_held_out_and_negative_labels(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    labels = read_corpus_table(spark, str(data_dir), "labels")
    modified_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.nullif("quality", F.lit(0))
    )
    labels.withColumn("quality", modified_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_result(
        quality_scores_job(spark, str(tmp_path)),
        quality_scores_job(spark, str(data_dir)),
    )
