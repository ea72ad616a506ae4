"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text without negatives.

The corpus is modelled as a mixture of high-quality (positive) and low-quality (negative) text. The class prior is
estimated over all documents with best-bin estimation (Garg et al., 2021). A logistic model on language-agnostic text
features then minimises the non-negative unbiased risk (Kiryo et al., 2017) on a bounded sample.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.batches import map_column
from caderneta.llm.corpus import text_or_empty
from caderneta.operators.joins import lookup_join
from caderneta.session import materialize

SAMPLE_ROWS = 50_000
MIN_SCORE = 0.3

# Character classes for frequency features: uppercase, digits, newlines, periods and commas, other punctuation, symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?;:'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)
_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 8

_SCORE_BINS = 1000
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for `extract_text_features`, and the estimated positive class prior."""

    weights: tuple[float, ...] = (0.0,) * _FEATURE_COUNT
    intercept: float = 0.0
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality, or 0 if it has no words."""
        logit = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )
        return F.coalesce((1 + F.tanh(logit / 2)) / 2, F.lit(0.0))


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for every row, based only on its full text.

    `trusted` lists the `doc_id` of known high-quality documents; null, duplicate and unknown ids in it are ignored. The
    weights are fitted on at most `sample_rows` rows each from the trusted set and the full corpus. Identical texts of
    any length get the same score, and null or empty texts score 0. Without any trusted text, all others score 0.5.
    Duplicate rows and null ids are scored too. Other columns are ignored, and empty input gives an empty result.
    """
    doc_features = _featurize_documents(docs)
    model = fit_quality_model(doc_features, trusted, sample_rows)
    return doc_features.select("doc_id", model.score(F.col("features")).alias("score"))


def filter_by_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the full rows whose `score_quality` is at least `min_score`. Texts are read twice but not shuffled."""
    model = fit_quality_model(_featurize_documents(docs), trusted, sample_rows)
    return docs.filter(model.score(text_features_column(text_or_empty())) >= min_score)


def fit_quality_model(
    doc_features: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model on `doc_id` and `features`, using all rows as the unlabelled set and `trusted` ids as positives."""
    trusted_ids = (
        trusted.select("doc_id", F.lit(True).alias("trusted")).dropna().distinct()
    )
    flagged = lookup_join(
        doc_features.filter(F.col("features").isNotNull()), trusted_ids, ["doc_id"]
    )
    df = materialize(flagged.fillna({"trusted": False}))
    num_rows, num_trusted = df.agg(F.count("*"), F.count_if("trusted")).first()
    if num_trusted == 0:
        return QualityModel()

    positives = _sample_features(df.filter("trusted"), num_trusted, sample_rows)
    unlabelled = _sample_features(df, num_rows, sample_rows)
    ranker = QualityModel(
        *_minimise_with_adam(positives, unlabelled, _logistic_loss_gradient)
    )
    by_bin = df.groupBy(
        F.floor(ranker.score(F.col("features")) * _SCORE_BINS).alias("bin")
    )
    bin_counts = np.array(
        sorted(by_bin.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True)
    )
    prior = estimate_class_prior(bin_counts[:, 1], bin_counts[:, 2])
    # Lower the prior to allow for sampling error: an overestimate admits bad text, an underestimate only softens scores.
    adjusted_prior = max(prior - len(positives) ** -0.5, prior / 2)
    return QualityModel(
        *_minimise_with_adam(
            positives,
            unlabelled,
            partial(non_negative_risk_gradient, prior=adjusted_prior),
        ),
        prior,
    )


def text_features_column(text: Column) -> Column:
    """Apply `extract_text_features` to a text column and return an array column."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float32()),
        )

    return map_column(featurize_batch, text.cast("binary"), "array<float>")


def extract_text_features(text: bytes) -> list[float] | None:
    """Return character class frequencies and length and repetition features, or None if the text has no words.

    Denominators are smoothed so that very short texts, which provide little evidence, do not get extreme ratios.
    """
    words = text.lower().split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = text.splitlines()
    smoothed_count = len(words) + 5
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / (len(text) + 30),
        math.log(smoothed_count),
        math.log((word_lengths.sum() + 25) / smoothed_count),
        np.count_nonzero(word_lengths == 1) / smoothed_count,
        (len(words) - len(word_counts)) / smoothed_count,
        (max(word_counts.values()) - 1) / smoothed_count,
        sum(map(operator.eq, words, words[1:])) / smoothed_count,
        (len(words) - 1 - len(set(zip(words, words[1:])))) / smoothed_count,
        (len(lines) - len(set(lines))) / (len(lines) + 5),
    ]


def estimate_class_prior(trusted_counts: np.ndarray, all_counts: np.ndarray) -> float:
    """Estimate the fraction of positive documents from two score histograms, ordered by descending score.

    If only positives score above a threshold, the corpus fraction above it equals the prior times the trusted fraction.
    The chosen threshold minimises the upper confidence bound on the ratio of these fractions.
    """
    trusted_above, all_above = (
        np.cumsum(counts) / counts.sum() for counts in (trusted_counts, all_counts)
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, all_counts)
    )
    best_bin = np.argmin((all_above + margin) / np.maximum(trusted_above, 1e-12))
    return float(min(all_above[best_bin] / trusted_above[best_bin], 1.0))


def non_negative_risk_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the non-negative PU risk under logistic loss with respect to both samples' logits.

    The negative-class risk is the loss of labelling the whole corpus negative, minus the positives' contribution. True
    risk cannot be below zero, so a negative estimate indicates overfitting, and the step increases it instead.
    """
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    )
    positive_grad = -prior * _sigmoid(positive) / len(positive)
    unlabelled_grad = _sigmoid(unlabelled) / len(unlabelled)
    if negative_risk < 0:
        return -positive_grad, -unlabelled_grad
    return positive_grad - prior * _sigmoid(-positive) / len(positive), unlabelled_grad


def _logistic_loss_gradient(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard logistic loss gradient for positive vs. unlabelled, which is sufficient for ranking."""
    return -_sigmoid(-positive) / len(positive), _sigmoid(unlabelled) / len(unlabelled)


def _minimise_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, risk_gradient: Callable
) -> tuple[tuple[float, ...], float]:
    """Run full-batch Adam on standardised features and return the weights and intercept on the original scale."""
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), 0.05)
    samples = [
        np.column_stack([(rows - mean) / std, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    ]
    ridge = np.append(np.full(len(mean), _L2_PENALTY + 1 / len(positives)), 0)
    weights, first_moment, second_moment = np.zeros((3, len(ridge)))
    for step in range(1, _TRAINING_STEPS + 1):
        logit_grads = risk_gradient(*(sample @ weights for sample in samples))
        gradient = sum(map(np.matmul, logit_grads, samples)) + ridge * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    coefficients = weights[:-1] / std
    return tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _featurize_documents(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", text_features_column(text_or_empty()).alias("features"))
    )


def _sample_features(df: DataFrame, num_rows: int, limit: int) -> np.ndarray:
    """Sample the features of at most `limit` of the `num_rows` rows by hash, independently of partitioning."""
    hashed = df.select(
        F.pmod(F.xxhash64("doc_id", "features"), F.lit(2**53)).alias("lot"), "features"
    )
    # Pre-filter so that tasks do not each send `limit` rows. This may drop every row only if few rows are distinct.
    candidates = hashed.filter(F.col("lot") < 2.0**53 * (limit + 100) / num_rows)
    sample = (
        (hashed if candidates.isEmpty() else candidates)
        .orderBy("lot")
        .limit(limit)
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(sample.num_rows, -1)
    )
