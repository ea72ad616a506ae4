"""Tests for source mixing: hand-computed targets, optimality conditions and rounding."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from caderneta.llm import mixing
from caderneta.llm.mixing import (
    compute_document_copies,
    mix_documents,
    named_weights,
    cyclic_weights,
)
from tests.llm.support import assert_columns_preserved, corpus
from tests.support import sorted_rows

SOURCE_WORDS = {"B": 4_000, "a": 20_000, "b": 60_000, "é": 30_000, None: 36_000}


def documents() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (-1, None, "a"),
        (-2, "", "a"),
        (None, "w " * 10, "b"),
        *[(-3, "w\tw w", "b")] * 2,
    ]
    for source, num_words in SOURCE_WORDS.items():
        remaining = num_words - (14 if source == "b" else 0)
        while remaining:
            size = min(remaining, int(rng.lognormvariate(4.5, 1.2)) + 1)
            rows.append((len(rows), "w " * size, source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    copies = compute_document_copies(
        corpus(spark, documents()), cyclic_weights([5, 2, 1]), 1.5, 2
    )
    return copies.toPandas().fillna({"source": ""})


def test_targets_are_capped_and_excess_is_redistributed_by_weight(mix):
    # With a 225,000-word budget, "B", "é", "a" and finally null reach their caps, leaving 45,000 for "b".
    sources = mix.groupby("source")[["source_size", "target"]].first()
    assert sources.source_size.to_dict() == {
        source or "": num_words for source, num_words in SOURCE_WORDS.items()
    }
    assert sources.target.to_dict() == pytest.approx(
        {"B": 8_000, "a": 40_000, "é": 60_000, "b": 45_000, "": 72_000}
    )


def test_rates_satisfy_constraints_and_are_exponential_tilt_of_base_rate(mix):
    for _, docs in mix.groupby("source"):
        assert (docs.rate * docs["size"]).sum() == pytest.approx(
            docs.target.iloc[0], rel=2e-4
        )
    tilted = mix[(mix.source == "b") & (mix.rate > 1e-9)]
    tilts = np.log(tilted.rate / 1.5) / tilted["size"]
    assert tilts.min() == pytest.approx(tilts.max()) and tilts.max() < 0


def test_copy_counts_are_rounded_rates_and_approximate_targets(mix):
    assert len(mix) == len(documents())
    assert (
        mix.copies.between(np.floor(mix.rate), np.ceil(mix.rate)).all()
        and mix.copies.max() == 2
    )
    assert mix[mix["size"] == 0].copies.tolist() == [0, 0]
    for _, docs in mix.groupby("source"):
        assert (docs.copies * docs["size"]).sum() == pytest.approx(
            docs.target.iloc[0], rel=0.005
        )


def test_output_matches_copy_counts_regardless_of_partitioning_and_join_strategy(
    spark, mix, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 2)
    docs = corpus(spark, documents()[::-1]).repartition(5)
    mixed = assert_columns_preserved(
        mix_documents(docs, cyclic_weights([5, 2, 1]), 1.5, 2), docs
    )
    expected = mix.dropna().groupby("doc_id").copies.sum()
    assert (
        Counter(row["doc_id"] for row in mixed if row["doc_id"] is not None)
        == expected[expected > 0].to_dict()
    )


def test_handles_target_near_cap_oversized_document_and_unweighted_source(spark):
    skewed_sizes = [1] * 300 + [2**power for power in range(18)]
    sizes = {
        "near": skewed_sizes,
        "huge": [100_000, 3, 4],
        "unwanted": [5],
        "bare": [0],
    }
    rows = [
        (hash((size, i)), "w " * size, source)
        for source, doc_sizes in sizes.items()
        for i, size in enumerate(doc_sizes)
    ]
    targets = {"near": 2 * sum(sizes["near"]) - 100, "huge": 80_000, "bare": 1}
    budget = (targets["near"] + targets["huge"]) / sum(map(sum, sizes.values()))
    result = compute_document_copies(
        corpus(spark, rows), named_weights(targets), budget
    )
    sampled_words = dict(
        sorted_rows(
            result.selectExpr("source", "size * copies AS taken")
            .groupBy("source")
            .sum()
        )
    )
    assert math.isclose(sampled_words.pop("near"), targets["near"], abs_tol=3)
    assert 100_000 <= sampled_words.pop("huge") <= 100_014
    assert sampled_words == {"unwanted": 0, "bare": 0}


def test_empty_corpus_produces_empty_mix(spark):
    assert mix_documents(corpus(spark, []), cyclic_weights([1])).collect() == []
