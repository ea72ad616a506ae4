"""Tests for exact top-k vector search, using brute-force integer arithmetic as the reference."""

import math

import numpy as np
import pytest

from caderneta.llm.vector_search import (
    build_approximation_file,
    quantize_embeddings,
    refine_candidates,
    top_inner_products,
)
from tests.llm.support import with_conflicting_columns
from tests.support import sorted_rows

INT64_MAX = 2**63 - 1
INVALID_VECTORS = [
    (1000, None),
    (1005, [1.0, None]),
    (1010, [math.nan]),
    (1015, [-math.inf]),
    (1020, [1e30]),
    (None, [9.0]),
]


def search(
    spark, rows: list[tuple], k: int, cell_bits: int = 6, page_rows: int = 64
) -> list[tuple]:
    vectors = quantize_embeddings(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        ),
        256,
    )
    index = build_approximation_file(vectors, cell_bits, page_rows)
    return sorted_rows(
        top_inner_products(index, vectors.filter("vec_id % 5 = 0"), k, block_queries=30)
    )


def brute_force_search(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in embedding]
        for vec_id, embedding in rows
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scored = sorted(
            (
                -max(
                    -INT64_MAX,
                    min(
                        INT64_MAX, sum(a * b for a, b in zip(vectors[query_id], vector))
                    ),
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("cell_bits", "page_rows"), [(1, 64), (8, 1000)])
def test_results_match_brute_force_with_ties_and_edge_case_vectors(
    spark, cell_bits, page_rows
):
    random_vectors = np.random.default_rng(0).normal(0, 0.2, (300, 12)).tolist()
    rows = [
        (vec_id - 20, random_vectors[0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(random_vectors)
    ]
    rows += [
        (500, []),
        (505, [0.5]),
        (510, [0.1] * 3000),
        (515, [4e6, -4e6]),
        (516, [4e6, -3999999.75]),
        rows[1],
    ]
    rows += [
        (520, [1e12, 1.0]),
        (521, [3e12, 0.5]),
        (522, [2e12]),
        (525, [-1e15, 1e15]),
    ]
    assert search(
        spark, rows + INVALID_VECTORS, 5, cell_bits, page_rows
    ) == brute_force_search(rows, 5)


def test_handles_fewer_than_k_or_no_candidates(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.001]), (1, [0.5])], 5) == [
        (0, 1, 1, -256)
    ]
    assert search(spark, [(0, [])], 5) == search(spark, [], 5) == []


def test_refinement_reads_only_vectors_not_pruned_by_bounds():
    class ReadCountingVectors:
        read = 0

        def __getitem__(self, indices: np.ndarray) -> np.ndarray:
            self.read += len(indices)
            return indices[:, None]

    ids = np.arange(10_000)
    exact_vectors = ReadCountingVectors()
    top_ids, scores = refine_candidates(
        np.array([1]), ids - 500.0, ids + 3.0, ids, exact_vectors, k=3
    )
    assert top_ids.tolist() == scores.tolist() == [9999, 9998, 9997]
    assert exact_vectors.read == 6
