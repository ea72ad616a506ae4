"""Exact top-k inner product search using a vector-approximation file (Weber, Schek and Blott, 1998).

The index is partitioned into pages. Each page stores its exact vectors and their cells in a coarse quantization
grid. Scanning the cells gives lower and upper bounds on every score and prunes most vectors. The remaining
candidates are scored in descending order of upper bound (ascending minimum distance) until the top k are final.

Query blocks are cogrouped with pages into tiles of bounded size, so neither side is broadcast or collected, and
each tile emits at most k rows per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.llm.batches import configure_workers
from caderneta.session import materialize

CELL_BITS = 6
PAGE_ROWS = 4096
QUERIES_PER_BLOCK = 8192

_PAGE_SCHEMA = "page long, ids array<long>, lows array<long>, widths array<long>, cells binary, exact binary"
_BOUNDS_PER_BATCH = 1 << 20
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class ApproximationFile:
    """A reusable search index of materialized `pages`, numbered from 0 to `page_count` - 1."""

    pages: DataFrame
    page_count: int


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id or embedding is null, or if any component is null, non-finite, or at least 2 ** 61 in
    magnitude after scaling. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall(scaled, lambda value: F.abs(value) < 2.0**61)
    )
    vector = F.transform(scaled, lambda value: F.floor(value))
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector"))


def build_approximation_file(
    vectors: DataFrame, cell_bits: int = CELL_BITS, page_rows: int = PAGE_ROWS
) -> ApproximationFile:
    """Build an index over the output of `quantize_embeddings`.

    Each page has about `page_rows` rows and 2 ** `cell_bits` cells per dimension.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("A cell number takes from 1 to 8 bits")

    def build(rows: pa.Table) -> pa.Table:
        return _build_page(rows, cell_bits)

    page_count = max(1, math.ceil(vectors.count() / page_rows))
    configure_workers()
    pages = (
        vectors.withColumn("page", _hash_bucket(page_count))
        .groupBy("page")
        .applyInArrow(build, _PAGE_SCHEMA)
    )
    return ApproximationFile(materialize(pages), page_count)


def top_inner_products(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` must also come from `quantize_embeddings`. Self-matches by id are excluded, ties go to the smaller id,
    and the shorter vector is zero-padded when dimensions differ. Scores saturate instead of overflowing a long.
    The result is empty if there are no queries or no indexed vectors.
    """

    def search(page: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(page, block, k)

    block_count = max(1, math.ceil(queries.count() / block_queries))
    bucketed_queries = queries.select(
        "vec_id", "vector", _hash_bucket(block_count).alias("block")
    )
    blocks = bucketed_queries.withColumn("page", _explode_range(index.page_count))
    pages = index.pages.withColumn("block", _explode_range(block_count))
    configure_workers()
    tiles = pages.groupBy("page", "block").cogroup(blocks.groupBy("page", "block"))
    candidates = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def refine_candidates(
    query: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact scores of the top `k` vectors, using the score bounds to prune candidates."""
    threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    queue = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    queue = queue[np.argsort(-upper[queue])]
    best_ids = ids[:0]
    best_scores = np.zeros(0, np.int64)
    batch_size = 2 * k
    while queue.size and (len(best_ids) < k or upper[queue[0]] >= best_scores[-1]):
        batch = queue[:batch_size]
        queue = queue[batch_size:]
        batch_size = 2 * batch_size
        seen_ids = np.append(best_ids, ids[batch])
        scores = np.append(best_scores, _exact_scores(vectors[batch], query))
        top_indices = np.lexsort((seen_ids, -scores))[:k]
        best_ids = seen_ids[top_indices]
        best_scores = scores[top_indices]
    return best_ids, best_scores


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors) @ np.abs(query).astype(float)).max() < 2.0**62:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _hash_bucket(bucket_count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(bucket_count))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), dimensions or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _build_page(rows: pa.Table, cell_bits: int) -> pa.Table:
    vectors = _to_matrix(rows["vector"])
    lows = vectors.min(axis=0)
    widths = ((vectors.max(axis=0) - lows) >> cell_bits) + 1
    grid = {"ids": [rows["vec_id"].to_numpy()], "lows": [lows], "widths": [widths]}
    cells = ((vectors - lows) // widths).astype(np.uint8)
    return pa.table(
        {
            "page": rows["page"][:1],
            **grid,
            "cells": [cells.tobytes()],
            "exact": [vectors.tobytes()],
        }
    )


def _search_tile(page: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if page.num_rows and block.num_rows:
        ids, lows, widths = (
            page[name][0].values.to_numpy() for name in ("ids", "lows", "widths")
        )
        cells = np.frombuffer(page["cells"][0].as_buffer(), np.uint8).reshape(
            len(ids), len(lows)
        )
        vectors = np.frombuffer(page["exact"][0].as_buffer(), np.int64).reshape(
            cells.shape
        )
        centres = lows + cells * widths + (widths - 1) / 2
        # Quantization error is at most half a cell per component. The second term covers floating-point rounding.
        component_error = (widths - 1) / 2 + (
            np.abs(centres).max(axis=0) + widths
        ) * len(lows) * 2.0**-50

        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"], len(lows))
        batch_size = max(1, _BOUNDS_PER_BATCH // len(ids))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            for query_id, query, estimates in zip(
                query_ids[batch], queries[batch], queries[batch] @ centres.T
            ):
                score_error = np.abs(query) @ component_error
                bounds = (estimates + [[-score_error], [score_error]]).clip(
                    -_MAX_SCORE, _MAX_SCORE
                )
                bounds[:, np.flatnonzero(ids == query_id)] = -np.inf
                best_ids, scores = refine_candidates(query, *bounds, ids, vectors, k)
                results.append(
                    np.stack([np.full_like(best_ids, query_id), best_ids, scores])
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
