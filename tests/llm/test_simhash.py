"""Tests for SimHash near-duplicate grouping, using brute-force pairwise fingerprint comparison as the reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from caderneta.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import assert_columns_preserved, corpus, generate_text
from tests.support import changed_settings, in_order, sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "One",
    "one  TWO",
    "É é\xa0x\x1cy\x0bz w",
    "a b c a b c",
    "a b c d",
    generate_text(0, 40_000),
]
ROWS = [
    *(
        (100 * seed + edit, generate_text(seed, 600) + " more" * edit)
        for seed in range(1, 12)
        for edit in range(0, 24, 2)
    ),
    *enumerate(EDGE_CASE_TEXTS, 10),
    (-5, None),
    (None, generate_text(1, 600)),
    (None, "without any id"),
    *[(50, "twice the same row")] * 2,
    (50, "the same id for another text"),
]


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_close_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(list(fingerprints), np.int64)
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return list(zip(values[left_idx].tolist(), values[right_idx].tolist()))


def expected_groups() -> list[tuple]:
    doc_fingerprints = [
        (doc_id, simhash((text or "").encode())) for doc_id, text in ROWS
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = connected_components(
        distinct_fingerprints, brute_force_close_pairs(distinct_fingerprints, 3)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if roots[other] == roots[fingerprint]
        }
        return min(member_ids - {None}, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS, ids=lambda text: repr(text[:12]))
def test_fingerprints_match_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_groups_match_brute_force(spark):
    expected = expected_groups()
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group for *_, group in expected}) + 20
    )
    assert sorted_rows(find_near_duplicate_groups(corpus(spark, ROWS))) == in_order(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = corpus(spark, ROWS)
    actual = [
        (row["doc_id"], row["text"])
        for row in assert_columns_preserved(drop_near_duplicates(docs), docs)
    ]
    representatives = {
        row
        for row, (doc_id, _, group) in zip(ROWS, expected_groups())
        if doc_id == group
    }
    assert in_order(actual) == in_order(representatives)
    assert {
        (-5, None),
        (None, "without any id"),
        (50, "twice the same row"),
    } < representatives


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(3, 2048), (3, 100), (1, 300), (6, 2048)]
)
def test_connected_components_match_brute_force_with_dense_cluster(
    spark, distance, shard_rows
):
    rng = random.Random(distance)

    def flip_bits(value: int, bits: list[int]) -> int:
        return (value ^ sum(1 << bit for bit in bits)) - 2**63

    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 18)
    fingerprints = {
        flip_bits(centre, rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(1200)
    }
    for _ in range(600):
        base, byte_indices = rng.getrandbits(64), rng.sample(
            range(8), rng.choice([distance, distance + 1])
        )
        fingerprints |= {
            flip_bits(base, []),
            flip_bits(base, [8 * byte + rng.randrange(8) for byte in byte_indices]),
        }

    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        fingerprints_df = spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint long"
        )
        edges = sorted_rows(
            find_near_duplicate_edges(fingerprints_df, distance, shard_rows)
        )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 40 * len(fingerprints)


def test_empty_corpus_has_no_groups(spark):
    assert (
        find_near_duplicate_groups(corpus(spark, [])).collect()
        == drop_near_duplicates(corpus(spark, [])).collect()
        == []
    )
