"""Tests for each job's output columns on edge-case rows. All texts, credentials and personal data are synthetic."""

from hashlib import sha256

import pytest

from caderneta.llm import jobs
from tests.llm.support import corpus
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_tokens import checksum, plain_ids
from tests.support import physical_plan, sorted_rows, watching_stored_plans

SENSITIVE_TEXT = (
    "é token=0123456789abcdef01234567 q7Zp3Kx9Vb2Lm8Wt4Ry6Nc1Hd5 1.2.3.4@x.org"
)
ROWS = [(3, SENSITIVE_TEXT, "a"), (5, None, None), (8, "", "a"), (9, "two words", "b")]
EMPTY_SHA256 = sha256().hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    corpus(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    vectors = [(0, [1.0, 0.5]), (1, [0.5, -0.001]), (2, [0.5, -0.001]), (50, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{path}/embeddings.parquet"
    )
    return str(path)


def run_without_python_udfs(job, spark, data_dir) -> list[tuple]:
    """Run the job, assert that none of its plans run Python on the executors, and return its sorted rows."""
    intermediate_dfs = []
    with watching_stored_plans(intermediate_dfs.append):
        result = job(spark, data_dir)
    assert not any(
        name in physical_plan(df)
        for df in [*intermediate_dfs, result]
        for name in ("Python", "Pandas", "Arrow")
    )
    return sorted_rows(result)


def test_secret_findings(spark, folder):
    regex_spans = "assign:2:32,hex:8:32"
    assert run_without_python_udfs(jobs.secret_findings_job, spark, folder) == [
        (
            3,
            1,
            0,
            1,
            sha256(regex_spans.encode()).hexdigest(),
            f"{regex_spans},entropy:33:59",
        ),
        *((doc_id, 0, 0, 0, EMPTY_SHA256, "") for doc_id in (5, 8, 9)),
    ]


def test_personal_data_findings(spark, folder):
    spans = "email:60:73,ip:60:67"
    assert run_without_python_udfs(jobs.personal_data_findings_job, spark, folder) == [
        (3, 1, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans),
        *((doc_id, 0, 0, 0, 0, EMPTY_SHA256, "") for doc_id in (5, 8, 9)),
    ]


def test_source_mix(spark, folder):
    # The 9-word budget gives targets of 45/7 for "a" and 18/7 for "b", which round to two copies and one copy.
    assert [
        row[:5] for row in run_without_python_udfs(jobs.source_mix_job, spark, folder)
    ] == [
        (3, 4, 4, pytest.approx(45 / 7), 8),
        (5, 0, 0, 0, 0),
        (8, 0, 4, pytest.approx(45 / 7), 0),
        (9, 2, 2, pytest.approx(18 / 7), 2),
    ]


def test_nearest_vectors(spark, folder):
    assert sorted_rows(jobs.nearest_vectors_job(spark, folder)) == [
        (0, 1, 1, 32_640),
        (0, 2, 2, 32_640),
    ]


def test_near_duplicate_groups(spark, folder):
    expected = [
        (doc_id, f"{reference_simhash(text or ''):016x}", doc_id if text else 5)
        for doc_id, text, _ in ROWS
    ]
    assert sorted_rows(jobs.near_duplicate_groups_job(spark, folder)) == expected


def test_token_files_and_packed_pieces(spark, folder):
    documents = [
        (doc_id, len(ids), checksum(ids))
        for doc_id, text, _ in ROWS
        for ids in [plain_ids(text)]
    ]
    offsets = [sum(size for _, size, _ in documents[:i]) for i in range(4)]
    expected = [
        (doc_id, offset, size, crc)
        for (doc_id, size, crc), offset in zip(documents, offsets)
    ]
    assert sorted_rows(jobs.token_files_job(spark, folder)) == expected
    pieces = sorted_rows(jobs.packed_pieces_job(spark, folder).drop("offset"))
    assert pieces == [
        (doc_id, 0, size, crc, size, 0) for doc_id, size, crc in documents
    ]
