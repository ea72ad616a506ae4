"""End-to-end tests for the corpus pipeline stages. All documents, duplicates and credentials are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import assert_columns_preserved, corpus, generate_text

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150 + doc_id), ["a", "b", "c", None][doc_id % 4])
    for doc_id in range(240)
]
DOCS_WITH_SECRETS = [(300, generate_text(300, 300) + " password: hunter2hunter2", "a")]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "b"),
    (401, CLEAN_DOCS[1][1].replace(". ", ".  "), "b"),
    CLEAN_DOCS[2],
]
LOW_QUALITY_DOCS = [
    *((doc_id, "$$$ WIN " * doc_id, "a") for doc_id in range(500, 560)),
    (600, None, "a"),
    (601, "", None),
]


def run(spark, data_dir: Path, rows: list[tuple]):
    corpus(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = [(doc_id, 1) for doc_id in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    pieces = run(
        spark,
        tmp_path,
        CLEAN_DOCS + DOCS_WITH_SECRETS + DUPLICATE_DOCS + LOW_QUALITY_DOCS,
    ).collect()
    filtered, deduplicated, redacted, mixed = (
        assert_columns_preserved(
            spark.read.parquet(str(tmp_path / "out" / name)), corpus(spark, [])
        )
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    def count_ids(rows: list) -> Counter:
        return Counter(
            row["doc_id"] if isinstance(row, dict) else row[0] for row in rows
        )

    def count_words(rows: list[dict]) -> int:
        return sum(len(row["text"].split()) for row in rows)

    assert count_ids(filtered) == count_ids(
        CLEAN_DOCS + DOCS_WITH_SECRETS + DUPLICATE_DOCS
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == count_ids(CLEAN_DOCS + DOCS_WITH_SECRETS)
    )
    expected_texts = {doc_id: text for doc_id, text, _ in CLEAN_DOCS} | {
        300: generate_text(300, 300) + " [REDACTED]"
    }
    assert all(row["text"] == expected_texts[row["doc_id"]] for row in redacted + mixed)
    assert (
        count_words(mixed) == pytest.approx(1.5 * count_words(redacted), rel=0.01)
        and max(count_ids(mixed).values()) == 2
    )
    assert count_ids([piece for piece in pieces if piece.start == 0]) == count_ids(
        mixed
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []
