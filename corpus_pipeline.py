"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the full output of the previous stage, and the input data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes texts without
truncation, accepts duplicate rows and nulls in any column, and returns an empty DataFrame for empty input. This
module is part of `caderneta.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from caderneta.llm.corpus import read_corpus_table
from caderneta.llm.jobs import (
    MIX_BUDGET,
    MIX_MAX_COPIES,
    MIX_WEIGHTS,
    read_trusted_doc_ids,
)
from caderneta.llm.mixing import mix_documents, cyclic_weights
from caderneta.llm.packing import pack_documents
from caderneta.llm.quality import filter_by_quality
from caderneta.llm.secret_scan import redact_secrets
from caderneta.llm.simhash import drop_near_duplicates
from caderneta.llm.tokenizing import word_vocabulary
from caderneta.session import build_session, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. With no positive labels, only null and empty texts are dropped."""
    return filter_by_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and texts without secrets are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target word count. Rows keep their IDs and appear at most twice."""
    return mix_documents(docs, cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including copies, into 2,048-token sequences. Return one row per piece, with its token IDs."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result in a new directory named after the stage."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for each stage's result"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
