"""Jobs that run the corpus operators with production settings on a directory of tables.

The input tables are `documents` (doc_id, text, source), `labels` (doc_id, quality) and `embeddings` (vec_id,
embedding). Each job produces an auditable report on every row without exposing any text, secrets or tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.llm.corpus import read_corpus_table
from caderneta.llm.mixing import compute_document_copies, cyclic_weights
from caderneta.llm.packing import pack_documents
from caderneta.llm.personal_data import PII_KINDS
from caderneta.llm.quality import MIN_SCORE, score_quality
from caderneta.llm.sanitizing import find_disclosures
from caderneta.llm.secret_scan import PATTERN_KINDS, scan_secrets
from caderneta.llm.simhash import find_near_duplicate_groups
from caderneta.llm.spans import format_spans
from caderneta.llm.token_files import (
    ids_checksum_column,
    read_token_files,
    write_token_files,
)
from caderneta.llm.tokenizing import word_vocabulary
from caderneta.llm.vector_search import (
    build_approximation_file,
    quantize_embeddings,
    top_inner_products,
)
from caderneta.session import materialize, resolve_output_dir

# Production mix: round-robin source weights, budget relative to corpus size, and maximum copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are held out from training to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of positively labelled documents outside the holdout set. Negative labels are never used."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag (null if it has no ID)."""
    scores = score_quality(
        read_corpus_table(spark, data_dir), read_trusted_doc_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the production mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    mix = compute_document_copies(
        docs, cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def nearest_vectors_job(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top `k` neighbors by inner product for each embedding whose ID is divisible by `query_every`."""
    vectors = materialize(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    )
    return top_inner_products(
        build_approximation_file(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def secret_findings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans containing secrets in each document, with counts and a digest of the pattern matches."""
    return _summarize_findings(
        scan_secrets(read_corpus_table(spark, data_dir)), PATTERN_KINDS
    )


def personal_data_findings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans that contain or disclose PII in each document, with counts and a digest of pattern matches."""
    return _summarize_findings(
        find_disclosures(read_corpus_table(spark, data_dir)), PII_KINDS
    )


def token_files_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read them back to report each document's offset, length and checksum."""
    token_dir = resolve_output_dir(spark, out_dir)
    write_token_files(read_corpus_table(spark, data_dir), token_dir, word_vocabulary())
    tokens_df = read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        "n_tokens",
        ids_checksum_column(F.col("ids")).alias("ids_crc32"),
    )


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and report each chunk's position and checksum."""
    return pack_documents(read_corpus_table(spark, data_dir), word_vocabulary()).drop(
        "ids"
    )


def _summarize_findings(findings_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest = F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
