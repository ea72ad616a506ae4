"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "size score features fingerprint identity row carried spans copies rate target weight term word text_hash "
    "shard ids start length block level row_id _salt a.b `c`"
).split()

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source])` tuples, adding `n_chars` and `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table)
        .withColumn("n_chars", F.length("text").cast("long"))
        .coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[dict]:
    """Assert that `result` preserves the schema of `docs` and its passthrough column values, then return its rows."""
    rows = result.toArrow().to_pylist()
    assert result.dtypes == docs.dtypes
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ne ti ro mu sa le vi do ku pé ção".split()

    def generate_word() -> str:
        rank = int(3000 ** rng.random())
        return "".join(
            syllables[rank // 12**position % 12] for position in range(len(str(rank)))
        )

    sentences, remaining = [], num_words
    while remaining:
        length = min(remaining, rng.randint(5, 14))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        remaining -= length
    return " ".join(sentences)


def span_tuples(spans: list[dict]) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]
