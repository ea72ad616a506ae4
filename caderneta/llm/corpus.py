"""Corpus table I/O and expressions for splitting text into words and terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.session import resolve_output_dir

# Words are delimited by ASCII whitespace; terms are runs of letters, marks and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory. Unlike a checkpoint, this supports column pruning."""
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Return the number of words as a long."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def distinct_terms(text: Column) -> Column:
    """Extract the distinct lowercased terms from the text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct with its text replaced. Recompute `n_chars`, if present, where the text changed."""
    new_text = F.col("new_text")
    row = F.col("row").withField("text", new_text)
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars",
            F.when(new_text != F.col("row.text"), F.length(new_text)).otherwise(
                F.col("row.n_chars")
            ),
        )
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
