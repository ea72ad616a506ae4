"""I-Match fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kolcz et al., 2004).

The lexicon contains the corpus terms within an inverse document frequency (IDF) band. This excludes common terms,
which all documents share, and rare terms, which are mostly noise. A signature is the hash of a document's sorted
distinct lexicon terms. Changing one term changes the hash, so additional signatures are computed over random lexicon
subsets, each unaffected by edits outside it. Large subsets detect near duplicates; small ones detect weaker similarity.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import let
from caderneta.llm.corpus import distinct_terms, text_or_empty
from caderneta.operators.bounded import BROADCAST_ROWS
from caderneta.session import materialize

# Keep terms that occur in at most 1 in 10 documents and at least 1 in 2,000.
IDF_BAND = (math.log(10), math.log(2000))
BROADCAST_TERMS = 2_000_000


@dataclass(frozen=True)
class SignatureScheme:
    """The full lexicon plus `subsets_per_size` random subsets at each sampling rate 1/2, 1/4, ... 1/2 ** `sizes`.

    Documents with fewer than `min_terms` lexicon terms have too little signal, so their signatures use all terms.
    A document with no terms falls back to a hash of its full text, so it matches only exact duplicates.
    """

    sizes: int = 10
    subsets_per_size: int = 6
    min_terms: int = 3
    seed: int = 0

    def subsets(self) -> list[tuple[int, int]]:
        """Return a (mask, pattern) pair per subset. A term belongs to the subset if `hash & mask == pattern`."""
        rng = random.Random(self.seed)
        bit_counts = [
            count
            for count in range(1, self.sizes + 1)
            for _ in range(self.subsets_per_size)
        ]
        masks = [
            sum(1 << bit for bit in rng.sample(range(63), count))
            for count in [0, *bit_counts]
        ]
        return [(mask, mask & rng.getrandbits(63)) for mask in masks]

    def likeness(self, one: Column, other: Column) -> Column:
        """Return the weighted fraction (0 to 1) of matching signatures over subsets where either document has a term.

        Subsets are weighted by inverse size, making the similarity largely independent of document length.
        """
        weights = _long_array_literal(
            [2 ** mask.bit_count() for mask, _ in self.subsets()]
        )

        def sum_weights(flags: Column) -> Column:
            selected_weights = F.zip_with(
                flags, weights, lambda flag, weight: F.when(flag, weight).otherwise(0)
            )
            return F.aggregate(
                selected_weights, F.lit(0.0), lambda total, weight: total + weight
            )

        present = F.zip_with(
            one, other, lambda left, right: left.isNotNull() | right.isNotNull()
        )
        return sum_weights(
            F.zip_with(one, other, lambda left, right: left == right)
        ) / sum_weights(present)


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashes (`term`) of terms whose IDF, ln(documents / document frequency), is in `idf_band`, inclusive.

    Every row counts as a document. The band's upper bound caps the lexicon size at e ** upper times the mean number
    of terms per document, regardless of corpus size. The result gets a broadcast hint only if it is small enough.
    """
    frequencies = (
        docs.select(F.explode(distinct_terms(text_or_empty())).alias("word"))
        .groupBy(_term_hash())
        .count()
    )
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    lexicon = materialize(
        frequencies.filter(
            idf.between(idf_band[0] - 1e-12, idf_band[1] + 1e-12)
        ).select("term")
    )
    return F.broadcast(lexicon) if lexicon.count() <= BROADCAST_TERMS else lexicon


def collect_if_small(
    lexicon: DataFrame, max_terms: int = BROADCAST_ROWS
) -> DataFrame | list[int]:
    """Collect the lexicon to a list if it has at most `max_terms` terms; otherwise return it unchanged.

    A list adds a few seconds of query planning but lets `imatch_signatures` filter terms within each row. A DataFrame
    requires exploding to one row per term, and each task must sort those rows to regroup them by document.
    """
    rows = lexicon.take(max_terms + 1)
    return [row.term for row in rows] if len(rows) <= max_terms else lexicon


def imatch_signatures(
    docs: DataFrame,
    lexicon: DataFrame | Sequence[int],
    scheme: SignatureScheme = SignatureScheme(),
    keys: Sequence[str] = ("doc_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each document's `keys` and full-text `signatures`: one long per subset, null if no term falls in it.

    Identical texts get identical signatures, and null text is treated as empty. Rows are deduplicated on keys
    (null-safe) and text, taking the `carried` passthrough columns from an arbitrary duplicate. Text length is
    unlimited. Other columns are ignored, and empty input produces empty output. For more than a few documents,
    pass the lexicon through `collect_if_small` first.
    """
    dedup_keys = [*keys, "text_hash"]
    term_hashes = F.transform(
        distinct_terms(text_or_empty()), lambda term: F.xxhash64(term)
    )
    payload = F.struct(
        term_hashes.alias("terms"), F.struct(*carried).alias("carried")
    ).alias("own")
    hashed_df = docs.select(
        *keys, F.xxhash64(text_or_empty()).alias("text_hash"), payload
    )
    signatures = _compute_signatures(
        F.col("known"), F.col("own.terms"), F.col("text_hash"), scheme
    ).alias("signatures")
    if isinstance(lexicon, DataFrame):
        return _join_known_terms(hashed_df, lexicon, dedup_keys).select(
            *keys, "own.carried.*", signatures
        )
    signatures_df = _filter_known_terms(hashed_df, lexicon).select(
        *dedup_keys, "own.carried", signatures
    )
    return signatures_df.dropDuplicates(dedup_keys).select(
        *keys, "carried.*", "signatures"
    )


def format_fingerprint(signatures: Column) -> Column:
    """Format the signatures as hex strings joined by `-`, with an empty string for each null."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), "-", ""
        )
    )


def _filter_known_terms(rows: DataFrame, lexicon: Sequence[int]) -> DataFrame:
    # Use SQL because `isin` makes one JVM call per term. Spark converts the IN list to a hash set.
    in_list = ", ".join(f"{term:d}L" for term in lexicon) or "NULL"
    return rows.withColumn(
        "known", F.expr(f"filter(own.terms, term -> term IN ({in_list}))")
    )


def _join_known_terms(
    rows: DataFrame, lexicon: DataFrame, text: Sequence[str]
) -> DataFrame:
    # Only a document's first row has the payload. Always keep it so documents without lexicon terms are not dropped.
    terms_df = rows.select(
        *text, F.inline(F.arrays_zip("own.terms", F.array("own"))).alias("term", "once")
    )
    joined_df = terms_df.join(
        lexicon.withColumn("known_term", F.col("term")), "term", "left"
    )
    filtered_df = joined_df.filter(
        F.col("known_term").isNotNull() | F.col("once").isNotNull()
    )
    agg_exprs = F.collect_set("known_term").alias("known"), F.first(
        "once", ignorenulls=True
    ).alias("own")
    return filtered_df.groupBy(*text).agg(*agg_exprs)


def _compute_signatures(
    known_terms: Column, terms: Column, text_hash: Column, scheme: SignatureScheme
) -> Column:
    masks, patterns = zip(*scheme.subsets())

    def hash_all_subsets(sorted_terms: Column) -> Column:
        def hash_subset(mask: Column, pattern: Column) -> Column:
            subset_terms = F.filter(
                sorted_terms, lambda term: term.bitwiseAND(mask) == pattern
            )
            return let(
                subset_terms,
                lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset)),
            )

        return F.zip_with(
            _long_array_literal(masks), _long_array_literal(patterns), hash_subset
        )

    fallback = F.concat(
        F.array(text_hash), F.array_repeat(F.lit(None).cast("long"), len(masks) - 1)
    )
    selected_terms = F.when(
        F.size(known_terms) >= max(scheme.min_terms, 1), known_terms
    ).otherwise(terms)
    return F.when(
        F.size(terms) > 0, let(F.sort_array(selected_terms), hash_all_subsets)
    ).otherwise(fallback)


def _term_hash() -> Column:
    return F.xxhash64("word").alias("term")


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<long>")
