"""Information-theoretic sanitisation of PII (Sanchez and Batet, 2016).

Masking an address is not enough if it can be inferred from a name in the same text. Each PII value is a protected
entity c with information content IC(c) = -log p(c). A term t discloses PMI(c, t) = log p(c, t) / p(c) p(t) about it,
with all probabilities estimated from document frequencies in the corpus. In a text containing c, a term that exceeds
the disclosure threshold is generalised, or removed if its generalisation also exceeds the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import let, sorted_contains
from caderneta.llm.corpus import (
    TERM_PATTERN,
    distinct_terms,
    replace_text,
    text_or_empty,
)
from caderneta.llm.personal_data import PII_KINDS, find_pii_spans
from caderneta.llm.spans import (
    find_spans,
    sort_spans,
    empty_spans,
    replace_spans,
    text_between_spans,
    drop_contained_spans,
)
from caderneta.operators.joins import lookup_join
from caderneta.session import materialize

GENERALISED, REMOVED = "generalised", "removed"

# Approximate block size for joining a text's entities to its terms, so the work can be spread across tasks.
_ENTITIES_PER_BLOCK = 32


def initial_letters(term: Column) -> Column:
    """Generalise a term to its first two characters followed by `*`."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure threshold and generalisation strategy for terms that co-occur with PII.

    A term may disclose at most the fraction `max_disclosure` of an entity's information content. A term and an entity
    co-occur if they appear anywhere in the same text, and every row is counted, including duplicates. p(c | t) is
    estimated as if the term appeared in `smoothing` extra rows that contain the entity at its base rate. This discounts
    low counts, but an entity found in a single text is still evaluated: with the defaults, a term that appears only in
    that text exceeds the threshold in a corpus of 53 rows or more. `generalise` maps a lowercase term to the label of
    a broader class, for example from a taxonomy; the label must not itself be a term.
    """

    max_disclosure: float = 0.9
    smoothing: float = 0.5
    generalise: Callable[[Column], Column] = initial_letters


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's `doc_id` and the sorted `spans` of its PII and of the terms to generalise or remove.

    Duplicate rows and rows with a null id are all counted and returned. Texts without PII, including null and empty
    ones, have no spans. A term exactly at the threshold is not flagged. Texts are never truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _with_spans(docs, F.col("doc_id"), policy).withColumnRenamed(
        "carried", "doc_id"
    )


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows, replacing each span from `find_disclosures` with a generalisation or a tag such as `[EMAIL]`.

    Rows without PII, including those with null text, are returned unchanged and are not shuffled.
    """

    def build_replacement(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(
            span["kind"] == GENERALISED, policy.generalise(F.lower(span["value"]))
        ).otherwise(tag)

    rows = _with_spans(docs, F.struct("*"), policy).withColumnRenamed("carried", "row")
    return replace_text(
        rows, replace_spans(F.col("row.text"), F.col("spans"), build_replacement)
    )


def _with_spans(
    docs: DataFrame, passthrough_col: Column, policy: DisclosurePolicy
) -> DataFrame:
    rows = docs.select(passthrough_col.alias("carried"), text_or_empty().alias("text"))
    is_pii_free = F.size(find_pii_spans(F.col("text"))) == 0
    pii_rows = materialize(
        rows.filter(~is_pii_free).withColumn("text_hash", F.unhex(F.md5("text")))
    )
    distinct_texts = pii_rows.groupBy("text_hash").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    mentions = distinct_texts.withColumn("mentions", find_pii_spans(F.col("text")))

    with_risky_forms = mentions.join(
        _find_risky_forms(rows, mentions, policy), "text_hash", "left"
    )
    spans = with_risky_forms.select(
        "text_hash", _find_sensitive_spans(policy).alias("spans")
    )
    annotated = lookup_join(pii_rows.drop("text"), spans, ["text_hash"])
    return annotated.drop("text_hash").unionByName(
        rows.filter(is_pii_free).select("carried", empty_spans().alias("spans"))
    )


def _hash_term_forms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct hashes of a text's forms: its terms and their generalisations."""

    def hash_forms(terms: Column) -> Column:
        class_hashes = F.array_distinct(
            F.transform(terms, lambda term: F.xxhash64(policy.generalise(term)))
        )
        return F.concat(F.transform(terms, lambda term: F.xxhash64(term)), class_hashes)

    return let(distinct_terms(text), hash_forms)


def _find_risky_forms(
    corpus: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return `risky` per `text_hash`: the sorted hashes of forms that exceed the threshold for an entity in that text.

    An (entity, form) pair is pruned before counting only if its maximum possible co-occurrence count would be safe.
    """
    doc_count = corpus.count()
    form_freq = F.col("with_form")
    entity_freq = F.col("with_entity")

    def exceeds_threshold(joint_freq: Column, entity_freq: Column) -> Column:
        prior = entity_freq / max(doc_count, 1)
        information_content = -F.log2(prior)
        pmi = information_content + F.log2(
            (joint_freq + policy.smoothing * prior) / (form_freq + policy.smoothing)
        )
        return pmi > policy.max_disclosure * information_content + 1e-9

    entities = materialize(_build_entity_stats(mentions))
    non_pii_text = F.array_join(
        text_between_spans(F.col("text"), F.col("mentions")), " "
    )
    texts = mentions.join(
        entities.select("text_hash", "blocks", "commonest").distinct(), "text_hash"
    )
    forms = texts.select(
        "text_hash",
        "copies",
        "blocks",
        "commonest",
        F.explode(_hash_term_forms(non_pii_text, policy)).alias("form"),
    )
    by_form = corpus.select(
        F.explode(_hash_term_forms(F.col("text"), policy)).alias("form")
    ).groupBy("form")
    forms_with_freq = lookup_join(
        forms, by_form.agg(F.count("*").alias("with_form")), ["form"], "inner"
    )
    # A form too frequent to disclose a text's most frequent entity cannot disclose a rarer one, so prune it early.
    candidates = forms_with_freq.filter(
        exceeds_threshold(F.col("commonest"), F.col("commonest"))
    )

    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    replicated = candidates.select(
        "text_hash", "copies", "form", "with_form", block_ids
    )
    joined = lookup_join(
        replicated,
        entities.drop("blocks", "commonest"),
        ["text_hash", "block"],
        "inner",
    )
    pairs = materialize(
        joined.filter(
            exceeds_threshold(F.least(entity_freq, form_freq), entity_freq)
        ).drop("block")
    )

    counts = pairs.groupBy("entity", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both")
    )
    risky_keys = counts.filter(
        exceeds_threshold(F.least("with_both", form_freq), entity_freq)
    ).select("entity", "form")
    risky_pairs = lookup_join(pairs, risky_keys, ["entity", "form"], "semi")
    return risky_pairs.groupBy("text_hash").agg(
        F.sort_array(F.collect_set("form")).alias("risky")
    )


def _build_entity_stats(mentions: DataFrame) -> DataFrame:
    """Return the document frequency (`with_entity`) and `block` for each (`text_hash`, `entity`).

    Each row also has the text's block count (`blocks`) and highest entity frequency (`commonest`). Entities that occur
    in exactly the same texts have identical counts and are collapsed into one row, so a directory of addresses found
    nowhere else produces no more pairs than a single address.
    """
    hashes = F.array_distinct(
        F.transform(
            "mentions",
            lambda span: F.xxhash64(span["kind"], _normalize_span_value(span)),
        )
    )
    exploded = mentions.select("text_hash", "copies", F.explode(hashes).alias("name"))
    agg_exprs = F.bit_xor(F.xxhash64("text_hash")).alias("entity"), F.sum(
        "copies"
    ).alias("with_entity")
    entities = lookup_join(
        exploded, exploded.groupBy("name").agg(*agg_exprs), ["name"], "inner"
    )
    by_text = entities.groupBy("text_hash").agg(
        F.collect_set(F.struct("entity", "with_entity")).alias("held")
    )
    num_blocks = F.ceil(F.size("held") / _ENTITIES_PER_BLOCK)
    max_entity_freq = F.array_max("held.with_entity")
    text_stats = by_text.withColumns(
        {"blocks": num_blocks, "commonest": max_entity_freq}
    )
    return (
        text_stats.select("*", F.inline("held"))
        .drop("held")
        .withColumn("block", F.pmod("entity", "blocks"))
    )


def _normalize_span_value(span: Column) -> Column:
    is_number = span["kind"].isin("card", "phone")
    return F.when(is_number, F.regexp_replace(span["value"], "[^0-9]", "")).otherwise(
        F.lower(span["value"])
    )


def _find_sensitive_spans(policy: DisclosurePolicy) -> Column:
    """Return the PII `mentions` in `text`, plus a span for each term outside them whose hash is in `risky`."""

    def is_risky(form: Column) -> Column:
        return sorted_contains(F.col("risky"), F.xxhash64(form))

    def assign_kind(span: Column) -> Column:
        still_risky = is_risky(policy.generalise(F.lower(span["value"])))
        return span.withField(
            "kind", F.when(still_risky, REMOVED).otherwise(GENERALISED)
        )

    term_spans = F.transform(
        find_spans(
            F.col("text"), REMOVED, TERM_PATTERN, lambda term: is_risky(F.lower(term))
        ),
        assign_kind,
    )
    sorted_spans = sort_spans(
        F.concat("mentions", term_spans), [*PII_KINDS, GENERALISED, REMOVED]
    )
    return F.when(
        F.size("risky") > 0, drop_contained_spans(sorted_spans, [GENERALISED, REMOVED])
    ).otherwise(F.col("mentions"))
