"""Tests for I-Match lexicons and signatures against a Python reference implementation."""

import math
import struct
from collections import Counter

import regex
import xxhash
from pyspark.sql import functions as F

from caderneta.llm import imatch
from caderneta.llm.imatch import (
    SignatureScheme,
    build_lexicon,
    format_fingerprint,
    imatch_signatures,
    collect_if_small,
)
from tests.llm.support import corpus, generate_text
from tests.support import in_order, physical_plan, sorted_rows

IDF_RANGE = (math.log(4), math.log(24))
ROWS = [
    *((doc_id, generate_text(doc_id, 300)) for doc_id in range(40)),
    (40, None),
    (41, ""),
    (42, generate_text(1, 300).upper() + " onlyhere"),
    (43, generate_text(1, 300)[:-40]),
    (44, generate_text(44, 100_000)),
    (None, generate_text(2, 300)),
    (45, "?!"),
    (45, "?!"),
]


def signed_hash(data: bytes, seed: int = 42) -> int:
    return struct.unpack(">q", xxhash.xxh64_digest(data, seed % 2**64))[0]


def hash_terms(text: str | None) -> set[int]:
    return {
        signed_hash(term.encode())
        for term in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    }


def reference_signatures(
    text: str | None, lexicon: set[int], scheme: SignatureScheme
) -> list[int | None]:
    def compute_signature(term_hashes: list[int]) -> int | None:
        state = 42
        for term_hash in term_hashes:
            state = signed_hash(struct.pack("<q", term_hash), state)
        return state if term_hashes else None

    terms = sorted(hash_terms(text) & lexicon)
    if len(terms) < scheme.min_terms:
        terms = sorted(hash_terms(text))
    if not terms:
        return [signed_hash((text or "").encode())] + [None] * (
            len(scheme.subsets()) - 1
        )
    return [
        compute_signature([term for term in terms if term & mask == pattern])
        for mask, pattern in scheme.subsets()
    ]


def test_lexicon_and_signatures_match_reference_with_and_without_broadcast(
    spark, monkeypatch, as_if_large
):
    docs = corpus(spark, ROWS)
    scheme = SignatureScheme()
    doc_frequencies = Counter(term for _, text in ROWS for term in hash_terms(text))
    expected_terms = {
        term for term, count in doc_frequencies.items() if 2 <= count <= 12
    }
    expected = {
        doc_id: reference_signatures(text, expected_terms, scheme)
        for doc_id, text in ROWS
    }
    assert expected[40] == expected[41] != expected[45] and expected[1] == expected[42]

    for broadcast_threshold in (len(expected_terms), len(expected_terms) - 1):
        monkeypatch.setattr(imatch, "BROADCAST_TERMS", broadcast_threshold)
        lexicon = build_lexicon(docs, IDF_RANGE)
        signatures = imatch_signatures(docs, lexicon, scheme)
        assert {term for (term,) in sorted_rows(lexicon)} == expected_terms
        assert (
            len(actual := sorted_rows(signatures)) == len(expected)
            and dict(actual) == expected
        )
        assert ("Broadcast" in physical_plan(signatures)) == (
            broadcast_threshold == len(expected_terms)
        )


def test_collected_lexicon_gives_same_signatures_without_explode_or_join(spark):
    rows = [
        *ROWS,
        (None, generate_text(2, 300)),
        (None, None),
        (3, generate_text(4, 300)),
    ]
    docs = corpus(spark, rows).withColumn("size", F.length("text"))
    scheme = SignatureScheme()
    lexicon = build_lexicon(docs, IDF_RANGE)
    terms = collect_if_small(lexicon)
    assert sorted(collect_if_small(lexicon, len(terms))) == [
        term for (term,) in sorted_rows(lexicon)
    ]
    assert collect_if_small(lexicon, len(terms) - 1) is lexicon

    for local_lexicon in (terms, terms[:1], []):
        signatures = imatch_signatures(docs, local_lexicon, scheme, carried=["size"])
        plan = physical_plan(signatures)
        assert (
            "Generate" not in plan
            and "Join" not in plan
            and plan.count("regexp_extract_all") == 1
        )
        assert sorted_rows(signatures) == in_order(
            (
                doc_id,
                None if text is None else len(text),
                reference_signatures(text, set(local_lexicon), scheme),
            )
            for doc_id, text in set(rows)
        )


def test_similarity_decreases_from_duplicates_to_near_duplicates_to_unrelated_texts(
    spark,
):
    docs = corpus(spark, ROWS)
    scheme = SignatureScheme()
    signatures = dict(
        sorted_rows(imatch_signatures(docs, build_lexicon(docs, IDF_RANGE), scheme))
    )
    pairs = [
        (signatures[left], signatures[right])
        for left, right in [(1, 42), (1, 43), (1, 3), (40, 41), (40, 45), (1, 40)]
    ]
    pairs_df = spark.createDataFrame(pairs, "one array<long>, other array<long>")
    actual = pairs_df.select(
        scheme.likeness(F.col("one"), F.col("other")), format_fingerprint(F.col("one"))
    ).collect()
    duplicate, near_duplicate, unrelated, *without_terms = (
        similarity for similarity, _ in actual
    )
    assert duplicate == 1 > near_duplicate > 0.7 > 0.3 > unrelated
    assert without_terms == [1, 0, 0]
    assert actual[0][1].split("-") == [
        "" if value is None else f"{value % 2**64:x}" for value in signatures[1]
    ]


def test_frequent_duplicates_outside_idf_range_still_match_their_variants(spark):
    base_text = " ".join(f"word{i}" for i in range(300))
    scheme = SignatureScheme()
    variants = [
        base_text.upper(),
        base_text.replace(" ", "  ", 1),
        base_text + " more",
        "something else",
    ]
    docs = corpus(
        spark,
        enumerate(
            [
                *variants,
                *[base_text] * 20,
                *(generate_text(seed, 50) for seed in range(20)),
            ]
        ),
    )
    signatures = dict(sorted_rows(imatch_signatures(docs, build_lexicon(docs), scheme)))
    pairs_df = spark.createDataFrame(
        [(signatures[4], signatures[i]) for i in range(4)],
        "one array<long>, other array<long>",
    )
    actual = pairs_df.select(scheme.likeness(F.col("one"), F.col("other"))).collect()
    uppercase, extra_space, extra_word, unrelated = (
        similarity for (similarity,) in actual
    )
    assert uppercase == extra_space == 1 > extra_word > 0.7 and unrelated == 0


def test_empty_corpus_produces_no_signatures(spark):
    docs = corpus(spark, [])
    assert imatch_signatures(docs, build_lexicon(docs)).collect() == []
    assert (
        imatch_signatures(docs, collect_if_small(build_lexicon(docs))).collect() == []
    )
