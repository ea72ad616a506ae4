"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caderneta.llm.personal_data import find_pii_spans
from caderneta.llm.sanitizing import DisclosurePolicy, find_disclosures, sanitize
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    generate_text,
    span_tuples,
)

FRAGMENTS = [
    *"ana @ x.org a@b.c . -".split(),
    " ",
    *"+ 1 255 256 0.0. 007. (21) 4111 é 😀".split(),
    "+55 ",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pattern_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans_df = corpus(spark, enumerate(texts)).select(
        "doc_id", find_pii_spans(F.col("text")).alias("spans")
    )
    return [
        span_tuples(spans)
        for spans in spans_df.toArrow().sort_by("doc_id")["spans"].to_pylist()
    ]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(1500)] + [
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert detect_pattern_spans(spark, texts) == expected


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 500_000 + " b@c.de",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 250_000,
        "+1" + " " * 500_000,
    ]
    assert detect_pattern_spans(spark, texts) == [
        [("email", 500_001, 500_007)],
        [],
        [],
        [("email", 0, 500_003)],
        [],
    ]


def test_generalises_or_removes_identifying_term_only_in_docs_with_its_entity(spark):
    pii_texts = [
        f"Zuleika Barros, BARROS {ending} of zb@x.org ba"
        for ending in ("one", "two", "three")
    ]
    clean_rows = [
        (doc_id, f"of ba {generate_text(doc_id, 20)}") for doc_id in range(10, 200)
    ]
    duplicate_rows = [(5, "Quirino at 10.0.0.1")] * 4
    docs = corpus(
        spark,
        [
            *zip((1, 2, None), pii_texts),
            *duplicate_rows,
            (6, None),
            (7, ""),
            (8, generate_text(8, 100_000)),
            *clean_rows,
        ],
    )
    rows = assert_columns_preserved(sanitize(docs), docs)
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert len(rows) == docs.count()
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )
    assert texts[None] == "[REMOVED] ba*, ba* [REMOVED] of [EMAIL] ba"
    assert (texts[5], texts[6], texts[7], texts[8]) == (
        "[REMOVED] [REMOVED] [IP]",
        None,
        "",
        generate_text(8, 100_000),
    )
    assert all(texts[doc_id] == text for doc_id, text in clean_rows)


@pytest.mark.usefixtures("as_if_large")
def test_disclosures_match_reference_mutual_information(spark):
    rng = random.Random(2)
    policy = DisclosurePolicy(max_disclosure=0.6)
    addresses = [f"p{person}@x.org" for person in range(8)]

    def sample_mentions() -> list[str]:
        return [
            f"{address} name{rng.choice(address[:2])}"
            for address in addresses
            if rng.random() < 0.05
        ]

    texts = [
        " ".join([generate_text(seed, 12), *sample_mentions()]) for seed in range(300)
    ]
    texts += texts[:20]

    def extract_term_forms(text: str) -> set[str]:
        return {
            form
            for term in re.findall(r"\w+", text.lower())
            for form in (term, term[:2] + "*")
        }

    def find_cooccurrences(text: str) -> set[tuple[str, str]]:
        context_forms = extract_term_forms(re.sub(r"\S+@\S+", " ", text))
        return {
            (address, form)
            for address in addresses
            if address in text
            for form in context_forms
        }

    form_counts = Counter(form for text in texts for form in extract_term_forms(text))
    pair_counts = Counter(pair for text in texts for pair in find_cooccurrences(text))

    def exceeds_threshold(address: str, form: str) -> bool:
        entity_prior = sum(address in text for text in texts) / len(texts)
        pmi = math.log(
            (pair_counts[address, form] + 0.5 * entity_prior)
            / (form_counts[form] + 0.5)
            / entity_prior
        )
        return pmi > -0.6 * math.log(entity_prior)

    def compute_expected_spans(text: str) -> list[tuple]:
        risky_forms = {
            form
            for address, form in find_cooccurrences(text)
            if exceeds_threshold(address, form)
        }
        terms = re.finditer(
            r"\w+", re.sub(r"\S+@\S+", lambda match: " " * len(match[0]), text.lower())
        )
        kinds = {
            term: "removed" if term[:2] + "*" in risky_forms else "generalised"
            for term in risky_forms
        }
        term_spans = [
            (kinds[term[0]], *term.span()) for term in terms if term[0] in risky_forms
        ]
        return sorted(reference_spans(text) + term_spans, key=lambda span: span[1])

    expected = [compute_expected_spans(text) for text in texts]
    actual = (
        find_disclosures(corpus(spark, enumerate(texts)), policy)
        .toArrow()
        .sort_by("doc_id")["spans"]
        .to_pylist()
    )
    assert (
        sum(kind == "generalised" for doc_spans in expected for kind, _, _ in doc_spans)
        > 20
    )
    assert list(map(span_tuples, actual)) == expected


def test_directory_terms_cooccur_with_every_mention_regardless_of_distance(spark):
    def build_directory_text(seed: int) -> str:
        return (
            "far "
            + " ".join(f"n{seed}.{line}@x.org" for line in range(2_000))
            + " near same@x.org"
        )

    docs = corpus(
        spark,
        [
            *((seed, build_directory_text(seed)) for seed in range(3)),
            *((seed, "other") for seed in range(3, 30)),
        ],
    )
    flagged_terms = F.filter("spans", lambda span: span["kind"] != "email")["value"]
    assert (
        find_disclosures(docs).filter("doc_id < 3").select(flagged_terms).collect()
        == [(["far", "near"],)] * 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_block_directory_contributes_to_cooccurrence_counts_of_short_texts(spark):
    people = range(70)
    directory = " ".join(
        [
            *(f"name{person}" for person in people),
            *(f"p{person}@x.org" for person in people),
        ]
    )
    notes = [
        f"{word} name{person} p{person}@x.org"
        for person in people
        for word in ("to", "from")
    ]
    flagged_terms = F.filter("spans", lambda span: span["kind"] != "email")["value"]
    actual = (
        find_disclosures(corpus(spark, enumerate([directory, *notes])))
        .select("doc_id", flagged_terms)
        .collect()
    )
    names = [f"name{person}" for person in people]
    assert [terms for _, terms in sorted(actual)] == [
        names,
        *([note.split()[1]] for note in notes),
    ]


def test_protects_entities_in_only_one_or_two_documents(spark):
    texts = [
        "Quirino at 10.0.0.1 today",
        "Zuleika at zb@x.org",
        "at zb@x.org Zuleika",
        "today",
        *["at quay"] * 96,
    ]
    actual = (
        sanitize(corpus(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert actual == [
        "qu* at [IP] today",
        "[REMOVED] at [EMAIL]",
        "at [EMAIL] [REMOVED]",
        *texts[3:],
    ]


def test_empty_corpus_has_no_disclosures(spark):
    assert find_disclosures(corpus(spark, [])).collect() == []
