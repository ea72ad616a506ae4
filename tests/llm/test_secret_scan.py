"""Tests for secret scanning, using Python regexes as the reference. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caderneta.llm.secret_scan import (
    BASE64,
    HEXADECIMAL,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    generate_text,
    span_tuples,
)
from tests.support import physical_plan

RANDOM_KEY = "q7Zp3Kx9Vb2Lm8Wt4Ry6Nc1Hd5Gf0Js"
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "apikey",
        "toKen",
        "to\u212aen",
    ],
    *["=", ":", " = ", '"', "'", " "],
    *[
        "AKIA",
        "QWERTY12",
        "deadbeef",
        "0123abcd",
        "abc",
        "x/y+z",
        "\n",
        "é",
        "😀",
        "token=",
        "AKIAQ7ZP3KX9VB2LM8W",
    ],
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_regex, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts: list, **options) -> list[list[tuple]]:
    table = (
        scan_secrets(corpus(spark, enumerate(texts)), **options)
        .toArrow()
        .sort_by("doc_id")
    )
    return [span_tuples(spans) for spans in table["spans"].to_pylist()]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += ["", "a" * 300_000, "token" + " " * 200_000]
    texts += [generate_text(0, 100_000) + " secret: 123456", "token=abcdef " * 20_000]
    expected = [reference_spans(text) for text in texts]
    assert {kind for spans in expected[:400] for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in spans if span[0] != "entropy"]
        for spans in scan_texts(spark, texts)
    ] == expected


@pytest.mark.parametrize("chars", [HEXADECIMAL, BASE64], ids=["hexadecimal", "base64"])
def test_incremental_entropy_matches_recomputing_each_window(spark, chars):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    alphabets = [rng.sample(chars.alphabet, size) for size in range(1, 22)]
    runs = [
        "".join(rng.choices(alphabet, k=chars.window + len(alphabet) ** 2 - 1))
        for alphabet in alphabets
    ]
    entropy_df = spark.createDataFrame([(run,) for run in runs], "run string").select(
        max_window_entropy(F.col("run"), chars)
    )
    expected = [
        max(
            entropy(run[i : i + chars.window])
            for i in range(len(run) - chars.window + 1)
        )
        for run in runs
    ]
    assert [max_entropy for (max_entropy,) in entropy_df.collect()] == pytest.approx(
        expected
    )


def test_entropy_detects_unknown_key_formats_even_inside_low_entropy_runs(spark):
    padded_key = "A" * 500 + RANDOM_KEY + "A" * 500
    secrets = [
        RANDOM_KEY,
        "9233A8ECF7C5B09FE5949719B6B82BC4",
        padded_key,
        "MFRGG2LT7WXK4ZQP9BVD",
    ]
    expected = [[("entropy", 2, 2 + len(secret))] for secret in secrets]
    assert scan_texts(spark, [f"é {secret}." for secret in secrets]) == expected


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_letters], ids=["lower", "mixed"]
)
def test_high_recall_for_random_keys_of_at_least_twenty_characters(spark, letters):
    rng = random.Random(3)
    lengths = (20, 22, 24, 32, 40)
    keys = [
        "".join(rng.choices(letters + string.digits, k=length))
        for length in lengths
        for _ in range(400)
    ]
    detected_counts = Counter(
        len(key)
        for key, spans in zip(keys, scan_texts(spark, keys))
        if spans == [("entropy", 0, len(key))]
    )
    assert min(detected_counts[length] for length in lengths) >= 0.95 * 400


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "docs/quick-start/Unix_Jobs/v2/BuildWrapper",
        "getQuickBrownFoxJumpsOverLazyDogByName",
        "3f2b8c1e-9d4a-4f6b-a7c5-0e1d2b3c4a59",
        "90817263549182736450192",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        f"{RANDOM_KEY}EXAMPLE",
        f"sha512-{RANDOM_KEY}",
    ]
    assert scan_texts(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(scan_texts(spark, non_secrets[4:], allow_list=[]))
    assert scan_texts(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow_list=["^q7Z"]
    ) == [[], [("assign", 0, 37)]]


def test_redaction_masks_each_secret_once_and_preserves_other_rows(spark):
    text_with_secrets = f'😀 token = "{"ab12" * 10}" and {RANDOM_KEY}'
    docs = corpus(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (None, "plain"),
            (2, None),
            (3, ""),
        ],
    )
    redacted = redact_secrets(docs)
    rows = [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in assert_columns_preserved(redacted, docs)
    ]
    assert rows == [(1, '😀 [REDACTED]" and [REDACTED]', 28)] * 2 + [
        (None, "plain", 5),
        (2, None, None),
        (3, "", 0),
    ]
    plan = physical_plan(redacted)
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 8


def test_null_texts_and_empty_tables_have_no_secrets(spark):
    assert scan_texts(spark, [None]) == [[]]
    assert scan_texts(spark, []) == redact_secrets(corpus(spark, [])).collect() == []
