"""Detect and redact credentials using known patterns and Shannon entropy.

Three patterns match password or key assignments, access key ids and long hexadecimal strings. Any other run of
characters from one character class is a candidate. It is flagged as a secret if the entropy of any sliding window
reaches the class's threshold and no allow-list entry matches it. The scan is a single expression with no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import let
from caderneta.llm.corpus import replace_text, row_struct, text_or_empty
from caderneta.llm.spans import (
    find_spans,
    sort_spans,
    replace_spans,
    drop_contained_spans,
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag a run of `alphabet` if any `window` consecutive characters reach `min_bits` of entropy."""

    alphabet: str
    window: int
    min_bits: float


HEXADECIMAL = CharacterClass(string.hexdigits, window=20, min_bits=3.0)
BASE32 = CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5)
BASE64 = CharacterClass(
    string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
)
BASE36 = CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.5)
SHORT_BASE64 = CharacterClass(BASE64.alphabet, window=20, min_bits=3.7)
CHARACTER_CLASSES = (HEXADECIMAL, BASE32, BASE64, BASE36, SHORT_BASE64)

_CAMEL_CASE_PATTERN = "[a-z]*+(?:[A-Z][a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2}))++"
# High-entropy false positives: numbers, words, paths or identifiers built from them, UUIDs, alphabet sequences,
# placeholders and integrity hashes of public files.
ALLOW_LIST = (
    rf"^(?:(?:{_CAMEL_CASE_PATTERN}|[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{{0,4}}+(?:[+/_-]|$)|[+/_-])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)abcdefgh|01234567|12345678",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"^sha(?:256|384|512)-",
)

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
# Sums of count * log2(count) are stored in fixed point so that incremental updates accumulate no rounding error.
_FIXED_POINT_SCALE = 2**40


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secret_spans` for every row, including duplicates and null ids.

    Texts are never truncated, and null or empty texts have no spans. Other columns are ignored, and empty input
    gives an empty result.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), char_classes, allow_list).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret found by `scan_secrets` with `mask`, preserving all rows and columns.

    Overlapping secrets share one mask. Rows without secrets, including those with null or empty text, are unchanged.
    """
    spans = find_secret_spans(text_or_empty(), char_classes, allow_list)
    return replace_text(
        docs.select("text", row_struct()),
        replace_spans(F.col("text"), spans, lambda _: F.lit(mask)),
    )


def find_secret_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return the secret spans in a text of any length, sorted by start and then in `PATTERN_KINDS` order.

    An assignment's span starts at its keyword. The regular expressions in `allow_list` suppress only entropy-based
    spans, which are also dropped when contained in another span.
    """

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = (
                candidate.rlike("|".join(f"(?:{entry})" for entry in allow_list))
                if allow_list
                else F.lit(False)
            )
            return F.when(is_allowed, False).otherwise(
                max_window_entropy(candidate, char_class) >= char_class.min_bits
            )

        char_pattern = _class_pattern(char_class.alphabet)
        return find_spans(
            text,
            ENTROPY_KIND,
            f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}+",
            is_secret,
        )

    def has_long_value(assignment: Column) -> Column:
        return assignment.rlike(
            f"^{_ASSIGNMENT_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}"
        )

    spans = F.concat(
        find_spans(
            text,
            "assign",
            f"{_ASSIGNMENT_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}+",
            has_long_value,
        ),
        find_spans(text, "access", "AKIA[A-Z0-9]{16,}+"),
        find_spans(text, "hex", "[0-9a-f]{24,}+"),
        *map(find_entropy_spans, char_classes),
    )
    return drop_contained_spans(
        sort_spans(spans, [*PATTERN_KINDS, ENTROPY_KIND]), [ENTROPY_KIND]
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string over the class's alphabet.

    A window of size w with character counts c has entropy log2(w) - sum(c * log2(c)) / w. Each step changes only the
    counts of the incoming and outgoing characters, so the sum is updated incrementally with those two deltas.
    """
    weights = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(char_class.window + 1)
    ]
    deltas = F.lit([after - before for before, after in zip(weights, weights[1:])])

    def find_min_weight(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            incoming = F.get(symbols, i)
            outgoing = F.get(symbols, i - char_class.window)
            counts = state["counts"]
            decrement = F.coalesce(F.get(deltas, F.get(counts, outgoing) - 1), F.lit(0))
            increment = F.get(
                deltas,
                F.get(counts, incoming) - incoming.eqNullSafe(outgoing).cast("int"),
            )
            weight = state["weight"] - decrement + increment
            remaining_counts = F.when(outgoing.isNull(), counts).otherwise(
                _add_at(counts, outgoing, -1)
            )
            min_weight = F.when(
                i >= char_class.window - 1, F.least(state["least"], weight)
            ).otherwise(state["least"])
            return _window_state(
                let(remaining_counts, lambda c: _add_at(c, incoming, 1)),
                weight,
                min_weight,
            )

        initial_state = _window_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.lit(0),
            F.lit(weights[-1]),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    char_indices = F.transform(
        F.split(candidate, ""),
        lambda char: F.instr(F.lit(char_class.alphabet), char) - 1,
    )
    return F.round(
        (F.lit(weights[-1]) - let(char_indices, find_min_weight))
        / (_FIXED_POINT_SCALE * char_class.window),
        9,
    )


def _window_state(counts: Column, weight: Column, min_weight: Column) -> Column:
    return F.struct(
        counts.alias("counts"),
        weight.cast("long").alias("weight"),
        min_weight.cast("long").alias("least"),
    )


def _add_at(counts: Column, index: Column, delta: int) -> Column:
    before = F.slice(counts, 1, index)
    after = F.slice(counts, index + 2, F.size(counts))
    return F.concat(before, F.array(F.get(counts, index) + delta), after)


def _class_pattern(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"
