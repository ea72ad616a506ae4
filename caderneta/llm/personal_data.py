"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.llm.spans import find_spans, sort_spans

PII_KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and lookbehinds do not change what these patterns match. They keep matching linear and
# prevent stack overflows on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def find_pii_spans(text: Column) -> Column:
    """Return all PII spans in a text, sorted by start and then in `PII_KINDS` order. Different kinds may overlap.

    IP octets must not exceed 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need
    9 to 15 digits. A match that fails validation is dropped without trying a shorter one.
    """

    def is_valid_ip(value: Column) -> Column:
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )

    spans = F.concat(
        find_spans(
            F.when(text.contains("@"), text).otherwise(""), "email", _EMAIL_PATTERN
        ),
        find_spans(text, "ip", _IP_PATTERN, is_valid_ip),
        find_spans(text, "card", _CARD_PATTERN, _is_valid_card_number),
        find_spans(
            text,
            "phone",
            _PHONE_PATTERN,
            lambda value: F.length(_extract_digits(value)).between(9, 15),
        ),
    )
    return sort_spans(spans, PII_KINDS)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), to_luhn_term
    )
    luhn_sum = F.aggregate(luhn_terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)
