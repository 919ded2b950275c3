"""Detect and mask personal data (PII) using only Spark's built-in functions.

A regular expression finds candidate spans, a validator checks them, and context keywords raise
or lower their scores. Rows are processed independently, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    upper,
)

from shoptrail.llm import checksums
from shoptrail.llm.matches import find_matches, replace_spans

MIN_SCORE = 0.5

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2

# Context keywords that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Context keywords that suggest a phone number.
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "whatsapp",
)


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. `score` is a valid match's base score, before context adjustment."""

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    is_valid: Callable[[Column], Column] = isnotnull
    clue: str = ""

    def spans(self, text: Column) -> Column:
        """Return the valid matches as structs of `kind`, `start`, `end` and `score`."""

        def score_match(match: Column) -> Column:
            context = concat_ws(" ", match["before"], match["after"])
            score = (
                self.score
                + SUPPORT * _contains_keyword(context, self.supporting_words)
                - DOUBT * _contains_keyword(context, NEGATIVE_CONTEXT_WORDS)
            )
            return struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.round(least(score, lit(1.0)), 2).alias("score"),
            )

        matches = find_matches(text, self.pattern, CONTEXT_CHARACTERS, self.clue)
        return transform(
            F.filter(matches, lambda m: self.is_valid(m["value"])), score_match
        )


# The lookbehinds and possessive quantifiers do not change what these patterns match. They
# prevent quadratic backtracking and stack overflows on very long words or numbers.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("contact", "email", "mail", "mailto"),
    clue="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    0.7,
    ("address", "client", "host", "ip", "server"),
    checksums.is_ipv4,
)
PAYMENT_CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9]){13,}+",
    0.8,
    ("amex", "card", "credit", "debit", "mastercard", "visa"),
    lambda value: checksums.has_digit_count(value, 14, 19)
    & checksums.passes_luhn(value),
)
INTERNATIONAL_PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    _PHONE_CONTEXT_WORDS,
    lambda value: checksums.has_digit_count(value, 10, 15),
    clue="+",
)
BANK_ACCOUNT = Recognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    0.8,
    ("account", "bank", "iban", "konto", "transfer"),
    lambda value: (length(value) >= 15) & checksums.passes_mod_97(value),
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.4,
    ("social security", "ssn", "taxpayer"),
    checksums.is_assignable_ssn,
    clue="-",
)
NATIONAL_PHONE = Recognizer(
    "national_phone",
    r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)[ ().0-9-]{7,18}[0-9](?![ .-]?[0-9])",
    0.3,
    _PHONE_CONTEXT_WORDS,
    lambda value: checksums.has_digit_count(value, 9, 12) & ~checksums.is_ipv4(value),
)

# Valid matches from the base recognizers reach `MIN_SCORE` regardless of context.
BASE_RECOGNIZERS = (EMAIL, IP_ADDRESS, PAYMENT_CARD, INTERNATIONAL_PHONE)
RECOGNIZERS = (*BASE_RECOGNIZERS, BANK_ACCOUNT, SOCIAL_SECURITY_NUMBER, NATIONAL_PHONE)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace `personal_data`: the spans in the full `text` scoring at least `min_score`.

    A span has `kind`, `start` and `end` (code points, end exclusive) and `score`. Spans are sorted
    by start, then in the order of `recognizers`. Spans of the same kind never overlap; those of
    different kinds may. Substrings of a match that fails validation are not retried. A null or
    empty text has no spans. All rows and other columns are preserved.
    """
    return documents.withColumn("personal_data", _detect_spans(recognizers, min_score))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, such as `<EMAIL>`.

    Overlapping spans merge into one placeholder. Null texts and all other data are unchanged.
    """

    def format_placeholder(span: Column) -> Column:
        return format_string("<%s>", upper(span["kind"]))

    spans = _detect_spans(recognizers, min_score)
    return documents.withColumn(
        "text", replace_spans(col("text"), spans, format_placeholder)
    )


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    spans = concat(*(recognizer.spans(col("text")) for recognizer in recognizers))
    accepted = F.filter(spans, lambda span: span["score"] >= min_score)
    keyed = transform(
        accepted, lambda span, i: struct(span["start"], i, span.alias("span"))
    )
    return sort_array(keyed)["span"]


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    return context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")
