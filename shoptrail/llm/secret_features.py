"""Numeric classifier features for a candidate secret and its surrounding context."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    ifnull,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    zeroifnull,
)

from shoptrail.llm.matches import let

# Words that are common in identifiers, settings and placeholders, and rare in random strings.
DICTIONARY = """
    access account add admin and api app application array auth base build cache call change
    class client code config connect content context create data database default demo dev
    disabled dummy enabled enter env environment error example factory false field file for from
    function get handler header here host http index info input insert item json key list load
    local login manager message method model name new none not null number object option pass
    password path placeholder private process production project provider public put read redacted
    replace request required response result sample secret server service session set settings
    string system test text the this time todo token true type undefined update user value
    variable version with your
""".split()

# Credential prefixes used by well-known providers.
KNOWN_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|-----BEGIN)"
)

_CREDENTIAL_WORDS = "auth bearer credential key pass pwd secret token".split()
_IDENTIFIER_WORDS = (
    "checksum commit digest etag hash id integrity md5 revision sha uuid".split()
)
_PLACEHOLDER_WORDS = "dummy example fake placeholder replace sample todo".split()
_LOW_RISK_PATHS = "docs example fixture lock mock readme sample test vendor".split()
_SENSITIVE_PATHS = "config credential deploy env prod secret settings".split()

_CHARACTERS = string.ascii_lowercase + string.ascii_uppercase + string.digits
_CHARACTER_CLASSES = "a" * 26 + "A" * 26 + "0" * 10


def extract_secret_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return the features of a non-empty `value` as doubles. Other null inputs count as empty."""
    length = F.length(value)
    char_classes = regexp_replace(
        translate(value, _CHARACTERS, _CHARACTER_CLASSES), "[^aA0]", "_"
    )
    line_before = substring_index(ifnull(before, lit("")), "\n", -1)
    line_after = substring_index(ifnull(after, lit("")), "\n", 1)
    key_name = regexp_extract(line_before, r"(\w+)\W*$", 1)
    # Strip hostnames such as `api.example.com`: their words say nothing about the adjacent value.
    context = regexp_replace(
        concat_ws(" ", line_before, line_after), r"\w+(\.\w+)+", " "
    )
    path = ifnull(path, lit(""))

    def match_rate(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    non_dictionary_chars = regexp_replace(
        lower(value), _build_alternation(DICTIONARY), ""
    )
    features = [
        length,
        _entropy(value),
        *(match_rate(char_classes, char_class) for char_class in "aA0_"),
        match_rate(value, "[0-9a-fA-F]"),
        # Transition rates: any class change, case change, letter/digit change, repeated character.
        match_rate(char_classes, r"(.)(?!\1|$)"),
        match_rate(char_classes, "a(?=A)|A(?=a)"),
        match_rate(char_classes, "[aA](?=0)|0(?=[aA])"),
        match_rate(value, r"(.)(?=\1)"),
        1 - F.length(non_dictionary_chars) / length,
        value.rlike(f"^{KNOWN_PREFIX}"),
        value.rlike(r"^[$<{%/]|[.(\[]"),
        _contains_keyword(key_name, _CREDENTIAL_WORDS),
        _contains_keyword(key_name, _IDENTIFIER_WORDS),
        _contains_keyword(line_before, _CREDENTIAL_WORDS),
        _contains_keyword(concat_ws(" ", context, value), _PLACEHOLDER_WORDS),
        line_before.rlike(r"""[=:]\s*["']?$"""),
        line_before.rlike(r"://\S*:$") & line_after.startswith("@"),
        _contains_keyword(path, _LOW_RISK_PATHS),
        _contains_keyword(path, _SENSITIVE_PATHS),
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_alternation(words: Iterable[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def _contains_keyword(text: Column, keywords: Iterable[str]) -> Column:
    return lower(text).rlike(_build_alternation(keywords))


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of the characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(replace(value, character)) / F.length(value)
        return acc - let(probability, lambda p: zeroifnull(p * log2(p)))

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
