"""Secret detection: regexes find candidates, and a random forest filters out false positives.

Scanning and scoring use only Spark built-in functions, row by row and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    substr,
    transform,
    xxhash64,
)

from shoptrail.llm.forest import Forest
from shoptrail.llm.matches import find_matches, let, replace_spans
from shoptrail.llm.secret_features import KNOWN_PREFIX, extract_secret_features

CONTEXT_CHARACTERS = 48

# Prefixes that are matched but excluded from the candidate: a URL username or an assignment.
_URL_USER_PATTERN = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT_PATTERN = r"""[=:](?!//)[=>]?[ \t]{0,16}+["']?+"""

_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
        rf"{_URL_USER_PATTERN}[^\s/@]{{4,256}}+(?=@)",
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;:]{{8,}}+(?!://)""",
        r"(?<![\w+/-])[\w+/-]{20,}+(?:={1,2}(?!\S))?",
    ]
)


def find_candidates(documents: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate secret, ready for labelling.

    Candidates are private key blocks, passwords in URLs, assigned values of at least 8 characters,
    and tokens of at least 20 characters with a digit or a known provider prefix. The output
    columns are `doc_id`, `path` (from `path_column`, if given), `start` and `end` (code points,
    end exclusive), `value`, and the context `before` and `after` it.

    A null or empty text yields no candidates. Each row is scanned in full and independently,
    regardless of its id. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _path(path_column).alias("path"), inline(_candidates())
    )


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its predicted probability is at least `threshold`."""

    forest: Forest
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 50_000,
        trees: int = 24,
        depth: int = 8,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on `find_candidates` rows labelled with a boolean `is_secret`.

        Samples at most `max_findings` rows by hash, ignoring those without a value or a label.
        With no training rows, every candidate is classified as a secret.
        """
        columns = [col(name) for name in ("value", "before", "after", "path")]
        sample = (
            findings.select(*columns, col("is_secret").cast("boolean").alias("label"))
            .where((length("value") > 0) & isnotnull("label"))
            .orderBy(xxhash64(*columns, "label"))
            .limit(max_findings)
        )
        training_df = sample.select(
            extract_secret_features(*columns).alias("features"), "label"
        )
        return cls(Forest.fit(training_df, trees, depth, seed))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add or overwrite `score` and `is_secret` on the output of `find_candidates`."""
        features = extract_secret_features(
            *map(col, ("value", "before", "after", "path"))
        )
        scored = candidates.withColumn("score", self.forest.chance(features))
        return scored.withColumn("is_secret", col("score") >= self.threshold)

    def scan(self, documents: DataFrame, path_column: str | None = None) -> DataFrame:
        """Return scored candidates, with `value_sha256` instead of raw text to avoid leaks."""
        scored = self.score(find_candidates(documents, path_column))
        digest = sha2("value", 256).alias("value_sha256")
        return scored.select(
            "doc_id", "path", "start", "end", digest, "score", "is_secret"
        )

    def mask(self, documents: DataFrame, path_column: str | None = None) -> DataFrame:
        """Replace secrets in `text` with `<SECRET>`, preserving all else, including null texts."""

        def is_secret(candidate: Column) -> Column:
            features = extract_secret_features(
                candidate["value"],
                candidate["before"],
                candidate["after"],
                _path(path_column),
            )
            return self.forest.chance(features) >= self.threshold

        secrets = F.filter(_candidates(), is_secret)
        masked = replace_spans(col("text"), secrets, lambda _: lit("<SECRET>"))
        return documents.withColumn("text", masked)


def _path(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def _candidates() -> Column:
    def is_candidate(match: Column) -> Column:
        return match["value"].rlike(f"^[=:]|^{KNOWN_PREFIX}|[0-9]")

    def strip_prefix(match: Column) -> Column:
        def build_candidate(prefix: Column) -> Column:
            return struct(
                (match["start"] + length(prefix)).alias("start"),
                match["end"].alias("end"),
                substr(match["value"], length(prefix) + 1).alias("value"),
                concat(match["before"], prefix).alias("before"),
                match["after"].alias("after"),
            )

        return let(
            regexp_extract(
                match["value"], f"^(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN})", 0
            ),
            build_candidate,
        )

    matches = find_matches(col("text"), _CANDIDATE_PATTERN, CONTEXT_CHARACTERS)
    return transform(F.filter(matches, is_candidate), strip_prefix)
