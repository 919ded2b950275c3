"""All addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from shoptrail.llm import queries
from shoptrail.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *"@.-+_( )\n😀é",
    *(
        "a",
        "0",
        "00",
        "25",
        "255",
        "256",
        "1.2",
        "b@c.d",
        "1.2.3.4",
        "0001.02.3.000",
        "+1 (555)",
    ),
    *(
        "010-0199",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        " order ",
        " version ",
        "0" * 7,
    ),
]


def brute_force_pii_scan(doc_id, text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(4))
    return (
        doc_id,
        *counts,
        sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest(),
    )


def mask_texts(spark, *texts):
    return [
        row.text
        for row in mask_personal_data(make_corpus(spark, enumerate(texts))).collect()
    ]


def test_base_spans_match_reference_regexes(spark, sample, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)]
    texts += [
        row.text
        for row in queries.read_table(spark, sample.path, "documents").collect()
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f", "😀 x@y.z " * 700]))
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    assert sorted(spans_df.drop("spans").collect()) == [
        brute_force_pii_scan(*row) for row in rows
    ]


def test_detection_uses_checksums_and_context_keywords(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": "to <IBAN>.",
        "to GB83 WEST 1234 5698 7654 32.": None,
        "SSN: 078-05-1120": "SSN: <SSN>",
        "SSN: 000-05-1120": None,
        "part 078-05-1120": None,
        "call (202) 555-0142 now": "call <NATIONAL_PHONE> now",
        "recall (202) 555-0142 now": None,
    }
    assert mask_texts(spark, *cases) == [
        masked or text for text, masked in cases.items()
    ]

    rows = enumerate(["10.0.0.1", "host 10.0.0.1", "version 10.0.0.1"])
    results = find_personal_data(make_corpus(spark, rows)).collect()
    assert [row.personal_data[0].score for row in results] == [0.7, 1.0, 0.5]


def test_masking_merges_overlaps_and_preserves_other_text(spark):
    texts = [
        "😀a@1.2.3.4x\ufeff é +1 202 555 0142\ufeff",
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS,
    ]
    assert mask_texts(spark, *texts) == [
        "😀<EMAIL>\ufeff é <PHONE>\ufeff",
        "<EMAIL><EMAIL>",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "1 " * 300_000,
        "9" * 500_000,
        "a" * 500_000 + "@",
        "+1" + "-" * 300_000,
        "(" * 300_000,
    ]
    texts = [*runs, "x@" + "a." * 200_000 + "b", "é x@y.z " * 40_000]
    assert mask_texts(spark, *texts) == [*runs, "<EMAIL>", "é <EMAIL> " * 40_000]


def test_preserves_rows_and_columns_without_python_udfs_or_shuffles(spark, capsys):
    documents_df = with_conflicting_columns(
        make_corpus(spark, [(None, "a@b.c")] * 2), "personal_data", "start"
    )
    results_df = find_personal_data(documents_df)
    assert (
        results_df.collect()
        == [(None, "a@b.c", "mine", "mine", [("email", 0, 5, 0.9)], "mine")] * 2
    )
    assert find_personal_data(make_corpus(spark, [])).collect() == []
    mask_personal_data(results_df).explain(extended=True)
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
