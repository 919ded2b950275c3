from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.digest_array import (
    MAX_BYTES,
    DigestArray,
    BroadcastTooLargeError,
    find_keys,
)
from shoptrail.llm.queries import URL_RULES
from shoptrail.llm.url_filter import UrlFilter
from shoptrail.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns


def make_url_filter(spark, rules, **options):
    rules_df = create_local_df(spark, rules, "host string, path string, verdict string")
    return UrlFilter.build(rules_df, **options)


@pytest.fixture(params=[MAX_BYTES, 10], ids=["mapped", "joined"])
def judged(spark, request):
    def apply_rules(rules, urls, **options):
        pages_df = create_local_df(spark, enumerate(urls), "page_id bigint, url string")
        pages_df = with_conflicting_columns(pages_df, "host", "rule", "key", "place")
        verdicts_df = make_url_filter(spark, rules, max_bytes=request.param).judge(
            pages_df, **options
        )
        return (
            verdicts_df.orderBy("page_id")
            .select("host", "path", "rule", "verdict")
            .collect()
        )

    return apply_rules


def test_parses_urls_and_applies_longest_matching_rule(judged):
    long_path = "/en/" + "é" * 100_000
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://net/\n://org/fr/": ("net", "/\n://org/fr/", "net/", "block"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        f"://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(URL_RULES, [*cases, *cases]) == 2 * list(cases.values())


def test_large_rule_set_matches_brute_force(judged):
    rng = random.Random(0)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "bb", "é", "d", "e"], k=rng.randint(1, 5)))
        return host, "/" + "".join(rng.choices("xyü/", k=rng.randint(0, 5)))

    rules = {
        generate_host_path(): rng.choice(["allow", "block"]) for _ in range(40_000)
    }
    host_paths = [generate_host_path() for _ in range(400)]

    def get_expected_row(host, path):
        domains = [
            host.split(".", num_labels)[-1] for num_labels in range(host.count(".") + 1)
        ]
        matching_rules = rules.keys() & {
            (d, path[:n]) for d in domains for n in range(len(path) + 1)
        }
        longest_match = max(
            matching_rules, key=lambda rule: (len("".join(rule)), len(rule[0]))
        )
        return host, path, "".join(longest_match), rules[longest_match]

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert judged(rule_rows, urls) == [
        get_expected_row(*host_path) for host_path in host_paths
    ]


def test_handles_edge_case_rules_and_empty_tables(judged):
    rules = [("A.org", None, "allow"), ("a.org", "", "block")]
    rules += [(None, "/", "block"), ("b", "/", None)]
    assert judged(rules, ["x://a.org", "x://b/"]) == [
        ("a.org", "", "a.org", "block"),
        ("b", "/", None, "allow"),
    ]
    assert judged([], ["x://b/"], default="block") == [("b", "/", None, "block")]
    assert judged(rules, []) == []


def test_broadcasts_rules_only_within_size_limit(spark):
    assert isinstance(make_url_filter(spark, URL_RULES).rules, DigestArray)
    entries_df = make_url_filter(spark, URL_RULES, max_bytes=10).rules
    with pytest.raises(BroadcastTooLargeError, match="bytes"):
        DigestArray.build(entries_df, max_bytes=10)


def test_resolves_hash_collisions_by_comparing_keys():
    stored_keys = pa.array(["p", "q", "r", "s"])
    lookup_keys = pa.array(["r", "z", "p"])
    lookup_indices, entry_indices = find_keys(
        np.array([1, 5, 5, 5]), stored_keys, np.array([5, 5, 1]), lookup_keys
    )
    assert (lookup_indices.tolist(), entry_indices.tolist()) == ([0, 2], [2, 0])
