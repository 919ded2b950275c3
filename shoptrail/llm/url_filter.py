"""URL filtering with allowlists and blocklists of hosts and path prefixes."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
    zip_with,
)

from shoptrail.llm import arrays
from shoptrail.llm.digest_array import MAX_BYTES, DigestArray, BroadcastTooLargeError
from shoptrail.llm.groups import apply_salted_lookup
from shoptrail.llm.tasks import ship_package
from shoptrail.operators.lookups import look_up
from shoptrail.storage.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlFilter:
    """Matches URLs against a digest array of rules keyed by host and path, e.g. `example.com/de/`.

    `shapes` maps each host label count in the rules to its path prefix lengths. A URL is looked
    up once per shape that it is long enough for, without a shuffle. If the rules are too large
    to broadcast, they stay in a DataFrame and the same lookup keys are joined to it.
    """

    rules: DigestArray | DataFrame
    shapes: Mapping[int, Sequence[int]]

    @classmethod
    def build(cls, rules: DataFrame, max_bytes: int = MAX_BYTES) -> UrlFilter:
        """Index a rules table with columns `host`, `path` and `verdict` (`allow` or `block`).

        A null path is treated as empty and matches all paths. For rules with the same host and
        path, `block` takes precedence. Invalid rules are ignored: those with a missing host, an
        unknown verdict, a slash in the host, or a non-empty path without a leading slash.
        """
        valid_rules = rules.select(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        ).where(
            col("host").rlike(r"\A[^/]+\z")
            & col("path").rlike(r"\A(/|\z)")
            & col("verdict").isin(ALLOW, BLOCK)
        )
        entries = valid_rules.groupBy(concat("host", "path").alias("key")).agg(
            F.max(col("verdict") == BLOCK).alias("flag")
        )
        try:
            rule_lookup = DigestArray.build(entries, max_bytes)
        except BroadcastTooLargeError:
            rule_lookup = materialize(entries)

        shapes = defaultdict(list)
        shape_columns = size(split("host", r"\.")), length("path")
        for num_labels, path_length in sorted(
            valid_rules.select(*shape_columns).distinct().collect()
        ):
            shapes[num_labels].append(path_length)
        return cls(rule_lookup, dict(shapes))

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add or overwrite the `host`, `path`, `rule` and `verdict` columns for each `url`.

        The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the
        path follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule
        matches its host and all subdomains when its path is a prefix of the URL's path. The
        longest match wins, with ties broken by the longer host. If none matches, `rule` is null
        and the verdict is `default`. Rows are evaluated independently, so duplicates are kept.
        """
        url = coalesce("url", lit(""))
        host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
        path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)

        def add_verdict_columns(df: DataFrame, match: Column) -> DataFrame:
            rule = match["rule"]
            verdict = (
                when(rule.isNull(), default)
                .when(match["blocks"], BLOCK)
                .otherwise(ALLOW)
            )
            return df.withColumns(
                {"host": host, "path": path, "rule": rule, "verdict": verdict}
            )

        if isinstance(self.rules, DataFrame):
            join_key = struct(host.alias("host"), path.alias("path"))
            return apply_salted_lookup(
                pages,
                join_key,
                self._joined_rules(pages.select(join_key)),
                add_verdict_columns,
            )

        @arrow_udf("struct<rule: string, blocks: boolean>")
        def find_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return self._longest_rule(hosts, paths)

        ship_package(pages.sparkSession)
        return add_verdict_columns(pages, find_longest_rule(host, path))

    def _joined_rules(self, url_keys: DataFrame) -> DataFrame:
        """Return each matched (host, path) struct as `key`, with its longest rule as `value`."""
        host = col("place.host")
        path = col("place.path")

        def build_lookup_key(num_labels: Column, prefix_length: Column) -> Column:
            is_eligible = (size(split(host, r"\.")) >= num_labels) & (
                length(path) >= prefix_length
            )
            domain = call_function("substring_index", host, lit("."), -num_labels)
            return when(is_eligible, concat(domain, left(path, prefix_length)))

        shapes = [
            (num_labels, n)
            for num_labels, lengths in sorted(self.shapes.items())
            for n in lengths
        ]
        shape_arrays = (
            lit([shape[i] for shape in shapes]).cast("array<int>") for i in (0, 1)
        )
        keys = posexplode(
            array_compact(zip_with(*shape_arrays, build_lookup_key))
        ).alias("depth", "key")
        rule = struct(col("key").alias("rule"), col("flag").alias("blocks"))
        longest_match = max_by(rule, struct(length("key"), "depth")).alias("value")
        with Scratch(url_keys.sparkSession) as scratch:
            probes = scratch.keep(url_keys.toDF("place").distinct()).select(
                "place", keys
            )
            matches = look_up(probes, self.rules, "key", spread="place")
            return materialize(
                matches.groupBy("place").agg(longest_match).toDF("key", "value")
            )

    def _longest_rule(self, hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        hosts = hosts.cast(pa.string())
        paths = paths.cast(pa.string())
        host_labels = pc.split_pattern(hosts, ".")
        label_offsets = host_labels.offsets.to_numpy()
        path_lengths = pc.utf8_length(paths).to_numpy()
        best_rules = np.full(len(hosts), None)
        best_lengths = np.zeros(len(hosts), np.int64)
        is_blocked = np.zeros(len(hosts), bool)

        for num_labels, prefix_lengths in sorted(self.shapes.items()):
            candidate_rows = np.flatnonzero(np.diff(label_offsets) >= num_labels)
            suffix_indices = label_offsets[candidate_rows + 1, None] + np.arange(
                -num_labels, 0
            )
            domains = pc.binary_join_element_wise(
                *map(host_labels.values.take, suffix_indices.T), "."
            )
            for prefix_length in prefix_lengths:
                eligible = np.flatnonzero(path_lengths[candidate_rows] >= prefix_length)
                prefixes = pc.utf8_slice_codeunits(
                    paths.take(candidate_rows[eligible]), 0, prefix_length
                )
                keys = pc.binary_join_element_wise(domains.take(eligible), prefixes, "")
                match_indices, flags = self.rules.look_up(keys)
                keys = keys.take(match_indices)
                rows = candidate_rows[eligible[match_indices]]
                key_lengths = pc.utf8_length(keys).to_numpy()
                is_best = key_lengths >= best_lengths[rows]
                best_rules[rows[is_best]] = keys.to_numpy(zero_copy_only=False)[is_best]
                best_lengths[rows[is_best]], is_blocked[rows[is_best]] = (
                    key_lengths[is_best],
                    flags[is_best],
                )
        return arrays.struct_array(
            rule=pa.array(best_rules, pa.string()), blocks=is_blocked
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
