"""Find regex matches and their positions using only Spark's built-in functions.

Each function operates on a single row, in time roughly linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), body)[0]


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array under `merge`, including the initial 0.

    Appending copies the array, so results are accumulated in small blocks.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, merge(element_at(acc, -1), value))

    def scan_in_blocks(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            initial = F.slice(element_at(blocks, -1), -1, 1)
            results = aggregate(
                F.slice(values, start, _BLOCK_SIZE), initial, append_result
            )
            return array_append(blocks, F.slice(results, 2, _BLOCK_SIZE))

        block_starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return flatten(aggregate(block_starts, array(array(lit(0))), append_block))

    return let(values, scan_in_blocks)


def find_matches(
    text: Column, pattern: str, context_chars: int, prefilter: str = ""
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match empty text.

    Each match is a struct of `start` and `end` (0-based code points, end exclusive), `value`, and
    up to `context_chars` characters `before` and `after` it, truncated at adjacent matches. A null
    text has no matches. `prefilter` must occur in every match; texts without it are skipped.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    right(gaps[i], lit(context_chars)).alias("before"),
                    left(gaps[i + 1], lit(context_chars)).alias("after"),
                ),
            )

        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(scan(lengths, lambda acc, length: acc + length), build_match_structs)

    def locate_if_matched(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(
        when(text.contains(prefilter), regexp_extract_all(text, lit(pattern), 0)),
        locate_if_matched,
    )


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span with a placeholder. Overlapping spans share the first one's placeholder.

    `spans` must have `start` and `end` offsets in code points and be sorted by `start`.
    """

    def rebuild_text(spans: Column, utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning the text before it.
        def slice_text(start: Column, end: Column) -> Column:
            code_units = utf32.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), code_units), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(prefix, placeholder(span)))

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(utf32), 2))
        return concat_ws("", transform(spans, build_segment), suffix)

    def replace_if_nonempty(spans: Column) -> Column:
        replaced = let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                scan(spans["end"], greatest),
                lambda max_ends: rebuild_text(spans, utf32, max_ends),
            ),
        )
        return when(size(spans) > 0, replaced).otherwise(text)

    return let(spans, replace_if_nonempty)
