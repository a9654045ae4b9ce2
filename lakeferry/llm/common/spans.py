"""Locate, format and redact regex matches using only built-in Spark functions.

A *span* is a struct of ``start``, ``rank``, ``end`` and ``kind``. Positions are zero-based code
point offsets and the end is exclusive. ``rank`` is the index of the kind in its list of rules, so
spans sort by start and then by rule order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def locate(text: Column, regex: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of ``regex``, which must not match an empty string.

    Each match has ``start``, ``end``, ``value``, and up to ``context_chars`` characters ``before``
    and ``after`` it, excluding other matches. Spark can't return the positions of multiple matches,
    so they are computed as a prefix sum of match and gap lengths.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def add_positions(matches: Column) -> Column:
        match_structs = let(
            F.split(text, F.lit(regex)), lambda gaps: build_match_structs(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_positions)


def span(match: Column, kind: Column, rank: Column) -> Column:
    """Build a span from a struct with ``start`` and ``end`` fields."""
    return F.struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
    )


def listing(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must be sorted."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.array_join(
                F.slice(characters, prev_end + 1, current_span["start"] - prev_end), ""
            )
            return F.when(
                current_span["start"] >= prev_end, F.concat(gap, F.lit(placeholder))
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(F.transform(spans, lambda s: s["end"]), F.greatest)
    char_array = F.split(text, "")
    redacted = let(
        char_array,
        lambda characters: let(
            running_max_ends, lambda ends: build_redacted_text(characters, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of a non-empty array by stride doubling; appending is quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(exponents, values, scan_step)
