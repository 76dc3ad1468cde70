"""Column expressions that operate on a single text in linear or near-linear time."""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it per element in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride on each pass avoids an array copy per element."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start`` and exclusive ``end`` in code points, and ``value``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.zip_with(ends, matches, to_span)

    def to_span(end: Column, match: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            match.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def trim_overlapping_spans(spans: Column) -> Column:
    """Sort spans, trim any overlap with earlier spans and drop empty ones. The first field must be ``start``."""

    def trim(ordered: Column, max_ends: Column) -> Column:
        def clamp_start(span: Column, index: Column) -> Column:
            return span.withField(
                "start", F.greatest(span.start, F.get(max_ends, index - 1))
            )

        trimmed = F.transform(ordered, clamp_start)
        return F.filter(trimmed, lambda span: span.start < span.end)

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered.end, F.greatest), partial(trim, ordered)
        ),
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices by code point without scanning the text."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        end = F.least(end, (F.length(utf32) / 4).cast("int"))
        sliced = F.substring(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")

    return let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: body(partial(slice_text, utf32)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of the text, from ``start`` to ``end`` in code points. Spans must be sorted and disjoint."""

    def rebuild_text(
        edits: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        parts = F.transform(
            edits,
            lambda span, i: F.concat(
                slice_text(F.get(edits, i - 1).end, span.start), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.try_element_at(edits, F.lit(-1)).end, F.length(text)),
        )

    return let(
        spans, lambda edits: with_text_slicer(text, partial(rebuild_text, edits))
    )
