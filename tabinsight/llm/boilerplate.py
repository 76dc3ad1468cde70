"""Line deduplication by per-host frequency: lines that appear on too many of a host's pages are boilerplate.

Counting shuffles only hashes, keyed by host and line, so one large host costs no more than many small ones. Page
text is edited without a shuffle as long as the per-host line lists are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.corpus import apply_text_edits
from tabinsight.llm.expressions import let, text_or_empty
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint

BOILERPLATE_RATIO = 0.02

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Return null if there is no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def find_boilerplate_lines(
    pages: DataFrame, host: Column | str, ratio: float = BOILERPLATE_RATIO
) -> DataFrame:
    """Return the boilerplate lines of each host.

    The columns are ``site`` (a struct wrapping the host), ``line_hash``, ``pages`` (pages containing the line) and
    ``site_pages``. Each host yields fewer rows than ``1 / ratio`` times its average number of lines per page.
    """
    line_hashes = F.array_distinct(
        F.filter(F.transform(F.split(text_or_empty(), "\n"), _line_hash), F.isnotnull)
    )
    # Add a null sentinel to every page so that the same aggregation also counts pages per host.
    line_hash = F.explode(
        F.concat(line_hashes, F.array(F.lit(None).cast("bigint")))
    ).alias("line_hash")
    hashed_pages = pages.select(
        _site_key(host).alias("site"), F.xxhash64(text_or_empty()).alias("page"), "text"
    )
    page_lines = hashed_pages.select("site", "page", line_hash).distinct()
    line_counts = page_lines.groupBy("site", "line_hash").agg(
        F.count("*").alias("pages")
    )
    line_counts = checkpoint(line_counts.filter(F.col("pages") > 1))
    site_totals = line_counts.filter(F.isnull("line_hash")).select(
        "site", F.col("pages").alias("site_pages")
    )
    repeated_lines = LookupTable(site_totals, ["site"]).attach(
        line_counts.filter(F.isnotnull("line_hash"))
    )
    return repeated_lines.filter(F.col("pages") / F.col("site_pages") > ratio)


def drop_boilerplate(
    pages: DataFrame, host: Column | str, ratio: float = BOILERPLATE_RATIO
) -> DataFrame:
    """Remove lines from ``text`` that recur on more than ``ratio`` of the host's pages, keeping every row.

    The same threshold applies to hosts of all sizes, and a line exactly at the threshold is kept. Lines are trimmed
    before comparison; blank lines are always kept. Identical texts on a host count as one page, so duplicate rows and
    mirrored articles do not become boilerplate. Rows with a null host are grouped together. Null text stays null,
    pages containing only boilerplate become empty, and long pages are processed in full. Other columns pass through;
    ``n_chars`` is updated to match the text. Empty input returns no rows.
    """
    hashes_by_site = (
        find_boilerplate_lines(pages, host, ratio)
        .groupBy("site")
        .agg(F.collect_list("line_hash"))
    )
    return apply_text_edits(
        pages, _site_key(host), hashes_by_site, _remove_lines, per_group=True
    )


def _site_key(host: Column | str) -> Column:
    # Wrap the host to get a null-safe join key: structs containing null compare equal.
    return F.named_struct(F.lit("host"), host)


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _remove_lines(hashes: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        matching_hashes = F.sort_array(
            F.array_intersect(hashes, F.transform(lines, _line_hash))
        )
        return let(
            matching_hashes,
            lambda matches: F.filter(
                lines, lambda line: ~_sorted_array_contains(matches, _line_hash(line))
            ),
        )

    return F.array_join(let(F.split("text", "\n"), filter_lines), "\n")


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, avoiding quadratic cost on pages with many boilerplate lines."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
        return F.coalesce(
            F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target,
            F.lit(False),
        )

    return (F.size(sorted_array) > 0) & let(value, binary_search)
