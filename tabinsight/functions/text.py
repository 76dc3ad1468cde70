"""Column expressions for scraped text: trimming, price extraction, list parsing and name normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including the no-break spaces and ASCII separators that Spark's trim does not remove.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_POUND_AMOUNT = r"£([0-9]+(?:,[0-9]{3})*+(?:\.[0-9]+)?)"
# A comma between two digits belongs to a chemical name such as "1,4-dioxane".
_ITEM_SEPARATOR = r"[;•]|,(?:(?![0-9])|(?<![0-9],))"
_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
]


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_or_default(text: Column | str, default: str) -> Column:
    """Return the trimmed text, or ``default`` if it is null. Empty strings are preserved."""
    return F.coalesce(strip(text), F.lit(default))


def format_range(low: Column | str, high: Column | str, default: str) -> Column:
    """Format two bounds as ``low - high`` without trimming them, or return ``default`` if either is null."""
    return F.coalesce(F.concat(low, F.lit(" - "), high), F.lit(default))


def extract_pound_amounts(text: Column | str) -> Column:
    """Extract all amounts such as ``£48`` or ``£1,250.00`` as an array of doubles."""
    amounts = F.regexp_extract_all(text, F.lit(_POUND_AMOUNT), 1)
    return F.transform(
        amounts, lambda amount: F.replace(amount, F.lit(",")).cast("double")
    )


def clean_item(item: Column | str) -> Column:
    """Lowercase a list item, collapse whitespace and strip leading and trailing footnote marks."""
    collapsed = F.regexp_replace(item, f"[{WHITE_SPACE}]+", " ")
    return F.lower(F.btrim(collapsed, F.lit(" .*")))


def parse_list_items(text: Column | str) -> Column:
    """Split a free-text list into cleaned, deduplicated items, in order of first occurrence."""
    items = F.transform(F.split(text, _ITEM_SEPARATOR), clean_item)
    return F.array_distinct(F.array_remove(items, ""))


def normalise_text(text: Column | str) -> Column:
    """Normalise text to lowercase words without accents or punctuation, for name matching."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
    )
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), "".join(_ACCENTED), base_letters), r"\p{M}", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
