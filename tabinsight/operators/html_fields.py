"""Extract text fields from stored HTML pages using declarative selectors.

Spark's ``xpath`` functions require well-formed XML, which real pages are not. Instead, each task tokenizes
each page once and evaluates all selectors against the result. Malformed markup never raises an error.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabinsight.runtime import repartition_small_input

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))                       # a comment
            | (script|style)(?![^\s/>]) {_ATTRIBUTES} >?     # code, up to its end tag
              (.*?) (?:</\1(?![^\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >           # a start or end tag
            | /?[a-z] .*+                                    # a tag cut off by the end of the page
            | [!?/][^>]*+ >?                                 # a declaration
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Python refuses to parse integers with thousands of digits.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_TAG_CACHE_SIZE = 4_096
# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(frozen=True)
class ElementSelector:
    """A selector for the first matching element of a page, in document order.

    ``attributes`` must match exactly; for ``class`` that means the same tokens in the same order,
    whereas ``has_class`` only requires one token to be present. ``inside`` restricts the search to the
    content of another selector's element, and ``after`` to everything after that element's start tag.
    """

    tag: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    has_class: str | None = None
    inside: ElementSelector | None = None
    after: ElementSelector | None = None

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Return whether an element's attributes match this selector."""
        has_class = (
            self.has_class is None or self.has_class in attributes["class"].split()
        )
        return has_class and self.attributes.items() <= attributes.items()


def extract_fields(
    pages_df: DataFrame,
    selectors: Mapping[str, ElementSelector],
    html_col: str = "html",
    prefix: str | None = None,
) -> DataFrame:
    """Replace ``html_col`` with one column per selector, holding the matched element's text or null.

    Text from all descendants is concatenated, with entities decoded and whitespace preserved. Comments and
    scripts are ignored. If a ``prefix`` column is given, only selectors whose names start with its value are
    evaluated for that page. Filter and select first: Spark cannot push filters or projections past this step.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache parsed attributes, since pages from one site repeat the same start tags.
        read_attributes = lru_cache(_TAG_CACHE_SIZE)(_read_attributes)
        for batch in batches:
            field_values = {name: [] for name in selectors}
            prefixes = batch.column(prefix).to_pylist() if prefix else repeat("")
            for source, name_prefix in zip(batch.column(html_col), prefixes):
                page = _ParsedPage(
                    (source.as_py() or b"").decode(errors="replace"), read_attributes
                )
                for name, selector in selectors.items():
                    field_values[name].append(
                        page.text(selector) if name.startswith(name_prefix) else None
                    )
            result = batch.drop_columns(html_col)
            columns = result.columns + [
                pa.array(column, pa.string()) for column in field_values.values()
            ]
            yield pa.record_batch(columns, names=[*result.schema.names, *selectors])

    new_fields = [StructField(name, StringType()) for name in selectors]
    binary_df = repartition_small_input(pages_df).withColumn(
        html_col, F.col(html_col).cast("binary")
    )
    return binary_df.mapInArrow(
        extract_partition,
        StructType(pages_df.drop(html_col).schema.fields + new_fields),
    )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _read_attributes(markup: str) -> dict[str, str]:
    attributes = {
        name.lower(): _decode_entities("".join(value))
        for name, *value in _ATTRIBUTE.findall(markup)
    }
    return {**attributes, "class": " ".join(attributes.get("class", "").split())}


class _ParsedPage:
    """A tokenized HTML page: indexed tags, the text between them, and the index at which each element ends."""

    def __init__(self, source: str, read_attributes: Callable[[str], dict[str, str]]):
        self._read_attributes = read_attributes
        parts = _MARKUP.split(source)
        self._texts = parts[0::5]
        self._attributes = parts[4::5]
        self._starts = defaultdict(list)
        self._ends = {}
        open_elements, open_count = [], defaultdict(int)
        for index, tag in enumerate(parts[3::5]):
            if tag is None:
                raw_text_tag, raw_text = parts[5 * index + 1 : 5 * index + 3]
                if raw_text_tag and raw_text_tag.lower() == "style":
                    self._texts[index + 1] = (
                        raw_text.replace("&", "&amp;") + self._texts[index + 1]
                    )
                continue
            tag = tag.lower()
            if tag[0] != "/":
                self._starts[tag].append(index)
                markup = self._attributes[index]
                if tag in _VOID_TAGS or (
                    markup.endswith("/") and _SELF_CLOSING.search(markup)
                ):
                    self._ends[index] = index
                else:
                    open_elements.append((tag, index))
                    open_count[tag] += 1
            elif open_count[closing_tag := tag[1:]]:
                # Unclosed elements are implicitly closed with their parent.
                while tag != closing_tag:
                    tag, start = open_elements.pop()
                    open_count[tag] -= 1
                    self._ends[start] = index

    def text(self, selector: ElementSelector) -> str | None:
        start = self._find(selector)
        return (
            None
            if start is None
            else "".join(
                map(_decode_entities, self._texts[start + 1 : self._end(start) + 1])
            )
        )

    def _end(self, start: int) -> int:
        return self._ends.get(start, len(self._attributes))

    def _find(self, selector: ElementSelector) -> int | None:
        parent_index = self._find(selector.inside) if selector.inside else -1
        after_index = self._find(selector.after) if selector.after else -1
        if parent_index is None or after_index is None:
            return None
        search_range = range(
            max(parent_index, after_index) + 1, self._end(parent_index)
        )
        for index in self._starts[selector.tag]:
            if index in search_range and selector.accepts(
                self._read_attributes(self._attributes[index])
            ):
                return index
        return None
