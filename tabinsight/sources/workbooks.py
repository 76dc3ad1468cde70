"""Parse uploaded .xlsx workbooks into typed rows.

Spark has no Excel data source, so tasks unzip each file and extract the required columns by header. Sheets are
parsed while decompressing, so a task holds only the compressed file, its shared strings and one batch of rows.
"""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import IO
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.sources.schemas import Field, columns_ddl
from tabinsight.sources.uploads import (
    UnusableFileError,
    find_header_positions,
    unpack_files,
)

_Cell = str | bool | int | float | None

# Exceptions raised by zipfile and ElementTree for corrupt, encrypted or non-.xlsx files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(
    uploads: DataFrame, fields: Sequence[Field], keep_header: bool = False
) -> DataFrame:
    """Parse each non-empty row of each upload's first sheet into ``sheet_row`` and the typed ``fields``.

    Row 1 must contain every header, in any order. Blank cells, error cells and type mismatches
    become null. ``keep_header`` retains row 1, with null fields, so that a valid file with no data
    rows still appears in the output.
    """
    parsed = unpack_files(
        uploads, partial(read_workbook, fields=fields), sheet_schema(fields)
    )
    return parsed if keep_header else parsed.filter(~F.col("sheet_row").eqNullSafe(1))


def sheet_schema(fields: Sequence[Field]) -> str:
    """Return the DDL schema of the columns that parsing a sheet adds to the upload's columns."""
    return f"sheet_row int, {columns_ddl(fields)}"


def read_workbook(content: bytes, fields: Sequence[Field]) -> Iterator[tuple]:
    """Yield the row number and field values for the header row (all null) and each non-empty data row."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _iter_non_empty_rows(archive)
            row_number, headers = next(rows, (1, {}))
            positions = find_header_positions(
                headers.items() if row_number == 1 else [],
                [field.header for field in fields],
            )
            column_specs = [
                (position, field.type) for position, field in zip(positions, fields)
            ]
            yield 1, *[None] * len(fields)
            for row_number, cells in rows:
                yield row_number, *[
                    _coerce_cell(cells.get(position), sql_type)
                    for position, sql_type in column_specs
                ]
    except _CORRUPT_FILE_ERRORS as error:
        raise UnusableFileError(f"unreadable workbook: {error}") from error


class _SharedStrings:
    """A workbook's shared string table, stored in one buffer to avoid a Python object per string."""

    def __init__(self, texts: Iterable[str]):
        self._bytes = bytearray()
        self._bounds = array("q", [0])
        for text in texts:
            self._bytes += text.encode()
            self._bounds.append(len(self._bytes))

    def __getitem__(self, number: int) -> str:
        return self._bytes[self._bounds[number] : self._bounds[number + 1]].decode()


def _iter_child_elements(
    xml_file: IO[bytes], parent_name: str, child_name: str
) -> Iterator[ElementTree.Element]:
    """Yield matching child elements, removing each from the tree after use to bound memory usage."""
    parent, child_tag = None, None
    for event, element in ElementTree.iterparse(xml_file, ("start", "end")):
        if element.tag == child_tag and event == "end":
            yield element
            parent.clear()
        elif child_tag is None and element.tag.rpartition("}")[2] == parent_name:
            parent = element
            child_tag = element.tag.removesuffix(parent_name) + child_name


def _coerce_cell(cell: _Cell, sql_type: str) -> _Cell:
    """Coerce a cell value to ``sql_type``, or return None if it is incompatible."""
    if isinstance(cell, (str, bool)):
        return (
            cell
            if sql_type == ("string" if isinstance(cell, str) else "boolean")
            else None
        )
    if cell is not None and sql_type == "double":
        return float(cell)
    if (
        cell is not None
        and sql_type == "bigint"
        and cell == int(cell)
        and -(2**63) <= cell < 2**63
    ):
        return int(cell)
    return None


def _iter_non_empty_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, _Cell]]]:
    """Yield the row number and cells by column for each non-empty row of the first sheet. Error cells are None."""
    sheet_path, shared_strings = _locate_first_sheet(archive)
    row_number = 0
    for row in _iter_child_elements(archive.open(sheet_path), "sheetData", "row"):
        namespace = row.tag.removesuffix("row")
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 2**31:
            raise ValueError(f"row number {row_number}")
        cells, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if cell.get("t") == "inlineStr":
                if (item := cell.find(f"{namespace}is")) is not None:
                    cells[column] = _extract_rich_text(item)
            elif text := cell.findtext(f"{namespace}v"):
                cells[column] = _parse_cell_value(
                    cell.get("t", "n"), text, shared_strings
                )
        if cells:
            yield row_number, cells


def _parse_cell_value(
    cell_type: str, text: str, shared_strings: _SharedStrings
) -> _Cell:
    if cell_type == "n":
        try:
            number = float(text)
        except ValueError:
            return None
        if not math.isfinite(number):
            return None
        return int(text) if text.lstrip("-").isdigit() else number
    if cell_type == "s":
        return shared_strings[int(text)]
    if cell_type == "b":
        return text in ("1", "true")
    return text if cell_type == "str" else None


def _locate_first_sheet(archive: zipfile.ZipFile) -> tuple[str, _SharedStrings]:
    """Return the first sheet's path within the archive and the workbook's shared strings."""
    paths_by_id, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_id[relationship.get("Id")] = member_path
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = map(
                _extract_rich_text,
                _iter_child_elements(archive.open(member_path), "sst", "si"),
            )
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    relationship_ids = [
        value for name, value in sheets[0].items() if name.endswith("}id")
    ]
    return paths_by_id[relationship_ids[0]], _SharedStrings(shared_strings)


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    parts = [
        part
        for child in item
        for part in (child if child.tag.endswith("}r") else [child])
    ]
    return "".join(part.text or "" for part in parts if part.tag.endswith("}t"))


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for ``A7``, 27 for ``AA7``, or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
