"""Builders for small test tables and uploaded files. All data, including malformed values, is synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tabinsight.sources.schemas import SESSION_FIELDS, TABLE_SCHEMAS

NAN = float("nan")
SESSION_HEADERS = [field.header for field in SESSION_FIELDS]
SESSION_CELLS = [
    2,
    30.5,
    0,
    0,
    7,
    210.25,
    0.01,
    0.04,
    12.5,
    0,
    "Nov",
    1,
    2,
    3,
    4,
    "New_Visitor",
    False,
    True,
]
ERROR_CELL = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "entries": pa.list_(
        pa.struct([("feature", pa.string()), ("amount", pa.float64())])
    ),
}


def day(offset):
    return datetime(2025, 3, 1, 23, 30) + timedelta(days=offset)


def write_rows(path, table, rows):
    """Write rows (tuples in column order) to Parquet using the table's declared schema."""
    columns = (
        TABLE_SCHEMAS[table]
        .replace("array<struct<feature: string, amount: double>>", "entries")
        .split(",")
    )
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, columns)]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def edge_case_sessions(count=240):
    """Generate sessions with nulls, NaNs, ties, inconsistent spellings, and constant and all-null columns.

    The visitor key is skewed: one visitor accounts for a third of the rows.
    """
    rng = random.Random(1)

    def maybe_corrupt(valid_value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else valid_value

    rows = []
    for i in range(count):
        page_metrics = []
        for _ in range(3):
            page_metrics += [
                maybe_corrupt(rng.randrange(4), None),
                maybe_corrupt(rng.choice([0.0, 0.0, 25.0, 50.0, 81.5]), None, NAN, -1),
            ]
        page_value = rng.choice([0.0, 0.0, 0.0, 40 * rng.random()])
        rows.append(
            (
                1000 - 3 * i,
                7 if i % 3 == 0 else maybe_corrupt(rng.randrange(100, 160), None),
                maybe_corrupt(day(rng.randrange(4)), None),
                day(5),
                *page_metrics,
                maybe_corrupt(1e5 + rng.randrange(8) / 4, None, NAN),
                maybe_corrupt(rng.choice([0.2, rng.random() / 5]), None, NAN),
                maybe_corrupt(page_value, None, NAN),
                0.1,
                rng.choice(
                    ["Feb", "June", "Nov", "Dec", "Jun", "Dec ", "nov", "", None]
                ),
                rng.randrange(3),
                None,
                1 if i < 3 else None,
                maybe_corrupt(rng.choice([1, 1, 2, 3, 400]), None, 9),
                rng.choice(
                    [
                        "Returning_Visitor",
                        "Returning_Visitor",
                        "New_Visitor",
                        "new_visitor",
                        "Él",
                        None,
                    ]
                ),
                maybe_corrupt(rng.random() < 0.3, None),
                maybe_corrupt(rng.random() < (0.7 if page_value else 0.1), None),
            )
        )
    return rows


def edge_case_salaries(count=163):
    """Generate salaries with nulls, zeros, outliers, many ties and levels that differ only in case or whitespace."""
    rng = random.Random(2)
    rows = []
    for i in range(count):
        level = rng.randrange(4)
        base_salary = rng.choice(
            [100_000, 40_000 + 20_000 * level + 1_000 * rng.randrange(60)]
        )
        experience = rng.choice(
            [["Entry", "Mid", "Senior", "Executive"][level]] * 9
            + ["senior", "Mid ", None]
        )
        expertise = rng.choice(
            [["Junior", "Intermediate", "Expert", "Director"][level]] * 6
            + ["Expert", "", None]
        )
        salary = rng.choice([base_salary] * 12 + [0, 100 * base_salary, None])
        salary_in_usd = base_salary if i % 19 else None
        year = rng.choice([2023, 2024, 2024, None])
        rows.append(
            (
                5000 - 7 * i,
                'A, "b"\n',
                experience,
                expertise,
                salary,
                "USD",
                salary_in_usd,
                year,
            )
        )
    return rows


def edge_case_requests():
    entries = [
        None,
        [],
        [("page_values", 50.0), ("weekend", 1.0), ("month_name_Dec ", 1.0)],
        [("page_values", NAN), ("page_values", 3.0)],
        [("page_values", 3.0), ("page_values", None)],
        [("Page_Values", NAN), (None, 4.0), ("visitor_type", 1.0)],
        [("administrative_duration", -1.0)],
        [("administrative", -1.0)],
        [("exit_rates", float("inf"))],
        [("exit_rates", NAN)],
    ]
    rows = [(i, day(i), features) for i, features in enumerate(entries)]
    return rows + rows[1:4]


def edge_case_tables():
    statuses = [
        ("u1", 0, 404),
        ("u1", 1, 200),
        ("u2", 2, 500),
        ("u2", 2, None),
        ("u2", 1, 403),
        ("U3", 0, 200),
    ]
    statuses += [("u4", 0, 203), ("u5", 0, 404)]
    return {
        "shop_sessions": edge_case_sessions(),
        "salary_records": edge_case_salaries(),
        "new_visits": edge_case_requests(),
        "product_pages": [
            (i, url, "a", day(offset), status, None)
            for i, (url, offset, status) in enumerate(statuses)
        ],
        "crawl_list": [
            (i, url, "b") for i, url in enumerate(["u2", "u1", "u3", "u2", "u4"])
        ],
    }


def make_workbook(rows, shared=False, decoy=False):
    """Build an .xlsx file with ``rows`` in its first sheet. With ``decoy``, ``sheet1.xml`` holds a different sheet."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address, value):
        if value is None:
            return f'<c r="{address}"/>' if shared else ""
        if value is ERROR_CELL:
            return f'<c r="{address}" t="e"><v>#DIV/0!</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(
            f"<r><t>{escape(part)}</t></r>" for part in (value[:1], value[1:])
        )
        shared_strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    body = "".join(
        f'<row r="{row_no}">'
        + "".join(render_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(row))
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )
    first, second = ("sheet2", "sheet1") if decoy else ("sheet1", "sheet2")
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Data" r:id="one"/><sheet name="Draft" r:id="two"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="two" Type="{rels_ns}/worksheet" Target="worksheets/{second}.xml"/>'
        f'<Relationship Id="one" Type="{rels_ns}/worksheet" Target="/xl/worksheets/{first}.xml"/>'
        f'<Relationship Id="texts" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        f"xl/worksheets/{first}.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>',
        f"xl/worksheets/{second}.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_layout_a_page(name, price, ingredients):
    return (
        f'<h1 itemprop="name">{name}</h1><div class="price price_redesign" id="PDP_productPrice">{price}</div>'
        f'<div><h3 id="product_ingredients">Ingredients</h3></div><p>{ingredients}</p>'
    )


def make_layout_b_page(brand, scent, min_price, max_price, ingredients):
    return (
        f'<h2 class="mb-1 font-semibold"><a href="/b">{brand}</a></h2><h1 class="text-xl font-light">{scent}</h1>'
        f'<div class="flex text-red-500"><span data-test-id="product-price-discount-min">{min_price}</span>'
        f'<span data-test-id="product-price-discount-max">{max_price}</span></div>'
        f'<div data-test-id="accordion-Ingredients-content"><p>{ingredients}</p></div>'
    )
