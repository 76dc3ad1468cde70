"""Test per-host boilerplate removal against hand-written cases and a SQL reference."""

import duckdb
import pytest

from tabinsight.llm import queries, sql
from tabinsight.llm.boilerplate import drop_boilerplate, extract_host
from tabinsight.operators import lookup
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import documents, prose, collect_texts, with_edge_case_rows
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    "broadcast_rows", [lookup.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_boilerplate_is_detected_per_host(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    pages = [
        ("a", "Menu\nhalf\n\none\nMenu", "half\n\none"),
        ("a", " Menu\r\nhalf\n\ntwo", "half\n\ntwo"),
        ("a", "Menu", ""),
        ("a", None, None),
        ("b", "Menu\nthree", "Menu\nthree"),
        *[("b", "mirrored", "mirrored")] * 9,
        (None, "Footer\nfour", "four"),
        (None, "five\nFooter\n", "five\n"),
    ]
    df = documents(
        spark, [(i, text, "en", host) for i, (host, text, _) in enumerate(pages)]
    )
    expected = sorted(
        ((i, cleaned_text) for i, (*_, cleaned_text) in enumerate(pages)), key=repr
    )
    assert collect_texts(drop_boilerplate(df, "source", ratio=0.5), df) == expected


def test_edge_case_rows_are_unchanged(spark):
    rows = with_edge_case_rows([prose(seed) for seed in range(5)])
    df = documents(spark, rows)
    assert collect_texts(drop_boilerplate(df, "source"), df) == sorted(rows, key=repr)


def test_ratio_threshold_applies_regardless_of_host_size(spark):
    sizes = {"small": 4, "at the ratio": 100, "large": 99}
    rows = [
        (i, "Menu\n" * (i < 2) + f"page {i}", "en", host)
        for host, size in sizes.items()
        for i in range(size)
    ]
    with_menu_df = drop_boilerplate(documents(spark, rows), "source").where(
        "text LIKE 'Menu%'"
    )
    assert_rows(with_menu_df.select("source"), [("at the ratio",)] * 2)


def test_handles_pages_with_many_shared_lines(spark):
    def make_lines(page):
        return [
            f"own {page} {i}" if i % 1_000 == 0 else f"shared {i}"
            for i in range(100_000)
        ]

    actual = drop_boilerplate(
        documents(spark, [(page, "\n".join(make_lines(page))) for page in range(2)]),
        "source",
    )
    assert_rows(
        actual.select("doc_id", "text"),
        [(page, "\n".join(make_lines(page)[::1_000])) for page in range(2)],
    )


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTP://me@WWW.Example.com:80/a?b": "www.example.com",
        "//[::1]:8/": "[::1]",
        "a/b": None,
        None: None,
    }
    assert_rows(
        create_literal_df(spark, zip(hosts), "url string").select(
            "url", extract_host("url")
        ),
        hosts.items(),
    )


def test_stored_documents_match_sql_reference(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
        expected = conn.sql(sql.DOCUMENTS_WITHOUT_BOILERPLATE).fetchall()
    assert sum(row[-1] for row in expected) > 100
    assert_rows(queries.documents_without_boilerplate(spark, medium_dir), expected)


def test_removes_host_boilerplate_from_stored_pages(spark, medium_dir):
    pages = queries.page_text_without_boilerplate(spark, medium_dir).toPandas()
    unique_pages = pages.drop_duplicates(["host", "text"])
    lines = (
        unique_pages.assign(text=unique_pages.text.str.split("\n"))
        .explode("text")
        .drop_duplicates()
    )
    assert (
        pages.page_id.is_unique
        and (pages.text != "").all()
        and lines.groupby(["host", "text"]).size().max() < 3
    )
