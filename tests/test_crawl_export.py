"""Tests for exporting the crawl list as one CSV file per retailer, using synthetic pages."""

from itertools import accumulate
from pathlib import Path

from tabinsight.plans.perfume import jobs, queries
from tabinsight.sources.schemas import TABLE_SCHEMAS
from tabinsight.sources.tables import create_literal_df
from tests.support.compare import assert_rows
from tests.support.tables import day, make_layout_a_page, make_layout_b_page, read_rows
from tests.test_large_csv import to_reference_csv_bytes

HEADERS = {
    "perfumes.csv": ("product_name", "ingredients", "price"),
    "perfumes_data.csv": (
        "product_name",
        "product_description",
        "price",
        "ingredients",
    ),
}


def expected_csv_records(records_by_file):
    for name, records in records_by_file.items():
        offsets = accumulate(
            len(to_reference_csv_bytes([row])) for row in [HEADERS[name], *records]
        )
        for record_no, (offset, record) in enumerate(zip(offsets, records), start=1):
            yield name, record_no, offset, *map(
                dict(zip(HEADERS[name], record)).get, HEADERS["perfumes_data.csv"]
            )


def test_export_follows_crawl_list_order_and_overwrites_on_rerun(
    spark, output, any_lookups
):
    fetches = [
        (
            1,
            "rose",
            "a",
            day(2),
            200,
            make_layout_a_page('Rosé, "No. 1"', "£9", "Aqua,\r\nLinalool"),
        ),
        (2, "rose", "a", day(1), 200, make_layout_a_page("Older", "£1", "Aqua")),
        (3, "rose", "a", day(3), 503, "busy"),
        (
            4,
            "moved",
            "b",
            day(1),
            200,
            make_layout_b_page("Noor", "", " £1", "£2 ", "Aqua"),
        ),
        (5, "blank", "a", day(1), 200, None),
        (6, "gone", "a", day(1), 404, None),
        (7, "unlisted", "a", day(1), 200, make_layout_a_page("Unlisted", "£1", "Aqua")),
    ]
    pages_df = create_literal_df(spark, fetches, TABLE_SCHEMAS["product_pages"])
    urls = {40: "rose", 9: "rose", 10: "blank", 11: "gone", 12: "Rose", 13: "moved"}
    entries_df = create_literal_df(
        spark,
        [(entry_id, url, "a") for entry_id, url in urls.items()],
        TABLE_SCHEMAS["crawl_list"],
    )
    rose = ('Rosé, "No. 1"', "Aqua,\r\nLinalool", "£9")
    blank = (
        "Product name not found",
        "Ingredients section not found.",
        "Price not found",
    )

    def assert_exported(crawl_list_df, records_by_file):
        assert_rows(
            jobs.export_crawl_list(crawl_list_df, pages_df, output),
            expected_csv_records(records_by_file),
        )
        for name, records in records_by_file.items():
            assert Path(output.path(name)).read_bytes() == to_reference_csv_bytes(
                [HEADERS[name], *records]
            )

    assert_exported(
        entries_df,
        dict(zip(HEADERS, [[rose, blank, rose], [("Noor", "", " £1 - £2 ", "Aqua")]])),
    )
    assert_rows(
        spark.read.parquet(output.path("unanswered_entries")).select("entry_id"),
        [(11,), (12,)],
    )
    assert_exported(
        entries_df.filter("entry_id = 10"), dict(zip(HEADERS, [[blank], []]))
    )


def test_export_uses_same_fetch_as_catalogue_for_each_entry(spark, medium_dir):
    fetch_id_by_url = {
        row.url: row.fetch_id
        for row in queries.product_catalog_merge(spark, medium_dir).collect()
    }
    entries = sorted(
        read_rows(medium_dir, "crawl_list"), key=lambda entry: entry["entry_id"]
    )
    fetch_ids = [fetch_id_by_url.get(entry["url"]) for entry in entries]
    records_by_file = {}
    for name, extract in zip(
        HEADERS, [queries.extract_products_a, queries.extract_products_b]
    ):
        products = {
            row.fetch_id: row[1:] for row in extract(spark, medium_dir).collect()
        }
        records_by_file[name] = [
            products[fetch_id] for fetch_id in fetch_ids if fetch_id in products
        ]
    assert_rows(
        queries.crawl_list_csv_export(spark, medium_dir),
        expected_csv_records(records_by_file),
    )
