"""Tests that streaming jobs restarted with new input produce the same final results as the batch jobs."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from tabinsight.plans.perfume.catalogue import get_latest_products
from tabinsight.plans.purchase.queries import new_visit_alignment
from tabinsight.sources.tables import create_literal_df, read_table
from tabinsight.streaming import jobs, queries, sql
from tabinsight.streaming.arrivals import read_parquet_stream
from tabinsight.streaming.upserts import UpsertTable
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.tables import (
    SESSION_CELLS,
    SESSION_HEADERS,
    day,
    edge_case_sessions,
    make_layout_a_page,
    make_workbook,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the landing directory and returns a stream over that directory."""
    landing_dir = tmp_path / "landing"

    def write_and_stream(table_name, rows):
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )
        return read_parquet_stream(
            spark, str(landing_dir), table_name, files_per_batch=1
        )

    return write_and_stream


def test_upsert_handles_replayed_batches_compaction_and_partial_writes(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        ["key"],
        schema=StructType.fromDDL(schema),
        compact_after=2,
    )
    assert table.read().isEmpty()
    changes = [[("a", 0), ("b", 0)], [("a", 1)], [("c", 2)], [("b", None)], [("a", 4)]]
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(create_literal_df(spark, changes[batch_id], schema), batch_id)
    (tmp_path / "batch-000000000004-full" / "_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1), ("b", None), ("c", 2)])
    input_files = UpsertTable(spark, str(tmp_path), ["key"]).read().inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {
        "batch-000000000002-full",
        "batch-000000000003-changes",
    }


def test_crash_between_write_and_commit_does_not_double_count_sessions(
    deliver, output, odd_dir, monkeypatch
):
    sessions = edge_case_sessions()
    original_upsert = UpsertTable.upsert
    jobs.update_daily_efficiency(deliver("shop_sessions", sessions[:100]), output)

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        jobs.update_daily_efficiency(
            deliver("shop_sessions", sessions[100:200]), output
        )
    daily_df = jobs.update_daily_efficiency(
        deliver("shop_sessions", sessions[200:]), output
    )
    assert_matches_sql(daily_df, sql.STREAM_DAILY_EFFICIENCY, odd_dir)


def test_late_and_failed_fetches_do_not_overwrite_products(spark, deliver, output):
    def make_fetch(fetch_id, url, day_offset, status=200):
        return (
            fetch_id,
            url,
            "a",
            day(day_offset),
            status,
            make_layout_a_page(f"seen {fetch_id}", "£5", "Aqua"),
        )

    jobs.update_catalogue(
        deliver(
            "product_pages",
            [make_fetch(1, "u", 5), make_fetch(2, "v", 5), make_fetch(3, "w", 5, 404)],
        ),
        output,
    )
    second_batch = [
        make_fetch(4, "u", 1),
        make_fetch(5, "u", 9, None),
        make_fetch(6, "v", 5),
    ]
    products_df = jobs.update_catalogue(deliver("product_pages", second_batch), output)
    assert_rows(
        products_df.select("url", "product_name", "good_fetches"),
        [("u", "seen 1", 2), ("v", "seen 6", 2)],
    )
    assert_rows(
        spark.read.parquet(output.path("failed_fetches")).select("fetch_id"),
        [(3,), (5,)],
    )


def test_only_newer_valid_upload_replaces_file(spark, deliver, output):
    def make_upload(upload_id, file_name, day_offset, num_rows):
        return (
            upload_id,
            file_name,
            day(day_offset),
            (
                b""
                if num_rows is None
                else make_workbook([SESSION_HEADERS, *[SESSION_CELLS] * num_rows])
            ),
        )

    first_batch = [
        make_upload(i, name, 5, 2)
        for i, name in enumerate(["shorter", "emptied", "late", "broken"])
    ]
    assert (
        jobs.update_workbook_sessions(
            deliver("session_workbooks", first_batch), output
        ).count()
        == 8
    )
    second_batch = [make_upload(4, "shorter", 5, 1), make_upload(5, "emptied", 6, 0)]
    second_batch += [make_upload(6, "late", 1, 3), make_upload(7, "broken", 6, None)]
    sessions_df = jobs.update_workbook_sessions(
        deliver("session_workbooks", second_batch), output
    )
    expected = [
        ("shorter", 2, 4),
        ("late", 2, 2),
        ("late", 3, 2),
        ("broken", 2, 3),
        ("broken", 3, 3),
    ]
    assert_rows(sessions_df.select("file_name", "sheet_row", "upload_id"), expected)
    assert collect_sorted_rows(
        jobs.read_workbook_sessions(output)
    ) == collect_sorted_rows(sessions_df)
    assert_rows(
        spark.read.parquet(output.path("quarantine")).select("upload_id"), [(7,)]
    )


def test_replayed_catalogue_matches_batch_catalogue(spark, medium_dir):
    expected = collect_sorted_rows(
        get_latest_products(read_table(spark, medium_dir, "product_pages"))
    )
    assert_rows(queries.stream_catalog_upsert(spark, medium_dir), expected)
