"""Tests that every query with a reference SQL implementation returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tabinsight.queries import QUERIES
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            import_module(query.__module__.replace(".queries", ".sql")),
            name.upper(),
            None,
        )
    )
}


@pytest.fixture(scope="module", params=SQL_BY_QUERY)
def comparisons(request, spark, medium_dir, odd_dir, empty_dir):
    """Compare one query with its reference SQL and return a future per dataset.

    The comparisons run concurrently because each one leaves most cores idle.
    """

    def compare(data_dir):
        assert_matches_sql(
            QUERIES[request.param](spark, data_dir),
            SQL_BY_QUERY[request.param],
            data_dir,
        )

    data_dirs = {"sample": medium_dir, "odd": odd_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
