"""Every query with an exact SQL equivalent matches its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import all_queries, duckdb_sql, names_with_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "generated": str(data_root / "sf0.01")}

    def compare_with_sql(name: str, tables: str) -> None:
        result_df = all_queries()[name](spark, data_dirs[tables])
        assert_matches_sql(result_df, data_dirs[tables], duckdb_sql(name))
        assert not result_df.isEmpty()

    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test.name: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", names_with_sql())
@pytest.mark.parametrize("tables", ["awkward", "generated"])
def test_query_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.name].result()


def test_query_docs_are_up_to_date():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in all_queries().items():
        assert f"`{name}`" in docs_text and query.__doc__ in docs_text
