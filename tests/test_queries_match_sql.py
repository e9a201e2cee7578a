"""Check that each query with reference SQL matches DuckDB's rows, column names and types."""

import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from signfold.queries import find_queries
from signfold.sources.tables import SCHEMAS
from tests.odd_tables import edge_case_tables, write_tables
from tests.support import row_multiset

QUERIES = find_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def data_dirs(spark, small_tables, tmp_path_factory):
    return {
        "sample": small_tables,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected cases, run concurrently because each leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(name, tables, data_dirs, results):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{data_dirs[tables]}/{table}.parquet'"
            )
        expected = conn.sql(SQL_STATEMENTS[name]).to_arrow_table()

    actual = results[name, tables].result()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)
