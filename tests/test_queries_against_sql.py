"""Check that queries without a DuckDB reference SQL statement handle empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from weirwatch.plans.catalog import QUERIES


def get_reference_sql(query_name):
    module = f"{QUERIES[query_name].__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), query_name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_tables, name):
    rows = QUERIES[name](spark, empty_tables).collect()
    assert [row[0] for row in rows] == ([0] if name.startswith("stream_") else [])
