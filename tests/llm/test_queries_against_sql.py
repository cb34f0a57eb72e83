"""Compare SQL-expressible corpus queries with DuckDB on standard, edge-case and empty tables."""

import duckdb
import pytest

from tests.helpers import assert_same_rows, write_rows
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm import queries, queries_sql
from weirwatch.llm.tables import TABLE_SCHEMAS

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAINMENT,
    queries.archive_round_trip: queries_sql.PAYLOAD_REVISITS,
    queries.passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.repetition_verdicts: queries_sql.REPETITION_COVERAGE,
}
PASSAGE = generate_text(1, 60)
EDGE_CASE_TEXTS = [
    *(text for _, text in EDGE_CASE_DOCS),
    *[PASSAGE] * 3,
    f"{generate_text(2, 3000)} {PASSAGE}\r\n{generate_text(3, 7)}",
    "\n".join(
        [
            generate_text(4, 4),
            " ",
            generate_text(5, 80),
            " ",
            generate_text(4, 4),
            generate_text(4, 4),
        ]
    ),
    "again " * 70,
    *["é" * 50, "x" * 99] * 2,
]
EDGE_CASE_TABLES = {
    "documents": [
        {"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [{"page_id": n, "html": text} for n, text in enumerate(EDGE_CASE_TEXTS)],
    "benchmark": [
        {"item_id": n, "text": text}
        for n, text in [
            (0, PASSAGE),
            (0, PASSAGE),
            (None, PASSAGE),
            (1, None),
            (2, "two words"),
        ]
    ],
}


@pytest.fixture(params=["usual", "odd", "empty"])
def data_dir(request, small_tables, tmp_path):
    if request.param == "usual":
        return small_tables
    tables = EDGE_CASE_TABLES if request.param == "odd" else {}
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
    return str(tmp_path)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
