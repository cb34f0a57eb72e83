"""Integration tests for the pipeline stages and predefined queries. All addresses are synthetic."""

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm import queries, stages
from weirwatch.llm.tables import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from weirwatch.sources.folders import materialize

BENCHMARK_ITEM = generate_text(50, 30)
INJECTED_TEXTS = {
    20: generate_text(1, 200).upper(),
    21: f"{generate_text(21, 300)} {BENCHMARK_ITEM} {generate_text(-21, 300)}",
    22: f"{generate_text(22, 200)} someone@example.com",
    23: generate_text(23, 40, "αβγδεζ"),
    24: generate_text(24, 9000),
}


def write_tables(spark, folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    labelled = [(n, generate_text(n, 200), "xx", "web", 1) for n in range(10)]
    unlabelled = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*INJECTED_TEXTS.items(), *EDGE_CASE_DOCS[:3], (906, "1 2")]
    ]
    documents = [
        *labelled,
        *unlabelled,
        labelled[3],
        (None, generate_text(30, 200), None, None, None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_stages_filter_and_redact_expected_documents(spark, planted):
    docs_df, ids_by_stage = spark.read.parquet(f"{planted}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_cols_df = docs_df.selectExpr(
            "*", *(f"0 AS {name}" for name in ("score", "leads", "n_replaced"))
        )
        docs_df = materialize(stage(spark, conflicting_cols_df, planted), name)
        assert docs_df.columns == DOCUMENT_COLUMNS
        ids_by_stage.append(
            sorted(
                -1 if row.doc_id is None else row.doc_id for row in docs_df.collect()
            )
        )
    assert ids_by_stage[0] == sorted([*range(-1, 10), 3, 20, 21, 22, 24])
    assert ids_by_stage[1] == [*range(-1, 10), 21, 22, 24]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(-1, 10), 22, 24]
    redacted = docs_df.where("doc_id = 22").first()
    assert "someone@" not in redacted.text and redacted.text.startswith(
        generate_text(22, 200)
    )
    assert (redacted.lang, redacted.n_chars) == ("xx", len(redacted.text))


def test_run_packs_documents_that_pass_filters(spark, planted):
    packed_rows = corpus_pipeline.run(spark, planted).collect()
    assert {row.doc_id for row in packed_rows} == {None, *range(10), 22, 24}
    assert sum(row.doc_id == 24 for row in packed_rows) > 1
    assert all(row.batch_id is not None for row in packed_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    edge_case_df = spark.createDataFrame(
        [(*doc, None, None, None) for doc in EDGE_CASE_DOCS], TABLE_SCHEMAS["documents"]
    )
    expected_counts = {"language_id": 6, "simhash_near_dedup": 6}
    assert stage(spark, edge_case_df, planted).count() == expected_counts.get(
        name, len(EDGE_CASE_DOCS)
    )
    assert stage(spark, edge_case_df.limit(0), planted).collect() == []


def test_surrogate_key_is_read_from_session_config(spark, corpus):
    spark.conf.set(stages.SURROGATE_KEY_CONF, "test key")
    try:
        assert stages.get_surrogate_key(corpus([])) == "test key"
    finally:
        spark.conf.unset(stages.SURROGATE_KEY_CONF)


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.personal_data_surrogates]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, planted, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(query(spark, planted), "result")
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_query_digests_match_brute_force(spark, small_tables):
    docs = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = (
        queries.simhash_components(spark, small_tables)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert dict(fingerprints) == {
        doc_id: f"{brute_force.fingerprint(text):016x}" for doc_id, text in docs
    }
    assert sorted(
        map(tuple, queries.passage_removal(spark, small_tables).collect())
    ) == sorted(
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, n_words, deduped_text, removed in brute_force.remove_duplicate_passages(
            docs, 50
        )
    )
    pages = spark.read.parquet(f"{small_tables}/pages.parquet").collect()
    assert sorted(
        row[:3] for row in queries.archive_round_trip(spark, small_tables).collect()
    ) == sorted(
        (page_id, len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        for page_id, _, html in pages
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.token_counts,
        queries.repetition_verdicts,
        queries.packed_batches,
    ],
)
def test_queries_cover_every_document(spark, small_tables, query):
    expected = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert query(spark, small_tables).select("doc_id").distinct().count() == expected
