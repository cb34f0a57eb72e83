"""End-to-end CLI tests, from CSV ingestion to dashboard panels."""

import pytest

from tests.helpers import assert_same_rows, at, index_by_key, write_rows
from weirwatch import cli, schemas
from weirwatch.operators.export import HEADER_LINE
from weirwatch.sources.keyed_table import read_readings


def run(command, **options):
    flags = [
        (f"--{name.replace('_', '-')}", str(value)) for name, value in options.items()
    ]
    cli.main([command, *(part for flag in flags for part in flag)])


@pytest.fixture
def export(tmp_path):
    lines = [
        f"m{n},,AN-1,Weir,2025-07-0{n}T10:00,BOD ATU,{8 * n},mg/L,480000,240000"
        for n in range(1, 5)
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER_LINE, *lines]))
    return tmp_path / "export.csv"


def test_streaming_pipeline_runs_end_to_end(work, tmp_path, export, capsys):
    raw_feed, enriched_feed, table_path = (
        tmp_path / name for name in ("raw", "enriched", "table")
    )
    paths = {"output": tmp_path / "out", "progress": tmp_path / "progress"}
    run("publish-regions", export=export, feed=raw_feed, output=paths["output"])
    run("preprocess", source=raw_feed, feed=enriched_feed, **paths)
    run("violations", source=enriched_feed, table=table_path, **paths)
    run(
        "forecast",
        source=enriched_feed,
        table=table_path,
        models=tmp_path / "models",
        **paths,
    )
    run("hourly", source=enriched_feed, **paths)
    rows = index_by_key(read_readings(work / "table"), "id")
    assert [rows[f"m{n}"]["violation"] for n in range(1, 5)] == [
        False,
        False,
        True,
        True,
    ]
    assert {row["predicted_model"] for row in rows.values()} == {"online_sgd"}
    run("show-panel", panel="violations", readings=table_path, start="2025-07-01")
    assert "|2              |red |" in capsys.readouterr().out
    run("show-hours", hours=tmp_path / "out/hourly_metrics", start="2025-07-04")
    assert "32.0" in capsys.readouterr().out


def test_all_panels_read_backfilled_data(spark, tmp_path, export, capsys):
    run("backfill", export=export, output=tmp_path / "out")
    run("start-table", readings=tmp_path / "out/readings", table=tmp_path / "table")
    for panel in cli.PANELS:
        run(
            "show-panel",
            panel=panel,
            readings=tmp_path / "table",
            start="2025-07-01",
            end="2025-07-04",
        )
    stdout = capsys.readouterr().out
    assert "m3" in stdout and "m4" not in stdout


def test_auxiliary_streaming_jobs_consume_feeds(spark, work, tmp_path, export):
    raw_feed, enriched_feed, output_dir = (
        tmp_path / name for name in ("raw", "enriched", "out")
    )
    paths = {"output": output_dir, "progress": tmp_path / "progress"}
    message = {"msg_no": 1, "received_at": at(), "sample_time": at(), "value": 30.0}
    message |= {"id": "m1", "sampling_point": "Weir", "determinand": "BOD ATU"}
    write_rows(tmp_path / "rows.parquet", [message], schemas.ENRICHED_MESSAGE)
    run("publish-legacy", export=export, feed=raw_feed, output=output_dir)
    run(
        "publish-enriched",
        rows=tmp_path / "rows.parquet",
        feed=enriched_feed,
        output=output_dir,
    )
    run("legacy-monitor", source=raw_feed, **paths)
    run("closing-hourly", source=enriched_feed, delay_hours=1, **paths)
    run(
        "refreshing-forecast", source=enriched_feed, models=tmp_path / "models", **paths
    )
    for command in (
        "station-forecasts",
        "previous-values",
        "station-status",
        "active-stations",
    ):
        run(command, source=enriched_feed, **paths)
    run("counters", source=enriched_feed, **paths)
    run("decode", source=enriched_feed, **paths)
    reports = work / "out/reports"
    assert (reports / "legacy_monitor/batch-00000000").read_json()["totals"][
        "processed"
    ] == 4
    assert (reports / "rule_counters/batch-00000000").read_json()["totals"][
        "violations"
    ] == 1
    assert (
        all((reports / job).names() for job in reports.names())
        and len(reports.names()) == 12
    )


def test_all_upsert_commands_produce_same_rows(
    spark, work, tmp_path, export, database, capsys
):
    run("backfill", export=export, output=tmp_path)
    (tmp_path / "writes").mkdir()
    pending_write = {
        "write_no": 1,
        "queued_at": at(),
        "id": "m1",
        "value": 99.0,
        "violation": True,
    }
    write_rows(tmp_path / "writes/0.parquet", [pending_write], schemas.PENDING_WRITE)
    inputs = {"readings": tmp_path / "readings", "writes": tmp_path / "writes"}
    run("merge-writes", **inputs, output=tmp_path / "merged", on_conflict="fill")
    merged_df = read_readings(work / "merged/readings")
    assert index_by_key(merged_df, "id")["m1"]["value"] == 99.0
    start_option = {"start": "2025-01-01"}
    for command, extra_options in (
        ("upsert", {}),
        ("live-totals", start_option),
        ("live-panels", start_option),
    ):
        paths = {
            "table": tmp_path / command,
            "output": tmp_path,
            "progress": tmp_path / "progress",
        }
        run("start-table", readings=inputs["readings"], table=paths["table"])
        run(command, writes=inputs["writes"], **paths, **extra_options)
        assert_same_rows(read_readings(work / command), merged_df)
    spark.conf.set("spark.weirwatch.jdbc.url", database.url)
    try:
        run("sync-database", **inputs, output=tmp_path)
        run("publish-table", readings="db:readings", output=tmp_path / "published")
    finally:
        spark.conf.unset("spark.weirwatch.jdbc.url")
    run("recheck", readings=tmp_path / "published", output=tmp_path / "rechecked")
    assert_same_rows(read_readings(work / "rechecked/readings"), merged_df)
    run("refresh-hourly", **inputs, hours=tmp_path / "hours")
    run("show-hours", hours=tmp_path / "hours", start="2025-07-01")
    assert "99.0" in capsys.readouterr().out


def test_training_commands(work, tmp_path, export):
    run("backfill", export=export, output=tmp_path)
    paths = {
        "readings": tmp_path / "readings",
        "models": tmp_path / "models",
        "output": tmp_path,
    }
    run("retrain", **paths, window=3)
    assert (work / "models").names() == []
    run("train", **paths, split="2025-07-03")
    assert (work / "reports/train/run-00000000").read_json()["held_out"]["rows"] == 2
    run("train-online", readings=paths["readings"], output=tmp_path / "online")
    assert (work / "online").names() == ["version-00000000"]


def test_runs_catalog_query_by_name(spark, small_tables, capsys):
    run("query", name="region_load_summary", data=small_tables)
    assert "TOTAL" in capsys.readouterr().out


def test_closing_hourly_requires_delay_hours():
    with pytest.raises(SystemExit):
        run("closing-hourly", source="feed", output="out", progress="progress")
