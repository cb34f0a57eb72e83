"""Streaming jobs match their single-pass results across micro-batches, failures and restarts."""

import itertools
import json
import statistics
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    INF,
    assert_same_rows,
    at,
    index_by_key,
    create_dataframe,
    collect_rows,
    write_rows,
)
from tests.odd_tables import write_tables
from weirwatch import schemas
from weirwatch.jobs.hourly import refresh_hourly_aggregates
from weirwatch.operators.enrich import LEGACY_FORMAT, enrich_messages
from weirwatch.operators.events import (
    decode_predictions,
    decode_readings,
    decode_violations,
)
from weirwatch.operators.execution import run_concurrently
from weirwatch.operators.forest import ForestSettings
from weirwatch.operators.merge import HOURLY_MERGE
from weirwatch.plans import (
    dashboard,
    dashboard_sql,
    ingest_sql,
    limits_sql,
    metrics_sql,
    monitors,
    readings_sql,
    series_sql,
)
from weirwatch.plans.inputs import copy_stored_readings, stream_through
from weirwatch.plans.metrics import hourly_metrics_watermark_stream
from weirwatch.session import CLUSTER_DEFAULTS
from weirwatch.sources.database import DatabaseTable
from weirwatch.sources.feeds import FolderFeed
from weirwatch.sources.folders import Folder
from weirwatch.sources.keyed_table import hourly_table, readings_table
from weirwatch.sources.models import ForestStore
from weirwatch.sources.tables import (
    BATCH_BYTES_KEY,
    TABLES,
    read_table,
    replay_in_batches,
    replay_table,
    table_location,
)
from weirwatch.streaming import metrics, stations
from weirwatch.streaming.decoding import FromJsonFeed
from weirwatch.streaming.forecast import Forecast, RetrainingForecast
from weirwatch.streaming.job import StreamJob
from weirwatch.streaming.legacy import LegacyMonitor, Retraining
from weirwatch.streaming.load_tests import PARSED_KEYS, Throughput
from weirwatch.streaming.monitor import Monitor
from weirwatch.streaming.preprocess import Preprocess
from weirwatch.streaming.stations import PreviousValues, StationForecasts
from weirwatch.streaming.upsert import LivePanels, LiveTotals, Upsert
from weirwatch.streaming.violations import RuleCounters, Violations

FORECAST_COLUMNS = ("msg_no", "prev_value", "predicted_value", "predicted_model")


@pytest.fixture
def limits(spark, odd_tables):
    return read_table(spark, odd_tables, "determinand_limits")


@pytest.fixture
def table(work, odd_tables):
    return copy_stored_readings(work, odd_tables)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to an input folder and returns a stream over it."""
    folder = tmp_path / "input"
    folder.mkdir()

    def append_rows(name, rows):
        write_rows(
            folder / f"{len(list(folder.iterdir()))}.parquet", rows, TABLES[name]
        )
        return spark.readStream.schema(TABLES[name]).parquet(str(folder))

    return append_rows


@pytest.fixture
def rough_run(work, odd, deliver, monkeypatch):
    """Provide a function that runs a job over a table in three batches with injected failures.

    Every start uses a new job instance. The second batch fails once after writing its outputs but
    before writing its report. The third fails once after its report, before Spark commits it.
    """
    run_batch = StreamJob._run_batch
    pending_failures = {1, 2}

    def crashing_batch(job, batch_df, batch_id):
        should_fail = batch_id in pending_failures and job.name == crashing_batch.victim
        if should_fail:
            pending_failures.remove(batch_id)
        if should_fail and batch_id == 1:
            process = job.process
            job.process = lambda batch: (process(batch), crash())
        run_batch(job, batch_df, batch_id)
        if should_fail:
            crash()

    def crash():
        raise OSError("made-up crash")

    def run(make_job, name, victim=None):
        crashing_batch.victim = victim or make_job().name
        for batch in split_into_three_batches(odd[name]):
            stream = deliver(name, batch)
            try:
                job = make_job().run(stream, work / "progress")
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                job = make_job().run(stream, work / "progress")
        assert not pending_failures
        return job

    monkeypatch.setattr(StreamJob, "_run_batch", crashing_batch)
    return run


def split_into_three_batches(rows):
    return rows[: len(rows) // 5], rows[len(rows) // 5 : -70], rows[-70:]


def decoded(messages):
    return [brute_force.decoded(message, schemas.READING.names) for message in messages]


def to_pending_writes(messages):
    return [
        {**row, "write_no": row["msg_no"], "inserted_at": row["received_at"]}
        for row in messages
    ]


def expected_monitor_table(sql, data_dir, columns):
    """Build the monitor's expected readings table from the reference SQL's enriched rows."""
    enriched_sql = f"""
        SELECT e.*, received_at,
            coalesce(current_limit > 0 AND value >= current_limit, false) AS violation
        FROM ({ingest_sql.PREPROCESS_STREAM}) e JOIN raw_messages USING (msg_no)
        LEFT JOIN determinand_limits USING (determinand)"""
    messages = collect_rows(sql(enriched_sql, data_dir))
    return brute_force.merged(
        [],
        to_pending_writes(messages + brute_force.online_forecasts(messages)),
        columns,
    )


def test_preprocess(rough_run, work, sql, odd_tables):
    job = rough_run(lambda: Preprocess(work), "raw_messages")
    enriched = sql(ingest_sql.PREPROCESS_STREAM, odd_tables)
    rejected = sql(
        f"FROM ({ingest_sql.MESSAGE_DEAD_LETTERS}) WHERE reason <> 'no_id'", odd_tables
    )
    assert_same_rows(decode_readings(job.feed.read()).drop("received_at"), enriched)
    assert_same_rows(job.dead_letters.read(), rejected)
    assert job.totals().first() == (300, len(enriched), len(rejected))


def test_violations(rough_run, work, limits, table, sql, odd, odd_tables):
    job = rough_run(lambda: Violations(work, limits, table), "enriched_messages")
    events = decode_violations(job.feed.read())
    assert events.filter("NOT msg_key <=> sampling_point").isEmpty()
    assert_same_rows(
        events.drop("received_at", "msg_key"),
        sql(limits_sql.VIOLATION_STREAM, odd_tables),
    )
    checks = index_by_key(sql(limits_sql.LIMIT_CHECK, odd_tables), "msg_no")
    checked_rows = [
        {
            **row,
            **checks[row["msg_no"]],
            "violation": checks[row["msg_no"]]["is_violation"],
        }
        for row in brute_force.only(
            odd["enriched_messages"], *schemas.ENRICHED_MESSAGE.names
        )
    ]
    columns = schemas.DETAILED_READING.names
    assert_same_rows(
        table.read(),
        brute_force.merged(
            odd["stored_readings"], to_pending_writes(checked_rows), columns
        ),
    )
    null_id_msg_nos = {row["msg_no"] for row in checked_rows if row["id"] is None}
    assert (
        index_by_key(job.writer.quarantine.read(), "write_no").keys() == null_id_msg_nos
    )


def test_violations_from_json_feed(rough_run, work, limits, table, odd):
    adapter = rough_run(
        lambda: FromJsonFeed(Violations(work, limits, table)),
        "enriched_payloads",
        "faults",
    )
    rows = decoded(odd["enriched_payloads"])
    limit_lookup = {"BOD ATU": 20.0, "Oil": 10.0}
    for row in rows:
        row["violation"] = (row["value"] or 0) >= limit_lookup.get(
            row["determinand"], INF
        )
    expected = brute_force.merged(
        odd["stored_readings"], to_pending_writes(rows), schemas.STORED_READING.names
    )
    assert_same_rows(table.read().drop("violations"), expected)
    invalid = [row for row in rows if row["reason"]]
    dead_letters = adapter.faults.dead_letters.read()
    assert_same_rows(dead_letters, brute_force.only(invalid, *dead_letters.columns))
    assert adapter.faults.report()["totals"] == {
        "read": len(rows),
        **Counter(row["reason"] for row in invalid),
    }


def test_rule_counters(rough_run, work, limits, sql, odd_tables):
    job = rough_run(lambda: RuleCounters(work, limits), "enriched_messages")
    assert_same_rows(job.totals(), sql(limits_sql.RULE_COUNTERS_STREAM, odd_tables))
    assert [job.report(batch)["totals"]["processed"] for batch in range(3)] == [
        120,
        530,
        600,
    ]


def test_upsert(rough_run, work, table, sql, odd, odd_tables):
    job = rough_run(lambda: Upsert(work, table), "pending_writes")
    assert_same_rows(
        table.read().drop("violations"),
        sql(readings_sql.STATE_UPSERT_STREAM, odd_tables),
    )
    null_id_count = sum(row.get("id") is None for row in odd["pending_writes"])
    assert job.writer.quarantine.read().count() == null_id_count


def test_live_totals_are_unchanged_by_replayed_writes(
    rough_run, deliver, work, table, sql, odd, odd_tables
):
    expected = sql(dashboard_sql.DASH_LIVE_TOTALS_STREAM, odd_tables)
    job = rough_run(lambda: LiveTotals(work, table, dashboard.START), "pending_writes")
    assert_same_rows(job.totals().select(*expected.column_names), expected)
    job.run(deliver("pending_writes", odd["pending_writes"][:90]), work / "progress")
    assert_same_rows(job.totals().select(*expected.column_names), expected)


def test_live_panels_are_refreshed_after_every_batch(
    rough_run, spark, work, sql, odd_tables
):
    table = readings_table(work / "readings").create(
        read_table(spark, odd_tables, "stored_readings")
    )
    job = rough_run(
        lambda: LivePanels(work, table, dashboard.LIVE_START, dashboard.LIVE_END),
        "pending_writes",
    )
    assert_same_rows(
        job.latest(), sql(dashboard_sql.DASH_LIVE_REFRESH_STREAM, odd_tables)
    )
    assert (
        job.refreshes.read().filter("panel = 'dash_record_count'").distinct().count()
        == 3
    )


def test_hourly_metrics_table_and_feed(rough_run, work, sql, odd_tables):
    job = rough_run(lambda: metrics.HourlyMetrics(work), "enriched_messages")
    expected = collect_rows(sql(metrics_sql.HOURLY_METRICS_STREAM, odd_tables))
    assert_same_rows(job.table.read(), expected)
    updates = [
        json.loads(row.payload) for row in job.feed.read().orderBy("msg_no").collect()
    ]
    latest_by_key = {(row["determinand"], row["window_start"]): row for row in updates}
    expected_payloads = [
        {**row, "window_start": f"{row['window_start']:%Y-%m-%dT%H:%M:%S}"}
        for row in expected
    ]
    assert_same_rows(list(latest_by_key.values()), expected_payloads)


def test_hourly_metrics_with_database_sink(rough_run, work, database, sql, odd_tables):
    hours = DatabaseTable(database, "hours", HOURLY_MERGE)
    rough_run(lambda: metrics.HourlyMetrics(work, table=hours), "enriched_messages")
    assert_same_rows(hours.read(), sql(metrics_sql.HOURLY_METRICS_STREAM, odd_tables))


def test_watermark_drops_late_messages_and_ignores_future_timestamps(deliver, work):
    def make_message(sampled, received):
        return {
            "determinand": "Oil",
            "value": 1.0,
            "sample_time": sampled,
            "received_at": received,
        }

    job = metrics.WatermarkedHourlyMetrics(work, timedelta(hours=2))
    batches = [
        [make_message(at(), at()), make_message(at(days=365), at())],
        [
            make_message(at(minutes=5), at(hours=1)),
            make_message(at(hours=9), at(hours=9)),
        ],
        [make_message(at(minutes=9), at(hours=10))],
    ]
    for batch in batches:
        job.run(deliver("enriched_messages", batch), work / "progress")
    counts = {
        row["window_start"]: row["reading_count"]
        for row in collect_rows(job.table.read())
    }
    assert counts == {at(): 2, at(hours=9): 1}
    assert [row["sample_time"] for row in collect_rows(job.ahead.messages.read())] == [
        at(days=365)
    ]


def test_watermarked_hourly_metrics_recover_from_failures(rough_run, work, odd):
    def make_job():
        return FromJsonFeed(metrics.WatermarkedHourlyMetrics(work, timedelta(days=1)))

    adapter = rough_run(make_job, "enriched_payloads", "hourly_metrics")
    rows = decoded(odd["enriched_payloads"])
    assert_same_rows(
        adapter.job.table.read(),
        brute_force.watermarked_hours(
            split_into_three_batches(rows), timedelta(days=1)
        ),
    )


def test_watermarked_hourly_metrics_with_weekly_batches(spark, odd, odd_tables):
    weeks = []
    for row in decoded(odd["enriched_payloads"]):
        if (
            not weeks
            or row["received_at"].isocalendar()[:2]
            > weeks[-1][0]["received_at"].isocalendar()[:2]
        ):
            weeks.append([])
        weeks[-1].append(row)
    expected = brute_force.watermarked_hours(weeks, timedelta(days=1))
    assert expected != brute_force.watermarked_hours(
        [sum(weeks, [])], timedelta(days=1)
    )
    assert_same_rows(hourly_metrics_watermark_stream(spark, odd_tables), expected)


def test_replay_preserves_batch_boundaries_with_uneven_file_counts(spark, work):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    batches = []
    stream = replay_in_batches(session.range(12), [0, 1, 9], work).writeStream
    writer = stream.foreachBatch(
        lambda df, _: batches.append(sorted(index_by_key(df, "id")))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=(work / "progress").path
    ).awaitTermination()
    assert batches == [[0], list(range(1, 9)), [9, 10, 11]]


def test_refreshed_hourly_table_accepts_streaming_updates(spark, deliver, work):
    reading = {"id": "a", "determinand": "Oil", "sample_time": at(), "value": 1.0}
    write = {"write_no": 10**9, "id": "a", "value": 2.0}
    hours = hourly_table(work / "hours")
    stored = create_dataframe(spark, [reading], schemas.READING)
    pending = create_dataframe(spark, [write], schemas.PENDING_WRITE)
    refresh_hourly_aggregates(stored, pending, hours)
    stream = deliver("enriched_messages", [{**reading, "value": 100.0}] * 3)
    metrics.HourlyMetrics(work, table=hours).run(stream, work / "progress")
    assert hours.read().select("reading_count", "avg_value").collect() == [(3, 100.0)]
    refresh_hourly_aggregates(stored, pending, hours)
    assert hours.read().select("reading_count", "avg_value").collect() == [(1, 2.0)]


def test_closing_hourly_metrics(rough_run, work, sql, odd_tables):
    job = rough_run(
        lambda: metrics.ClosingHourlyMetrics(work, timedelta(days=1)),
        "enriched_messages",
    )
    expected = collect_rows(sql(metrics_sql.HOURLY_METRICS_CUTOFF_STREAM, odd_tables))
    assert_same_rows(job.table.read(), expected)
    late_messages = index_by_key(job.late.messages.read(), "msg_no")
    assert len(late_messages) == sum(row["late_count"] for row in expected)


def test_station_status(rough_run, work, limits, sql, odd_tables):
    job = rough_run(lambda: metrics.StationStatus(work, limits), "enriched_messages")
    assert_same_rows(
        job.table.read(), sql(limits_sql.STATION_STATUS_STREAM, odd_tables)
    )


def test_station_status_with_cluster_state_store(spark, work, sql, odd_tables):
    session = spark.newSession()
    for name, value in CLUSTER_DEFAULTS.items():
        session.conf.set(name, value)
    limits = read_table(session, odd_tables, "determinand_limits")
    job = metrics.StationStatus(Folder(session, work.path), limits)
    stream_through(job, odd_tables, "enriched_messages", min_batches=2)
    assert_same_rows(
        job.table.read(), sql(limits_sql.STATION_STATUS_STREAM, odd_tables)
    )


def test_active_station_counts_are_exact_at_low_cardinality(
    rough_run, work, sql, odd_tables
):
    job = rough_run(lambda: metrics.ActiveStations(work), "enriched_messages")
    assert_same_rows(
        job.table.compact().read(), sql(metrics_sql.EXACT_ACTIVE_STATIONS, odd_tables)
    )


def test_previous_values(rough_run, work, sql, odd_tables):
    job = rough_run(lambda: PreviousValues(work), "enriched_messages")
    assert_same_rows(
        job.answers.read(), sql(series_sql.PREVIOUS_VALUE_STREAM, odd_tables)
    )


def test_previous_values_with_compacted_history(
    deliver, work, sql, odd, odd_tables, monkeypatch
):
    monkeypatch.setattr(stations, "MERGED_BATCHES", 2)
    monkeypatch.setattr(stations, "MAX_PICKED_DAYS", 20)
    job = PreviousValues(work)
    for batch in itertools.batched(odd["enriched_messages"], 100):
        job.run(deliver("enriched_messages", batch), work / "progress")
    assert_same_rows(
        job.answers.read(), sql(series_sql.PREVIOUS_VALUE_STREAM, odd_tables)
    )


def test_online_forecast(rough_run, work, table, odd):
    job = rough_run(lambda: Forecast(work, table=table), "enriched_messages")
    messages = brute_force.only(
        odd["enriched_messages"], *schemas.ENRICHED_MESSAGE.names
    )
    expected = brute_force.online_forecasts(messages)
    columns = schemas.DETAILED_READING.names
    published = decode_predictions(job.feed.read()).select(*FORECAST_COLUMNS)
    assert_same_rows(published, brute_force.only(expected, *FORECAST_COLUMNS))
    stored = brute_force.merged(
        odd["stored_readings"], to_pending_writes(expected), columns
    )
    assert_same_rows(table.read(), stored)
    assert job.totals().first() == (len(messages), len(expected))


def test_station_forecasts(rough_run, work, odd):
    job = rough_run(lambda: StationForecasts(work), "enriched_messages")
    assert_same_rows(
        job.forecasts.read(),
        list(brute_force.station_forecasts(odd["enriched_messages"])),
    )


def test_retraining_forecast_switches_models_at_month_boundaries(rough_run, work, odd):
    settings = ForestSettings(trees=4, min_rows=30)
    job = rough_run(
        lambda: RetrainingForecast(
            work, ForestStore(work / "models"), settings=settings
        ),
        "enriched_messages",
    )
    predictions = index_by_key(decode_predictions(job.feed.read(), job.event), "msg_no")
    expected = brute_force.online_forecasts(odd["enriched_messages"])
    month = 0
    version = 0
    train_rows = 0
    for prior_count, row in enumerate(expected):
        if row["received_at"].month > month and prior_count >= settings.min_rows:
            version, train_rows = version + 1, prior_count
        month = max(month, row["received_at"].month)
        actual = predictions[row["msg_no"]]
        assert (actual["model_version"], actual["train_rows"]) == (version, train_rows)
        assert actual["predicted_model"] == (
            "random_forest" if version else "online_sgd"
        )
        assert version or actual["predicted_value"] == pytest.approx(
            row["predicted_value"]
        )
    assert len(predictions) == len(expected) and job.models.versions() == [1, 2]


def test_monitor(rough_run, work, limits, sql, odd_tables):
    monitor = rough_run(
        lambda: Monitor(work, limits), "raw_messages", victim="forecast"
    )
    expected = expected_monitor_table(sql, odd_tables, schemas.STORED_READING.names)
    assert_same_rows(monitor.table.read().drop("violations"), expected)
    assert not monitor.table.read().filter("violations IS NOT NULL").isEmpty()


def test_monitor_processes_backlog_in_bounded_batches(
    spark, work, limits, sql, odd_tables, monkeypatch
):
    stream = replay_table(spark, odd_tables, "raw_messages", work, 4)
    process = Forecast.process

    def fail_after_first_batch(job, batch):
        process(job, batch)
        assert batch.number == 0, "made-up crash"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Forecast, "process", fail_after_first_batch)
        Monitor(work, limits).run(stream, work / "progress")
    monitor = Monitor(work, limits).run(stream, work / "progress")
    stages = (monitor.preprocess, monitor.violations, monitor.forecast)
    assert [len(stage.reports.numbers()) for stage in stages] == [4, 2, 2]
    expected = expected_monitor_table(sql, odd_tables, schemas.STORED_READING.names)
    assert_same_rows(monitor.table.read().drop("violations"), expected)


def test_monitor_with_concurrent_stages(deliver, work, limits, sql, odd, odd_tables):
    monitor = Monitor(work, limits)
    rows = odd["raw_messages"]
    queries = monitor.start(
        deliver("raw_messages", rows[:100]), work / "progress", "0.2 seconds"
    )
    try:
        queries[0].processAllAvailable()
        deliver("raw_messages", rows[100:])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = expected_monitor_table(sql, odd_tables, schemas.STORED_READING.names)
    assert_same_rows(monitor.table.read().drop("violations"), expected)


def test_monitor_database_sink_matches_folder_sink(
    deliver, work, limits, database, odd
):
    stream = deliver("raw_messages", odd["raw_messages"])
    folder_table = Monitor(work / "a", limits).run(stream, work / "progress-a").table
    database_table = DatabaseTable(database, "readings", folder_table.merge)
    Monitor(work / "b", limits, table=database_table).run(stream, work / "progress-b")
    columns = ["id", "violation", "violations", *schemas.PREDICTION.names]
    assert_same_rows(
        database_table.read().select(*columns), folder_table.read().select(*columns)
    )


def test_monitor_on_provided_dataset(spark, sql, tables):
    result = monitors.monitor_end_to_end_stream(spark, tables)
    assert_same_rows(result, expected_monitor_table(sql, tables, result.columns))


def expected_legacy_forecasts(
    spark, data_dir, stored=(), gate=500, window=50_000, at_gate=True
):
    messages = enrich_messages(
        read_table(spark, data_dir, "raw_messages"), LEGACY_FORMAT
    )
    return list(
        brute_force.legacy_forecasts(
            stored, collect_rows(messages), gate, window, at_gate
        )
    )


def mask_forest_predictions(forecasts):
    online_prediction = F.when(F.col("model_version") == 0, F.col("predicted_value"))
    return forecasts.withColumn("predicted_value", online_prediction)


def test_legacy_monitor(spark, rough_run, work, limits, sql, odd_tables):
    settings = ForestSettings(trees=4, min_rows=5)
    job = rough_run(lambda: LegacyMonitor(work, limits, settings), "raw_messages")
    expected = sql(ingest_sql.LEGACY_READINGS, odd_tables)
    assert_same_rows(job.table.read().select(*expected.column_names), expected)
    rows = collect_rows(job.table.read())
    for row in rows:
        is_target = row["determinand"] == "BOD ATU" and row["sample_time"] is not None
        assert (
            (row["predicted_value"] is not None)
            == bool(row["predicted_model"])
            == is_target
        )
    assert (
        "random_forest" in {row["predicted_model"] for row in rows}
        and job.models.versions()
    )
    assert job.dead_letters.read().count() == job.report()["totals"]["quarantined"] > 0
    assert_same_rows(
        mask_forest_predictions(job.forecasts.read()),
        expected_legacy_forecasts(spark, odd_tables, gate=5),
    )


def test_legacy_forecasts_are_independent_of_batch_boundaries(
    spark, work, limits, odd_tables
):
    def run_forecasts(num_batches):
        job = LegacyMonitor(
            work / str(num_batches),
            limits,
            ForestSettings(trees=4, min_rows=5),
            Retraining("year"),
        )
        return stream_through(
            job, odd_tables, "raw_messages", num_batches
        ).forecasts.read()

    baseline, *batched_results = run_concurrently(
        spark, *(partial(run_forecasts, n) for n in (1, 2, 7))
    )
    assert {row.model_version for row in baseline.collect()} == {0, 1}
    for result in batched_results:
        assert_same_rows(result, baseline)


def test_legacy_forecast_uses_previous_value_without_target_leakage(
    spark, work, tmp_path, limits
):
    def run_forecasts(name, values):
        reading = {"sampling_point": "Weir", "determinand": "BOD ATU"}
        payloads = (
            json.dumps(
                {
                    **reading,
                    "@id": n,
                    "sampleDateTime": f"2025-07-0{n + 1}",
                    "result": value,
                }
            )
            for n, value in enumerate(values)
        )
        rows = [
            {"msg_no": n, "received_at": at(), "payload": text}
            for n, text in enumerate(payloads)
        ]
        (tmp_path / name).mkdir()
        data_dir = write_tables(tmp_path / name, {"raw_messages": rows})
        job = stream_through(
            LegacyMonitor(work / name / "out", limits), data_dir, "raw_messages"
        )
        return [row.predicted_value for row in job.table.read().orderBy("id").collect()]

    baseline, with_outlier = run_concurrently(
        spark,
        partial(run_forecasts, "a", [3, 4, 5]),
        partial(run_forecasts, "b", [3, 90, 5]),
    )
    assert baseline[:2] == with_outlier[:2] and baseline[2] < with_outlier[2]


def test_legacy_retraining_on_stored_readings(
    spark, rough_run, work, limits, odd, odd_tables
):
    def make_job():
        monitor = LegacyMonitor(
            work,
            limits,
            ForestSettings(trees=4, min_rows=50),
            Retraining("month", 60, False),
        )
        monitor.table.clone(table_location(spark, odd_tables, "stored_readings"))
        return monitor

    monitor = rough_run(make_job, "raw_messages")
    expected = expected_legacy_forecasts(
        spark, odd_tables, odd["stored_readings"], 50, 60, at_gate=False
    )
    assert_same_rows(mask_forest_predictions(monitor.forecasts.read()), expected)
    assert monitor.models.versions() == [1, 2]


def test_legacy_retraining_on_provided_dataset(spark, tables):
    result = monitors.legacy_retrain_stream(spark, tables)
    stored = read_table(spark, tables, "stored_readings")
    assert_same_rows(
        mask_forest_predictions(result),
        expected_legacy_forecasts(spark, tables, collect_rows(stored), at_gate=False),
    )
    actuals = enrich_messages(read_table(spark, tables, "raw_messages"), LEGACY_FORMAT)
    pairs = (
        result.join(actuals, "msg_no")
        .select("predicted_value", "value")
        .dropna()
        .collect()
    )
    assert statistics.correlation(*zip(*pairs), method="ranked") >= 0.4


def test_legacy_monitor_on_provided_dataset(spark, sql, tables):
    result = monitors.legacy_monitor_stream(spark, tables)
    assert_same_rows(
        result.drop(*schemas.PREDICTION.names), sql(ingest_sql.LEGACY_READINGS, tables)
    )
    is_target = "coalesce(determinand = 'BOD ATU' AND sample_time IS NOT NULL, false)"
    assert result.filter(
        f"{is_target} <> coalesce(abs(predicted_value) < 1e9, false)"
    ).isEmpty()


def test_large_table_is_replayed_in_order_across_batches(spark, work, odd, odd_tables):
    session = spark.newSession()
    size_bytes = table_location(spark, odd_tables, "enriched_messages").size()
    session.conf.set(BATCH_BYTES_KEY, str(size_bytes // 4 + 1))
    batches = []
    stream = replay_table(session, odd_tables, "enriched_messages", work).writeStream
    writer = stream.foreachBatch(
        lambda df, _: batches.append(sorted(index_by_key(df, "msg_no")))
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=(work / "progress").path
    )
    query.awaitTermination()
    assert len(batches) == 4
    assert sum(batches, []) == [row["msg_no"] for row in odd["enriched_messages"]]


def test_rejects_output_and_checkpoint_from_different_runs(deliver, work, limits, odd):
    stream = deliver("enriched_messages", odd["enriched_messages"])
    RuleCounters(work / "a", limits).run(stream, work / "progress-a")
    for output, checkpoint in (("a", "progress-b"), ("b", "progress-a")):
        with pytest.raises(ValueError, match="same run"):
            RuleCounters(work / output, limits).run(stream, work / checkpoint)


def test_two_runs_can_share_a_table_and_a_feed(spark, work, tmp_path, limits, table):
    feed = FolderFeed(work / "shared")
    for msg_no, name in enumerate(["north", "south"]):
        (tmp_path / name).mkdir()
        message = {"msg_no": msg_no, "id": name, "determinand": "Oil", "value": 1.0}
        write_rows(tmp_path / name / "0.parquet", [message], schemas.ENRICHED_MESSAGE)
        stream = spark.readStream.schema(schemas.ENRICHED_MESSAGE).parquet(
            str(tmp_path / name)
        )
        Violations(work / f"out-{name}", limits, table, feed).run(
            stream, work / f"progress-{name}"
        )
    assert index_by_key(decode_violations(feed.read()), "id").keys() == {
        "north",
        "south",
    }
    assert table.read().filter("id IN ('north', 'south')").count() == 2


def test_throughput_counts_fields_and_writes_report(spark, work, odd, odd_tables):
    def parse_payload(payload):
        try:
            return dict(json.loads(payload).items())
        except (TypeError, ValueError, AttributeError):
            return {}

    job = Throughput(work)
    parsed = [parse_payload(row["payload"]) for row in odd["raw_messages"]]
    job.measure(
        replay_table(spark, odd_tables, "raw_messages", work, 3), work / "progress"
    )
    non_null_counts = [
        sum(record.get(key) is not None for record in parsed)
        for key in PARSED_KEYS.values()
    ]
    assert job.totals().first() == (300, *non_null_counts)
    report = (work / "throughput.json").read_json()
    assert (report["records"], report["batches"]) == (300, 3)
    durations = [
        report[f"{stat}_batch_seconds"] for stat in ("least", "mean", "greatest")
    ]
    assert 0 < durations[0] <= durations[1] <= durations[2] < report["duration_seconds"]


def test_throughput_run_stops_at_timeout_on_unbounded_feed(work):
    report = Throughput(work).measure(
        FolderFeed(work / "raw").stream(),
        work / "progress",
        seconds=1,
        interval="0.2 seconds",
    )
    assert (report["records"], report["batches"]) == (0, 0) and report[
        "duration_seconds"
    ] >= 1


def test_latency_report_covers_every_message(spark, odd_tables):
    row = monitors.stream_latency_report(spark, odd_tables).first()
    assert row.message_count == 300 and row.batch_count > 1
    assert (
        0
        < row.min_seconds
        <= row.p50_seconds
        <= row.p95_seconds
        <= row.max_seconds
        < 300
    )
