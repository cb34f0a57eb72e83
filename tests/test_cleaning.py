"""Tests for field-level cleaning of numbers, timestamps, coordinates and regions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_dataframe, collect_rows
from weirwatch import schemas
from weirwatch.functions.numbers import parse_number, parse_whole_number
from weirwatch.functions.regions import producer_region
from weirwatch.functions.text import normalize_label
from weirwatch.functions.times import hour_start, iso_text, parse_time, utc_month
from weirwatch.operators.enrich import assign_regions, locate_records
from weirwatch.operators.features import with_calendar_features
from weirwatch.operators.geodesy import shift_to_wgs84


def assert_maps(spark, transform, expected):
    input_df = create_dataframe(
        spark, [{"text": text} for text in expected], schemas.string_struct(["text"])
    )
    assert dict(input_df.select("text", transform("text")).collect()) == expected


def records(spark, *coordinates, **cells):
    rows = [
        {"easting": easting, "northing": northing, **cells}
        for easting, northing in coordinates
    ]
    return create_dataframe(spark, rows, schemas.LAB_ROW)


def test_parse_number(spark):
    valid = {" 12 ": 12.0, "\u00a012\t": 12.0, "\u200312\n": 12.0}
    valid |= {"1,234.5": 1234.5, "12,5": 125.0, ", 7": 7.0}
    valid |= {
        "1E3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "+3": 3.0,
        "-0.25": -0.25,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "null",
        "None",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "<0.5",
        "1d",
        "1f",
    ]
    invalid += [
        "0x1p3",
        "1_000",
        "3 mg/L",
        "1 2",
        ".",
        "e3",
        "1e",
        "--1",
        "\u0661\u0662",
        "\u200b1",
    ]
    assert_maps(spark, parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_whole_number_truncates_and_returns_null_on_overflow(spark):
    expected = {
        "-1.9": -1,
        "412,000": 412000,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    assert_maps(
        spark,
        parse_whole_number,
        {**expected, "2147483648": None, "1e300": None, "x": None},
    )


def test_parse_time(spark):
    equivalent_times = [
        "2025-01-13T12:04:00",
        "2025-01-13 12:04",
        "2025-1-13T12:04Z",
        "20250113T120400",
    ]
    equivalent_times += ["2025-01-13T13:04+01:00", "2025-01-12T18:04:00.000-18:00"]
    invalid = [
        None,
        "",
        "2025",
        "2025-01",
        "12:04",
        "now",
        "epoch",
        "13/01/2025",
        " 2025-01-13",
    ]
    invalid += [
        "2025-01-13\n",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-01-13Z",
        "20250113",
    ]
    invalid += [
        "2025-01-13T24:00",
        "2025-01-13T12:60",
        "2025-01-13T12:04:60",
        "2025-01-13T12",
    ]
    invalid += [
        "2025-01-13T12:04:00.1234567",
        "2025-01-13T12:04+18:01",
        "2025-01-13t12:04",
    ]
    invalid += ["20250113T120400Z", "9999-12-31T23:59-01:00"]
    edge_cases = {
        "2025-1-3": "2025-01-03T00:00:00",
        "2024-02-29T00:00:00.5": "2024-02-29T00:00:00.500000",
        "1969-12-31T23:59:59.000001": "1969-12-31T23:59:59.000001",
        "0001-01-01": "0001-01-01T00:00:00",
        "1582-10-10": "1582-10-10T00:00:00",
        "2025-03-09T02:30": "2025-03-09T02:30:00",
    }
    expected = {
        **dict.fromkeys(equivalent_times, "2025-01-13T12:04:00"),
        **edge_cases,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, lambda text: iso_text(parse_time(text)), expected)


def test_legacy_format_requires_zero_padding_for_date_only_values(spark):
    expected = {
        "2025-1-3": False,
        "2025-01-3": False,
        "2025-01-03": True,
        "2025-1-3 10:00": True,
    }
    assert_maps(
        spark, lambda text: parse_time(text, unpadded_dates=False).isNotNull(), expected
    )


@pytest.mark.parametrize(
    "text", ["1969-12-31T23:59:59.5", "2025-03-09T02:30", "2025-06-01T00:00"]
)
def test_calendar_features_use_utc(spark, text):
    time = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    features_df = with_calendar_features(
        create_dataframe(spark, [{"sample_time": time}], schemas.MEASUREMENT)
    )
    buckets = {
        "hour_start": hour_start("sample_time"),
        "month_start": utc_month("sample_time"),
    }
    (row,) = collect_rows(features_df.withColumns(buckets))
    assert (row["hour"], row["day_of_week"], row["month"]) == (
        time.hour,
        time.weekday(),
        time.month,
    )
    assert row["unix_time"] == time.timestamp()
    assert row["hour_start"] == time.replace(minute=0, second=0, microsecond=0)
    assert row["month_start"] == time.date().replace(day=1)


def test_converts_grid_coordinates_to_lat_lon(spark):
    expected = {
        ("651409.903", "313177.270"): (52.657570302, 1.717921581),
        ("400000", "-100000"): (49.0, -2.0),
        ("480000", "240000"): (52.052186653, -0.833188997),
        ("530000", "180000"): (51.503480037, -0.126747680),
        ("325000", "674000"): (55.953207914, -3.201241713),
    }
    for row in locate_records(records(spark, *expected)).collect():
        position = pytest.approx(expected[row.easting, row.northing], abs=2e-9)
        assert (row.latitude, row.longitude) == position


def test_invalid_coordinates_return_null_lat_lon(spark):
    coordinates = [
        ("412,000", "240000"),
        ("1", None),
        (None, "1"),
        ("2000000.1", "0"),
        ("NaN", "0"),
    ]
    located_df = locate_records(records(spark, *coordinates))
    for df in (located_df, shift_to_wgs84(located_df)):
        assert set(map(tuple, df.select("latitude", "longitude").collect())) == {
            (None, None)
        }


def test_datum_shift_matches_the_published_example(spark):
    (row,) = shift_to_wgs84(
        locate_records(records(spark, ("651409.903", "313177.270")))
    ).collect()
    assert row.latitude == pytest.approx(52 + 39 / 60 + 28.723 / 3600, abs=3e-7)
    assert row.longitude == pytest.approx(1 + 42 / 60 + 57.787 / 3600, abs=3e-7)


def test_region_falls_back_from_station_to_grid_cell(spark):
    coordinates = [
        ("480000", "249999.9"),
        ("-15000.9", "5"),
        ("-0.5", "5"),
        ("412,000", "5"),
        ("", "5"),
    ]
    regions = [
        row.region
        for row in assign_regions(
            records(spark, *coordinates, point_label="")
        ).collect()
    ]
    assert regions == ["E480000_N240000", "E-20000_N0", "E0_N0", None, None]
    station_row = assign_regions(
        records(spark, ("1", "1"), point_label=" ", point_notation="AN-1")
    ).first()
    assert (station_row.sampling_point, station_row.grid_cell, station_row.region) == (
        " ",
        "E0_N0",
        " ",
    )


def test_producer_region_requires_exact_prefix(spark):
    fallback_cases = dict.fromkeys(
        ["an-1", "AN1", " AN-1", "TH-9", "MD-1", "AN", "", None], "MD"
    )
    assert_maps(
        spark,
        producer_region,
        {"AN-1": "AN", "SO-": "SO", "NW-SW-1": "NW", **fallback_cases},
    )


def test_normalizes_labels_to_lowercase_ascii_alphanumerics(spark):
    expected = {
        "Sld Sus@105C": "sldsus105c",
        " B.O.D\u00a0atu": "bodatu",
        "\u212aÄ": "",
    }
    assert_maps(spark, lambda text: normalize_label(F.col(text)), expected)
