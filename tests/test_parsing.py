"""Compare CSV and JSON parsing with Python's parsers. All malformed inputs are synthetic."""

import csv
import itertools
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, index_by_key, create_dataframe, collect_rows
from weirwatch import schemas
from weirwatch.operators import enrich, export
from weirwatch.operators.payloads import with_json_fields, with_parse_error
from weirwatch.plans import ingest
from weirwatch.sources.exports import read_export_files
from weirwatch.sources.tables import read_table
from weirwatch.streaming.decoding import ERROR_REASONS

CSV_COLUMNS = schemas.EXPORT_CELLS.names


def parse_csv_line(line):
    """Parse a CSV record into fields character by character; return None for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def split(spark, lines):
    rows = [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]
    return index_by_key(
        export.split_lines(create_dataframe(spark, rows, schemas.EXPORT_LINE)),
        "line_no",
    )


def messages(spark, payloads):
    rows = [
        {"msg_no": msg_no, "payload": payload}
        for msg_no, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, rows, schemas.MESSAGE)


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a",\n', repeat=n)
    ]
    rows = split(spark, lines)
    for line_no, line in enumerate(lines):
        fields = parse_csv_line(line)
        assert rows[line_no]["rejected_line"] == (line if fields is None else None)
        padded = [field or None for field in fields or []] + [None] * len(CSV_COLUMNS)
        assert [rows[line_no][name] for name in CSV_COLUMNS] == padded[
            : len(CSV_COLUMNS)
        ], line


def test_skips_headers_and_empty_lines_and_preserves_long_fields(spark):
    remark = 'a "b", \\ 水\n' * 20_000
    long_line = "," * 10 + '"' + remark.replace('"', '""') + '",surplus'
    rows = split(spark, [export.HEADER_LINE, "", None, long_line, "," * 11 + '"open'])
    assert rows.keys() == {3, 4}
    assert rows[3]["remark"] == remark and rows[4]["rejected_line"]


def test_csv_records_are_numbered_by_file_name_and_position(spark, work, tmp_path):
    records = [[f"id{n}", *[""] * 9, f'line one\n"{n}", two'] for n in range(60)]
    (tmp_path / "csv").mkdir()
    for name, part in (("a.csv", records[:10]), ("b.csv", records[10:])):
        with open(tmp_path / "csv" / name, "w", newline="") as file:
            csv.writer(file).writerows([list(schemas.EXPORT_COLUMN_MAPPING), *part])
    rows = index_by_key(
        read_export_files(spark, str(tmp_path / "csv"), work), "line_no"
    )
    assert [
        [rows[n + 1][name] or "" for name in CSV_COLUMNS] for n in range(60)
    ] == records
    assert len(rows) == 60


def test_dead_letter_reasons(spark):
    payloads_by_reason = {
        "empty": [None, "", " \t\r\n"],
        "malformed": [
            "link down",
            '{"@id":"a"',
            "{'@id':'a'}",
            '{"@id":"a"} x',
            '{"@id":"a"}{"@id":"b"}',
            '{"@id":"a"},{"@id":"b"}',
            '{"@id":"a"}]',
            '{"@id":"a"}}',
            '{"@id":"a",}',
            "nul",
            " ",
            '{"@id":"a","n":NaN}',
            '{"@id":"a","n":01}',
            '{"@id":"a","t":"\t"}',
            '{"@id":"\\x"}',
            '{"@id":"a"},"b":1',
            '{"@id":"a"}],"b":[1',
            '{"@id":"a"},null],"_ended":true}',
            '{"@id":"a"}],"_values":[{"@id":"b"}',
            '{"@id":"a"},1],"z":[2',
            '{"@id":"a"},{}]}',
            "[1,]",
            "1 2",
            '{"@id":"a"} // note',
        ],
        "not_object": [
            "[]",
            '[{"@id":"a"}]',
            "null",
            " null\n",
            '"x"',
            '""',
            "17",
            "-1.5e3",
            "true",
        ],
        "no_id": [
            "{}",
            '{"@id":"","id":null}',
            '{"ID":"a"}',
            '{"x":{"id":"a"}}',
            '{"id":"a","id":null}',
        ],
        None: [
            '{"@id":" "}',
            ' {"id":0}\n',
            '{"\\u0040id":"a"}',
            '{"@id":null,"id":false}',
            '{"id":[]}',
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    actual = {
        row.payload: row.reason
        for row in enrich.dead_letters(messages(spark, expected)).collect()
    }
    assert actual == {payload: reason for payload, reason in expected.items() if reason}


def test_fields_use_fallback_keys_and_preserve_raw_text(spark):
    payload = """{"@id": "", "id": 1.50, "result": "first", "result" : 1e3, "easting": -0,
        "sample": {"samplingPoint": {"label": "nested"}}, "sample.samplingPoint.notation": " ",
        "determinand.label": null, "determinand": {"a": [1.0, "]}\\""] }, "unit": "\\u00b5g/L",
        "sample_time": true, "northing": [ ]}"""
    (row,) = collect_rows(
        enrich.resolve_fields(messages(spark, [payload])).select(*enrich.FIELD_KEYS)
    )
    assert row == {
        "id": "1.50",
        "sampling_point": " ",
        "time_text": "true",
        "determinand": '{"a": [1.0, "]}\\""] }',
        "result_text": "1e3",
        "unit": "µg/L",
        "easting_text": "-0",
        "northing_text": "[ ]",
        "producer_region": None,
    }


def test_parses_large_and_deeply_nested_payloads(spark):
    long_text = '"\\ x' * 50_000
    nested_array = "[" * 200 + "]" * 200
    payloads = [
        json.dumps({"unit": long_text, "id": 5}),
        f'{{"deep": {nested_array}, "id": 1.50, "result" :\n1e3 }}',
    ]
    rows = index_by_key(enrich.resolve_fields(messages(spark, payloads)), "msg_no")
    assert (rows[0]["id"], rows[0]["unit"]) == ("5", long_text)
    assert (rows[1]["id"], rows[1]["result_text"]) == ("1.50", "1e3")


MALFORMED_JSON_TOKENS = st.lists(
    st.sampled_from([*'{}[],:" 1', "null", "true", '"a"', '"a":', "\\", "'"]),
    max_size=7,
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 3), MALFORMED_JSON_TOKENS),
        min_size=150,
    )
)
def test_mutated_payload_validation_matches_strict_parser(spark, edits):
    valid_json = '{"@id":"a","n":[1,{"b":2}]}'
    payloads = [
        valid_json[:pos] + "".join(tokens) + valid_json[pos + num_deleted :]
        for pos, num_deleted, tokens in edits
    ]
    validated_df = with_parse_error(
        enrich.resolve_fields(messages(spark, payloads)), F.lit(True)
    )
    for row in validated_df.collect():
        assert row.refusal == brute_force.refusal(row.payload)
        assert row.is_object == (row.refusal is None)


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_enriched_message_decoding_matches_python_parser(spark, request, source):
    data_dir = request.getfixturevalue(source)
    encoded_messages = collect_rows(read_table(spark, data_dir, "enriched_payloads"))
    result = ingest.enriched_decode_stream(spark, data_dir)
    expected = [
        brute_force.decoded(message, schemas.READING.names)
        for message in encoded_messages
    ]
    assert_same_rows(result, brute_force.only(expected, *result.columns), tolerance=0)
    assert {row["reason"] for row in expected} == {None, *ERROR_REASONS}


KEYS = st.sampled_from(["k", "a.b", '"'])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('ab"\\{}[]:, \n水', max_size=6),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(KEYS, children),
    max_leaves=6,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(KEYS, JSON_VALUES), min_size=15))
def test_json_fields_match_python_parser(spark, objects):
    parsed_df = with_json_fields(
        messages(spark, map(json.dumps, objects)), "m", F.col("payload"), ["k", "a.b"]
    )
    for msg_no, row in index_by_key(parsed_df, "msg_no").items():
        for key, text in row["m"].items():
            value = objects[msg_no].get(key)
            assert text == (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
