from datetime import datetime
from uuid import UUID

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tickloom.functions import text, times
from tickloom.operators.json_text import with_json_object, with_json_records
from tickloom.sources.tables import create_literal_df


def apply(spark, function, values, data_type="string"):
    """Apply a column function to the values and return a dict of input to result."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    rows = collect_rows(df.withColumn("result", function(F.col("value"))))
    return {row["value"]: row["result"] for row in rows}


def test_parse_bar_time_preserves_wall_clock_time(spark):
    expected = {
        "2025-04-20 16:00:00-04:00": datetime(2025, 4, 20, 16),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "0000-01-01", "2025-01-01 23:59:60", "2025-01-01\n"]
        ),
        **dict.fromkeys(
            ["2025-01-01 10:00:00.5", "２０２５-01-01", "2025", "now", "", None]
        ),
    }
    assert apply(spark, times.parse_bar_time, expected) == expected


def test_timestamps_in_dst_gap_are_floored_and_formatted_without_shifting(spark):
    time = datetime(2025, 3, 9, 2, 30, 5, 999_999)
    expected = {
        times.slot_of: datetime(2025, 3, 9),
        times.quote_time_text: "2025-03-09 02:30:05+00:00",
        times.display_time_text: "09/03/2025 02:30",
        times.quarter_label: "2025Q1",
        times.date_key: 20250309,
    }
    for function, result in expected.items():
        assert apply(spark, function, [time], "timestamp_ntz") == {time: result}


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    expected = {1741487400123: datetime(2025, 3, 9, 2, 30, 0, 123_000), 2**63 - 1: None}
    assert apply(spark, times.from_epoch_millis, expected, "bigint") == expected


def test_contains_any_ignores_only_ascii_case_and_matches_literally(spark):
    expected = {
        "TRACEBACKS": True,
        "tracebac\N{KELVIN SIGN}": False,
        "a.c": True,
        "abc": False,
    }
    assert (
        apply(spark, lambda line: text.contains_any(line, "traceback", "a.c"), expected)
        == expected
    )


def test_truncate_to_bytes_never_splits_a_character(spark):
    expected = {
        "abcdefg": "abcdef",
        "abc😀": "abc",
        "ab😀c": "ab😀",
        "abcdeé": "abcde",
        "": "",
    }
    assert (
        apply(spark, lambda value: text.truncate_to_bytes(value, 6), expected)
        == expected
    )


def test_name_based_uuids_are_valid_and_deterministic(spark):
    ids = apply(spark, text.name_based_uuid, "ab")
    assert ids == apply(spark, text.name_based_uuid, "ba")
    assert ids["a"] != ids["b"]
    assert UUID(ids["a"]).version == 3


def test_with_json_object_accepts_only_a_single_valid_object(spark):
    # The invalid inputs are synthetic test data.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{"_seal": "1"}]',
        "[{}]",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', "{'a': 1}", "null", "", None]
    expected = {'{"a": 1}': 1.0, '{"A": 1}': None, '{"a": "1"}': None, " {} ": None}
    df = create_literal_df(
        spark, [(value,) for value in [*invalid, *expected]], "text string"
    )
    rows = collect_rows(with_json_object(df, "text", "a double", "object"))
    assert {
        row["text"]: row["object"]["a"] for row in rows if row["object"]
    } == expected


def test_with_json_records_accepts_only_an_object_or_array_of_objects(spark):
    # The invalid inputs are synthetic test data.
    invalid = ["[{}, 1]", "[{}, null]", "[[{}]]", "{},{}", "[{}],[{}]", "[{}", '""', ""]
    expected = {
        "[]": 0,
        "\n{}": 1,
        '[{"a": {"b": 1}}, {}]': 2,
        **dict.fromkeys(invalid),
    }
    df = create_literal_df(spark, [(value,) for value in expected], "text string")
    for fields in ("a string", None):
        parsed_df = with_json_records(df, "text", fields, "records")
        assert (
            dict(parsed_df.select("text", F.array_size("records")).collect())
            == expected
        )
