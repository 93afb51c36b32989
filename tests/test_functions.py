"""Tests for column expressions. All values, including the malformed JSON, are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import MALFORMED_BODIES, MALFORMED_LINES, MALFORMED_COORDINATES
from tierlake.functions import contacts, dates, geo, numbers, payloads, text
from tierlake.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Evaluate a column expression and map each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        rows = df.select(expression(F.col("value"))).collect()
        return {value: row[0] for value, row in zip(values, rows, strict=True)}

    return evaluate_expression


def test_to_double_parses_numeric_strings_and_returns_null_otherwise(evaluate):
    expected = {
        "37.7749": 37.7749,
        " -1.5 ": -1.5,
        "1e3": 1000.0,
        "+.5": 0.5,
        "-inf": -math.inf,
    }
    expected |= dict.fromkeys(MALFORMED_COORDINATES)
    assert evaluate(numbers.to_double, expected) == expected
    assert math.isnan(evaluate(numbers.to_double, ["NaN"])["NaN"])


def test_to_whole_number_preserves_precision(evaluate):
    expected = {
        "1.2e1": 12,
        " 7 ": 7,
        "9007199254740993": 2**53 + 1,
        "1.5": None,
        "1e30": None,
    }
    assert evaluate(numbers.to_whole_number, expected) == expected


def test_parse_record_requires_single_json_object(evaluate):
    parsed = evaluate(lambda line: payloads.parse_record(line, ["id"]), MALFORMED_LINES)
    assert parsed == dict.fromkeys(MALFORMED_LINES)


def test_parse_records_requires_single_array_of_objects(evaluate):
    parsed = evaluate(
        lambda body: payloads.parse_records(body, ["id"]), [*MALFORMED_BODIES, " [] "]
    )
    assert parsed == dict.fromkeys(MALFORMED_BODIES) | {" [] ": []}


def test_fields_are_extracted_by_case_sensitive_key_as_compact_json(evaluate):
    expected = {
        '{"ID": "a"}': None,
        '{"id": 7}': "7",
        '{"id": {"a": [1, null]}}': '{"a":[1,null]}',
    }
    assert (
        evaluate(lambda line: payloads.parse_record(line, ["id"])["id"], expected)
        == expected
    )


def test_parse_record_preserves_numeric_literals(evaluate):
    values = [
        "12345678.9",
        "1e999",
        "-0",
        "45.123456789012345678901",
        '[1.10,{"a":"2.5, \\"3.5"}]',
    ]
    expected = {
        f'{{"x": "1.5]", "id" : {value} , "y": 2.5}}': value for value in values
    }
    assert (
        evaluate(lambda line: payloads.parse_record(line, ["id"])["id"], expected)
        == expected
    )


def test_key_types_distinguishes_numeric_strings_from_numbers(evaluate):
    line = '{"a": "1", "b": 1, "c": {"d": 2}, "e": [], "f\\"": null, "b": true}'
    actual = dict(evaluate(payloads.key_types, [line])[line])
    assert actual == {
        "a": "string",
        "b": "boolean",
        "c": "object",
        "e": "array",
        'f"': "null",
    }


def test_case_whitespace_and_unicode_are_normalised(evaluate):
    expected = {" São \t PAULO": "são paulo", "01": "01", " \n": None, None: None}
    assert evaluate(text.standardised, expected) == expected


def test_placeholder_and_short_phone_numbers_become_null(evaluate):
    expected = {"(055) 501-0199": "0555010199", "000 000 0000": None, "12345": None}
    assert evaluate(contacts.phone_digits, expected) == expected


def test_website_host_strips_scheme_port_and_path(evaluate):
    expected = {
        " HTTPS://www.Ale.example:80/a?b": "ale.example",
        "no site": None,
        "x/a.b": None,
    }
    assert evaluate(contacts.website_host, expected) == expected


def test_dates_are_utc_in_any_session_time_zone(evaluate):
    expected = {
        datetime(2024, 2, 29, 23, 59, tzinfo=UTC): date(2024, 2, 29),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert evaluate(dates.utc_date, expected, "timestamp") == expected


def test_distance_handles_antimeridian_crossing(evaluate):
    def distance_to(longitude):
        return geo.distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), longitude)

    expected = {-179.5: 111.19493, -0.5: 20015.0868}
    assert evaluate(distance_to, expected, "double") == pytest.approx(expected)
