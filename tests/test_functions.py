"""Edge case tests for the column expressions."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from feedtide.functions import json_values, messages, text, times


def assert_cases(spark, column_fn, cases: dict) -> None:
    """Assert that ``column_fn`` maps each input string in ``cases`` to its expected value."""
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


def with_json_parsing(column_fn):
    return lambda column: column_fn(json_values.parse_json_document(column))


def test_json_extraction_requires_fully_valid_document(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":"x"',
        '{"a":"x","b":',
        '{"a":"x"} tail',
        '{"a":"x"}}',
        '{"a":"x"},',
        '{"a":"x"},"b":1',
        '{"a":"x"}}]]',
        '{"a":"x"}]',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"},{"a":"y"}]',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},1,2,3,4,5,6] <html>junk',
        "{'a':'x'}",
        '{"a":"x","b":NaN}',
        '{"a":"x",}',
        "",
        None,
    ]
    valid = {
        ' {"a":"x"}\n': "x",
        '{"a":"\\u00e9"}': "é",
        '{"A":"x"}': None,
        '[{"a":"x"}]': None,
    }
    valid['{"a":"x","id":2,"id":2}'] = "x"
    assert_cases(
        spark,
        lambda c: json_values.json_text_field(c, "$.a"),
        valid | dict.fromkeys(malformed),
    )


def test_json_counter_accepts_only_quoted_or_unquoted_integers(spark):
    invalid = [
        "3.7",
        "3.0",
        "1e3",
        '"3.7"',
        '"1,204"',
        '"1_000"',
        '""',
        "true",
        "null",
        str(2**63),
    ]
    valid = {"12": 12, '"12"': 12, '" +12 "': 12, '"-4"': -4, str(2**63 - 1): 2**63 - 1}
    assert_cases(
        spark,
        with_json_parsing(json_values.json_counter),
        valid | dict.fromkeys(invalid),
    )


def test_only_unquoted_decimals_are_truncated(spark):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        "1e3": 1000,
        '"3.7"': None,
        '" 5"': 5,
        "1e300": None,
        "true": None,
    }
    assert_cases(spark, with_json_parsing(json_values.json_truncated_number), cases)


def test_json_flag_parses_booleans(spark):
    cases = {"true": True, '"false"': False, '"True"': None, "1": None}
    assert_cases(spark, with_json_parsing(json_values.json_flag), cases)


def test_dynamic_key_treats_dots_literally(spark):
    def extract_count(value):
        return json_values.json_counter(
            json_values.json_dynamic_key(value, "$.n", F.lit("t@3.11"))
        )

    cases = {
        '{"n":{"t@3.11":5,"t@3.11 x":6}}': 5,
        '{"n":{"t@3":{"11":5}}}': None,
        '{"n":[]}': None,
    }
    assert_cases(spark, with_json_parsing(extract_count), cases)


def test_extracts_file_and_account_names_from_urls(spark):
    file_cases = {
        "https://h/v1/a%20b.zip?x=1": "a%20b.zip?x=1",
        "https://h/v1/": "",
        "bare": "bare",
    }
    assert_cases(spark, text.url_file_name, file_cases | {None: None})
    account_cases = {
        "https://acct.blob.test/": "acct",
        "acct.blob.test": "",
        "a//b//c.d": "b",
    }
    assert_cases(spark, text.url_account_name, account_cases | {None: None})


def test_single_line_replaces_only_line_feeds(spark):
    assert_cases(spark, text.single_line, {" a\n\nb\r\tc\n": " a  b\r\tc "})


def test_payloads_use_minimal_json_escaping(spark):
    message = '⭐ "a/é\\"\n𝒳'
    quoted = json.dumps(message, ensure_ascii=False)
    sender_fields = (
        '"username":"slackbot","icon_emoji":":chart_with_upwards_trend:","mrkdwn":true'
    )
    assert_cases(
        spark, messages.slack_payload, {message: f'{{"text":{quoted},{sender_fields}}}'}
    )
    assert_cases(spark, messages.discord_payload, {message: f'{{"content":{quoted}}}'})


def test_time_differences_ignore_session_time_zone(spark):
    # Daylight saving time skips 02:00-03:00 on this date in the session time zone.
    start = datetime(2025, 3, 9, 1, 30)
    end = datetime(2025, 3, 9, 2, 30, 0, 1)
    difference = times.micros_between(
        times.timestamp_ntz_literal(start), times.timestamp_ntz_literal(end)
    )
    assert spark.range(1).select(difference).first()[0] == times.MICROS_PER_HOUR + 1
