"""Tests for response body parsing. The malformed bodies and values are synthetic."""

from pyspark.sql.functions import col, concat, format_string, lit, repeat, to_json

from tests.support import make_page_response, record, responses, collect_sorted
from tideline.plans.screening import validate_and_route_records
from tideline.sources.responses import records, summarize_responses


def test_valid_response_requires_success_status_and_well_formed_body_with_value_array():
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"value": [{"Id": 1}, {"Id"',
        '{"value": [{"Id": 1}]}]}',
        '{"value": [1]} junk',
        '{"value": "[1]"}',
        '{"value": {"Id": 1}}',
        '[{"value": []}]',
        '{"value":[{"Id":"1"}]},"x":1',
        '{"value":[{"Id":"1"}]}}]]<html>',
        '{"value": [1]}, {"value": ["end"]}]}',
        '{"value": [1], "value": [1 2]}',
        '{"value": [{"Id": nul, "Id": 1}]}',
        "{'value': [NaN]}",
    ]
    responses_df = responses(
        make_page_response(),
        make_page_response(None, {}),
        make_page_response({}, http_status=429),
        *[{"body": body} for body in invalid_bodies],
    )
    counts = [
        count
        for _, count in collect_sorted(
            summarize_responses(responses_df), "response_id", "element_count"
        )
    ]
    assert counts == [0, 2] + [None] * (len(invalid_bodies) + 1)
    assert collect_sorted(records(responses_df), "response_id", "array_index") == [
        (2, 1)
    ]


def test_duplicate_json_keys_keep_last_value_with_default_spark_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    body = r"""{"value": [], "value": [
        {"a": 1, "in": {"b": [{"a": "\\"}], "b" : 1.10}, "t": "\"a\": 0, \"a\"", "a": 2}, {"a": 3}
    ]}"""
    parsed_df = records(responses({"body": body})).select(
        "array_index", to_json("record")
    )
    assert collect_sorted(parsed_df) == [
        (0, r'{"a":2,"in":{"b":1.1},"t":"\"a\": 0, \"a\""}'),
        (1, '{"a":3}'),
    ]


def test_page_exceeding_variant_size_limit_is_fully_parsed(spark):
    element = format_string('{"Note":"%s"},', repeat(col("id").cast("string"), 2_820))
    body = concat(lit('{"value":['), repeat(element, 49_999), lit("{}]}"))
    responses_df = spark.range(1).select(
        body.alias("body"), lit(200).alias("http_status")
    )
    assert summarize_responses(responses_df).first().element_count == 50_000


def test_records_are_accepted_or_quarantined_with_first_validation_error(warehouse):
    elements = [
        record(1, Total="-12.50", Price=1e30),
        record(2, changed=None),
        None,
        '{"Id": 1}',
        {},
        record(None, InstallationId="south"),
        record(1, InstallationId="North", Total="n/a"),
        record(1, APIRemovedDate="2025-02-30T00:00:00"),
        record(1, APICreateDate="2025-03-01 00:00:00"),
        record(1, Amount="1e3"),
        record(1, Balance=True),
    ]
    validate_and_route_records(
        warehouse, responses(make_page_response(*elements)), "ACCEPTED", "REJECTED"
    )
    assert collect_sorted(warehouse.read("ACCEPTED"), "array_index") == [(0,), (1,)]
    assert [
        reason
        for _, reason in collect_sorted(
            warehouse.read("REJECTED"), "array_index", "reason"
        )
    ] == [
        *["not_object", "not_object", "no_tenant", "no_id", "wrong_tenant"],
        *["bad_date", "bad_date", "bad_number", "bad_number"],
    ]
    assert collect_sorted(
        warehouse.read("REJECTED").filter("array_index = 4"), "json"
    ) == [("{}",)]
