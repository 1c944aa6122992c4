"""Tests for transaction decoding, validation and encoding. Malformed inputs are synthetic."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    make_df,
    make_message_rows,
    payload,
    iso_timestamp_at,
)
from tests.compare import collect_sorted_rows, collect_sorted_values
from txgate import transactions
from txgate.functions.json_text import describe_non_long_field
from txgate.functions.text import fold_label, shape
from txgate.functions.times import normalise_utc, parse_utc
from txgate.operators import rules
from txgate.sources.tables import FIELDS_SCHEMA, MESSAGE_SCHEMA, SCHEMAS
from txgate.transactions import FIELDS, ValidationConfig

MISSING_FIELD_REASON = "MISSING_MANDATORY_FIELD"
TIMESTAMP_FORMAT_REASON = "INVALID_TIMESTAMP_FORMAT"
AMOUNT_RANGE_REASON = "AMOUNT_OUT_OF_RANGE"
INVALID_SOURCE_REASON = "INVALID_SOURCE"
UNPARSEABLE_TIME_REASON = "LATE_EVENT_EXPIRED"


def evaluate_on_texts(spark, cases: dict, column_fn) -> dict:
    text_df = make_df(spark, [(text,) for text in cases], "text STRING")
    return dict(
        collect_sorted_rows(
            text_df.select("text", column_fn(F.col("text")).alias("result"))
        )
    )


def evaluate_on_payloads(spark, cases: dict, result_column: Column | str) -> dict:
    messages_df = make_df(spark, make_message_rows(list(cases)), MESSAGE_SCHEMA)
    validated_df = transactions.check(transactions.decode_fields(messages_df))
    return dict(collect_sorted_rows(validated_df.select("payload", result_column)))


def test_validation_returns_expected_error_codes_in_order(spark):
    cases = {
        payload(): [],
        payload(amount=1): [],
        payload(amount=10_000_000): [],
        payload(" "): [],
        payload(7): [],
        payload(source=None): [],
        payload(note={"amount": -1}): [],
        payload(timestamp=iso_timestamp_at(0).lower()): [],
        payload(amount=0): [AMOUNT_RANGE_REASON],
        payload(amount=10_000_001): [AMOUNT_RANGE_REASON],
        payload(amount=-(2**63)): [AMOUNT_RANGE_REASON],
        payload(amount=None): [MISSING_FIELD_REASON],
        payload(amount="12"): [MISSING_FIELD_REASON],
        payload(amount=1.0): [MISSING_FIELD_REASON],
        payload(amount=2**63): [MISSING_FIELD_REASON],
        payload(None): [MISSING_FIELD_REASON],
        payload(""): [MISSING_FIELD_REASON],
        payload(timestamp=None): [MISSING_FIELD_REASON, TIMESTAMP_FORMAT_REASON],
        payload(timestamp=""): [
            MISSING_FIELD_REASON,
            TIMESTAMP_FORMAT_REASON,
            UNPARSEABLE_TIME_REASON,
        ],
        payload(timestamp="soon"): [TIMESTAMP_FORMAT_REASON, UNPARSEABLE_TIME_REASON],
        payload(source=""): [INVALID_SOURCE_REASON],
        payload(source="WEB"): [INVALID_SOURCE_REASON],
        payload(amount=0, source="fax"): [AMOUNT_RANGE_REASON, INVALID_SOURCE_REASON],
        b"junk": [MISSING_FIELD_REASON, TIMESTAMP_FORMAT_REASON],
        None: [MISSING_FIELD_REASON, TIMESTAMP_FORMAT_REASON],
    }
    assert evaluate_on_payloads(spark, cases, "validation_errors") == cases
    expected_reasons = {
        content: " | ".join(codes) or None for content, codes in cases.items()
    }
    assert evaluate_on_payloads(spark, cases, "error_reason") == expected_reasons
    assert evaluate_on_payloads(spark, cases, "is_valid") == {
        key: not codes for key, codes in cases.items()
    }


def test_decodes_fields_only_from_well_formed_json_objects(spark):
    cases = {
        payload(amount={"nested": [1]}): "ann",
        b'{"amount": "x", "user_id": "after the fault"}': "after the fault",
        b'{"user_\\u0069d": "\\u00e9"}': "é",
        b'{"user_id": true}': "true",
        b'{"USER_ID": "ann"}': None,
        payload()[:-1]: None,
        payload(amount="x")[:-10]: None,
        b"[" + payload() + b"]": None,
        b'"ann"': None,
        b"": None,
    }
    assert evaluate_on_payloads(spark, cases, "user_id") == cases


def test_decodes_large_payload_without_truncation(spark):
    cases = {json.dumps({"note": "x" * 200_000, "user_id": "last"}).encode(): "last"}
    assert evaluate_on_payloads(spark, cases, "user_id") == cases


def test_distinguishes_amount_type_mismatch_from_missing_amount(spark):
    cases = {
        payload(amount="12"): "string",
        payload(amount="true"): "string",
        payload(amount=1.0): "decimal",
        b'{"amount": 1e3}': "decimal",
        payload(amount=2**63): "big_integer",
        payload(amount=False): "boolean",
        payload(amount=[]): "array",
        payload(amount={}): "object",
        payload(amount=None): None,
        payload(amount=2**63 - 1): None,
        b"{}": None,
        b'{"amount": "12"': None,
    }
    actual_type = describe_non_long_field(F.col("payload").cast("string"), "amount")
    assert (
        evaluate_on_payloads(
            spark, cases, F.when(transactions.mistyped_amount().fired, actual_type)
        )
        == cases
    )


def test_event_times_are_parsed_strictly_as_utc(spark):
    cases = {
        "2024-02-29T08:15:00Z": datetime(2024, 2, 29, 8, 15),
        "2024-02-29t23:59:59z": datetime(2024, 2, 29, 23, 59, 59),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
        "2023-02-29T08:15:00Z": None,
        "2024-02-29T24:00:00Z": None,
        "2024-02-29T08:15:60Z": None,
        "2024-2-29T08:15:00Z": None,
        "2024-02-29T08:15:00": None,
        "2024-02-29T08:15:00.0Z": None,
        "2024-02-29T08:15:00+00:00": None,
        "2024-02-29T08:15:00Z\n": None,
        " 2024-02-29T08:15:00Z": None,
        "1709194500": None,
        "": None,
        None: None,
    }
    assert evaluate_on_texts(spark, cases, parse_utc) == cases


def test_normalises_unambiguous_timestamps_to_strict_format(spark):
    cases = {
        " 2024-02-29 08:15:00 ": "2024-02-29T08:15:00Z",
        "2024-02-29T08:15:00.9999999999Z": "2024-02-29T08:15:00Z",
        "2024-03-01T00:30:00+07:00": "2024-02-29T17:30:00Z",
        "1969-12-31T23:59:59.5-18:00": "1970-01-01T17:59:59Z",
        "2024-02-29T08:15:00+18:01": None,
        "2024-02-30 08:15:00": None,
        "2024-02-29t08:15:00": None,
        "29/02/2024 08:15": None,
    }
    assert evaluate_on_texts(spark, cases, normalise_utc) == cases


def test_text_helpers_change_ascii_only(spark):
    label_cases = {" \tWeB ": "web", "\nPOS": "\npos", "ÉA": "Éa"}
    assert evaluate_on_texts(spark, label_cases, fold_label) == label_cases
    shape_cases = {"Feb 29, ２０24é": "Aaa 99, ２０99é", "": ""}
    assert evaluate_on_texts(spark, shape_cases, shape) == shape_cases


@pytest.mark.parametrize(
    ("checks", "passing"),
    [
        (ValidationConfig(), ["plain", "sourceless"]),
        (ValidationConfig(min_amount=None, max_amount=50), ["negative"]),
        (ValidationConfig(sources=None), ["faxed", "plain", "sourceless"]),
        (ValidationConfig(sources=[]), ["sourceless"]),
        (ValidationConfig(source_required=True), ["plain"]),
    ],
)
def test_validation_rules_are_configurable(spark, checks, passing):
    rows = [
        ("plain", 100, iso_timestamp_at(0), "web"),
        ("negative", -5, iso_timestamp_at(0), "web"),
        ("faxed", 100, iso_timestamp_at(0), "fax"),
        ("sourceless", 100, iso_timestamp_at(0), None),
    ]
    valid_df, rejected_df = rules.split_by_validity(
        transactions.check(make_df(spark, rows, FIELDS_SCHEMA), checks)
    )
    assert collect_sorted_values(valid_df, "user_id") == passing
    assert rejected_df.count() == len(rows) - len(passing)


def test_late_and_future_thresholds_have_microsecond_precision(spark):
    over_limit = timedelta(minutes=3, microseconds=1)
    rows = [
        (time_at(0) - over_limit, time_at(0)),
        (time_at(-180), time_at(0)),
        (time_at(180), time_at(0)),
        (time_at(0) + over_limit, time_at(0)),
    ]
    times_df = make_df(
        spark,
        [*rows, (time_at(9000), None)],
        "ingest_time TIMESTAMP, event_time TIMESTAMP",
    )
    validated_df = rules.validate(
        times_df, [transactions.late_arrival(), transactions.future_dated()]
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            validated_df, "ingest_time", "error_reason"
        )
    ]
    assert reasons == ["FUTURE_TIMESTAMP", None, None, "LATE_ARRIVAL", None]


def test_encodes_compact_json_and_omits_null_fields(spark):
    rows = [
        ("é\n\x1f/", 5, iso_timestamp_at(0), None),
        ("", None, iso_timestamp_at(0), "web"),
    ]
    encoded_df = transactions.encode(
        transactions.check(make_df(spark, rows, FIELDS_SCHEMA))
    )
    assert collect_sorted_values(encoded_df, "value") == [
        '{"user_id":"","timestamp":"2024-02-29T00:00:00Z","source":"web","is_valid":false,'
        '"error_reason":"MISSING_MANDATORY_FIELD"}',
        '{"user_id":"é\\n\\u001F/","amount":5,"timestamp":"2024-02-29T00:00:00Z","is_valid":true}',
    ]


def test_encode_decode_round_trip(spark, odd_dir):
    archive_df = transactions.read_archive(spark, odd_dir)
    messages_df = transactions.encode(archive_df, extra=()).toDF("payload")
    assert collect_sorted_rows(
        transactions.decode_fields(messages_df), *FIELDS
    ) == collect_sorted_rows(archive_df, *FIELDS)


def test_invalid_first_arrival_suppresses_valid_duplicate(spark):
    rows = [
        (1, 0, time_at(1), "ann", 100, iso_timestamp_at(0), "web"),
        (0, 9, time_at(1), "ann", -1, iso_timestamp_at(0), "web"),
        (0, 10, time_at(2), "ann", 300, iso_timestamp_at(0).lower(), "web"),
    ]
    accepted_df = transactions.get_accepted_records(
        make_df(spark, rows, SCHEMAS["txn_archive"])
    )
    assert collect_sorted_values(accepted_df, "amount") == [300]


def test_duplicate_archive_records_are_counted_once(spark):
    offsets = [-65, -64, -1, 0, 63, 64, 2**63 - 1]
    rows = [
        (partition, offset, offset < 0) for partition in (0, 1) for offset in offsets
    ] * 3
    archive_df = make_df(
        spark, rows, "partition_id BIGINT, log_offset BIGINT, negative BOOLEAN"
    )
    assert collect_sorted_rows(
        transactions.count_distinct_records(archive_df, "negative")
    ) == [(False, 8), (True, 6)]
