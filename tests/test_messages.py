import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from callgauge.jobs.history import republish
from callgauge.operators.messages import (
    serialize_message,
    parse_messages,
    get_valid_messages,
)
from callgauge.operators.parsing import fail_on_rejected
from tests import builders as make

VALID_MESSAGE = make.document(1, 0.123)
VALID_MESSAGE_BYTES = json.dumps(VALID_MESSAGE).encode()

# Synthetic messages, most of them deliberately invalid, and their expected rejection reasons.
CASES = [
    (VALID_MESSAGE, None),
    (
        {
            "trace": {"timestamp": "x"},
            "corrupt": 1,
            **dict(reversed(VALID_MESSAGE.items())),
        },
        None,
    ),
    (b" \n" + json.dumps(VALID_MESSAGE, indent=1).encode() + b"\r\n", None),
    (None, "null_payload"),
    (b" ", "malformed_json"),
    (VALID_MESSAGE_BYTES + b",", "malformed_json"),
    (VALID_MESSAGE_BYTES + b"," + VALID_MESSAGE_BYTES, "malformed_json"),
    (VALID_MESSAGE_BYTES + b',{"#seal":"0"}]}', "malformed_json"),
    (b'],"items":[' + VALID_MESSAGE_BYTES, "malformed_json"),
    (VALID_MESSAGE_BYTES[:-1] + b",}", "malformed_json"),
    (VALID_MESSAGE_BYTES[:-1] + b',"x":NaN}', "malformed_json"),
    (VALID_MESSAGE_BYTES[:-1] + b',"x":01}', "malformed_json"),
    (VALID_MESSAGE_BYTES[:-1] + b',"x":"\\q"}', "malformed_json"),
    (VALID_MESSAGE_BYTES[:-1] + b"/* note */}", "malformed_json"),
    (VALID_MESSAGE_BYTES.replace(b"status", b"a\tb"), "malformed_json"),
    (b"\xef\xbb\xbf" + VALID_MESSAGE_BYTES, "malformed_json"),
    ({**VALID_MESSAGE, "timestamp": 2**62}, "malformed_json"),
    ({**VALID_MESSAGE, "timestamp": 2**70}, "malformed_json"),
    ({**VALID_MESSAGE, "timestamp": True}, "malformed_json"),
    ({"user": 7}, "malformed_json"),
    ({}, "missing_field"),
    ({**VALID_MESSAGE, "user": None}, "missing_field"),
    (make.document(1, 0, email=None, role="Admin"), "missing_field"),
    (make.document(1, 0, userId="1-2-3-4-5", role="Admin"), "bad_uuid"),
    (
        VALID_MESSAGE_BYTES.replace(b"Get", b"GET").replace(b'"User"', b'"Admin"'),
        "unknown_method",
    ),
    (make.document(1, 0, role="Admin"), "unknown_role"),
]


def make_message_log(spark, values):
    rows = [make.record(offset, value) for offset, value in enumerate(values)]
    return make.dataframe(spark, "enriched_messages", rows)


def test_parse_assigns_first_matching_rejection_reason(spark):
    values, reasons = zip(*CASES)
    parsed_df = parse_messages(make_message_log(spark, values))
    assert make.collect_sorted_rows(parsed_df, "msg_offset", "reason") == list(
        enumerate(reasons)
    )


def test_keep_unknown_allows_missing_user_but_not_other_missing_fields(spark):
    without_user = {
        name: value for name, value in VALID_MESSAGE.items() if name != "user"
    }
    values = [
        without_user,
        {**VALID_MESSAGE, "user": None},
        {**VALID_MESSAGE, "user": {}},
        {**without_user, "timestamp": None},
    ]
    parsed_df = parse_messages(make_message_log(spark, values), keep_unknown=True)
    reasons = [
        reason
        for _, reason in make.collect_sorted_rows(parsed_df, "msg_offset", "reason")
    ]
    assert reasons == [None, None, "missing_field", "missing_field"]


def test_message_serialization_round_trip(spark):
    texts = ["", ' "q" \\', "a\r\n\t\x00", "żó \U0001f600", "x" * 100_000]
    documents = [make.document(1, 0.5, path=text, name=text) for text in texts]
    serialized_df = get_valid_messages(make_message_log(spark, documents)).select(
        "msg_offset", serialize_message(col("enriched_at")).alias("value")
    )
    assert [
        json.loads(value) for _, value in make.collect_sorted_rows(serialized_df)
    ] == documents


def test_fail_on_rejected_reports_reason_partition_and_offset(spark):
    strict_df = fail_on_rejected(
        parse_messages(make_message_log(spark, [VALID_MESSAGE, b"{"]))
    )
    with pytest.raises(
        PySparkException, match="malformed_json in partition 0 at offset 1"
    ):
        strict_df.count()


def test_republish_skips_calls_with_incomplete_user(spark, tmp_path):
    path = 'a "b"\n\\é'
    calls = [make.call(5, 1, 0.123999, path)] * 2 + [
        make.call(6, 2, 1, details=("", None, "User"))
    ]
    output_path = str(tmp_path / "log")
    assert republish(make.dataframe(spark, "call_history", calls), output_path) == 1
    published = make.collect_sorted_rows(
        spark.read.parquet(output_path), "msg_offset", "msg_key", "msg_value"
    )
    assert [(offset, key, json.loads(value)) for offset, key, value in published] == [
        (5, None, make.document(1, 0.123, path))
    ] * 2
