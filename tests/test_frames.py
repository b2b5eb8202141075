import random
import uuid

from callgauge.operators.frames import parse_frames
from callgauge.schemas import METHODS
from tests import builders as make

USER_ID = "ffeeddcc-bbaa-4988-8766-554433221100"
USER_ID_BYTES = uuid.UUID(USER_ID).bytes


def parse_payloads(spark, payloads, **frame_kwargs):
    rows = [
        make.frame(offset, 0, payload, **frame_kwargs)
        for offset, payload in enumerate(payloads)
    ]
    parsed_df = parse_frames(make.dataframe(spark, "api_frames", rows))
    columns = "msg_offset", "user_id", "http_method", "api_path", "reason"
    return [row[1:] for row in make.collect_sorted_rows(parsed_df, *columns)]


def test_invalid_payloads_report_rejection_reason(spark):
    expected_reasons = {
        None: "null_payload",
        b"": "short_uuid",
        USER_ID_BYTES[:15]: "short_uuid",
        USER_ID_BYTES: "missing_method",
        USER_ID_BYTES + b"\x00": "unknown_method",
        USER_ID_BYTES + b"\x05path": "unknown_method",
        USER_ID_BYTES + b"\x81": "unknown_method",
    }
    assert parse_payloads(spark, expected_reasons) == [
        (None, None, None, reason) for reason in expected_reasons.values()
    ]


def test_filters_out_unknown_topics(spark):
    assert parse_payloads(spark, [USER_ID_BYTES + b"\x01", None], topic="api-v3") == []


def test_decoding_matches_python_on_random_bytes(spark):
    # Paths are random byte sequences, biased towards invalid UTF-8.
    rng = random.Random(5)
    alphabet = b"\x00 a/\x80\x90\xa0\xbf\xc0\xc5\xe0\xe2\xed\xf0\xf4\xff"
    calls = [
        (rng.randbytes(16), rng.randint(1, 4), bytes(rng.choices(alphabet, k=i % 9)))
        for i in range(3000)
    ]
    assert parse_payloads(
        spark, [user + bytes([method_code]) + path for user, method_code, path in calls]
    ) == [
        (
            str(uuid.UUID(bytes=user)),
            METHODS[method_code - 1],
            path.decode(errors="replace"),
            None,
        )
        for user, method_code, path in calls
    ]
