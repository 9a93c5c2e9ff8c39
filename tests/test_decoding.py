"""Tests for message decoding. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime

import pytest

from footfall.functions.scans import located
from footfall.operators.decoding import get_valid_events, decode
from footfall.schemas import MESSAGES
from footfall.sinks.topic import to_topic_messages
from footfall.sources.tables import read_events
from footfall.sources.topic import records_to_messages
from tests.support import at, create_df, collect_sorted_rows

EVENT_TIME = datetime(2025, 3, 9, 2, 30, 15, 123000)
TRUNCATED_EVENT_TIME = EVENT_TIME.replace(microsecond=0)
PAYLOAD_PREFIX = '{"event_time":"2025-03-09T02:30:15.123"'
VALID_PAYLOAD = PAYLOAD_PREFIX + ',"area_id":"a"}'


def timed(written) -> str:
    return json.dumps({"event_time": written, "area_id": "a"})


ACCEPTED_PAYLOADS = {
    PAYLOAD_PREFIX
    + ',"area_id":"湖","action":"in","user_id":"u"}': (EVENT_TIME, "湖", "in", "u"),
    ' \n{ "user_id" : "u",\n"area_id":" A ", "event_time": "2025-03-09T02:30:15.123"}\n': (
        EVENT_TIME,
        " A ",
        None,
        "u",
    ),
    PAYLOAD_PREFIX
    + r',"area_id":"湖 \"x\" 🎡\n"}': (EVENT_TIME, '湖 "x" 🎡\n', None, None),
    PAYLOAD_PREFIX + ',"area_id":"","action":null}': (EVENT_TIME, "", None, None),
    PAYLOAD_PREFIX
    + ',"area_id":7,"action":true,"user_id":123456789012345678901234}': (
        EVENT_TIME,
        "7",
        "true",
        "123456789012345678901234",
    ),
    PAYLOAD_PREFIX
    + ',"area_id":1.50,"action":-0,"user_id": 1e3}': (EVENT_TIME, "1.50", "-0", "1e3"),
    PAYLOAD_PREFIX
    + ',"area_id":"1.5","reader":{"area_id":1.50,"user_id":"other"}}': (
        EVENT_TIME,
        "1.5",
        None,
        None,
    ),
    PAYLOAD_PREFIX
    + ',"area_id":"a","unreadable":"x","items":[1],"trace":"'
    + "f" * 50_000
    + '"}': (EVENT_TIME, "a", None, None),
    '{"meta":{"user_id":9007199254740992},'
    + VALID_PAYLOAD[1:-1]
    + ',"user_id":9007199254740993}': (
        EVENT_TIME,
        "a",
        None,
        "9007199254740993",
    ),
    '{"meta":{"user_id":7.0},'
    + VALID_PAYLOAD[1:-1]
    + ',"user_id":7}': (EVENT_TIME, "a", None, "7"),
    '{"meta":{"area_id":"x"},'
    + PAYLOAD_PREFIX[1:]
    + ',"area_id":1.50}': (EVENT_TIME, "1.50", None, None),
    PAYLOAD_PREFIX
    + r',"area_id":"\":1.50\\","x":[1,{"y":2}],"user_id":-2.0E+5}': (
        EVENT_TIME,
        '":1.50\\',
        None,
        "-2.0E+5",
    ),
    timed("2025-03-09T02:30:15.123Z"): (EVENT_TIME, "a", None, None),
    timed("2025-03-09T02:30:15.123999999999Z"): (EVENT_TIME, "a", None, None),
    timed("2025-03-09T02:30:15.1"): (
        EVENT_TIME.replace(microsecond=100000),
        "a",
        None,
        None,
    ),
    timed("2025-03-09T02:30:15"): (TRUNCATED_EVENT_TIME, "a", None, None),
    timed("2025-03-09T02:30:15Z"): (TRUNCATED_EVENT_TIME, "a", None, None),
    timed("1969-12-31T23:59:59.9999"): (
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        "a",
        None,
        None,
    ),
}
REJECTED_PAYLOADS = {
    "not_json_object": [
        None,
        "",
        " ",
        "reader restarted",
        "null",
        "7",
        '"text"',
        '""',
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:20],
        VALID_PAYLOAD + " tail",
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + ",",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + ',{"action":"1"}]}',
        '],"items":[' + VALID_PAYLOAD,
        '{}],"items":[' + VALID_PAYLOAD,
        '{}],"items":[{},' + VALID_PAYLOAD,
        VALID_PAYLOAD + '],"other":[{}',
        VALID_PAYLOAD[:-1] + ",7:1}",
        *(
            VALID_PAYLOAD[:-1] + f',"x":{number}}}'
            for number in ("1.", "-", "1e", "+1", ".5", "1 2")
        ),
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD[:-1] + ',"x":NaN}',
        VALID_PAYLOAD[:-1] + ',"x":01}',
        VALID_PAYLOAD[:-1] + ',"x":[1,}',
        VALID_PAYLOAD[:-1] + ',"x":"a\tb"}',
        VALID_PAYLOAD[:-1] + ',"x":"\\q"}',
        VALID_PAYLOAD[:-1] + "/* note */}",
    ],
    "no_event_time": [
        "{}",
        timed(None),
        '{"Event_Time":"2025-03-09T02:30:15","area_id":"a"}',
    ],
    "bad_event_time": [
        '{"event_time":"soon"}',
        *map(
            timed,
            (
                1759112712500,
                True,
                "",
                {"at": 1},
                "2025-03-09",
                "2025-03-09T02:30",
                "2025-03-09 02:30:15",
            ),
        ),
        *map(
            timed,
            (
                "2025-03-09T02:30:15+08:00",
                "2025-03-09T02:30:15.",
                "2025-03-09T02:30:15z",
                "2025-03-09T02:30:15\n",
            ),
        ),
        *map(
            timed,
            (
                "2025-02-29T02:30:15",
                "2025-13-01T02:30:15",
                "2025-03-09T24:00:00",
                "2025-03-09T23:59:60",
            ),
        ),
        *map(
            timed,
            (
                " 2025-03-09T02:30:15",
                "2025-3-9T02:30:15",
                "0000-01-01T00:00:00",
                "2025-03-09T02:30:151",
            ),
        ),
    ],
    "no_area_id": [
        PAYLOAD_PREFIX + "}",
        PAYLOAD_PREFIX + ',"area_id":null}',
        PAYLOAD_PREFIX + ',"AREA_ID":"a"}',
    ],
}
REJECTION_REASONS = {
    payload: reason
    for reason, payloads in REJECTED_PAYLOADS.items()
    for payload in payloads
}


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        MESSAGES,
        [(index, 0, index, at(0), payload) for index, payload in enumerate(payloads)],
    )


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    messages = create_messages_df(spark, [*ACCEPTED_PAYLOADS, *REJECTION_REASONS])
    rows = collect_sorted_rows(
        decode(messages),
        "payload",
        "reason",
        "event_time",
        "area_id",
        "action",
        "user_id",
    )
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("payload", ACCEPTED_PAYLOADS, ids=lambda payload: payload[:90])
def test_valid_payloads_decode_to_events(decoded, payload):
    assert decoded[payload] == (None, *ACCEPTED_PAYLOADS[payload])


@pytest.mark.parametrize("payload", REJECTION_REASONS)
def test_invalid_payloads_get_first_matching_rejection_reason(decoded, payload):
    assert decoded[payload][0] == REJECTION_REASONS[payload]


def test_fast_path_matches_json_parser(spark):
    """Compare both paths on single-character mutations of a canonical payload. A leading space forces full parsing."""
    canonical = PAYLOAD_PREFIX + ',"area_id":"湖","action":"in","user_id":"7"}'
    payloads = [
        canonical[:index] + char + canonical[index + 1 :]
        for index in range(len(canonical))
        for char in '"\\\n\x7f}09 🎡'
    ]
    fast_path_rows, parser_rows = (
        collect_sorted_rows(
            decode(
                create_messages_df(spark, (prefix + payload for payload in payloads))
            ).drop("payload")
        )
        for prefix in ("", " ")
    )
    assert fast_path_rows == parser_rows
    assert {row[-1] for row in parser_rows} == {None, *REJECTED_PAYLOADS}


def test_scans_round_trip_through_topic_messages(spark, odd_data, tiny_blocks):
    events = read_events(spark, str(odd_data))
    messages = to_topic_messages(events, partitions=3)
    assert collect_sorted_rows(
        get_valid_events(decode(messages))
    ) == collect_sorted_rows(located(events))
    positions = [
        row[2:]
        for row in collect_sorted_rows(
            messages, "arrived_at", "message_id", "topic_offset", "topic_partition"
        )
    ]
    assert positions == [divmod(index, 3) for index in range(events.count())]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    arrived_at = datetime(2025, 9, 29, 4, tzinfo=UTC)
    records = spark.createDataFrame(
        [
            (partition, offset, arrived_at, "湖".encode())
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages = records_to_messages(records)
    assert messages.dtypes == list(MESSAGES.columns.items())
    assert len(set(collect_sorted_rows(messages, "message_id"))) == 4
    assert set(collect_sorted_rows(messages, "arrived_at", "payload")) == {
        (arrived_at.replace(tzinfo=None), "湖")
    }
