"""Decode topic messages into events and assign a rejection reason to invalid messages.

Nearly all producers write the same four fields in the same order. These canonical payloads take a
fast path: one regex match and a split on quotes. The rest fall back to the JSON parser, which is
several times more expensive. Both paths produce the same event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import from_instant
from footfall.schemas import EVENTS, MESSAGES, QUARANTINE

NOT_JSON_OBJECT = "not_json_object"
NO_EVENT_TIME = "no_event_time"
BAD_EVENT_TIME = "bad_event_time"
NO_AREA_ID = "no_area_id"

# Payload schema. All fields are read as strings; the timestamp is validated and cast afterwards.
FIELDS = ("event_time", "area_id", "action", "user_id")
PAYLOAD_SCHEMA = (
    "struct<event_time string, area_id string, action string, user_id string>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
# ISO 8601 in UTC. The first group captures the timestamp truncated to milliseconds.
_EVENT_TIME_PATTERN = (
    rf"\A({_DATETIME_PATTERN}(?:\.\d{{1,3}})?)(?:(?<=\.\d{{3}})\d+)?Z?\z"
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match to the next numeric field value, skipping string literals.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})'
)
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*+'
_CANONICAL_PAYLOAD_PATTERN = (
    rf'\A\{{"event_time":"{_DATETIME_PATTERN}\.\d{{3}}","area_id":"{_UNESCAPED_PATTERN}",'
    rf'"action":"{_UNESCAPED_PATTERN}","user_id":"{_UNESCAPED_PATTERN}"\}}\z'
)


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` through a generator to block predicate pushdown, which would evaluate them again."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _parse_payload(messages: DataFrame) -> DataFrame:
    """Add `pieces` for canonical payloads and `fields` for any other payload that is a single strict JSON object.

    Spark's parser ignores content after the first value. To detect it, the payload is wrapped in an array
    between two sentinels containing its own hash: any extra text around the object displaces a sentinel.
    The parser also reformats numbers (1.50 becomes 1.5), so they are quoted first.
    """
    sentinel = F.xxhash64("payload").cast("string")
    quoted_payload = F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')
    envelope = F.format_string(
        '{"items":[{"action":"%1$s"},%2$s,{"action":"%1$s"}]}', sentinel, quoted_payload
    )
    parsed_json = F.from_json(
        envelope,
        f"items array<{PAYLOAD_SCHEMA}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    is_canonical = F.col("is_usual")
    parsed_messages = _with_pushdown_barrier(
        messages.withColumn(
            "is_usual", F.col("payload").rlike(_CANONICAL_PAYLOAD_PATTERN)
        ),
        pieces=F.when(is_canonical, F.split("payload", '"')),
        parsed=F.when(~is_canonical, parsed_json),
    )
    items = F.col("parsed.items")
    sentinels_match = (F.get(items, 0)["action"] == sentinel) & (
        F.get(items, 2)["action"] == sentinel
    )
    is_valid = (
        F.col("parsed.unreadable").isNull() & (F.size(items) == 3) & sentinels_match
    )
    return parsed_messages.withColumn(
        "fields", F.when(~is_canonical & is_valid, F.get(items, 1))
    )


def _extract_field(name: str, fallback: Column) -> Column:
    """Extract a field from the split payload, or use `fallback`. Canonical payloads have four quotes per field."""
    return F.coalesce(F.get("pieces", 4 * FIELDS.index(name) + 3), fallback)


def _extract_text_field(name: str) -> Column:
    return _extract_field(name, F.col("fields")[name])


def decode(messages: DataFrame) -> DataFrame:
    """Add the event fields to each message, plus a rejection `reason` that is null for valid messages."""
    time_text = _extract_field(
        "event_time", F.regexp_extract("fields.event_time", _EVENT_TIME_PATTERN, 1)
    )
    decoded = _with_pushdown_barrier(
        _parse_payload(messages).withColumn("written_time", time_text),
        event_time=F.col("written_time").try_cast("timestamp_ntz"),
        **{name: _extract_text_field(name) for name in FIELDS[1:]},
    )
    reason = (
        F.when(F.col("pieces").isNull() & F.col("fields").isNull(), NOT_JSON_OBJECT)
        .when(F.col("written_time").isNull(), NO_EVENT_TIME)
        .when(F.col("event_time").isNull(), BAD_EVENT_TIME)
        .when(F.col("area_id").isNull(), NO_AREA_ID)
    )
    return decoded.select(*MESSAGES.columns, *FIELDS, reason.alias("reason"))


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages as events, using `message_id` as the `event_id`."""
    return EVENTS.conform(
        decoded.filter(F.col("reason").isNull()).withColumnRenamed(
            "message_id", "event_id"
        )
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, with their rejection `reason`."""
    return QUARANTINE.conform(decoded.filter(F.col("reason").isNotNull()))


def _format_event_time(event_time: Column) -> Column:
    # Cast to string because the formatting functions would apply the session time zone.
    text = event_time.cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        F.lit("."),
        millis,
    )


def payload() -> Column:
    """Serialise a scan in the readers' wire format, for replaying archived scans to a topic. Omits null fields."""
    event_time = _format_event_time(F.col("event_time")).alias("event_time")
    return F.to_json(F.struct(event_time, *FIELDS[1:]), {"ignoreNullFields": "true"})


def with_repaired_times(quarantined: DataFrame) -> DataFrame:
    """Return messages with a misformatted but unambiguous timestamp, with payloads rewritten in the expected format.

    Handles a space instead of the T separator, UTC offsets, and epoch seconds or milliseconds.
    """
    raw_time = F.col("fields.event_time")
    time_pattern = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    parsed_time = (
        F.when(raw_time.rlike(time_pattern + r"\z"), raw_time.try_cast("timestamp_ntz"))
        .when(
            raw_time.rlike(time_pattern + r"(Z|[+-]\d\d:\d\d)\z"),
            from_instant(raw_time.try_cast("timestamp")),
        )
        .when(
            raw_time.rlike(r"\A\d{10}\z"),
            from_instant(F.timestamp_seconds(raw_time.try_cast("bigint"))),
        )
        .when(
            raw_time.rlike(r"\A\d{13}\z"),
            from_instant(F.timestamp_millis(raw_time.try_cast("bigint"))),
        )
    )
    return (
        _parse_payload(quarantined.filter(F.col("reason") == BAD_EVENT_TIME))
        .withColumns(
            {
                "event_time": parsed_time,
                **{name: _extract_text_field(name) for name in FIELDS[1:]},
            }
        )
        .filter(F.col("event_time").isNotNull())
        .withColumn("payload", payload())
        .select(*MESSAGES.columns)
    )
