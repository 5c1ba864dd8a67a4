"""Raw request bodies of the event endpoint -> validated events for the event log.

A body must be a JSON object whose ``events`` is a non-empty list of
objects.  Each event is read against a declared schema in which every
field is text, so numbers sent as numeric text and as numbers read alike,
then converted with ``try_cast``; a value present but not convertible
breaks the request.  Timestamps are ISO-8601, and a timestamp without an
offset is UTC.  A request is accepted whole or not at all: every event
must pass the event rules and carry the first event's session id.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions import strip_query
from shoplane.operators.validation import error_list, rule_checks

EVENT_FIELDS = [
    "session_id",
    "event_type",
    "timestamp",
    "device_type",
    "page_url",
    "traffic_source",
    "cart_value",
    "cart_items",
    "scroll_depth",
    "time_on_page",
    "return_customer",
    "order_value",
    "product_category",
    "discount_code",
]
BODY_SCHEMA = "struct<events:array<string>>"
EVENT_SCHEMA = "struct<" + ",".join(f"`{f}`:string" for f in EVENT_FIELDS) + ">"
# A date, a time of day and perhaps an offset; a plain decimal number.
_INSTANT = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([zZ]|[+-]\d{2}(:?\d{2})?)?$"
_OFFSET = r":.*([zZ]|[+-]\d{2}(:?\d{2})?)$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

OUTPUT_COLUMNS = [
    "request_id", "position", "brand_id", "session_id", "event_type", "event_time", "received_at", "device_type",
    "page_url", "cart_value", "cart_items", "scroll_depth", "time_on_page", "order_value", "return_customer",
    "traffic_source", "product_category", "discount_code",
]


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with a date and a time to an instant (UTC without an offset); null for other text."""
    t = F.trim(text)
    t = F.when(t.rlike(_INSTANT), t)
    with_zone = F.when(t.rlike(_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def _decimal(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), t).try_cast("double")


def _number(text: Column) -> tuple[Column, Column]:
    """(value as double, broken?) for optional numeric text."""
    v = _decimal(text)
    return v, text.isNotNull() & v.isNull()


def _whole(text: Column) -> tuple[Column, Column]:
    """(value as bigint, broken?) for optional integral numeric text (3 and 3.0 read as 3)."""
    d = _decimal(text)
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 9.2e18)
    return F.when(ok, d.cast("bigint")), text.isNotNull() & ~ok


def _flag(text: Column) -> tuple[Column, Column]:
    v = F.lower(F.trim(text)).try_cast("boolean")
    return v, text.isNotNull() & v.isNull()


def _read_event(raw: Column) -> Column:
    is_object = F.coalesce(F.ltrim(raw).startswith("{"), F.lit(False))
    return F.struct(is_object.alias("is_object"), F.from_json(F.when(is_object, raw), EVENT_SCHEMA).alias("said"))


def _typed_event(event: Column) -> Column:
    """Typed fields of an event, and ``readable``: whether every optional value has its type."""
    said = event["said"]
    numbers = {c: _number(said[c]) for c in ("cart_value", "order_value", "scroll_depth")}
    numbers |= {c: _whole(said[c]) for c in ("cart_items", "time_on_page")} | {"return_customer": _flag(said["return_customer"])}
    readable = reduce(and_, (~broken for _, broken in numbers.values()))
    values = {c: value for c, (value, _) in numbers.items()} | {"event_time": parse_instant(said["timestamp"])}
    values |= {c: said[c] for c in EVENT_FIELDS if c not in numbers and c != "timestamp"}
    return F.struct(event["is_object"].alias("is_object"), readable.alias("readable"), *(v.alias(c) for c, v in values.items()))


def _invalid(event: Column) -> Column:
    checks = rule_checks(*(event[c] for c in (
        "session_id", "event_type", "event_time", "device_type", "page_url",
        "cart_value", "cart_items", "time_on_page", "order_value", "scroll_depth",
    )))
    return ~F.coalesce(event["readable"] & (F.size(error_list(checks)) == 0), F.lit(False))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per event of every request, with typed fields and ``_ok`` / ``_reason`` per request.

    Requests whose body is not an object with a non-empty ``events`` list
    keep one row with a null position.  A request is judged as it stands in its
    row, so its events are not shuffled to find out about the others.
    """
    events = F.transform(F.transform(F.from_json(F.col("body"), BODY_SCHEMA)["events"], _read_event), _typed_event)
    parsed = requests.select("request_id", "brand_id", "received_at", events.alias("_events"))
    first_session = F.try_element_at("_events", F.lit(1))["session_id"]
    reason = (
        F.when(F.coalesce(F.size("_events"), F.lit(0)) <= 0, F.lit("body is not an object with a non-empty events list"))
        .when(F.exists("_events", lambda e: ~e["is_object"]), F.lit("an event is not an object"))
        .when(F.exists("_events", _invalid), F.lit("invalid event"))
        .when(F.exists("_events", lambda e: F.coalesce(e["session_id"] != first_session, F.lit(True))), F.lit("mixed sessions"))
    )
    judged = parsed.select("*", reason.alias("_reason"))
    rows = judged.select("request_id", "brand_id", "received_at", "_reason", F.posexplode_outer("_events").alias("position", "_e"))
    return rows.select("request_id", "brand_id", "received_at", "position", "_e.*", "_reason", F.col("_reason").isNull().alias("_ok"))


def accepted_request_events(parsed: DataFrame) -> DataFrame:
    """Events of accepted requests in the event-log layout (URL cut before the first ``?``)."""
    ok = parsed.where(F.col("_ok"))
    return ok.select(
        "request_id", F.col("position").cast("int").alias("position"), "brand_id", "session_id", "event_type",
        "event_time", "received_at", "device_type", strip_query(F.col("page_url")).alias("page_url"),
        "cart_value", "cart_items", "scroll_depth", "time_on_page", "order_value", "return_customer",
        "traffic_source", "product_category", "discount_code",
    )


def quarantined_requests(parsed: DataFrame) -> DataFrame:
    """One (request_id, brand_id, received_at, reason) row per rejected request."""
    return parsed.where(~F.col("_ok")).groupBy("request_id").agg(
        F.first("brand_id").alias("brand_id"), F.first("received_at").alias("received_at"),
        F.first("_reason").alias("reason"),
    )


def ingest_event_batches(requests: DataFrame) -> DataFrame:
    """Accepted events of all requests (one row per event of an accepted request)."""
    return accepted_request_events(parse_requests(requests))
