"""Request-body ingestion on hand-built bodies (made up for the test) and against a Python parse."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoplane.operators import ingest

T = dt.datetime(2026, 1, 1, 12, 0, 0)


def _event(**kw):
    base = {"session_id": "s1", "event_type": "page_view", "timestamp": "2026-01-01T10:00:00Z",
            "device_type": "mobile", "page_url": "/p?email=someone@example.com"}
    base.update(kw)
    return base


BODIES = {
    "ok": {"events": [_event(), _event(event_type="add_to_cart", cart_value="12.50", cart_items=2.0,
                                  timestamp="2026-01-01T10:00:05+02:00", extra={"nested": {"x": 1}})]},
    "no_offset": {"events": [_event(timestamp="2026-01-01T10:00:00")]},
    "mixed": {"events": [_event(), _event(session_id="s2")]},
    "bad_type": {"events": [_event(), _event(event_type="Page_View")]},
    "empty": {"events": []},
    "wrong_key": {"event": [_event()]},
    "not_object": {"events": [_event(), "page_view"]},
    "no_url": {"events": [_event(page_url=None)]},
    "bad_number": {"events": [_event(cart_value="twelve")]},
    "fraction_items": {"events": [_event(cart_items=1.5)]},
}


@pytest.fixture()
def parsed(spark):
    rows = [(k, "B", T, "application/json", json.dumps(v)) for k, v in BODIES.items()]
    rows.append(("truncated", "B", T, "application/json", '{"events": [{"session_id": "s1"'))
    rows.append(("array", "B", T, "application/json", "[1, 2]"))
    df = spark.createDataFrame(rows, "request_id string, brand_id string, received_at timestamp, "
                                     "content_type string, body string")
    return ingest.parse_requests(df).cache()


def test_only_whole_valid_requests_are_kept(parsed):
    kept = {r["request_id"] for r in ingest.accepted_request_events(parsed).collect()}
    assert kept == {"ok", "no_offset"}


def test_values_are_typed_and_stripped(parsed):
    rows = {(r["request_id"], r["position"]): r for r in ingest.accepted_request_events(parsed).collect()}
    second = rows[("ok", 1)]
    assert second["cart_value"] == 12.5 and second["cart_items"] == 2
    assert second["event_time"] == dt.datetime(2026, 1, 1, 8, 0, 5)
    assert second["page_url"] == "/p"
    assert rows[("no_offset", 0)]["event_time"] == dt.datetime(2026, 1, 1, 10, 0, 0)


def test_every_rejected_request_has_a_reason(parsed):
    reasons = {r["request_id"]: r["reason"] for r in ingest.quarantined_requests(parsed).collect()}
    assert set(reasons) == set(BODIES) - {"ok", "no_offset"} | {"truncated", "array"}
    assert reasons["mixed"] == "mixed sessions"
    assert reasons["not_object"] == "an event is not an object"
    assert all(reasons.values())


def _python_accepts(body: str):
    """Independent reading of one request body with the json module (None when rejected)."""
    kinds = {"page_view", "add_to_cart", "remove_from_cart", "checkout_start", "checkout_step", "payment_attempt",
             "purchase", "exit_intent"}

    def number(v, whole=False):
        if v is None:
            return None, True
        if isinstance(v, bool) or not isinstance(v, (int, float, str)):
            return None, False
        try:
            x = float(v.strip()) if isinstance(v, str) else float(v)
        except ValueError:
            return None, False
        return x, (not whole) or x == int(x)

    def instant(v):
        if not isinstance(v, str):
            return None
        try:
            d = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00").replace("z", "+00:00"))
        except ValueError:
            return None
        d = d if d.tzinfo else d.replace(tzinfo=dt.timezone.utc)
        return d.astimezone(dt.timezone.utc).replace(tzinfo=None)

    try:
        b = json.loads(body)
    except ValueError:
        return None
    if not isinstance(b, dict) or not isinstance(b.get("events"), list) or not b["events"]:
        return None
    if not all(isinstance(e, dict) for e in b["events"]):
        return None
    out = []
    for e in b["events"]:
        cv, ok1 = number(e.get("cart_value"))
        ci, ok2 = number(e.get("cart_items"), whole=True)
        sd, ok3 = number(e.get("scroll_depth"))
        tp, ok4 = number(e.get("time_on_page"), whole=True)
        ov, ok5 = number(e.get("order_value"))
        t = instant(e.get("timestamp"))
        good = all([ok1, ok2, ok3, ok4, ok5]) and e.get("session_id") is not None and t is not None
        good &= e.get("event_type") in kinds and e.get("device_type") in {"mobile", "desktop", "tablet"}
        good &= e.get("page_url") is not None and e.get("session_id") == b["events"][0].get("session_id")
        good &= all(x is None or x >= 0 for x in (cv, ci, tp, ov)) and (sd is None or 0 <= sd <= 1)
        if not good:
            return None
        out.append((str(e["session_id"]), t, str(e["page_url"]).split("?")[0], cv))
    return out


def test_matches_python_parse(spark, root):
    from shoplane.sources import read_table

    requests = read_table(spark, root, "ingest_requests")
    want = {}
    for r in requests.collect():
        parsed_events = _python_accepts(r["body"])
        for i, ev in enumerate(parsed_events or []):
            want[(r["request_id"], i)] = ev
    got = {(r["request_id"], r["position"]): (r["session_id"], r["event_time"], r["page_url"], r["cart_value"])
           for r in ingest.ingest_event_batches(requests).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)
