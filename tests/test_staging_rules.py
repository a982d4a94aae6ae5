"""Parameter lookup, key derivation and item explosion on small made-up rows."""

from __future__ import annotations

from eventlens.operators import staging
from events import event, item, param, raw_frame


def test_parameter_lookup_and_engaged_parsing(spark):
    rows = [
        event("u1", 1, 1, "2024-01-01 10:00", "page_view", engaged=1),
        event("u1", 1, 1, "2024-01-01 10:01", "page_view", engaged="1"),
        event("u1", 1, 1, "2024-01-01 10:02", "page_view", engaged=" 1 "),
        event("u1", 1, 1, "2024-01-01 10:03", "page_view", engaged="1.0"),
        event("u1", 1, 1, "2024-01-01 10:04", "page_view", engaged="true"),
        event("u1", 1, 1, "2024-01-01 10:05", "page_view"),
        # A key repeated in one bag, and a missing session id.
        event("u1", None, None, "2024-01-01 10:06", "page_view",
              params=[param("ga_session_id", int_value=7), param("ga_session_id", int_value=7)]),
        event(None, 5, None, "2024-01-01 10:07", "page_view"),
    ]
    out = staging.stg_events(raw_frame(spark, rows)).orderBy("event_ts").collect()
    assert [r.session_engaged for r in out[:6]] == [1, 1, 1, None, None, None]
    assert out[6].ga_session_id == 7 and out[6].session_key == "u1.7"
    assert out[7].session_key is None and out[7].ga_session_id == 5
    assert out[0].ga_session_number == 1 and out[6].ga_session_number is None


def test_transaction_placeholders_and_items(spark):
    rows = [
        event("u1", 1, 1, "2024-01-01 10:00", "purchase", "(not set)", 5.0,
              items=[item("a", quantity=None), item("b", quantity=2)]),
        event("u1", 1, 1, "2024-01-01 10:01", "purchase", "", 5.0, items=None),
        event("u1", 1, 1, "2024-01-01 10:02", "purchase", "T1", 5.0, items=[]),
    ]
    raw = raw_frame(spark, rows)
    ev = staging.stg_events(raw).orderBy("event_ts").collect()
    assert [r.transaction_id for r in ev] == [None, None, "T1"]
    assert [r.items_in_event for r in ev] == [2, None, 0]
    it = staging.stg_item_events(raw).orderBy("item_offset").collect()
    assert [(r.item_offset, r.item_id, r.quantity) for r in it] == [(0, "a", 1), (1, "b", 2)]


def test_staging_keeps_repeated_rows(spark):
    row = event("u1", 1, 1, "2024-01-01 10:00", "page_view")
    assert staging.stg_events(raw_frame(spark, [row, row, row])).count() == 3
