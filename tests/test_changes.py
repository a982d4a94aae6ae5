"""Differences between two versions of a table, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from eventlens.operators import changes

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
COLUMNS = "order_date date, order_key string, order_revenue_usd double, note string, country string"


def compare(earlier, later):
    dates = changes.differing_dates(earlier, later, "order_date")
    rows = changes.row_changes(earlier, later, dates.where("differs").select("partition_date"), "order_date", "order_key")
    counts = changes.change_counts(dates, rows).orderBy("partition_date").collect()
    return [tuple(r) for r in counts], {(r.partition_date, r.key, r.change) for r in rows.collect()}


def test_added_removed_and_changed_rows(spark):
    a, b, c, d = DAYS
    earlier = [(a, "same", 0.1 + 0.2, None, "France"), (b, "gone", 1.0, "x", "France"), (b, "moved", None, "x", None), (c, "kept", 2.0, None, "France"), (c, "edited", 2.0, None, "France")]
    later = [(a, "same", 0.3, None, "Japan"), (c, "kept", 2.0, None, None), (c, "moved", None, "x", None), (c, "edited", 2.01, None, "France"), (d, "new", 1.0, "", "France")]
    earlier, later = (spark.createDataFrame(rows, COLUMNS) for rows in (earlier, later))
    counts, rows = compare(earlier, later)
    assert counts == [(a, 1, 1, 0, 0, 0), (b, 2, 0, 0, 2, 0), (c, 2, 3, 1, 0, 1), (d, 0, 1, 1, 0, 0)]
    assert rows == {(b, "gone", "removed"), (b, "moved", "removed"), (c, "moved", "added"), (c, "edited", "changed"), (d, "new", "added")}
    same, none = compare(earlier, earlier.orderBy("order_key"))
    assert none == set() and all(r[3:] == (0, 0, 0) for r in same)
