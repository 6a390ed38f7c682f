"""Catalog changes outside tickets, on captures made up for the test."""

from __future__ import annotations

import datetime as dt

from govlake.operators.unticketed import unticketed_changes


def test_only_changes_outside_a_tickets_work_are_reported(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    captures = [
        # Ticket t1 works from day 1 to day 3, with another ticket's capture in between.
        ("w", "t1", "before", 1, {"a": "1"}),
        ("w", "t2", "before", 2, {"a": "2"}),
        ("w", "t1", "after", 3, {"a": "3", "b": "1"}),
        # Nobody is at work until day 5: t2 never finished.
        ("w", "t3", "before", 5, {"a": "4", "c": None}),
        ("w", "t3", "after", 6, {"c": "9"}),
        ("w", "t4", "before", 8, {"c": None, "d": "1"}),
        ("alone", "t5", "before", 1, {"a": "1"}),
    ]
    rows = [(s, t, p, day(d), name, "Report", h) for s, t, p, d, items in captures for name, h in items.items()]
    rows.append(("w", "t4", "before", day(8), "d", "Report", "1"))
    catalog = spark.createDataFrame(rows, "scope string, ticket_id string, phase string, captured_at timestamp, item_name string, item_type string, definition_hash string")
    found = {(r.item_name, r.seen_before.day, r.seen_at.day, r.change) for r in unticketed_changes(catalog).collect()}
    assert found == {
        ("a", 3, 5, "modified"), ("b", 3, 5, "removed"), ("c", 3, 5, "added"),
        ("c", 6, 8, "unknown"), ("d", 6, 8, "ambiguous"),
    }
    assert not unticketed_changes(catalog.limit(0)).count()
