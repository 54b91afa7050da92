"""Alias chains resolve to their last id; cycles and self-links resolve to nothing."""

from __future__ import annotations

from rowcompare import compare
from builders import write_tables

from storelens.plans import model_queries


def test_alias_closure_on_hand_built_links(spark, tmp_path):
    aliases = [
        (1, "app", "apple", None, "Old Title", "apple", "New Title"),
        (2, "app", "apple", None, "New Title", "google", "com.example.app"),
        (3, "app", "google", None, "com.x", "google", "com.y"),
        (4, "app", "google", None, "com.y", "google", "com.x"),
        (5, "app", "apple", None, "Loop", "apple", "Loop"),
        (7, "app", "apple", None, "Two Ways", "google", "com.first"),
        (6, "app", "apple", None, "Two Ways", "google", "com.second"),
        (8, "app", "apple", None, "Into Cycle", "google", "com.x"),
        (9, "product", "apple", "com.example.app", "coins_100", "google", "100 Coins"),
    ]
    root = write_tables(spark, str(tmp_path / "tables"), [], {}, aliases)
    got = {(r.source_system, r.from_id): (r.canonical_source_system, r.canonical_app_id, r.hops)
           for r in model_queries.app_alias_closure(spark, root).collect()}
    assert got == {
        ("apple", "Old Title"): ("google", "com.example.app", 2),
        ("apple", "New Title"): ("google", "com.example.app", 1),
        ("google", "com.x"): (None, None, None),
        ("google", "com.y"): (None, None, None),
        ("apple", "Loop"): (None, None, None),
        ("apple", "Two Ways"): ("google", "com.second", 1),
        ("apple", "Into Cycle"): (None, None, None),
    }
    ok, message = compare(model_queries.app_alias_closure(spark, root), root, model_queries.APP_ALIAS_CLOSURE_SQL)
    assert ok, message
