"""Saved service responses on small made-up bodies, odd ones included."""

import datetime as dt

import pytest

from forgemetrics.plans import imports
from forgemetrics.sources import responses as R


def test_question_items_and_quarantine(spark, scratch_dir):
    day = dt.date(2024, 5, 1)
    bodies = [
        '{"has_more": true, "items": [{"title": "a &amp; b", "question_id": 1, "creation_date": 0, "tags": ["x", "y"]}, {"question_id": 2}]}',
        '{"items": []}', '{"error_name": "throttle_violation"}', '{"items": {"question_id": 3}}', "<html>", None,
    ]
    saved = spark.createDataFrame([(day, b) for b in bodies], "crawled_on date, body string")
    rows = {r["id"]: r for r in imports.import_question_responses(saved, "import_test", scratch_dir).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["title"] == "a &amp; b" and rows[1]["tags"] == ["x", "y"]
    assert rows[1]["created_at"] == dt.datetime(1970, 1, 1) and rows[2]["created_at"] is None
    rejected = {r["body"]: r["reason"] for r in spark.table(f"import_test.{imports.QUESTION_QUARANTINE_TABLE}").collect()}
    assert rejected == {bodies[2]: "no_items", bodies[3]: "no_items", "<html>": "malformed", None: "malformed"}


def test_download_rows_are_matched_by_name(spark, scratch_dir):
    t = dt.datetime(2024, 5, 1)
    daily = spark.createDataFrame([
        ("p", t, '[{"category": "with_mirrors", "date": "2024-04-30", "downloads": 5}, {"category": "Total", "downloads": 5}]'),
        ("q", t, '[{"downloads": 7, "date": "2024-04-30"}, {"downloads": 7, "date": "2024-04-30"}, {"date": "soon", "category": "x"}]'),
        ("r", t, "[]"),
    ], "package string, fetched_at timestamp, body string")
    recent = spark.createDataFrame([("p", t, '{"last_month": 3, "last_day": 1}')], daily.schema)
    got = imports.import_download_responses(daily, recent, "import_test", scratch_dir)
    april = dt.date(2024, 4, 30)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(april, 5, "p", t), (april, 7, "q", t), (april, 7, "q", t), (None, None, "q", t)], key=str
    )
    assert tuple(spark.table(f"import_test.{imports.RECENT_TABLE}").first()) == (1, None, 3, "p", t)
    broken = spark.createDataFrame([("p", t, '{"error"')], daily.schema)
    with pytest.raises(Exception, match="does not fit its schema"):
        R.daily_download_rows(broken).collect()
