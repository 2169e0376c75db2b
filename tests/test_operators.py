"""Operators on small hand-built rows, with the odd cases each rule has to get right."""

import datetime as dt

from pyspark.sql import functions as F

from forgemetrics.operators import downloads as D
from forgemetrics.operators.activity import current_pull_table, exclude_pulls, quarantine, reviewer_logins, valid_issue_rows
from forgemetrics.sources.inference import infer_schema

PR_DDL = (
    "id bigint, org string, repo string, fetched_at timestamp, page int, pos int, number int, state string, "
    "title string, url string, user struct<login: string>, created_at string, updated_at string, "
    "merged_at string, closed_at string, auto_merge string, assignee string, requested_reviewers string, draft boolean"
)
FEED_DDL = "org string, repo string, fetched_at timestamp, page int, pos int, record string"


def _pr(fetched, number, state, title, updated="2024-01-02T00:00:00Z", user="u", page=1):
    return (1, "o", "r", fetched, page, 0, number, state, title, "url", None if user is None else (user,),
            "2024-01-01T00:00:00Z", updated, None, None, None, None, "[]", False)


def test_current_pull_ordering(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        _pr(t1, 1, "open", "a"), _pr(t2, 1, "open", "b"),                      # later fetch wins
        _pr(t2, 2, "open", "x", "junk"), _pr(t2, 2, "open", "y", "2024-01-03T00:00:00Z"),  # unparseable earliest
        _pr(t2, 3, "open", "z"), _pr(t2, 3, "closed", "a"),                    # closed before open
        _pr(t2, 4, "open", "a"), _pr(t2, 4, "open", "b"),                      # greatest title
        _pr(t2, 5, "open", "p", page=1), _pr(t2, 5, "open", "p", page=2),      # page-shifted copy
        _pr(t2, 6, "open", "p", user=None, page=2), _pr(t2, 6, "open", "p"),   # nulls lowest in a tie
    ]
    got = {r["number"]: r for r in current_pull_table(spark.createDataFrame(rows, PR_DDL)).collect()}
    assert len(got) == 6
    assert got[1]["title"] == "b"
    assert got[2]["title"] == "y"
    assert got[3]["state"] == "closed"
    assert got[4]["title"] == "b"
    assert got[5]["author"] == "u"
    assert got[6]["author"] == "u"


def test_issue_feed_validation_and_pull_exclusion(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up feed records covering each rejection rule.
    records = [
        '{"number": 1, "id": 10, "title": "mentions pull_request in text"}',
        '{"number": 2, "id": 11, "pull_request": null}',
        '{"number": 3, "id": 12, "pull_request": {}}',
        '{"number": 4, "id": 13, "pull_request": {"url": "x"}}',
        '{"message": "API rate limit exceeded"}',
        '{"number": 5, "id": 1',
        '[1, 2]',
        '{"number": 2147483648, "id": 14}',
        '{"number": "6", "id": 15}',
        '{"number": 7, "id": 16} trailing',
        "{'number': 8, 'id': 17}",
        ' {"number": 9,\n "id": 18}\n',
    ]
    feed = spark.createDataFrame([("o", "r", t, 1, i, rec) for i, rec in enumerate(records)], FEED_DDL)
    reasons = {r["pos"]: r["reason"] for r in quarantine(feed).collect()}
    assert reasons == {4: "not_a_record", 5: "malformed", 6: "malformed", 7: "not_a_record", 8: "not_a_record", 9: "malformed", 10: "malformed"}
    valid = sorted(r["number"] for r in valid_issue_rows(feed).collect())
    assert valid == [1, 9]
    kept = sorted(r["pos"] for r in exclude_pulls(feed).collect())
    assert kept == [0, 4, 5, 6, 7, 8, 9, 10, 11]


def test_reviewer_logins(spark):
    # Made-up reviewer lists: mixed elements, no list, no login, twice the same.
    texts = ['[{"login": "a"}, 5, "b", null, {"id": 1}, {"login": "a"}, {"login": "c"}]', '{"login": "a"}', "[{", "", None, "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(reviewer_logins(F.col("t")))
    assert [r[0] or [] for r in df.collect()] == [["a", "c"], [], [], [], [], []]


def test_schema_spans_line_breaks(spark):
    df = spark.createDataFrame([('{"a": 1,\r\n "b": "x"}',), ('{"a": 1.5}',)], "t string")
    schema = infer_schema(df, "t")
    assert {f.name: f.dataType.simpleString() for f in schema} == {"a": "double", "b": "string"}


def test_exclude_totals_and_mirrors(spark):
    df = spark.createDataFrame([("Total",), ("total",), (None,), ("with_mirrors",)], "category string")
    assert sorted(str(r[0]) for r in D.exclude_totals(df).collect()) == ["None", "total", "with_mirrors"]
    ev = spark.createDataFrame([(True,), (False,), (None,)], "is_mirror boolean")
    assert D.by_mirror_policy(ev, mirrors=False).count() == 2


def test_recent_windows(spark):
    as_of = dt.date(1999, 6, 30)
    days = [0, 6, 7, 29, 30, -1]
    daily = spark.createDataFrame([("p", as_of - dt.timedelta(days=d), 1) for d in days], "name string, date date, downloads bigint")
    r = D.recent_downloads(daily, as_of).first()
    assert (r["last_day"], r["last_week"], r["last_month"]) == (1, 2, 4)


def test_with_totals_null_day(spark):
    ev = spark.createDataFrame(
        [("p", dt.datetime(2024, 1, 1, 5)), ("p", dt.datetime(2024, 1, 1, 5)), ("p", dt.datetime(2024, 1, 2)), ("p", None)],
        "project string, ts timestamp",
    )
    rows = {(r["category"], r["date"]): r["downloads"] for r in D.with_totals(ev).collect()}
    assert rows == {("daily", dt.date(2024, 1, 1)): 1, ("daily", dt.date(2024, 1, 2)): 1, ("daily", None): 1, ("Total", None): 3}
    assert sum(v for (c, _), v in rows.items() if c == "daily") == rows[("Total", None)]


def test_rolling_and_anomaly_fill_missing_days(spark):
    start = dt.date(2024, 1, 1)
    counts = {i: 5 for i in range(0, 40, 2)}
    counts[40] = 100
    daily = spark.createDataFrame(
        [("p", start + dt.timedelta(days=i), c) for i, c in counts.items()], "name string, date date, downloads bigint"
    )
    roll = {r["date"]: r["sum_7d"] for r in D.rolling_7day(daily).collect()}
    assert roll[start + dt.timedelta(days=10)] == 5 * 4
    flags = D.anomaly_flags(daily).collect()
    assert [r["date"] for r in flags] == [start + dt.timedelta(days=40)]
    base = [counts.get(i, 0) for i in range(12, 40)]
    mean = sum(base) / 28
    assert abs(flags[0]["baseline_mean"] - mean) < 1e-9
