"""Records against declared fields: what passes, what is set aside, and what stops a load."""

import pytest
from forgemetrics.operators.activity import exclude_pulls, quarantine, valid_issue_rows

SCHEMA = "number INT, title STRING, ok BOOLEAN, share DOUBLE, user STRUCT<login: STRING>, labels ARRAY<STRUCT<name: STRING>>"

INCOMPLETE = [
    '{"number":1,"id":2} {"x":3}', '{"number":1,"id":2,"title":\'x\'}', "{'number':1,'id':2}", '{"number":1,"id":2',
    '{"number":1,"id":2},{"number":3,"id":4}', '{"number":1,"id":2}]', '{"number":1,"id":2}}', '[{"number":1,"id":2}]',
    '{"number":1,"id":2} // end', '{"number":01,"id":2}', "7", "null", "", None,
]


def _feed(spark, records):
    rows = [("o", "r", None, 1, i, record) for i, record in enumerate(records)]
    return spark.createDataFrame(rows, "org string, repo string, fetched_at timestamp, page int, pos int, record string")


def test_anything_but_one_complete_object_is_malformed(spark):
    good = [' {"number":1,"id":2} \n', '{"number":2,"id":2,"title":"} {\\"x\\":3}"}', '{"number":3,"id":9,"pull_request":null}']
    poor = ['{"message":"rate limit"}', '{"number":"1","id":2}', '{"number":3000000000,"id":2}']
    feed = _feed(spark, INCOMPLETE + good + poor)
    reasons = {r.pos: r.reason for r in quarantine(feed).collect()}
    at = len(INCOMPLETE)
    assert reasons == dict.fromkeys(range(at), "malformed") | dict.fromkeys(range(at + 3, at + 6), "not_a_record")
    assert sorted(r.number for r in valid_issue_rows(feed).collect()) == [1, 2]
    assert exclude_pulls(feed).count() == feed.count() - 1
