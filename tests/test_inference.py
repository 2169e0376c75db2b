"""Tables from records without declared fields, on small made-up records."""

from forgemetrics.plans.imports import load_undeclared_reports
from forgemetrics.sources.inference import infer_schema, parse_inferred


def _table(spark, *bodies):
    return parse_inferred(spark.createDataFrame([(b,) for b in bodies], "body string"), "body")


def test_types_hold_every_value(spark):
    bodies = [
        '{"n":1,"half":1,"mix":5,"none":null,"big":123456789012345678901,"at":{"x":1,"y z":"t"},"list":[1,2]}',
        '{"mix":"five","half":2.5,"at":{"x":2.5},"list":[],"ok":true}', '{"half":1e3,"mix":1.25}', "{}", "[1]", None,
    ]
    df = _table(spark, *bodies)
    assert dict(df.dtypes) == {
        "at": "struct<x:double,y z:string>", "big": "string", "half": "double", "list": "array<bigint>", "mix": "string",
        "n": "bigint", "none": "string", "ok": "boolean",
    }
    rows = df.collect()
    assert len(rows) == 6 and rows[0].big == "123456789012345678901" and rows[0]["at"]["y z"] == "t"
    assert [r.mix for r in rows] == ["5", "five", "1.25", None, None, None]
    assert [r.half for r in rows[:3]] == [1.0, 2.5, 1000.0] and rows[1]["at"]["x"] == 2.5 and rows[1].ok is True
    assert _table(spark, *reversed(bodies)).dtypes == df.dtypes


def test_a_new_field_adds_one_column(spark, scratch_dir):
    old = [("p", '{"downloads":3,"date":"2024-01-01"}'), ("q", '{"date":"2024-01-02"}')]
    new = [*old, ("q", '{"NAME":"x","a.b`c":7,"Downloads":1}')]
    load = lambda rows: load_undeclared_reports(spark.createDataFrame(rows, "name string, body string"), "undeclared", scratch_dir)
    before = load(old)
    assert before.columns == ["name", "date", "downloads"]
    before = sorted(map(tuple, before.collect()))
    after = load(new)
    assert after.columns == ["name", "Downloads", "NAME_2", "a.b`c", "date", "downloads_2"]
    assert sorted((r["name"], r["date"], r["downloads_2"]) for r in after.collect() if r["date"]) == before
    assert infer_schema(spark.createDataFrame([], "body string"), "body").fields == []
    assert load([("p", "no object")]).collect()[0].asDict() == {"name": "p"}
