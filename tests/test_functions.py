"""Column rules on small hand-built rows, including odd ones."""

import datetime as dt
import os

from pyspark.sql import functions as F

from forgemetrics.functions.text import json_text, python_minor, relation_base, title_prefix
from forgemetrics.functions.times import iso_week_start, parse_iso_utc, utc_date
from forgemetrics.sources.pages import land_pages, split_json_array


def test_parse_iso_utc(spark):
    df = spark.createDataFrame(
        [("2022-03-01T10:00:00Z",), ("2022-03-01T10:00:00.250Z",), (None,), ("junk",), ("",),
         ("2022-02-30T10:00:00Z",), ("2022-03-01 10:00:00",), ("2022-03-01T10:00:00+01:00",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_iso_utc("t")).collect()]
    assert got[0] == dt.datetime(2022, 3, 1, 10, 0, 0)
    assert got[1] == dt.datetime(2022, 3, 1, 10, 0, 0, 250000)
    assert got[2:] == [None] * 6


def test_utc_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01T03:00:00Z",)], "t string").select(parse_iso_utc("t").alias("ts"))
        row = df.select(utc_date("ts").alias("d"), iso_week_start(utc_date("ts")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2024, 1, 1)
    assert row["w"] == dt.date(2024, 1, 1)


def test_relation_base(spark):
    df = spark.createDataFrame([("a-b",), ("a_b",), ("A.b",), ("Ünï",)], "r string")
    assert [r[0] for r in df.select(relation_base("r")).collect()] == ["a_b", "a_b", "a_b", "_n_"]


def test_title_prefix(spark):
    titles = ["[DOC] x", "  [ Spark ]: y", "Feat(writer): x", "fix: y", "FIX x", "docs:z", "Fix (a): q", "", "[] e"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(title_prefix("t")).collect()]
    assert got == ["doc", "spark", "feat", "fix", "none", "docs", "none", "none", ""]


def test_python_minor(spark):
    df = spark.createDataFrame([("3.11.7",), ("3.9",), ("3",), (None,), ("3.12.0.rc1",)], "p string")
    assert [r[0] for r in df.select(python_minor("p")).collect()] == ["3.11", "3.9", "3", None, "3.12"]


def test_json_text(spark):
    df = spark.createDataFrame(
        [(["tidewell", 'a"b', "é"], (1, None)), ([], None), (None, (None, "x"))],
        "tags array<string>, owner struct<user_id: bigint, display_name: string>",
    )
    got = df.select(json_text("tags"), json_text("owner")).collect()
    assert got[0][0] == '["tidewell","a\\"b","é"]'
    assert got[0][1] == '{"user_id":1,"display_name":null}'
    assert got[1][0] == "[]" and got[1][1] is None
    assert got[2][0] is None and got[2][1] == '{"user_id":null,"display_name":"x"}'


def test_split_json_array_keeps_text():
    body = '[{"a": 1, "b": "\\u00e9"}, {"c": [1, 2]}]'
    assert split_json_array(body) == ['{"a": 1, "b": "\\u00e9"}', '{"c": [1, 2]}']
    assert split_json_array("[]") == []
    assert split_json_array('[{"a": 1}, {"b": ') is None
    assert split_json_array('{"message": "error"}') is None
    assert split_json_array("[1, 2]") is None
    assert split_json_array(None) is None


def test_page_files_are_split_once(spark, scratch_dir):
    bodies = {1: '[{"a": 1}, {"b": 2}]', 2: '{"message": "made-up error"}', 3: "[]", 4: '[{"c": 3}]'}
    folder = f"{scratch_dir}/pages/o/r/0"
    os.makedirs(folder)
    for page, body in bodies.items():
        with open(f"{folder}/{page}.json", "w") as f:
            f.write(body)
    records = land_pages(spark, f"{scratch_dir}/pages", f"{scratch_dir}/landing")
    assert sorted((r.page, r.pos, r.record) for r in records.collect()) == [(1, 0, '{"a": 1}'), (1, 1, '{"b": 2}')]
    assert [r.page for r in spark.read.parquet(f"{scratch_dir}/landing/quarantine").collect()] == [2]
    assert spark.read.parquet(f"{scratch_dir}/landing/pages").count() == 4
