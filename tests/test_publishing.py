"""Publishing all tables together."""

import threading

import pytest

from forgemetrics import catalog


def _rows(spark, db, table):
    return sorted(tuple(r) for r in catalog.scan(spark, db, table).collect())


def test_refreshing_some_partitions_leaves_the_others_files_and_views(spark, scratch_dir):
    write = lambda rows, only=None: catalog.write_snapshot(
        spark.createDataFrame(rows, "org string, repo string, n int"), "few", "t", partition_by=("org", "repo"), only=only, root=scratch_dir
    )
    write([("o", "a-b", 1), ("o", "a'b/%", 2), ("p", "a-b", 3), ("o", "gone", 4), ("o", None, 5)])
    files = lambda: set(spark.table("few.t").inputFiles())
    views = catalog.publish_repo_views(spark, "few", "t", "_t", [("o", "a-b"), ("p", "a-b")])
    before = files()
    write([("o", "a-b", 10), ("o", "new", 11)], only=[("o", "a-b"), ("o", "new"), ("o", "gone")])
    rows = sorted(((r.org, r.repo, r.n) for r in spark.table("few.t").collect()), key=str)
    assert rows == sorted([("o", "a-b", 10), ("o", "a'b/%", 2), ("p", "a-b", 3), ("o", "new", 11), ("o", None, 5)], key=str)
    assert len(before) == 5 and len(files() - before) == 2 and len(files() & before) == 3
    assert spark.table(views["o", "a-b"]).first().n == 10 and spark.table("few.t").columns == ["org", "repo", "n"]
    made = []
    original = spark.sql
    spark.sql = lambda text, *args, **more: made.append(text) or original(text, *args, **more)
    try:
        catalog.publish_repo_views(spark, "few", "t", "_t", [("o", "a-b"), ("o", "new")])
    finally:
        del spark.sql
    assert [text.split("COMMENT")[0].strip() for text in made if "VIEW" in text] == ["CREATE OR REPLACE VIEW `few__o`.`new_t`"]
    write([], only=[("o", "new")])
    assert spark.table("few.t").where("repo = 'new'").count() == 0 and spark.table("few.t").count() == 4


def test_written_partitions_are_not_read_back(spark, scratch_dir, monkeypatch):
    opened, reader = [], type(spark.read)
    original = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **more: opened.extend(paths) or original(self, *paths, **more))
    rows = [("o", f"r{n % 40}", n) for n in range(400)] + [("o", None, 400), (None, None, 401)]
    df = spark.createDataFrame(rows, "org string, repo string, n int")
    for some in (df, df.where("n < 0")):
        catalog.write_snapshot(some, "noted", "t", partition_by=("org", "repo"), root=scratch_dir)
        assert not opened
        assert sorted(spark.table("noted.t").collect(), key=str) == sorted(some.collect(), key=str)


@pytest.mark.parametrize("stop_after", range(1, 9))
def test_a_killed_run_never_mixes_old_and_new_tables(spark, scratch_dir, stop_after):
    """Stops after each statement in turn, without any tidying up, as a killed process would."""
    db = f"killed_{stop_after}"

    def stage(value, tables=("x", "y")):
        df = spark.createDataFrame([(value,)], "n int")
        return [catalog.stage_snapshot(df, db, table, root=scratch_dir) for table in tables]

    catalog.show_snapshots(spark, stage(1))
    catalog.show_snapshots(spark, stage(0, ["apart"]))
    staged, original, left = stage(2), spark.sql, [stop_after]

    def dying(text, *args, **more):
        if "VIEW" in text:
            left[0] -= 1
            if left[0] < 0:
                raise KeyboardInterrupt
        return original(text, *args, **more)

    spark.sql = dying
    try:
        catalog.show_snapshots(spark, staged)
    except KeyboardInterrupt:
        pass
    finally:
        del spark.sql
    seen = _rows(spark, db, "x"), _rows(spark, db, "y")
    assert seen in (([(1,)], [(1,)]), ([(2,)], [(2,)])) and _rows(spark, db, "apart") == [(0,)]
    catalog.show_snapshots(spark, stage(3, ["apart"]))
    assert (_rows(spark, db, "x"), _rows(spark, db, "y")) == seen and _rows(spark, db, "apart") == [(3,)]
    catalog.show_snapshots(spark, stage(4))
    assert _rows(spark, db, "x") == _rows(spark, db, "y") == [(4,)]


def test_versions_in_use_stay_and_all_other_old_ones_go(spark):
    versions = catalog.KeptVersions(spark, "kept", "t", keep=2)
    stored = lambda: sorted(r["tableName"] for r in spark.sql("SHOW TABLES IN kept").collect() if "__read_" not in r["tableName"])
    publish = lambda n: versions.publish(spark.createDataFrame([(n,)], "n int"), str(n))
    publish(1)
    with versions.reading("1") as first:
        publish(2)
        publish(3)
        assert first.collect()[0].n == 1 and list(versions.published) == ["1", "2", "3"]
    publish(4)
    assert list(versions.published) == ["3", "4"] and stored() == sorted(versions.published.values())
    assert [versions.read(v).first().n for v in versions.published] == [3, 4]
    again = catalog.KeptVersions(spark, "kept", "t", keep=1)
    again.publish(spark.range(1), "other run")
    again.publish(spark.range(2), "next")
    assert set(versions.published.values()) < set(stored()) and len(stored()) == 3


def test_views_of_many_repositories_are_defined_side_by_side(spark, monkeypatch):
    catalog.write_snapshot(spark.createDataFrame([("o", "a", 1), ("o", "b", 2)], "org string, repo string, n int"), "side", "t")
    both, original = threading.Barrier(2, timeout=30), spark.sql

    def meeting(text, *args, **more):
        if "CREATE OR REPLACE VIEW" in text:
            both.wait()
        return original(text, *args, **more)

    monkeypatch.setattr(spark, "sql", meeting)
    views = catalog.publish_repo_views(spark, "side", "t", "_t", [("o", "a"), ("o", "b")])
    assert [spark.table(views["o", repo]).first().n for repo in "ab"] == [1, 2]


def test_many_views_take_few_statements(spark, monkeypatch):
    repos = [("o", f"r{n}") for n in range(40)] + [("p", "it's; END")]
    rows = [(*pair, n) for n, pair in enumerate(repos)]
    catalog.write_snapshot(spark.createDataFrame(rows, "org string, repo string, n int"), "few_statements", "t")
    made, original = [], spark.sql
    monkeypatch.setattr(spark, "sql", lambda text, *args, **more: made.append(text) or original(text, *args, **more))
    views = catalog.publish_repo_views(spark, "few_statements", "t", "_t", repos)
    assert len([text for text in made if "VIEW" in text]) <= catalog.STATEMENTS
    assert [spark.table(views[pair]).first().n for pair in repos] == list(range(41))


def test_readers_need_not_list_the_folders_of_a_new_version(spark, scratch_dir):
    rows = [("o", f"r{n}", n) for n in range(40)]
    df = spark.createDataFrame(rows, "org string, repo string, n int")
    catalog.write_snapshot(df, "listed", "t", partition_by=("org", "repo"), root=scratch_dir)
    spark.sparkContext.setJobGroup("readers", "list the files of a table")
    try:
        assert len(spark.table("listed.t").inputFiles()) == 40
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("readers")
