"""Graph algorithms against brute force, and incremental jobs against the batch jobs."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.operators.graph import connected_components, pagerank
from forgemetrics.plans import activity, incremental


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    got = {r["id"]: r["rank"] for r in pagerank(e, v).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        r = 0.15 / n + 0.85 * dangling / n + 0.85 * m @ r
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_brute_force(spark):
    pairs = [("r1", "x"), ("r2", "x"), ("r2", "y"), ("r3", "y"), ("r4", "z"), ("r5", "w"), ("r6", "w"), ("r7", "q")]
    got = {r["item"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "item string, link string")).collect()}
    assert got == {"r1": "r1", "r2": "r1", "r3": "r1", "r4": "r4", "r5": "r5", "r6": "r5", "r7": "r7"}


def test_long_chain_is_one_component(spark):
    pairs = [(f"r{(n * 7) % 300:03}", f"x{n + k}") for n in range(300) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(pairs, "item string, link string")).collect()
    assert len(got) == 300 and {r["component"] for r in got} == {"r000"}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_resumes_to_batch_result(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    state = f"{scratch_dir}/upsert"
    incremental.upsert_pull_request_state(spark, data, state, days_per_batch=120, max_batches=2).count()
    incremental.upsert_pull_request_state(spark, data, state, days_per_batch=120, max_batches=1).count()
    final = incremental.upsert_pull_request_state(spark, data, state, days_per_batch=120)
    expected = activity.refresh_pull_requests(spark, data, root=scratch_dir)
    assert _same(final, expected)
    again = incremental.upsert_pull_request_state(spark, data, state, days_per_batch=120)
    assert _same(again, expected)


def test_runs_that_land_late_are_merged(spark, data_root, scratch_dir):
    """The second landing adds rows to periods that the first one already merged."""
    for table, time, job in (
        ("pull_requests", "fetched_at", incremental.upsert_pull_request_state),
        ("download_events", "ingested_at", incremental.ingest_download_events_incremental),
    ):
        rows = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
        late = F.coalesce(F.pmod(F.xxhash64(F.col(time)), F.lit(3)) == 0, F.lit(False))
        first, whole, state = (f"{scratch_dir}/{table}-{n}" for n in ("first", "whole", "state"))
        rows.where(~late).write.parquet(f"{first}/{table}.parquet")
        rows.write.parquet(f"{whole}/{table}.parquet")
        job(spark, first, state, days_per_batch=400).count()
        assert _same(job(spark, whole, state, days_per_batch=400), job(spark, whole, days_per_batch=400))


LOG = (
    "ts timestamp, project string, version string, file struct<filename: string, type: string>, "
    "installer struct<name: string, version: string>, python string, system string, country_code string, "
    "is_mirror boolean, ingested_at timestamp"
)


def test_batches_of_the_log_leave_out_files_of_other_times(spark, scratch_dir):
    rows = [(None, "p", str(n), None, None, None, None, None, None, dt.datetime(2024, 1, 1) + dt.timedelta(days=n)) for n in range(9)]
    log = spark.createDataFrame(rows, LOG)
    log.write.parquet(f"{scratch_dir}/download_events.parquet")
    batch = spark.read.parquet(f"{scratch_dir}/download_events.parquet").where(incremental._in_batch("ingested_at", 86_400, 19_725))
    assert [r["version"] for r in batch.collect()] == ["2"]
    pushed = batch._jdf.queryExecution().executedPlan().toString().partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(ingested_at" in pushed
    assert incremental.ingest_download_events_incremental(spark, scratch_dir, f"{scratch_dir}/state", days_per_batch=2).count() == 9


def test_issue_upsert_equals_refresh(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    got = incremental.upsert_issue_state(spark, data, f"{scratch_dir}/issues", days_per_batch=200)
    assert _same(got, activity.refresh_issues(spark, data, root=scratch_dir))


def test_issue_upsert_writes_few_rows_again_and_each_reject_once(spark, scratch_dir):
    def feed(days):
        # Made-up records: one new issue and one text that is cut off for each day.
        rows = [("o", "r", dt.datetime(2024, 1, 1 + d), 1, n, text) for d in days for n, text in enumerate((f'{{"number": {d}, "id": {d}}}', '{"numb'))]
        return spark.createDataFrame(rows, "org string, repo string, fetched_at timestamp, page int, pos int, record string")

    state = f"{scratch_dir}/a state"
    for landing, days in enumerate((range(3), [*range(4), 0])):
        feed(days).write.parquet(f"{scratch_dir}/{landing}/issue_feed.parquet")
        got = incremental.upsert_issue_state(spark, f"{scratch_dir}/{landing}", state, days_per_batch=1)
        assert sorted(r["number"] for r in got.collect()) == sorted(set(days))
        assert spark.read.parquet(f"{state}/quarantine").count() == len(days)
    # Five batches, the first day's twice: with all older rows in each, they would write 13.
    assert spark.read.parquet(f"{state}/target/*").count() == 1 + 2 + 1 + 3 + 1


def test_issue_upsert_without_rejects_leaves_an_empty_quarantine(spark, scratch_dir):
    row = ("o", "r", dt.datetime(2024, 1, 1), 1, 0, '{"number": 1, "id": 1}')
    feed = spark.createDataFrame([row], "org string, repo string, fetched_at timestamp, page int, pos int, record string")
    feed.write.parquet(f"{scratch_dir}/issue_feed.parquet")
    assert incremental.upsert_issue_state(spark, scratch_dir, f"{scratch_dir}/state").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/state/quarantine").count() == 0


def test_published_views_and_partition_pruning(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    activity.refresh_pull_requests(spark, data, database="pub_test", root=scratch_dir)
    scan = activity.published_pulls_scan(spark, data, "tidewell", "tidewell", database="pub_test", root=scratch_dir)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tidewell" in plan
    view = spark.table("pub_test__tidewell.tidewell_complete_pulls")
    assert _same(view, scan)
    assert scan.where(F.col("repo") != "tidewell").count() == 0


def test_scoped_refresh_leaves_other_repositories(spark, data_root, scratch_dir):
    data, db, scope = f"{data_root}/odd", "scope_test", [("tidewell", "tidewell")]
    before = activity.refresh_issues(spark, data, database=db, root=scratch_dir).cache()
    rejects = spark.table(f"{db}.issue_quarantine").count()
    part = activity.refresh_issues(spark, data, scope, database=db, root=scratch_dir)
    assert _same(part, before.where((F.col("org") == "tidewell") & (F.col("repo") == "tidewell")))
    assert _same(spark.table(f"{db}.issues"), before)
    assert spark.table(f"{db}.issue_quarantine").count() == rejects


def test_reports_read_only_what_they_need(spark, data_root):
    data = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = activity.pull_merge_outcomes_by_repo(spark, data)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "merged_at" in schema and not any(c in schema for c in ("url", "auto_merge", "assignee", "requested_reviewers", "draft"))


def test_colliding_repositories_get_views_of_their_own(spark, data_root, scratch_dir):
    pairs = [("o-1", "a-b"), ("o-1", "a_b"), ("o_1", "A.b"), ("o_1", "other"), ("p", "a-b")]
    names = catalog.repo_view_names("db", "_x", pairs)
    assert len(set(names.values())) == len(pairs)
    assert names["o_1", "other"] == ("db__o_1", "other_x") and names["p", "a-b"] == ("db__p", "a_b_x")
    rows = spark.createDataFrame([(*pair, n) for n, pair in enumerate(pairs)], "org string, repo string, n long")
    catalog.write_snapshot(rows, "views_test", "t", partition_by=("org", "repo"), root=scratch_dir)
    views = catalog.publish_repo_views(spark, "views_test", "t", "_x", pairs[:2], pairs)
    assert [spark.table(views[pair]).select("n").first()[0] for pair in pairs[:2]] == [0, 1]
