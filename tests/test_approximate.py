"""Approximate reports against exact counts, within the errors they allow."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from forgemetrics.operators import downloads as D
from forgemetrics.operators.activity import current_pull_table
from forgemetrics.plans import activity, downloads

EVENTS = (
    "ts timestamp, project string, version string, file struct<filename: string, type: string>, "
    "installer struct<name: string, version: string>, python string, system string, country_code string, "
    "is_mirror boolean, ingested_at timestamp"
)


def _events(spark, rows):
    """Log rows ``(project, version, hour, number)``; the number tells rows apart."""
    start = dt.datetime(2024, 1, 1)
    full = [
        (None if hour is None else start + dt.timedelta(hours=hour, seconds=number % 3600), project, version,
         (f"{number}", "sdist"), (None, None), None, None, None, False, start + dt.timedelta(days=number % 60))
        for project, version, hour, number in rows
    ]
    return spark.createDataFrame(full, EVENTS)


def test_merge_time_quantiles_are_near_their_rank(spark, data_root):
    found = activity.approx_pull_merge_time_quantiles(spark, f"{data_root}/sf0.1").collect()
    pulls = current_pull_table(spark.read.parquet(f"{data_root}/sf0.1/pull_requests.parquet"), columns=["created_at", "merged_at"])
    hours = (F.unix_micros("merged_at") - F.unix_micros("created_at")) / 3.6e9
    values = defaultdict(list)
    for r in pulls.select("org", "repo", hours.alias("h")).where("h >= 0").collect():
        values[r.org, r.repo].append(r.h)
    assert {(r.org, r.repo) for r in found} == set(values)
    for r in found:
        ranked = sorted(values[r.org, r.repo])
        assert r.merged == len(ranked)
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i for i, v in enumerate(ranked, 1) if abs(v - value) < 1e-6]
            assert min(abs(rank - q * len(ranked)) for rank in ranks) <= 0.01 * len(ranked) + 1


def test_distinct_authors_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = {r.month: r.active for r in activity.contributor_retention_monthly(spark, folder).collect()}
    found = {r.month: r.approx_active for r in activity.approx_distinct_authors_monthly(spark, folder).collect()}
    assert set(found) == set(exact) and max(exact.values()) > 100
    assert all(abs(found[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_top_versions_of_a_log_with_replays(spark):
    shares = {"big": 0.5, "middle": 0.3, "edge": 0.056, "below": 0.034, "rest": 0.11}
    rows, number = [], 0
    for version, share in shares.items():
        for _ in range(int(20_000 * share)):
            rows.append(("p", version if version != "rest" else f"r{number % 50}", number % 100, number))
            number += 1
    exact = Counter(version for _, version, _, _ in rows)
    late = [("p", "none", None, n) for n in range(9_000)]
    events = _events(spark, rows + rows[:9_000] + late + [("q", "only", 1, 1)])
    parts = [D.version_sketches(events.where(F.col("ingested_at") < "2024-02-01")), D.version_sketches(events)]
    for sketches in (parts[1], parts[0].unionByName(parts[1])):
        found = {(r.name, r.version): r.approx_downloads for r in D.top_versions(sketches).collect()}
        assert set(found) == {("p", "big"), ("p", "middle"), ("p", "edge"), ("q", "only")}
        assert all(abs(n - exact[v]) <= 0.01 * number for (p, v), n in found.items() if p == "p")


def test_sketches_are_kept_and_only_new_arrivals_read(spark, scratch_dir):
    rows = [("p", "a", n % 100, n) for n in range(600)]
    events = _events(spark, rows)
    early = events.where(F.col("ingested_at") < "2024-01-31")
    find = lambda df, folder: df.write.parquet(f"{folder}/download_events.parquet") or {
        r.version: r.approx_downloads for r in downloads.approx_top_versions(spark, folder, f"{scratch_dir}/state").collect()
    }
    assert abs(find(early, f"{scratch_dir}/one")["a"] - 300) <= 6
    # Had the old rows been read again, their new version would show.
    moved = events.withColumn("version", F.when(F.col("ingested_at") < "2024-01-31", "x").otherwise(F.col("version")))
    again = find(moved, f"{scratch_dir}/two")
    assert set(again) == {"a"} and abs(again["a"] - 600) <= 6


def test_sampled_estimate_of_large_days(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.timestamp_seconds(F.lit(1704067200) + F.col("id") % 86400).alias("ts"), F.lit("p").alias("project"), F.col("id").cast("string").alias("version")
    )
    events = rows.union(rows.limit(n // 2)).union(rows.limit(9).withColumn("ts", F.lit(None).cast("timestamp")))
    errors = [D.sampled_daily(events, 0.05, seed).first().estimate / n - 1 for seed in random.Random(1).sample(range(100), 4)]
    assert all(abs(e) < 0.1 for e in errors) and len(set(errors)) > 1
    assert D.sampled_daily(events, 1.0).first().sampled == n
