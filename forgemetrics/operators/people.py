"""Contributors across pull requests and issues: activity, retention and collaborator
status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions.times import iso_week_start, month_start, parse_iso_utc, utc_date


def authored_items(current_pulls: DataFrame, current_issue_rows: DataFrame) -> DataFrame:
    """``(org, repo, person, created_at)`` of current pull requests and issues, null
    persons and unparseable creation times left out."""
    p = current_pulls.select("org", "repo", F.col("author").alias("person"), "created_at")
    i = current_issue_rows.select(
        "org", "repo",
        F.col("_parsed.user.login").alias("person"),
        parse_iso_utc(F.col("_parsed.created_at")).alias("created_at"),
    )
    return p.unionByName(i).where(F.col("person").isNotNull() & F.col("created_at").isNotNull())


def retention(items: DataFrame) -> DataFrame:
    """Per month: active persons, those new that month and those also active the calendar
    month before. Works on distinct (person, month) pairs, so the per-person window holds at
    most one row per month."""
    pm = items.select("person", month_start(utc_date("created_at")).alias("month")).distinct()
    w = Window.partitionBy("person").orderBy("month")
    marked = pm.select(
        "month",
        (F.row_number().over(w) == 1).alias("_new"),
        (F.lag("month").over(w) == F.add_months(F.col("month"), -1)).alias("_back"),
    )
    return marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("_new"), 1)).alias("new"),
        F.count(F.when(F.col("_back"), 1)).alias("returning"),
    )


def approx_active(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: an estimate of distinct persons (HyperLogLog++, relative standard
    deviation ``rsd``); each task keeps a fixed-size sketch, so no person list is
    gathered anywhere."""
    return items.groupBy(month_start(utc_date("created_at")).alias("month")).agg(
        F.approx_count_distinct("person", rsd).alias("approx_active")
    )


def monthly_activity(current_pulls: DataFrame, current_issue_rows: DataFrame) -> DataFrame:
    """Per repository and month: pull requests opened and merged, issues opened and closed
    (closed counted by the closing time of issues whose current state is closed)."""
    def events(df, ts, name):
        return df.where(ts.isNotNull()).select(
            "org", "repo", month_start(utc_date(ts)).alias("month"), F.lit(name).alias("kind")
        )

    p = F.col("_parsed")
    created_i = parse_iso_utc(p["created_at"])
    closed_i = F.when(p["state"] == "closed", parse_iso_utc(p["closed_at"]))
    ev = (
        events(current_pulls, F.col("created_at"), "pulls_opened")
        .unionByName(events(current_pulls, F.col("merged_at"), "pulls_merged"))
        .unionByName(events(current_issue_rows, created_i, "issues_opened"))
        .unionByName(events(current_issue_rows, closed_i, "issues_closed"))
    )
    kinds = ["pulls_opened", "pulls_merged", "issues_opened", "issues_closed"]
    return ev.groupBy("org", "repo", "month").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds]
    )


def collaborator_sets(collaborators: DataFrame) -> DataFrame:
    """Distinct ``(owner, repo, login)`` collaborator memberships."""
    return collaborators.select("owner", "repo", "login").distinct()


def external_share(current_pulls: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Per repository with merged pull requests: how many were written by its
    collaborators and the share written by others."""
    merged = current_pulls.where(F.col("merged_at").isNotNull() & F.col("author").isNotNull()).select(
        "org", "repo", "author"
    )
    members = collaborator_sets(collaborators).select(
        F.col("owner").alias("org"), "repo", F.col("login").alias("author"), F.lit(True).alias("_member")
    )
    joined = merged.join(members, ["org", "repo", "author"], "left")
    out = joined.groupBy("org", "repo").agg(
        F.count(F.lit(1)).alias("merged"),
        F.count(F.col("_member")).alias("by_collaborators"),
    )
    return out.withColumn("by_others", F.col("merged") - F.col("by_collaborators")).withColumn(
        "external_share", F.col("by_others") / F.col("merged")
    )


def weekly_counts(df: DataFrame, ts_col: str, name: str) -> DataFrame:
    """``(week, name)`` counts of rows by the ISO week of ``ts_col``."""
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(iso_week_start(utc_date(ts_col)).alias("week"))
        .agg(F.count(F.lit(1)).alias(name))
    )
