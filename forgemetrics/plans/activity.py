"""Pull request and issue reports and refresh jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.config import DEFAULT_DATABASE, DEFAULT_ORG, DEFAULT_REPOS, ISSUES_SUFFIX, PULLS_SUFFIX
from forgemetrics.functions.text import relation_base
from forgemetrics.functions.times import parse_iso_utc
from forgemetrics.operators import duplicates, issue_reports, people, pull_reports, responses, reviewers
from forgemetrics.operators.activity import (
    current_issue_rows,
    current_issue_table,
    current_pull_table,
    in_scope,
    quarantine,
    scope_of,
)
from forgemetrics.sources.tables import read_table

PULLS_TABLE = "pulls"
ISSUES_TABLE = "issues"
ISSUE_QUARANTINE_TABLE = "issue_quarantine"
BY_REPOSITORY = ("org", "repo")


def _pull_rows(spark, data_dir):
    return read_table(spark, data_dir, "pull_requests")


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "issue_feed")


def _current_pulls(spark, data_dir, *columns):
    return current_pull_table(_pull_rows(spark, data_dir), columns=columns)


def _current_issue_rows(spark, data_dir):
    return current_issue_rows(_feed(spark, data_dir))


def repositories_in(rows: DataFrame) -> list[tuple[str, str]]:
    """The ``(org, repo)`` pairs of ``rows``: one entry per repository, not per record."""
    pairs = rows.select("org", "repo").where(F.col("org").isNotNull() & F.col("repo").isNotNull()).distinct()
    return [(r["org"], r["repo"]) for r in pairs.collect()]


def published_repositories(spark: SparkSession, database: str, table: str) -> list[tuple[str, str]]:
    """The ``(org, repo)`` pairs that a published table has rows of."""
    return [pair for pair in catalog.partitions(spark, database, table) if None not in pair]


# ---------------------------------------------------------------- refresh jobs


def refresh_pull_requests(
    spark: SparkSession,
    data_dir: str,
    scope: list[tuple[str, str]] | None = None,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Publish the current state of every pull request in scope as one table partitioned
    by ``(org, repo)`` plus a view per repository, and return the published table.

    ``scope`` is a list of ``(org, repo)`` pairs; ``None`` means every pair in the input.
    Repositories in scope without pull requests still get an (empty) view.
    """
    return publish_pull_requests(_pull_rows(spark, data_dir), scope, database, root)


def publish_pull_requests(
    rows: DataFrame,
    scope: list[tuple[str, str]] | None = None,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Publish pull requests from listing ``rows``. Repositories outside ``scope`` keep the files
    and views that they have."""
    spark = rows.sparkSession
    table = current_pull_table(rows, scope)
    catalog.write_snapshot(table, database, PULLS_TABLE, partition_by=BY_REPOSITORY, only=scope, root=root)
    published = published_repositories(spark, database, PULLS_TABLE)
    pairs = published if scope is None else scope
    catalog.publish_repo_views(spark, database, PULLS_TABLE, PULLS_SUFFIX, pairs, published)
    return in_scope(catalog.scan(spark, database, PULLS_TABLE), scope)


def refresh_issues(
    spark: SparkSession,
    data_dir: str,
    scope: list[tuple[str, str]] | None = None,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Publish the current state of every issue in scope (pull requests excluded), with
    invalid feed records quarantined, and return the published table."""
    feed = in_scope(_feed(spark, data_dir), scope)
    tables = {ISSUE_QUARANTINE_TABLE: quarantine(feed), ISSUES_TABLE: current_issue_table(feed)}
    catalog.show_snapshots(spark, [
        catalog.stage_snapshot(df, database, name, partition_by=BY_REPOSITORY, only=scope, root=root)
        for name, df in tables.items()
    ])
    published = published_repositories(spark, database, ISSUES_TABLE)
    # The feed also lists repositories that have pull requests only: their views are empty.
    pairs = repositories_in(feed) if scope is None else scope
    catalog.publish_repo_views(spark, database, ISSUES_TABLE, ISSUES_SUFFIX, pairs, published)
    return in_scope(catalog.scan(spark, database, ISSUES_TABLE), scope)


def open_issues_in_scope(
    spark: SparkSession,
    data_dir: str,
    org: str = DEFAULT_ORG,
    repos=DEFAULT_REPOS,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Which issues are open right now in the tracked repositories of the organisation?
    Publishes the issue table for that scope and reads the open rows back from it."""
    return refresh_issues(spark, data_dir, scope_of(org, repos), database, root).where(F.col("state") == "open")


def published_pulls_scan(
    spark: SparkSession,
    data_dir: str,
    org: str = DEFAULT_ORG,
    repo: str = DEFAULT_ORG,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Publish the pull request table and read one repository back from it; the filter
    on the partition columns means only that repository's files are read."""
    refresh_pull_requests(spark, data_dir, None, database, root)
    return catalog.scan(spark, database, PULLS_TABLE, org=org, repo=repo)


def quarantine_issue_records(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Write every unreadable issue feed row, with its reason, to the quarantine table
    and return it."""
    rejects = quarantine(_feed(spark, data_dir))
    catalog.write_snapshot(rejects, database, ISSUE_QUARANTINE_TABLE, partition_by=BY_REPOSITORY, root=root)
    return catalog.scan(spark, database, ISSUE_QUARANTINE_TABLE)


# ---------------------------------------------------------------- record-level checks


def relation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repository's published pull request and issue relation names, and whether
    the name collides with another repository of the same organisation."""
    pairs = (
        _pull_rows(spark, data_dir).select("org", "repo")
        .unionByName(_feed(spark, data_dir).select("org", "repo"))
        .distinct()
        .withColumn("_base", relation_base(F.col("repo")))
    )
    per_base = pairs.groupBy("org", "_base").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.join(per_base, ["org", "_base"]).select(
        "org", "repo",
        F.concat(F.col("_base"), F.lit(PULLS_SUFFIX)).alias("pulls_relation"),
        F.concat(F.col("_base"), F.lit(ISSUES_SUFFIX)).alias("issues_relation"),
        (F.col("_n") > 1).alias("collides"),
    )


def normalize_lifecycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull request listing row with its four lifecycle times typed as UTC
    timestamps (null for empty or malformed text)."""
    return _pull_rows(spark, data_dir).select(
        "id", "fetched_at", "page", "pos",
        *[parse_iso_utc(c).alias(c) for c in ("created_at", "updated_at", "merged_at", "closed_at")],
    )


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests listed more than once in one fetch run, with the pages they were on
    and how many different records those copies hold."""
    rows = _pull_rows(spark, data_dir)
    content = [c for c in rows.columns if c not in ("page", "pos")]
    return (
        rows.groupBy("org", "repo", "fetched_at", "number")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_set("page")).alias("pages"),
            F.count_distinct(F.struct(*content)).alias("distinct_records"),
        )
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- pull request reports


def pull_merge_outcomes_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: open, merged and closed-unmerged pull requests and the merge rate."""
    return pull_reports.merge_outcomes(_current_pulls(spark, data_dir, "state", "merged_at"))


def pull_time_to_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: merged pull requests and mean, median and maximum hours to merge."""
    return pull_reports.time_to_merge(_current_pulls(spark, data_dir, "created_at", "merged_at"))


def approx_pull_merge_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: approximate median and 90th percentile hours to merge."""
    return pull_reports.approx_time_to_merge(_current_pulls(spark, data_dir, "created_at", "merged_at"))


def stale_open_pulls(
    spark: SparkSession, data_dir: str, as_of=pull_reports.DEFAULT_AS_OF, idle_days: int = 30
) -> DataFrame:
    """Open pull requests untouched for ``idle_days`` days before ``as_of``."""
    return pull_reports.stale_open(_current_pulls(spark, data_dir, "state", "title", "author", "updated_at"), as_of, idle_days)


def reviewer_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested reviewer: open pull requests waiting, repositories, oldest creation."""
    return pull_reports.reviewer_load(_current_pulls(spark, data_dir, "state", "created_at", "requested_reviewers"))


def assignee_open_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignee: open pull requests held and in how many repositories."""
    return pull_reports.assignee_workload(_current_pulls(spark, data_dir, "state", "assignee"))


def auto_merge_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and month opened: share of pull requests that ever used auto-merge."""
    return pull_reports.auto_merge_adoption(_pull_rows(spark, data_dir))


def pull_title_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests per repository and conventional title prefix."""
    return pull_reports.title_prefix_counts(_current_pulls(spark, data_dir, "title"))


def author_contribution_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most active pull request authors of each repository."""
    return pull_reports.author_ranking(_current_pulls(spark, data_dir, "author", "merged_at"), top)


def first_time_contributors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and month: first-time pull request authors."""
    return pull_reports.first_time_contributors(_current_pulls(spark, data_dir, "author", "created_at"))


# ---------------------------------------------------------------- issue reports


def issue_backlog_aging(spark: SparkSession, data_dir: str, as_of=issue_reports.DEFAULT_AS_OF) -> DataFrame:
    """Per repository: open issues by age band."""
    return issue_reports.backlog_aging(current_issue_table(_feed(spark, data_dir)), as_of)


def issue_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: closed issues and the median and 90th percentile hours open."""
    return issue_reports.close_latency(_current_issue_rows(spark, data_dir))


def top_reacted_issues(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The most reacted issues of each repository."""
    return issue_reports.top_reacted(_current_issue_rows(spark, data_dir), top)


def issue_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and label: issues and open issues."""
    return issue_reports.label_counts(_current_issue_rows(spark, data_dir))


def likely_duplicate_issues(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Open issues that probably repeat an earlier one of their repository, for closing them."""
    return duplicates.likely_duplicates(current_issue_table(_feed(spark, data_dir)), min_similarity)


# ---------------------------------------------------------------- answers


def recommend_reviewers(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Who could review each open pull request that nobody was asked to review."""
    return reviewers.recommended_reviewers(_pull_rows(spark, data_dir), read_table(spark, data_dir, "pull_events"), top)


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: hours from a review request to their first review, to find overloaded ones."""
    return responses.review_turnaround(read_table(spark, data_dir, "pull_events"))


def pulls_awaiting_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue: open pull requests with reviewers who still owe an answer."""
    return responses.awaiting_review(_pull_rows(spark, data_dir), read_table(spark, data_dir, "pull_events"))


def issue_first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: hours from an issue's opening to its first comment by someone else."""
    return responses.first_response_time(
        current_issue_table(_feed(spark, data_dir)), read_table(spark, data_dir, "issue_comments")
    )


# ---------------------------------------------------------------- people


def _items(spark, data_dir):
    return people.authored_items(_current_pulls(spark, data_dir, "author", "created_at"), _current_issue_rows(spark, data_dir))


def monthly_activity_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and month: pull requests opened and merged, issues opened and closed."""
    return people.monthly_activity(_current_pulls(spark, data_dir, "created_at", "merged_at"), _current_issue_rows(spark, data_dir))


def contributor_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active, new and returning contributors."""
    return people.retention(_items(spark, data_dir))


def approx_distinct_authors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: approximate distinct contributors."""
    return people.approx_active(_items(spark, data_dir))


def external_contribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: share of merged pull requests by non-collaborators."""
    return people.external_share(_current_pulls(spark, data_dir, "author", "merged_at"), read_table(spark, data_dir, "collaborators"))
