"""Repository and collaborator reports and the repository refresh job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.config import DEFAULT_DATABASE, REPOS_TABLE
from forgemetrics.operators import repositories as R
from forgemetrics.operators.activity import current_issue_table, current_pull_table
from forgemetrics.plans.incremental import fresh_state
from forgemetrics.progress import ProgressLog
from forgemetrics.sources.tables import read_table


def _listings(spark, data_dir):
    return read_table(spark, data_dir, "repositories")


def _collaborators(spark, data_dir):
    return read_table(spark, data_dir, "collaborators")


def refresh_repositories(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Publish each owner's latest repository listing with sorted distinct collaborator
    logins attached, and return the published table."""
    table = R.with_collaborators(R.repos(R.latest_listing(_listings(spark, data_dir))), _collaborators(spark, data_dir))
    catalog.write_snapshot(table, database, REPOS_TABLE, root=root)
    return catalog.scan(spark, database, REPOS_TABLE)


def keep_published_versions(
    spark: SparkSession, data_dir: str, keep: int = 3, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish the repositories after every listing, keep the newest ``keep`` versions for
    comparison, and return these with the time of their listing.

    An owner that a listing leaves out keeps the rows of the version before.
    """
    rows = _listings(spark, data_dir).select(
        "fetched_at", "id", F.col("owner.login").alias("owner"), "full_name", "description", "language",
        F.col("license.name").alias("license"), "stargazers_count", "forks_count",
    )
    versions = catalog.KeptVersions(spark, database, f"{REPOS_TABLE}_versions", keep)
    before = None
    # One publish for each listing of the organisations, not for each repository.
    for (time,) in sorted(rows.select("fetched_at").where("fetched_at IS NOT NULL").distinct().collect()):
        listed = rows.where(F.col("fetched_at") == F.lit(time)).drop("fetched_at").distinct()
        label = time.isoformat()
        if before is None:
            versions.publish(listed, label)
        else:
            with versions.reading(before) as known:
                absent = known.join(listed.select("owner").distinct().alias("new"), known["owner"].eqNullSafe(F.col("new.owner")), "left_anti")
                versions.publish(listed.unionByName(absent), label)
        before = label
    kept = None
    for label in list(versions.published)[-keep:]:
        version = versions.read(label).select(F.lit(dt.datetime.fromisoformat(label)).alias("version"), "*")
        kept = version if kept is None else kept.unionByName(version)
    if kept is None:
        return rows.withColumnRenamed("fetched_at", "version").limit(0)
    return kept


def repos_missing_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories of the latest listings for which no collaborator was found."""
    listing = R.latest_listing(_listings(spark, data_dir), "name", "full_name", "stargazers_count")
    return R.missing_collaborators(listing, _collaborators(spark, data_dir))


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars at each listing and the change since the previous one."""
    return R.star_growth(_listings(spark, data_dir))


def language_license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories, stars and forks per language and license of the latest listings."""
    columns = "language", "license", "stargazers_count", "forks_count"
    return R.language_license(R.latest_listing(_listings(spark, data_dir), *columns))


def org_repository_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: repositories, stars, forks and most common language."""
    columns = "language", "stargazers_count", "forks_count"
    return R.owner_summary(R.latest_listing(_listings(spark, data_dir), *columns))


def repository_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Versions of each repository's descriptive attributes with validity intervals.

    The history is kept under ``state_dir`` (by default a fresh folder). Each run merges the
    listings that are newer than those merged before. Should older ones have landed late, the
    history is made anew from all listings.
    """
    log = ProgressLog(spark, state_dir or fresh_state(spark, "repository_history"))
    listings, last = _listings(spark, data_dir), log.last()
    newer, known = listings, None
    if last:
        is_newer = F.unix_micros("fetched_at") > int(last.high_water)
        if listings.where(~is_newer).count() == log.merged_rows()[last.high_water]:
            newer, known = listings.where(is_newer), spark.read.parquet(last.version)
    newest = newer.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    if newest is None:
        return R.history(listings) if known is None else known
    path = log.new_version_path()
    R.history(newer, known).write.parquet(path)
    log.record(last.batch + 1 if last else 0, str(newest), path, listings.where(F.unix_micros("fetched_at") <= newest).count())
    return spark.read.parquet(path)


def repo_health_scorecard(spark: SparkSession, data_dir: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """One health line per repository of the latest listings."""
    columns = "name", "full_name", "stargazers_count", "forks_count", "open_issues"
    return R.health_scorecard(
        R.latest_listing(_listings(spark, data_dir), *columns),
        _collaborators(spark, data_dir),
        current_pull_table(read_table(spark, data_dir, "pull_requests"), columns=["created_at", "merged_at"]),
        current_issue_table(read_table(spark, data_dir, "issue_feed")),
        as_of,
    )


def collaborator_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login: repositories, admin repositories and owners."""
    return R.collaborator_repo_counts(_collaborators(spark, data_dir))


def collaborator_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of repositories sharing collaborators."""
    return R.collaborator_overlap(_collaborators(spark, data_dir))
