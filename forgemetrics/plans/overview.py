"""Reports that combine the code host, the Q&A site and the package index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.config import DEFAULT_ORG, DEFAULT_PACKAGES, DEFAULT_TAGS
from forgemetrics.functions.times import epoch_to_ts, parse_iso_utc
from forgemetrics.operators import people
from forgemetrics.operators.activity import current_issue_rows, current_pull_table
from forgemetrics.operators.downloads import counted_events
from forgemetrics.operators.questions import latest_questions, tagged
from forgemetrics.sources.tables import read_table


def cross_source_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    org: str = DEFAULT_ORG,
    tag: str = DEFAULT_TAGS[0],
    package: str = DEFAULT_PACKAGES[0],
) -> DataFrame:
    """One line per ISO week for the main project: pull requests and issues opened in the
    organisation, questions asked with its tag and downloads of its package.

    Each source is filtered to the project before anything else, so the scans read only
    its rows, and is reduced to one row per week before the four are combined.
    """
    pull_rows = read_table(spark, data_dir, "pull_requests").where(F.col("org") == org)
    pulls = current_pull_table(pull_rows, columns=["created_at"])
    issues = current_issue_rows(read_table(spark, data_dir, "issue_feed").where(F.col("org") == org)).select(
        parse_iso_utc(F.col("_parsed.created_at")).alias("created_at")
    )
    qs = tagged(latest_questions(read_table(spark, data_dir, "questions"), "tags", "creation_date"), [tag]).select(
        epoch_to_ts("creation_date").alias("created_at")
    )
    dl = counted_events(read_table(spark, data_dir, "download_events").where(F.col("project") == package), "ts")
    parts = [
        people.weekly_counts(pulls, "created_at", "pulls_opened"),
        people.weekly_counts(issues, "created_at", "issues_opened"),
        people.weekly_counts(qs, "created_at", "questions"),
        people.weekly_counts(dl, "ts", "downloads"),
    ]
    names = ["pulls_opened", "issues_opened", "questions", "downloads"]
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        parts,
    )
    return stacked.groupBy("week").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
