"""How fast people answer: reviews after requests, and first comments on issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions.times import hours_between, parse_iso_utc
from forgemetrics.operators.activity import PULL_COLUMNS, PULL_KEY, current_pulls, listed_pulls
from forgemetrics.operators.quantiles import MEDIAN, median, with_values_at_ranks


def review_steps(pull_events: DataFrame) -> DataFrame:
    """``(id, pull_id, login, asked, at)``: each request for a review (``asked``) with the person
    who was asked, and each review with its author, once. Requests to teams, events by deleted
    accounts and events without a readable time are left out."""
    asked = F.col("event") == "review_requested"
    login = F.when(asked, F.col("reviewer.login")).when(F.col("event") == "reviewed", F.col("actor.login"))
    steps = pull_events.select(
        "id", "pull_id", login.alias("login"), asked.alias("asked"), parse_iso_utc("created_at").alias("at")
    )
    return steps.where(F.col("login").isNotNull() & F.col("at").isNotNull()).distinct()


def review_turnaround(pull_events: DataFrame) -> DataFrame:
    """Per requested reviewer: requests, those answered by a review of theirs at or after the
    request, and the median hours to the first one."""
    # Latest first, so that a running minimum holds the earliest review not before each request.
    onwards = (
        Window.partitionBy("pull_id", "login")
        .orderBy(F.desc("at"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    steps = review_steps(pull_events).withColumn("answer", F.min(F.when(~F.col("asked"), F.col("at"))).over(onwards))
    return (
        steps.where("asked")
        .groupBy("login")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("answer").alias("answered"),
            F.median(hours_between("at", "answer")).alias("median_hours"),
        )
    )


def awaiting_review(pull_rows: DataFrame, pull_events: DataFrame) -> DataFrame:
    """Open pull requests, drafts aside, with reviewers who have not reviewed since they were
    last asked: who they are and since when the first of them is awaited."""
    columns = [*PULL_COLUMNS, "draft"]
    current = current_pulls(listed_pulls(pull_rows), columns).where((F.col("state") == "open") & ~F.col("draft"))
    ids = pull_rows.select(F.col("id").alias("pull_id"), *PULL_KEY).distinct()
    latest = (
        review_steps(pull_events)
        .join(ids, "pull_id")
        .groupBy(*PULL_KEY, "login")
        .agg(F.max(F.when(F.col("asked"), F.col("at"))).alias("request"), F.max(F.when(~F.col("asked"), F.col("at"))).alias("review"))
        .where(F.col("request").isNotNull() & (F.col("review").isNull() | (F.col("review") < F.col("request"))))
    )
    awaited = latest.groupBy(*PULL_KEY).agg(
        F.sort_array(F.collect_list("login")).alias("awaited"), F.min("request").alias("waiting_since")
    )
    return current.join(awaited, PULL_KEY).select(*PULL_KEY, "title", "url", "author", "awaited", "waiting_since")


def first_response_time(current_issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per repository: issues, those commented on by someone other than their author, and the
    median hours from opening to the first such comment."""
    issues = current_issues.where(F.col("created_at").isNotNull()).select(
        "org", "repo", "number", "id", "user", F.col("created_at").alias("opened")
    )
    said = comments.select(
        "issue_id", F.col("user.login").alias("login"), parse_iso_utc("created_at").alias("at")
    ).where(F.col("login").isNotNull() & F.col("at").isNotNull())
    by_other = F.col("user").isNull() | (F.col("user") != F.col("login"))
    answers = (F.col("id") == F.col("issue_id")) & (F.col("at") >= F.col("opened")) & by_other
    first = issues.join(said, answers, "left").groupBy("org", "repo", "number", "opened").agg(F.min("at").alias("answer"))
    waits = first.select("org", "repo", hours_between("opened", "answer").alias("hours"))
    totals = waits.groupBy("org", "repo").agg(
        F.count(F.lit(1)).alias("issues"), F.count("hours").alias("responded")
    )
    return with_values_at_ranks(totals, waits, ["org", "repo"], "hours", MEDIAN, width=24).select(
        "org", "repo", "issues", "responded", median().alias("median_hours")
    )
