"""Reports over current issues: backlog age, close latency, reactions and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions.times import days_between, hours_between, parse_iso_utc, ts_literal
from forgemetrics.operators.quantiles import MEDIAN, median, share_rank, with_values_at_ranks

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def backlog_aging(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per repository: open issues by age band at ``as_of`` (fractional days). Issues whose
    creation time does not parse count only in ``open_issues``."""
    age = days_between(F.col("created_at"), ts_literal(as_of))
    open_issues = current.where(F.col("state") == "open").withColumn("_age", age)

    def band(cond):
        return F.count(F.when(cond, 1))

    a = F.col("_age")
    return open_issues.groupBy("org", "repo").agg(
        F.count(F.lit(1)).alias("open_issues"),
        band(a < 7).alias("under_7"),
        band((a >= 7) & (a < 30)).alias("d7_to_30"),
        band((a >= 30) & (a < 90)).alias("d30_to_90"),
        band((a >= 90) & (a < 365)).alias("d90_to_365"),
        band(a >= 365).alias("over_365"),
    )


def close_latency(current_rows: DataFrame) -> DataFrame:
    """Per repository: closed issues with the median and 90th percentile hours open.

    ``current_rows`` are current issue rows with ``_parsed`` fields (closing time is not a
    published column). The 90th percentile is the smallest value with at least 90% of
    values at or below it.
    """
    p = F.col("_parsed")
    created = parse_iso_utc(p["created_at"])
    closed = parse_iso_utc(p["closed_at"])
    rows = current_rows.where(
        (p["state"] == "closed") & created.isNotNull() & closed.isNotNull() & (closed >= created)
    ).select("org", "repo", hours_between(created, closed).alias("hours"))
    totals = rows.groupBy("org", "repo").agg(F.count(F.lit(1)).alias("closed"))
    ranks = MEDIAN | {"p90_hours": share_rank(90)}
    return with_values_at_ranks(totals, rows, ["org", "repo"], "hours", ranks, width=24).select(
        "org", "repo", "closed", median().alias("median_hours"), "p90_hours"
    )


def top_reacted(current_rows: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` issues of each repository by reactions (ties by number)."""
    p = F.col("_parsed")
    rows = current_rows.select(
        "org", "repo", "number", p["title"].alias("title"), p["state"].alias("state"),
        F.coalesce(p["reactions"]["total_count"], F.lit(0)).alias("reactions"),
    )
    w = Window.partitionBy("org", "repo").orderBy(F.col("reactions").desc(), F.col("number").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("org", "repo", "rank", "number", "title", "reactions", "state")
    )


def label_counts(current_rows: DataFrame) -> DataFrame:
    """Per repository and label (exact text): issues carrying it and how many are open."""
    p = F.col("_parsed")
    names = F.array_distinct(F.filter(F.transform(p["labels"], lambda l: l["name"]), lambda n: n.isNotNull()))
    labelled = current_rows.select("org", "repo", p["state"].alias("state"), F.explode(names).alias("label"))
    return labelled.groupBy("org", "repo", "label").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count(F.when(F.col("state") == "open", 1)).alias("open_issues"),
    )
