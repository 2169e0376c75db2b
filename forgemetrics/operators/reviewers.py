"""Suggesting reviewers for pull requests from who reviewed similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions.text import title_prefix
from forgemetrics.operators.activity import PULL_KEY, current_pull_table, reviewer_logins

REPO = ["org", "repo"]
WORD = r"[\p{L}\p{Nd}]{3,}"
DOUBT = 2.0  # reviews that a trait must have before its shares count for half
KINDS = 4  # of traits: author, prefix, repository and word


def traits(pulls: DataFrame) -> DataFrame:
    """``(org, repo, number, author, kind, trait)``: what makes pull requests of a repository
    alike. They share an author, a title prefix or title words; all share the repository."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0)))
    single = [("author", F.col("author")), ("prefix", title_prefix(F.col("title"))), ("repo", F.lit(""))]
    of_kind = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("trait"))
    every = F.concat(
        F.array(*[of_kind(kind, value) for kind, value in single]),
        F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: of_kind("word", w)),
    )
    return pulls.select(*PULL_KEY, "author", F.explode(every).alias("t")).select(
        *PULL_KEY, "author", "t.kind", "t.trait"
    ).where(F.col("trait").isNotNull())


def reviewer_habits(reviewed: DataFrame) -> DataFrame:
    """Per trait: all its reviewers and their share of the reviews, lowered where
    there are few. ``reviewed`` holds pull requests with the ``login`` of each reviewer."""
    key = [*REPO, "kind", "trait"]
    people = reviewed.select(*PULL_KEY, "login").distinct()
    counts = traits(reviewed.drop("login").distinct()).join(people, PULL_KEY).groupBy(*key, "login").agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy(*key)
    return (
        counts.withColumn("share", F.col("n") / (F.sum("n").over(group) + DOUBT))
        .select(*key, "login", "share")
    )


def leading_reviewers(habits: DataFrame, top: int) -> DataFrame:
    """Per trait, the reviewers that can be among the ``top`` of a pull request because of it.

    In every pull request of a repository, at least ``top`` people other than the author score
    as much as the ``top + 1``-th largest share of the repository's reviews. Whoever scores as
    much has a fair part of it from one kind of traits. Few people have such a share of a trait,
    however many review now and then, so pull requests needn't meet all reviewers.
    """
    place = F.row_number().over(Window.partitionBy(*REPO).orderBy(F.desc("share")))
    overall = habits.where(F.col("kind") == "repo").withColumn("place", place)
    # A little less than an equal part, for rounding.
    least = overall.where(F.col("place") == top + 1).select(*REPO, (F.col("share") / (KINDS + 0.001)).alias("least"))
    return habits.join(least, REPO, "left").where(F.col("least").isNull() | (F.col("share") >= F.col("least"))).drop("least")


def suggest_reviewers(pulls: DataFrame, habits: DataFrame, top: int = 3) -> DataFrame:
    """``pulls`` with ``reviewers``: up to ``top`` people ``(login, score)``, best first, who
    reviewed pull requests with the same traits; never the author. Empty where the repository
    has no reviews yet."""
    key = [*REPO, "kind", "trait"]
    wanted = traits(pulls)
    likely = (
        wanted.join(leading_reviewers(habits, top), key)
        .where(F.col("author").isNull() | (F.col("author") != F.col("login")))
        .select(*PULL_KEY, "login")
        .distinct()
    )
    by_kind = (
        likely.join(wanted, PULL_KEY)
        .join(habits, [*key, "login"])
        .groupBy(*PULL_KEY, "login", "kind")
        .agg(F.avg("share").alias("share"))
    )
    scores = by_kind.groupBy(*PULL_KEY, "login").agg(F.sum("share").alias("score"))
    # Rounded, so that people with equal scores go by login, in whatever order the parts were added.
    order = -F.round("score", 12)
    best = F.slice(F.array_sort(F.collect_list(F.struct(order.alias("order"), "login"))), 1, top)
    ranked = scores.groupBy(*PULL_KEY).agg(
        F.transform(best, lambda r: F.struct(r["login"].alias("login"), (-r["order"]).alias("score"))).alias("reviewers")
    )
    none = F.array().cast("array<struct<login: string, score: double>>")
    return pulls.join(ranked, PULL_KEY, "left").withColumn("reviewers", F.coalesce("reviewers", none))


def recommended_reviewers(pull_rows: DataFrame, pull_events: DataFrame, top: int = 3) -> DataFrame:
    """Open pull requests that nobody was ever asked to review, with suggested reviewers."""
    current = current_pull_table(pull_rows, columns=["state", "title", "author", "requested_reviewers"])
    ids = pull_rows.select(F.col("id").alias("pull_id"), *PULL_KEY).distinct()
    steps = pull_events.select("pull_id", "event", F.col("actor.login").alias("login")).join(ids, "pull_id")
    reviews = steps.where((F.col("event") == "reviewed") & F.col("login").isNotNull()).select(*PULL_KEY, "login")
    reviewed = current.select(*PULL_KEY, "title", "author").join(reviews.distinct(), PULL_KEY)
    by_others = F.col("author").isNull() | (F.col("author") != F.col("login"))
    nobody_asked = F.coalesce(F.size(reviewer_logins(F.col("requested_reviewers"))), F.lit(0)) <= 0
    waiting = (
        current.where((F.col("state") == "open") & nobody_asked)
        .join(steps.where(F.col("event") == "review_requested"), PULL_KEY, "left_anti")
        .select(*PULL_KEY, "title", "author")
    )
    return suggest_reviewers(waiting, reviewer_habits(reviewed.where(by_others)), top)
