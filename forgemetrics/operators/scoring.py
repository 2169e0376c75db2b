"""Likelihood scores learned with Spark ML (distributed logistic regression): which open
pull requests are likely to be merged, and which unanswered questions are likely to get an
answer. Features are built with DataFrame expressions; training and scoring run on the
cluster."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.functions.text import title_prefix
from forgemetrics.functions.times import epoch_to_ts, hours_between
from forgemetrics.operators.activity import assignee_login, reviewer_logins
from forgemetrics.operators.people import collaborator_sets

HASHED = 1_024  # features that the values of a text column are hashed to

def _fit_and_score(train: DataFrame, score: DataFrame, numeric: list[str], categorical: list[str], label: str):
    # Free text has any number of values: hashing them needs no list of all on the driver.
    stages = [FeatureHasher(inputCols=[c], outputCol=f"{c}_hashed", numFeatures=HASHED) for c in categorical]
    encoded = [f"{c}_hashed" for c in categorical]
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.withColumn("probability_1", vector_to_array("probability")[1])


def pull_features(current: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Per current pull request: author is a collaborator, reviewers requested, assignee,
    auto-merge, title prefix and length, author known."""
    members = collaborator_sets(collaborators).select(
        F.col("owner").alias("org"), "repo", F.col("login").alias("author"), F.lit(1.0).alias("by_collaborator")
    )
    f = current.join(members, ["org", "repo", "author"], "left")
    return f.select(
        "org", "repo", "number", "title", "author", "state", "merged_at",
        F.coalesce(F.col("by_collaborator"), F.lit(0.0)).alias("by_collaborator"),
        F.size(reviewer_logins(F.col("requested_reviewers"))).cast("double").alias("reviewers"),
        assignee_login(F.col("assignee")).isNotNull().cast("double").alias("assigned"),
        F.col("merges").isNotNull().cast("double").alias("auto_merge"),
        F.log1p(F.length("title")).alias("title_len"),
        F.col("author").isNull().cast("double").alias("ghost_author"),
        title_prefix(F.col("title")).alias("prefix"),
    )


def merge_likelihood(current: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Score open pull requests by the probability of merging, learned from closed ones
    (label: merged)."""
    feats = pull_features(current, collaborators)
    train = feats.where(F.col("state") == "closed").withColumn("label", F.col("merged_at").isNotNull().cast("double"))
    numeric = ["by_collaborator", "reviewers", "assigned", "auto_merge", "title_len", "ghost_author"]
    scored = _fit_and_score(train, feats.where(F.col("state") == "open"), numeric, ["prefix"], "label")
    return scored.select("org", "repo", "number", "title", "author", F.col("probability_1").alias("merge_probability"))


def question_features(latest: DataFrame) -> DataFrame:
    """Per latest question state: views, score, tag count, title length, age at the crawl
    and whether the owner still exists."""
    age_hours = hours_between(epoch_to_ts("creation_date"), F.col("fetched_at"))
    return latest.select(
        F.col("question_id").alias("id"), "title", "is_answered", "answer_count",
        F.log1p(F.greatest(F.col("view_count"), F.lit(0))).alias("log_views"),
        F.col("score").cast("double").alias("score"),
        F.size("tags").cast("double").alias("n_tags"),
        F.log1p(F.length("title")).alias("title_len"),
        F.log1p(F.greatest(age_hours, F.lit(0.0))).alias("log_age"),
        F.col("owner").isNull().cast("double").alias("no_owner"),
    )


def answer_likelihood(latest: DataFrame, settled_days: int = 30) -> DataFrame:
    """Score unanswered questions by the probability of getting an answer, learned from the
    answered state of questions that were at least ``settled_days`` old when crawled: a recent
    question without an answer has not failed yet."""
    feats = question_features(latest)
    train = feats.where(F.col("log_age") >= F.log1p(F.lit(24.0 * settled_days))).withColumn("label", F.col("is_answered").cast("double"))
    numeric = ["log_views", "score", "n_tags", "title_len", "log_age", "no_owner"]
    scored = _fit_and_score(train, feats.where(~F.col("is_answered")), numeric, [], "label")
    return scored.select("id", "title", "answer_count", F.col("probability_1").alias("answer_probability"))
