"""Likelihood scores to help reviewers and answerers prioritise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.config import DEFAULT_TAGS
from forgemetrics.operators.activity import current_pull_table
from forgemetrics.operators.questions import latest_questions, tagged
from forgemetrics.operators.scoring import answer_likelihood, merge_likelihood
from forgemetrics.sources.tables import read_table


def pull_merge_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open pull request with its probability of being merged, learned from closed
    pull requests."""
    return merge_likelihood(
        current_pull_table(read_table(spark, data_dir, "pull_requests")), read_table(spark, data_dir, "collaborators")
    )


def question_answer_likelihood(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAGS[0]) -> DataFrame:
    """Each unanswered question with ``tag`` and its probability of getting an answer,
    learned from the tagged questions' answered state."""
    return answer_likelihood(tagged(latest_questions(read_table(spark, data_dir, "questions")), [tag]))
