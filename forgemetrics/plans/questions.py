"""Q&A question reports and the question refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.config import DEFAULT_DATABASE, DEFAULT_TAGS, QUESTIONS_TABLE
from forgemetrics.operators import questions as Q
from forgemetrics.sources.tables import read_table


def _latest(spark, data_dir, *columns):
    return Q.latest_questions(read_table(spark, data_dir, "questions"), *columns)


def refresh_questions(
    spark: SparkSession,
    data_dir: str,
    tags=DEFAULT_TAGS,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Publish the latest state of every question carrying all ``tags``, in vote order,
    and return the published table (ordered the same way)."""
    table = Q.by_votes(Q.questions(Q.tagged(_latest(spark, data_dir), tags)))
    catalog.write_snapshot(table, database, QUESTIONS_TABLE, root=root)
    return Q.by_votes(catalog.scan(spark, database, QUESTIONS_TABLE))


def top_questions_by_votes(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAGS[0], k: int = 10) -> DataFrame:
    """The ``k`` highest-voted questions carrying ``tag``."""
    return Q.top_by_votes(_latest(spark, data_dir, "tags", "score", "title", "link"), tag, k)


def latest_question_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per question with typed times and the owner flattened."""
    return Q.latest_state(_latest(spark, data_dir))


def nested_values_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags and owner of each question as JSON text."""
    return Q.nested_as_text(_latest(spark, data_dir, "tags", "owner"))


def search_question_titles(spark: SparkSession, data_dir: str, term: str = "merge") -> DataFrame:
    """Questions whose decoded title contains ``term`` as a whole word, ignoring case."""
    return Q.search_titles(_latest(spark, data_dir, "title", "score"), term)


def question_tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and month of creation: questions, answered and views."""
    return Q.tag_monthly_trends(_latest(spark, data_dir, "tags", "is_answered", "view_count", "creation_date"))


def unanswered_question_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: unanswered questions, those without answers, and the oldest."""
    return Q.unanswered_backlog(_latest(spark, data_dir, "tags", "is_answered", "answer_count", "creation_date"))


def question_tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two tags are used on the same question."""
    return Q.tag_cooccurrence(_latest(spark, data_dir, "tags"))


def question_score_quantiles_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: median and 90th percentile score and the mean."""
    return Q.score_quantiles(_latest(spark, data_dir, "tags", "score"))


def question_answer_rate_monthly(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAGS[0]) -> DataFrame:
    """For questions with ``tag``: answer rate and median views per month of creation."""
    return Q.answer_rate_monthly(_latest(spark, data_dir, "tags", "is_answered", "view_count", "creation_date"), tag)


def question_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes in views, answers and score between consecutive crawls of each question."""
    return Q.crawl_changes(read_table(spark, data_dir, "questions"))
