"""Saved responses of the Q&A site and of the download statistics service, as table rows.

Each response is one row: what the response belongs to, and its JSON text as ``body``. Records
are read by field name, so the order of fields may differ between responses and a field that is
absent is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemetrics.functions.declared import bind
from forgemetrics.functions.times import epoch_to_ts
from forgemetrics.operators.downloads import exclude_totals, report_date

QUESTION_ITEMS = (
    "items ARRAY<STRUCT<question_id: BIGINT, tags: ARRAY<STRING>, is_answered: BOOLEAN, view_count: BIGINT, "
    "answer_count: BIGINT, score: BIGINT, last_activity_date: BIGINT, creation_date: BIGINT, link: STRING, title: STRING>>"
)
DAILY_ROWS = "ARRAY<STRUCT<category: STRING, date: STRING, downloads: BIGINT>>"
RECENT_FIGURES = "last_day BIGINT, last_week BIGINT, last_month BIGINT"


def _items() -> Column:
    return F.from_json("body", QUESTION_ITEMS)["items"]


def question_items(responses: DataFrame) -> DataFrame:
    """One row per question in the ``items`` of responses ``(crawled_on, body)``, repeats
    included. An empty list gives no rows; see :func:`unreadable_question_responses`."""
    item = F.col("item")
    rows = responses.select("crawled_on", F.explode(_items()).alias("item")).where(item.isNotNull())
    return rows.select(
        "crawled_on", item["question_id"].alias("id"),
        *[item[c].alias(c) for c in ("tags", "is_answered", "view_count", "answer_count", "score")],
        epoch_to_ts(item["last_activity_date"]).alias("last_activity_at"),
        epoch_to_ts(item["creation_date"]).alias("created_at"),
        item["link"].alias("link"), item["title"].alias("title"),
    )


def unreadable_question_responses(responses: DataFrame) -> DataFrame:
    """Responses without a list of items, such as an error body, with the reason: ``malformed``
    where the text is no JSON object, else ``no_items``."""
    reason = F.when(F.json_object_keys("body").isNull(), "malformed").otherwise("no_items")
    return responses.where(_items().isNull()).withColumn("reason", reason)


def daily_download_rows(responses: DataFrame) -> DataFrame:
    """The daily figures in all responses ``(package, fetched_at, body)``, repeats included and
    ``Total`` rows left out. A response that does not fit the fields stops the job."""
    rows = responses.select("package", "fetched_at", F.explode(bind("body", DAILY_ROWS)).alias("row"))
    rows = report_date(exclude_totals(rows.select("package", "fetched_at", "row.*")))
    return rows.select("date", "downloads", F.col("package").alias("name"), "fetched_at")


def recent_download_rows(responses: DataFrame) -> DataFrame:
    """The recent figures in all responses ``(package, fetched_at, body)``, labelled with the
    package. A response that does not fit the fields stops the job."""
    rows = responses.select("package", "fetched_at", bind("body", RECENT_FIGURES).alias("row"))
    return rows.select("row.*", F.col("package").alias("name"), "fetched_at")
