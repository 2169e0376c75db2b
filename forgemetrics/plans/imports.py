"""Loading saved service responses into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgemetrics import catalog
from forgemetrics.config import DEFAULT_DATABASE
from forgemetrics.sources import responses as R
from forgemetrics.sources.inference import parse_inferred

QUESTION_QUARANTINE_TABLE = "question_response_quarantine"
DAILY_TABLE = "imported_daily_downloads"
RECENT_TABLE = "imported_recent_downloads"
UNDECLARED_TABLE = "undeclared_reports"


def import_question_responses(
    responses: DataFrame, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Flat question rows from saved search responses ``(crawled_on, body)``. Responses without
    a list of items go to a quarantine table instead of passing for empty ones."""
    catalog.write_snapshot(R.unreadable_question_responses(responses), database, QUESTION_QUARANTINE_TABLE, root=root)
    return R.question_items(responses)


def import_download_responses(
    daily: DataFrame, recent: DataFrame, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Publish the figures of all saved daily and recent download reports, old fetches
    included, as one table each, and return the daily one."""
    catalog.write_snapshot(R.daily_download_rows(daily), database, DAILY_TABLE, root=root)
    catalog.write_snapshot(R.recent_download_rows(recent), database, RECENT_TABLE, root=root)
    return catalog.scan(daily.sparkSession, database, DAILY_TABLE)


def load_undeclared_reports(reports: DataFrame, database: str = DEFAULT_DATABASE, root: str | None = None) -> DataFrame:
    """Publish service reports ``(name, body)`` as one typed table with a column for every field
    that any of them has, so that fields the service adds appear by themselves."""
    catalog.write_snapshot(parse_inferred(reports.select("name", "body"), "body"), database, UNDECLARED_TABLE, root=root)
    return catalog.scan(reports.sparkSession, database, UNDECLARED_TABLE)
