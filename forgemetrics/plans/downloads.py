"""Package download reports and the download refresh jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.config import DEFAULT_DATABASE, OVERALL_DOWNLOADS_TABLE, RECENT_DOWNLOADS_TABLE
from forgemetrics.operators import downloads as D
from forgemetrics.progress import ProgressLog
from forgemetrics.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "download_events")


def _daily(spark, data_dir, mirrors=True):
    return D.daily_downloads(_events(spark, data_dir), mirrors)


def refresh_daily_download_report(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Publish each package's latest daily report (mirrors included, totals removed),
    written in package then date order, and return it in that order."""
    table = D.daily_report(read_table(spark, data_dir, "daily_reports"))
    catalog.write_snapshot(table, database, OVERALL_DOWNLOADS_TABLE, root=root)
    return D.chronological(catalog.scan(spark, database, OVERALL_DOWNLOADS_TABLE))


def refresh_recent_download_report(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, root: str | None = None
) -> DataFrame:
    """Publish each package's latest recent-downloads report."""
    table = D.recent_report(read_table(spark, data_dir, "recent_reports"))
    catalog.write_snapshot(table, database, RECENT_DOWNLOADS_TABLE, root=root)
    return catalog.scan(spark, database, RECENT_DOWNLOADS_TABLE)


def refresh_downloads_from_log(
    spark: SparkSession,
    data_dir: str,
    as_of=D.DEFAULT_AS_OF,
    database: str = DEFAULT_DATABASE,
    root: str | None = None,
) -> DataFrame:
    """Compute both download tables from the raw log and publish them: the daily series
    (package then date order) and the recent 1/7/30-day figures as of ``as_of``. The
    recent figures are computed from the published daily table. Returns the daily table."""
    daily = _daily(spark, data_dir)
    catalog.write_snapshot(D.chronological(daily.select("date", "downloads", "name")), database, OVERALL_DOWNLOADS_TABLE, root=root)
    published = catalog.scan(spark, database, OVERALL_DOWNLOADS_TABLE)
    catalog.write_snapshot(D.recent_downloads(published, as_of), database, RECENT_DOWNLOADS_TABLE, root=root)
    return D.chronological(published)


def recent_downloads_from_log(spark: SparkSession, data_dir: str, as_of=D.DEFAULT_AS_OF) -> DataFrame:
    """Downloads per package in the 1, 7 and 30 days ending on ``as_of``."""
    return D.recent_downloads(_daily(spark, data_dir), as_of)


def downloads_without_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily downloads per package with mirror traffic excluded."""
    return _daily(spark, data_dir, mirrors=False).select("name", "date", "downloads")


def daily_downloads_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily downloads per package plus a Total row per package."""
    return D.with_totals(_events(spark, data_dir))


def weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per package per ISO week."""
    return D.weekly(_daily(spark, data_dir))


def monthly_download_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly downloads per package and growth over the previous month."""
    return D.monthly_growth(_daily(spark, data_dir))


def rolling_7day_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and day: downloads over the seven days ending that day."""
    return D.rolling_7day(_daily(spark, data_dir))


def daily_package_rank(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most downloaded packages of each day."""
    return D.daily_rank(_daily(spark, data_dir), top)


def download_breakdown_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly downloads split by Python minor version, installer, system and country."""
    return D.breakdown_by_dimension(_events(spark, data_dir))


def version_adoption_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and week: downloads and share of each version."""
    return D.version_adoption(_events(spark, data_dir))


def report_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported daily downloads with mirrors against counts from the raw log."""
    return D.reconciliation(read_table(spark, data_dir, "daily_reports"), _events(spark, data_dir))


def daily_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days and Total mismatches of every fetched daily report."""
    return D.report_validation(read_table(spark, data_dir, "daily_reports"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, rows without time, and late rows."""
    return D.late_audit(_events(spark, data_dir))


def download_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a package's downloads jump far above its previous four weeks."""
    return D.anomaly_flags(_daily(spark, data_dir))


def download_trend_forecast(spark: SparkSession, data_dir: str, end=D.DEFAULT_AS_OF) -> DataFrame:
    """Next week's daily downloads per package from a line fit to the last four weeks."""
    return D.trend_forecast(_daily(spark, data_dir), end)


def approx_top_versions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per package, the versions with a large share of downloads.

    Sketches of the log are kept in ``state_dir``. With one that was used before, only rows that
    arrived since are read, and their sketches are merged with the others.
    """
    log = ProgressLog(spark, state_dir or f"{catalog.state_root(spark)}/approx_top_versions/{catalog.new_version()}")
    events, last, stored = _events(spark, data_dir), log.last(), log.versions()
    arrived = F.unix_micros("ingested_at")
    if last:
        events = events.where(arrived > int(last.high_water))
    newest = events.agg(F.max(arrived)).first()[0]
    if newest is not None:
        path = log.new_version_path()
        D.version_sketches(events.where(arrived <= newest)).write.parquet(path)
        log.record(len(stored), str(newest), path)
        stored.append(path)
    return D.top_versions(spark.read.parquet(*stored) if stored else D.version_sketches(events))


def sampled_daily_downloads_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Daily downloads per package estimated from a sample of the log."""
    return D.sampled_daily(_events(spark, data_dir), fraction)
