"""Landed raw tables, one Parquet dataset per table under a data directory.

Reads are lazy and plain ``spark.read.parquet``: Catalyst prunes the columns each job
uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "repositories",
    "collaborators",
    "pull_requests",
    "issue_feed",
    "questions",
    "download_events",
    "daily_reports",
    "recent_reports", "issue_comments", "pull_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table from ``data_dir``."""
    if name not in LANDED_TABLES:
        raise ValueError(f"unknown landed table {name!r}; expected one of {LANDED_TABLES}")
    return spark.read.parquet(table_path(data_dir, name))
