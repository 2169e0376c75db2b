"""Recorded listing pages: one JSON array body per page file.

Layout: ``<root>/<org>/<repo>/<run>/<page>.json`` where ``run`` is the listing's fetch time
in epoch microseconds and ``page`` counts from 1. A body that is not a JSON array of objects
(for example one truncated record) is rejected whole. An empty page ends its listing:
pages after it in the same run are not read. Accepted pages yield one row per element with
the element's text exactly as it appears in the body.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from forgemetrics.catalog import setting

_PATH = r"/([^/]+)/([^/]+)/([0-9]+)/([0-9]+)\.json$"
_WS = " \t\r\n"
OPEN_COST = 64 << 10  # what opening a page file counts for when files are dealt out to tasks


def split_json_array(body: str | None) -> list[str] | None:
    """The exact text of each element of a JSON array of objects, or None when the body
    is anything else."""
    if body is None:
        return None
    dec = json.JSONDecoder()
    n = len(body)
    i = 0
    while i < n and body[i] in _WS:
        i += 1
    if i >= n or body[i] != "[":
        return None
    i += 1
    while i < n and body[i] in _WS:
        i += 1
    out: list[str] = []
    if i < n and body[i] == "]":
        i += 1
    else:
        while True:
            try:
                value, j = dec.raw_decode(body, i)
            except ValueError:
                return None
            if not isinstance(value, dict):
                return None
            out.append(body[i:j])
            i = j
            while i < n and body[i] in _WS:
                i += 1
            if i < n and body[i] == ",":
                i += 1
                while i < n and body[i] in _WS:
                    i += 1
                continue
            if i < n and body[i] == "]":
                i += 1
                break
            return None
    while i < n and body[i] in _WS:
        i += 1
    return out if i == n else None


@F.pandas_udf(ArrayType(StringType()))
def _split(bodies: pd.Series) -> pd.Series:
    return pd.Series([split_json_array(b) for b in bodies])


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page file under ``root``: ``(path, org, repo, fetched_at, page, elements)``, without
    elements where the body is no JSON array of objects.

    Each file is read whole by one task; the split is a per-page helper (pages are bounded
    by the listing's page size).
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"))
    )
    return files.select(
        "path",
        F.regexp_extract("path", _PATH, 1).alias("org"),
        F.regexp_extract("path", _PATH, 2).alias("repo"),
        F.timestamp_micros(F.regexp_extract("path", _PATH, 3).cast("bigint")).alias("fetched_at"),
        F.regexp_extract("path", _PATH, 4).cast("int").alias("page"),
        _split(F.col("body")).alias("elements"),
    )


def accepted_and_rejected(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From :func:`read_pages` rows, ``(records, rejects)``: records ``(org, repo, fetched_at,
    page, pos, record)`` and rejected page files ``(path, org, repo, fetched_at, page, reason)``."""
    # An empty page ends its listing; later pages of the same run are ignored.
    ends = pages.where(F.size("elements") == 0).groupBy("org", "repo", "fetched_at").agg(F.min("page").alias("_end"))
    pages = pages.join(ends, ["org", "repo", "fetched_at"], "left").where(
        F.col("_end").isNull() | (F.col("page") < F.col("_end"))
    )
    rejects = pages.where(F.col("elements").isNull()).select(
        "path", "org", "repo", "fetched_at", "page", F.lit("not_a_json_array_of_objects").alias("reason")
    )
    records = pages.where(F.col("elements").isNotNull()).select(
        "org", "repo", "fetched_at", "page", F.posexplode("elements").alias("pos", "record")
    )
    return records, rejects


def land_pages(spark: SparkSession, root: str, landing: str) -> DataFrame:
    """Read recorded pages under ``root`` into ``<landing>/pages``; write accepted records to ``<landing>/records``
    and rejected page files to ``<landing>/quarantine``; return the landed records."""
    # Page files are many and small: each is opened once, and many share a task.
    with setting(spark, "spark.sql.files.openCostInBytes", str(OPEN_COST)):
        read_pages(spark, root).write.mode("errorifexists").parquet(f"{landing}/pages")
    records, rejects = accepted_and_rejected(spark.read.parquet(f"{landing}/pages"))
    records.write.mode("errorifexists").parquet(f"{landing}/records")
    rejects.write.mode("errorifexists").parquet(f"{landing}/quarantine")
    return spark.read.parquet(f"{landing}/records")
