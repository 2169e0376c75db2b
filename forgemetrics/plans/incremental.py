"""Incremental jobs: merge fetch runs into current-state tables and append the download log
to a de-duplicated event store, one committed batch at a time, restartable after a stop.

Each job keeps its state under ``state_dir`` (a shared folder; by default a fresh folder
under the session's ``spark.checkpoint.dir``). Passing the same ``state_dir`` again resumes
after the last committed batch; re-processing a committed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics import catalog
from forgemetrics.operators.activity import PULL_COLUMNS, current_issue_rows, current_pull_table, issues, quarantine
from forgemetrics.operators.downloads import flatten_events
from forgemetrics.operators.incremental import EventStore, arrivals, merge_issue_rows, merge_pull_rows
from forgemetrics.progress import ProgressLog, split_parts
from forgemetrics.sources.tables import read_table


def fresh_state(spark: SparkSession, job: str) -> str:
    """A new folder for the state of ``job``, shared by all executors."""
    return f"{catalog.state_root(spark)}/{job}/{catalog.new_version()}"


def _batch_number(ts_col: str, period_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(period_seconds))


def _pending(rows: DataFrame, ts_col: str, period_seconds: int, merged: dict[str, int]) -> list[tuple[int, int]]:
    """Batch numbers (``floor(epoch seconds / period)``) with their row counts, in order, of
    the batches whose count isn't the one last merged. Rows that land late in a merged
    period change its count, so the whole batch is merged again. Only one number per period
    reaches the driver, never the rows."""
    key = _batch_number(ts_col, period_seconds)
    counts = rows.where(F.col(ts_col).isNotNull()).groupBy(key.alias("k")).count().collect()
    return sorted((r["k"], r["count"]) for r in counts if merged.get(str(r["k"])) != r["count"])


def _in_batch(ts_col: str, period_seconds: int, k: int) -> Column:
    """Which rows batch ``k`` has. Put as a range of times, which lets the scan leave out files
    and row groups of other batches."""
    start, end = (F.timestamp_seconds(F.lit(n * period_seconds)) for n in (k, k + 1))
    return (F.col(ts_col) >= start) & (F.col(ts_col) < end)


def _merge_runs(
    spark: SparkSession,
    rows: DataFrame,
    state_dir: str,
    merge,
    days_per_batch: int,
    max_batches: int | None,
    before=None,
) -> DataFrame | None:
    """Merge ``rows`` into the target batch by batch (runs grouped by ``fetched_at`` period, in
    time order); returns the parts of the target, which can hold several rows of a key.
    ``before`` gets the rows of all batches to come, the column that tells their batch, and the
    batches' numbers."""
    log = ProgressLog(spark, state_dir)
    last = log.last()
    parts = last.version.split("\n") if last else []
    following = last.batch + 1 if last else 0
    period = days_per_batch * 86_400
    pending = _pending(rows, "fetched_at", period, log.merged_rows())[:max_batches]
    if before is not None and pending:
        batch = _batch_number("fetched_at", period)
        numbers = [k for k, _ in pending]
        before(rows.where(batch.isin(numbers)), batch, numbers)
    for number, (k, n_rows) in enumerate(pending, following):
        kept, older = split_parts(parts, number)
        target = spark.read.parquet(*older) if older else None
        path = log.new_version_path()
        merge(target, rows.where(_in_batch("fetched_at", period, k))).write.parquet(path)
        parts = [*kept, path]
        log.record(number, str(k), "\n".join(parts), n_rows)
    return spark.read.parquet(*parts) if parts else None


def upsert_pull_request_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    days_per_batch: int = 92,
    max_batches: int | None = None,
) -> DataFrame:
    """Keep the current pull request table by merging fetch runs into it in time order.

    Runs (rows of one ``fetched_at``) are merged ``days_per_batch`` days of runs at a time;
    a row replaces the target's row of its ``(org, repo, number)`` when it is later by the
    current-record ordering. ``max_batches`` stops early (the next call with the same
    ``state_dir`` resumes). Returns the published pull request columns of the target.
    """
    state_dir = state_dir or fresh_state(spark, "upsert_pull_request_state")
    rows = read_table(spark, data_dir, "pull_requests")
    parts = _merge_runs(spark, rows, state_dir, merge_pull_rows, days_per_batch, max_batches)
    if parts is None:
        return current_pull_table(rows.limit(0))
    return merge_pull_rows(parts, rows.limit(0)).select(*PULL_COLUMNS)


def upsert_issue_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    days_per_batch: int = 92,
    max_batches: int | None = None,
) -> DataFrame:
    """Keep the current issue table by merging fetch runs of the raw issue feed into it,
    quarantining each batch's invalid records (once per batch, replaced if the batch is
    redone). Returns the published issue columns of the target."""
    state_dir = state_dir or fresh_state(spark, "upsert_issue_state")
    rows = read_table(spark, data_dir, "issue_feed")

    def rejects(pending: DataFrame, batch: Column, numbers: list[int]) -> None:
        # Every batch has its folder, emptied first; then one pass fills them all.
        for k in numbers:
            quarantine(rows.limit(0)).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={k}")
        found = quarantine(pending).withColumn("batch", batch)
        found.write.mode("append").partitionBy("batch").parquet(f"{state_dir}/quarantine")

    parts = _merge_runs(spark, rows, state_dir, merge_issue_rows, days_per_batch, max_batches, rejects)
    return issues(current_issue_rows(rows.limit(0) if parts is None else parts))


def ingest_download_events_incremental(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    days_per_batch: int = 92,
    max_batches: int | None = None,
) -> DataFrame:
    """Append the download log to a day-partitioned event store in arrival batches.

    Batches are the rows of ``days_per_batch`` UTC arrival days (``ingested_at``), in order.
    Each batch adds only rows not already stored (replays are dropped) and is recorded after
    its append commits; a batch redone after a stop adds nothing. Late rows land in their
    event day's partition. Returns the store.
    """
    state_dir = state_dir or fresh_state(spark, "ingest_download_events")
    events = read_table(spark, data_dir, "download_events")
    store = EventStore(spark, f"{state_dir}/events")
    log = ProgressLog(spark, state_dir)
    last = log.last()
    period = days_per_batch * 86_400
    done = 0
    # One pass tells the batches, their sizes and the event days of each: at most one row per
    # batch and day.
    batches: dict[int, list] = {}
    number = _batch_number("ingested_at", period).alias("k")
    for r in arrivals(events.where(F.col("ingested_at").isNotNull()), number).collect():
        batches.setdefault(r["k"], []).append(r)
    merged = log.merged_rows()
    for k, arrived in sorted(batches.items()):
        n_rows = sum(r["rows"] for r in arrived)
        if merged.get(str(k)) == n_rows:
            continue
        if max_batches is not None and done >= max_batches:
            break
        store.add(events.where(_in_batch("ingested_at", period, k)), arrived)
        log.record((last.batch + 1 if last else 0) + done, str(k), store.path, n_rows)
        done += 1
    stored = store.read_if_there()
    return flatten_events(events.limit(0)) if stored is None else stored
