"""Package downloads: the raw download log, the statistics service's reports, and the
daily and recent figures computed from either.

Counting rules shared by the log-based reports: exact replayed rows (equal in every
column) count once, rows without a download time are left out, and mirror traffic is
included unless a report says otherwise. Days are UTC calendar days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from forgemetrics.functions.text import python_minor
from forgemetrics.operators.common import latest_per_key
from forgemetrics.functions.times import date_literal, iso_week_start, month_start, utc_date

DEFAULT_AS_OF = dt.date(2024, 12, 31)
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# ---------------------------------------------------------------- log rows


#: Logarithm of the buckets of a sketch of distinct rows.
SKETCH_SIZE = 17


def _texts(schema: StructType, parent: str = "") -> Iterator[Column]:
    """Every value of a row as text, in order, null where it is null; structs field by field."""
    for field in schema:
        c = F.col(f"{parent}`{field.name}`")
        if isinstance(field.dataType, StructType):
            yield F.when(c.isNotNull(), F.lit(""))
            yield from _texts(field.dataType, f"{parent}`{field.name}`.")
        else:
            yield (F.unix_micros(c) if isinstance(field.dataType, TimestampType) else c).cast("string")


def row_digest(rows: DataFrame) -> Column:
    """128 bits of the SHA-256 digest of a whole row of plain values and structs: the same for
    equal rows, and for no others that any log could hold."""
    # With its length before it, no text can run into the next one.
    texts = [F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in _texts(rows.schema)]
    return F.unhex(F.substring(F.sha2(F.concat(*texts).cast("binary"), 256), 1, 32))


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of every distinct log row. Rows are told apart by their digest, so the
    shuffle carries only that and what is counted, never whole rows."""
    return events.select(*columns, row_digest(events).alias("_row")).distinct().drop("_row")


def counted_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of every distinct log row with a download time. The null-time filter runs
    before the de-duplication so the shuffle only carries rows that count."""
    return distinct_events(events.where(F.col("ts").isNotNull()), *columns)


def by_mirror_policy(events: DataFrame, mirrors: bool = True) -> DataFrame:
    """Keep mirror traffic (``mirrors=True``) or drop rows whose ``is_mirror`` is true;
    rows with a null flag are kept either way."""
    return events if mirrors else events.where(~F.col("is_mirror").eqNullSafe(True))


def daily_downloads(events: DataFrame, mirrors: bool = True) -> DataFrame:
    """``(name, date, downloads)``: counted rows per package and UTC day; days without
    downloads have no row."""
    rows = counted_events(by_mirror_policy(events, mirrors), F.col("project").alias("name"), utc_date("ts").alias("date"))
    return rows.groupBy("name", "date").agg(F.count(F.lit(1)).alias("downloads"))


def with_totals(events: DataFrame) -> DataFrame:
    """Daily rows (``category = 'daily'``) plus one ``Total`` row per package, the shape of
    the service's overall report. Rows without a download time form a ``daily`` row with a
    null date, which stays distinct from the ``Total`` row."""
    rows = distinct_events(events, F.col("project").alias("name"), utc_date("ts").alias("date"))
    agg = rows.rollup("name", "date").agg(
        F.count(F.lit(1)).alias("downloads"), F.grouping("date").alias("_g_date"), F.grouping("name").alias("_g_name")
    )
    return agg.where(F.col("_g_name") == 0).select(
        "name",
        F.when(F.col("_g_date") == 1, F.lit("Total")).otherwise(F.lit("daily")).alias("category"),
        F.when(F.col("_g_date") == 0, F.col("date")).alias("date"),
        "downloads",
    )


def exclude_totals(df: DataFrame) -> DataFrame:
    """Drop rows whose category is exactly ``Total``; other case and null are kept."""
    return df.where(~F.col("category").eqNullSafe("Total"))


def recent_downloads(daily: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per package: downloads in the 1, 7 and 30 days ending on ``as_of`` (inclusive);
    later days do not count, and a package with none gets 0."""
    age = F.datediff(date_literal(as_of), F.col("date"))

    def window(n):
        return F.sum(F.when((age >= 0) & (age <= n - 1), F.col("downloads")).otherwise(0)).cast("bigint")

    return daily.groupBy("name").agg(
        window(1).alias("last_day"), window(7).alias("last_week"), window(30).alias("last_month")
    ).select("last_day", "last_week", "last_month", "name")


def chronological(daily: DataFrame) -> DataFrame:
    """Each package's series in date order, nulls last."""
    return daily.orderBy(F.col("name").asc(), F.col("date").asc_nulls_last())


# ---------------------------------------------------------------- service reports


def latest_fetch(reports: DataFrame) -> DataFrame:
    """The rows of each package's latest report fetch (greatest ``fetched_at``)."""
    newest = reports.groupBy(F.col("package").alias("_p")).agg(F.max("fetched_at").alias("_f"))
    return reports.join(
        newest, (reports["package"] == newest["_p"]) & (reports["fetched_at"] == newest["_f"]), "inner"
    ).drop("_p", "_f")


def report_date(df: DataFrame, src: str = "date", out: str = "date") -> DataFrame:
    """Add ``out``: the ``YYYY-MM-DD`` text of ``src`` as a date, null for null or
    unparseable text."""
    c = F.col(src)
    return df.withColumn(out, F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd")))


def daily_report(reports: DataFrame) -> DataFrame:
    """Each package's latest daily report with mirrors included: ``Total`` and
    ``without_mirrors`` rows removed, the category dropped, labelled with the package and
    in date order (nulls last). Repeated rows stay repeated."""
    rows = exclude_totals(latest_fetch(reports)).where(~F.col("category").eqNullSafe("without_mirrors"))
    rows = report_date(rows)
    return chronological(rows.select("date", "downloads", F.col("package").alias("name")))


def recent_report(reports: DataFrame) -> DataFrame:
    """Each package's latest recent-downloads report, labelled with the package."""
    latest = latest_per_key(reports, ["package"], [F.col("fetched_at")])
    return latest.select("last_day", "last_week", "last_month", F.col("package").alias("name"))


def report_validation(reports: DataFrame) -> DataFrame:
    """Per fetched report: days present, days expected between its first and last date,
    missing days, and whether its ``Total`` equals the sum of its other rows."""
    rows = report_date(reports, "date", "_date")
    is_total = F.col("category").eqNullSafe("Total")
    out = rows.groupBy("package", "fetched_at").agg(
        F.countDistinct("_date").alias("days"),
        F.min("_date").alias("_lo"),
        F.max("_date").alias("_hi"),
        F.sum(F.when(is_total, F.col("downloads"))).alias("total_reported"),
        F.sum(F.when(~is_total, F.col("downloads"))).alias("sum_of_rows"),
    )
    expected = F.coalesce(F.datediff("_hi", "_lo") + 1, F.lit(0)).cast("bigint")
    return out.select(
        "package", "fetched_at", "days",
        expected.alias("expected_days"),
        (expected - F.col("days")).alias("missing_days"),
        "total_reported", "sum_of_rows",
        F.coalesce(F.col("total_reported") == F.col("sum_of_rows"), F.lit(False)).alias("total_matches"),
    )


def reconciliation(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Per package and day of its latest report's coverage: reported downloads with
    mirrors, downloads counted from the log, and the difference."""
    rows = report_date(latest_fetch(reports).where(F.col("category") == "with_mirrors"))
    reported = rows.where(F.col("date").isNotNull()).groupBy("package", "date").agg(
        F.sum("downloads").alias("reported")
    )
    coverage = reported.groupBy("package").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).select(
        "package", F.explode(F.sequence("_lo", "_hi")).alias("date")
    )
    logged = daily_downloads(events).select(F.col("name").alias("package"), "date", F.col("downloads").alias("logged"))
    out = coverage.join(reported, ["package", "date"], "left").join(logged, ["package", "date"], "left")
    logged_c = F.coalesce(F.col("logged"), F.lit(0)).cast("bigint")
    return out.select(
        "package", "date", "reported", logged_c.alias("logged"), (logged_c - F.col("reported")).alias("diff")
    )


# ---------------------------------------------------------------- reports over daily counts


def weekly(daily: DataFrame) -> DataFrame:
    """Downloads per package and ISO week (Monday start)."""
    return daily.groupBy("name", iso_week_start("date").alias("week")).agg(F.sum("downloads").alias("downloads"))


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Monthly downloads per package with the previous calendar month's and the growth."""
    monthly = daily.groupBy("name", month_start("date").alias("month")).agg(F.sum("downloads").alias("downloads"))
    w = Window.partitionBy("name").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months(F.col("month"), -1), F.lag("downloads").over(w))
    return monthly.withColumn("previous", prev).withColumn(
        "growth", (F.col("downloads") - F.col("previous")) / F.col("previous")
    )


def _day_number(c: str = "date") -> F.Column:
    return F.unix_date(F.col(c))


def rolling_7day(daily: DataFrame) -> DataFrame:
    """Per package and day with downloads: the sum and mean over the 7 calendar days ending
    that day (missing days count 0). A range frame over day numbers needs no filled-in
    calendar."""
    w = Window.partitionBy("name").orderBy(_day_number()).rangeBetween(-6, 0)
    return daily.select(
        "name", "date", "downloads",
        F.sum("downloads").over(w).cast("bigint").alias("sum_7d"),
    ).withColumn("avg_7d", F.col("sum_7d") / 7.0)


def daily_rank(daily: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` packages of each day by downloads, ties by name."""
    w = Window.partitionBy("date").orderBy(F.col("downloads").desc(), F.col("name").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("date", "rank", "name", "downloads")
    )


def anomaly_flags(daily: DataFrame, days: int = 28, sigmas: float = 3.0, minimum: int = 10) -> DataFrame:
    """Days whose downloads exceed the mean plus ``sigmas`` population standard deviations
    of the ``days`` days before (missing days count 0) and are at least ``minimum``.

    Only days at least ``days`` days after a package's first day are judged. The sums over
    the preceding days come from a range frame, so missing days need not be filled in.
    """
    w = Window.partitionBy("name").orderBy(_day_number()).rangeBetween(-days, -1)
    first = F.min(_day_number()).over(Window.partitionBy("name"))
    s = F.coalesce(F.sum("downloads").over(w), F.lit(0)).cast("double")
    ss = F.coalesce(F.sum(F.col("downloads") * F.col("downloads")).over(w), F.lit(0)).cast("double")
    scored = daily.select(
        "name", "date", "downloads",
        (s / days).alias("baseline_mean"),
        F.sqrt(F.greatest(ss / days - (s / days) * (s / days), F.lit(0.0))).alias("baseline_std"),
        (_day_number() - first).alias("_since_first"),
    )
    return scored.where(
        (F.col("_since_first") >= days)
        & (F.col("downloads") >= minimum)
        & (F.col("downloads") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    ).drop("_since_first")


def trend_forecast(daily: DataFrame, end=DEFAULT_AS_OF, days: int = 28, horizon: int = 7) -> DataFrame:
    """Forecast each package's next ``horizon`` days from a least-squares line through its
    last ``days`` days ending on ``end`` (missing days count 0).

    With ``x = 0 .. days-1`` fixed, the fit only needs the per-package sums of ``y`` and
    ``x*y``, so it is one aggregation with no calendar fill.
    """
    end_c = date_literal(end)
    x = F.lit(days - 1) - F.datediff(end_c, F.col("date"))
    rows = daily.where((F.col("date") <= end_c) & (F.datediff(end_c, F.col("date")) < days))
    n = float(days)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    fit = rows.groupBy("name").agg(
        F.sum("downloads").cast("double").alias("_sy"),
        F.sum(x * F.col("downloads")).cast("double").alias("_sxy"),
    )
    b = (F.lit(n) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit(n * sxx - sx * sx)
    fit = fit.withColumn("slope", b).withColumn("_a", (F.col("_sy") - F.col("slope") * sx) / n)
    ahead = fit.select("name", "slope", "_a", F.explode(F.sequence(F.lit(days), F.lit(days + horizon - 1))).alias("_x"))
    return ahead.select(
        "name",
        F.date_add(end_c, F.col("_x") - (days - 1)).alias("date"),
        F.greatest(F.lit(0.0), F.col("_a") + F.col("slope") * F.col("_x")).alias("forecast"),
        "slope",
    )


# ---------------------------------------------------------------- breakdowns


def breakdown_by_dimension(events: DataFrame) -> DataFrame:
    """Monthly downloads per package split by Python minor version, installer, operating
    system and country, with each value's share of the package's month."""
    dimensions = {
        "python_minor": python_minor(F.col("python")),
        "installer": F.col("installer.name"),
        "system": F.col("system"),
        "country_code": F.col("country_code"),
    }
    counted = counted_events(
        events, F.col("project").alias("name"), month_start(utc_date("ts")).alias("month"),
        *[value.alias(dimension) for dimension, value in dimensions.items()],
    )
    values = [F.struct(F.lit(dimension).alias("dimension"), F.col(dimension).alias("value")) for dimension in dimensions]
    rows = counted.select("name", "month", F.explode(F.array(*values)).alias("d"))
    counts = rows.groupBy("name", "month", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("downloads")
    )
    w = Window.partitionBy("name", "month", "dimension")
    return counts.withColumn("share", F.col("downloads") / F.sum("downloads").over(w))


def version_adoption(events: DataFrame) -> DataFrame:
    """Per package, ISO week and version: downloads and the version's share of the week."""
    week = iso_week_start(utc_date("ts")).alias("week")
    rows = counted_events(events, F.col("project").alias("name"), week, "version")
    counts = rows.groupBy("name", "week", "version").agg(F.count(F.lit(1)).alias("downloads"))
    w = Window.partitionBy("name", "week")
    return counts.withColumn("share", F.col("downloads") / F.sum("downloads").over(w))


def version_sketches(events: DataFrame) -> DataFrame:
    """``(name, version, rows)``: a sketch of the distinct log rows of each version.

    Replayed rows have the same hash and count once, also between sketches that are merged
    later, so the log itself is never shuffled.
    """
    row = F.xxhash64(*events.columns)
    counted = events.where(F.col("ts").isNotNull()).groupBy(F.col("project").alias("name"), "version")
    return counted.agg(F.hll_sketch_agg(row, F.lit(SKETCH_SIZE)).alias("rows"))


def top_versions(sketches: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Per package, the versions holding at least ``min_share`` of its counted downloads, from
    sketches of any parts of the log. Counts are right to about 0.3 % (one standard deviation)."""
    counts = sketches.groupBy("name", "version").agg(
        F.hll_sketch_estimate(F.hll_union_agg("rows")).alias("approx_downloads")
    )
    w = Window.partitionBy("name")
    return (
        counts.withColumn("_share", F.col("approx_downloads") / F.sum("approx_downloads").over(w))
        .where(F.col("_share") >= min_share)
        .select("name", "version", "approx_downloads")
    )


def sampled_daily(events: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimate daily downloads per package from a ``fraction`` sample of distinct rows.

    Each row is kept when a hash of all its columns falls below ``fraction``: replays of a
    row share the hash, so a distinct row is kept or dropped as a whole, and the sample is
    taken *before* de-duplication, so only the sampled rows are shuffled.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns], F.lit(seed)), F.lit(buckets))
    kept = events.where(F.col("ts").isNotNull() & (h < F.lit(int(fraction * buckets)))).dropDuplicates()
    return kept.groupBy(F.col("project").alias("name"), utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("sampled")
    ).withColumn("estimate", F.col("sampled") / F.lit(fraction))


def late_audit(events: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows without a download time, rows more than 1 and 7
    days late, and the earliest download time. Every row counts, replays included."""
    lag_days = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(86_400_000_000.0)
    return events.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(lag_days > 1, 1)).alias("late_1d"),
        F.count(F.when(lag_days > 7, 1)).alias("late_7d"),
        F.min("ts").alias("oldest_ts"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Log rows with the nested file and installer fields flattened and the UTC event day."""
    return events.select(
        "ts", "project", "version",
        F.col("file.filename").alias("filename"),
        F.col("file.type").alias("file_type"),
        F.col("installer.name").alias("installer_name"),
        F.col("installer.version").alias("installer_version"),
        "python", "system", "country_code", "is_mirror", "ingested_at",
        utc_date("ts").alias("day"),
    )
