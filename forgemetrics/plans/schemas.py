"""Schema reports over raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from forgemetrics.functions.declared import ABSENT, MISFIT, NULL, declared, field_state, leaves
from forgemetrics.functions.records import ISSUE_RECORD_DDL, complete_value, object_fields
from forgemetrics.functions.times import month_start, utc_date
from forgemetrics.sources.inference import infer_schema, schema_fields
from forgemetrics.sources.tables import read_table

#: Top-level fields of issue records whose loss would empty or break a published column.
AUDITED = ("number", "id", "state", "html_url", "title", "created_at", "updated_at", "user", "reactions")


def infer_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged schema of all raw issue feed records, one row per field path with its
    widened type, for reading the feed without a declared schema."""
    schema = infer_schema(read_table(spark, data_dir, "issue_feed"), "record")
    return spark.createDataFrame(schema_fields(schema), "field string, data_type string, nullable boolean")


def audit_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and declared field of issue records: in how many it was absent, null, or of
    another type, so that a change in the service's answers shows before tables go empty.

    Error bodies are checked, too; incomplete records and pull requests are not.
    """
    feed = read_table(spark, data_dir, "issue_feed").select(
        month_start(utc_date("fetched_at")).alias("month"), complete_value("record").alias("value")
    )
    keys = F.map_keys(object_fields(F.col("value")))
    fields = {".".join(path): (path, kind) for path, kind in leaves(declared(ISSUE_RECORD_DDL)) if path[0] in AUDITED}
    # One row per month is shuffled, not one per record and field.
    counts = [
        F.struct(F.lit(name).alias("field"), *[
            F.count_if(field_state(F.col("value"), *fields[name]) == state).alias(column)
            for column, state in (("absent", ABSENT), ("nulls", NULL), ("misfits", MISFIT))
        ]) for name in fields
    ]
    checked = feed.where(~F.array_contains(keys, "pull_request"))
    months = checked.groupBy("month").agg(F.count(F.lit(1)).alias("records"), F.array(*counts).alias("fields"))
    return months.select("month", "records", F.explode("fields").alias("f")).select(
        "month", "f.field", "records", "f.absent", "f.nulls", "f.misfits"
    )
