"""Helpers of the text operators: staged intermediate tables and word splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.catalog import new_version, state_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of texts: documents, pages, benchmark or labels."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder shared by all executors and read it back.

    Later steps then neither repeat the work nor lose it with an executor, and Spark knows
    the true size of the result when it picks a join.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/llm/{name}/{new_version()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def words_lower(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8 bytes."""
    return text.encode().lower().split() if text else []
