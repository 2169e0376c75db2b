"""Turning a table of documents into training data.

Each stage of ``STAGES`` takes the documents that the one before kept and returns those it
keeps, in the same columns; the last returns their tokens. ``sf_dir`` is the folder that holds
the tables a stage needs besides: labels to learn quality from and benchmark items to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.decontamination import remove_leaks
from forgemetrics.llm.line_quality import keep_good
from forgemetrics.llm.secrets import redact_secrets
from forgemetrics.llm.sentencepiece import encode
from forgemetrics.llm.shared import read_table, staged
from forgemetrics.llm.simhash import keep_one_per_group


#: Rows that a Python worker gets at a time. Texts can be long, and a worker holds a batch of
#: them several times over while it converts and tokenizes it.
BATCH_ROWS = 1_000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose lines the quality model finds bad."""
    _bound_batches(spark)
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, by fingerprints of four-word
    shingles that differ in four bits or fewer."""
    _bound_batches(spark)
    return keep_one_per_group(docs, words=4, bits=4)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut leaked benchmark items out of the texts; drop documents that are little else."""
    _bound_batches(spark)
    return _measured(remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _measured(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document left."""
    _bound_batches(spark)
    tokens = encode(docs.select("doc_id", "lang", "source", "text"), decoded=False)
    return tokens.select("doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids")


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{number}")
    return docs
