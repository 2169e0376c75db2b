"""Exact quantiles of groups of any size.

Equal values are counted first and summed up in coarse ranges. The running total over a
group's ranges tells which of them holds the wanted rank, and only the distinct values of that
range are put in order. So no task holds all values of a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_rank(percent: int):
    """The rank, from 0, of the smallest of ``n`` values with at least ``percent`` per cent of
    them at or below it."""
    return lambda n: F.floor((n * percent + 99) / 100) - 1


def lower_middle(n: Column) -> Column:
    return F.floor((n - 1) / 2)


def upper_middle(n: Column) -> Column:
    return F.floor(n / 2)


def values_at_ranks(rows: DataFrame, keys: list[str], value: str, ranks: dict, width: float) -> DataFrame:
    """One row per ``keys`` with any non-null ``value``: for each entry of ``ranks`` the value
    at that rank, given as a function of the number of values. ``width`` is that of a range."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / width))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank(F.col("_all")).alias("rank")) for name, rank in ranks.items()])
    ranges = (
        ranges.withColumn("_all", F.sum("_n").over(group))
        .withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n"))
        .select(*keys, "_range", "_n", "_before", F.explode(wanted).alias("_wanted"))
        .where((F.col("_wanted.rank") >= F.col("_before")) & (F.col("_wanted.rank") < F.col("_before") + F.col("_n")))
        .groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_held"))
        .agg(F.collect_list("_wanted").alias("_wanted"), F.first("_before").alias("_before"))
    )
    same = F.col("_range") == F.col("_held")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    in_order = Window.partitionBy(*keys, "_range").orderBy(value)
    upto = F.col("_before") + F.sum("_n").over(in_order)
    placed = counts.join(ranges, same).withColumn("_upto", upto)

    def at(name: str) -> Column:
        here = F.exists(
            "_wanted",
            lambda w: (w["name"] == name) & (w["rank"] < F.col("_upto")) & (w["rank"] >= F.col("_upto") - F.col("_n")),
        )
        return F.max(F.when(here, F.col(value))).alias(name)

    return placed.groupBy(*keys).agg(*[at(name) for name in ranks])


def with_values_at_ranks(
    totals: DataFrame, rows: DataFrame, keys: list[str], value: str, ranks: dict, width: float
) -> DataFrame:
    """``totals``, one row per ``keys``, with the columns of :func:`values_at_ranks` (null for
    groups without values)."""
    found = values_at_ranks(rows, keys, value, ranks, width).select(*[F.col(k).alias(f"_{k}") for k in keys], *ranks)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return totals.join(found, same, "left").drop(*[f"_{k}" for k in keys])


MEDIAN = {"_low": lower_middle, "_high": upper_middle}


def median() -> Column:
    """The median from the two ranks of ``MEDIAN``."""
    return (F.col("_low") + F.col("_high")) / 2
