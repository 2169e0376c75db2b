"""Column functions on spans of a text, sorted by ``start`` with their ``end`` exclusive.

Arrays can't be appended to in place, so building one element by element takes time in
proportion to the square of its length. These functions work on groups of ``GROUP`` elements
first and then on the groups, which keeps texts with very many spans fast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP = 256
ALL = 2**31 - 1  # characters, more than any text has


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _groups(values: Column) -> Column:
    """The array cut into arrays of ``GROUP`` elements, and an empty last one at times."""
    starts = F.sequence(F.lit(0), F.floor(F.size(values) / GROUP).cast("int"))
    return F.transform(starts, lambda k: F.slice(values, k * GROUP + 1, F.lit(GROUP)))


def running_totals(sizes: Column) -> Column:
    """For each of the whole numbers the sum of those up to it."""
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))

    def add(done: Column, size: Column) -> Column:
        total = done["total"] + size
        return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

    def join(groups: Column) -> Column:
        before = F.aggregate(groups, start, lambda done, group: F.struct(
            (done["total"] + group["total"]).alias("total"), F.concat(done["sums"], F.array(done["total"])).alias("sums")))
        shifted = F.zip_with(groups, before["sums"], lambda group, shift: F.transform(group["sums"], lambda s: s + shift))
        return F.flatten(shifted)

    return let(F.transform(_groups(sizes), lambda group: F.aggregate(group, start, add)), join)


def reaches(spans: Column, start: Column, end: Column) -> Column:
    """Whether one of ``spans``, which must not overlap each other, meets the interval. Halves
    the spans in question until the first one that doesn't end before it is found."""
    bits = F.length(F.bin(F.size(spans).cast("bigint")))
    whole = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))

    def halve(left: Column, _: Column) -> Column:
        middle = F.shiftright(left["low"] + left["high"], 1)
        before = F.get(spans, middle)["end"] < start
        return F.when(left["low"] >= left["high"], left).otherwise(F.struct(
            F.when(before, middle + 1).otherwise(left["low"]).alias("low"),
            F.when(before, left["high"]).otherwise(middle).alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), bits), whole, halve, lambda left: left["low"])
    return F.coalesce(F.get(spans, found)["start"] <= end, F.lit(False))


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span; spans that overlap become one."""

    def step(done: Column, span: Column) -> Column:
        # Only what is left of the group's text is searched for the next place.
        skipped = F.greatest(span["start"] - done["at"], F.lit(0))
        taken = F.greatest(span["end"] - done["at"], F.lit(0))
        piece = F.when(span["start"] < done["at"], F.lit("")).otherwise(F.concat(F.left(done["rest"], skipped), F.lit(mark)))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.substring(done["rest"], taken + 1, F.lit(ALL)).alias("rest"),
            F.concat(done["text"], piece).alias("text"),
        )

    def group_step(done: Column, group: Column) -> Column:
        end = F.greatest(done["at"], F.coalesce(F.array_max(F.transform(group, lambda s: s["end"])), done["at"]))
        head = F.struct(done["at"].alias("at"), F.left(done["rest"], end - done["at"]).alias("rest"), F.lit("").alias("text"))
        return F.struct(
            end.alias("at"),
            F.substring(done["rest"], end - done["at"] + 1, F.lit(ALL)).alias("rest"),
            F.concat(done["pieces"], F.array(F.aggregate(group, head, step, lambda s: s["text"]))).alias("pieces"),
        )

    start = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(_groups(spans), start, group_step, lambda s: F.concat(F.array_join(s["pieces"], ""), s["rest"]))
