"""Exact quantiles against sorted lists."""

import math
import random
import statistics

from forgemetrics.operators.quantiles import MEDIAN, median, share_rank, values_at_ranks


def test_quantiles_equal_those_of_sorted_values(spark):
    draw = random.Random(7)
    groups = {"one": [3.5], "even": [1.0, 90.0], "ties": [5.0] * 9 + [70.0], None: [2.0, 1.0, 30.25]}
    groups["long"] = [draw.choice([draw.random() * 500, 24.0, 48.0]) for _ in range(1001)]
    rows = [(name, value) for name, values in groups.items() for value in values] + [("long", None), ("none", None)]
    table = spark.createDataFrame(rows, "name string, hours double")
    found = values_at_ranks(table, ["name"], "hours", MEDIAN | {"p90": share_rank(90)}, width=24)
    got = {r["name"]: (r["median"], r["p90"]) for r in found.select("name", median().alias("median"), "p90").collect()}
    assert got == {
        name: (statistics.median(values), sorted(values)[math.ceil(len(values) * 9 / 10) - 1])
        for name, values in groups.items()
    }
