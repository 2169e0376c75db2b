"""Periodic runs against a search that tries every period at every word."""

import random

from pyspark.sql import functions as F

from forgemetrics.llm.periodic_runs import find_runs, run_report


def every_run(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            if end > start and length >= max(24, 3 * period):
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def made_up_texts(seed, count):
    pick = random.Random(seed)
    for _ in range(count):
        words, kinds = [], pick.choice([1, 2, 3, 9, 50])
        for _ in range(pick.randint(1, 5)):
            root = [pick.randrange(kinds) for _ in range(pick.randint(1, pick.choice([4, 20, 70])))]
            if pick.random() < 0.3:  # one long stretch of equal words in every period
                root = [0] * pick.randint(1, 60) + root[:2]
            if pick.random() < 0.2:  # runs within runs
                root = root * pick.randint(2, 4) + root[:1]
            words += (root * 6)[: pick.randint(1, 5 * len(root))]
        yield " ".join(map(str, words[:700]))


def test_runs_are_those_of_an_exhaustive_search(spark):
    texts = list(made_up_texts(7, 150))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    some = 0
    for r in df.select("text", find_runs(F.col("text")).alias("found")).collect():
        words = r.text.split()
        runs = every_run(words)
        some += len(runs)
        assert [tuple(run) for run in r.found.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert some > 150


def test_odd_texts_and_the_leading_run(spark):
    long = "x y z " * 60_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (3, " \n\t "), (None, "one"), (4, long), (5, "a " * 23), (6, "a " * 24 + "b c " * 12)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("theirs"))
    found = {r.doc_id: r for r in run_report(df).collect()}
    assert run_report(df).count() == len(rows) and run_report(df.limit(0)).count() == 0
    for i in (1, 2, 3, None, 5):
        assert (found[i].n_runs, found[i].start, found[i].exponent_milli) == (0, None, None)
    assert found[1].collapsed_sha256 == found[3].collapsed_sha256 != found[None].collapsed_sha256
    assert tuple(found[4])[1:6] == (1, 0, 180_000, 3, 60_000_000)
    assert tuple(found[6])[1:6] == (2, 0, 24, 1, 24_000)
