"""The manifest against a tree that is built level by level in one list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from forgemetrics.llm.manifest import digest, fold, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
    return digests[0]


@pytest.fixture(scope="module")
def leaves(spark):
    # One group needs several tasks' blocks; others have one row, no name, or an empty name.
    big = spark.range(5000).select("id", F.lit("big").alias("lang"))
    rows = [(9, None), (None, None), (9, None), (9, None), (3, ""), (1, "é"), *[(i, "nine") for i in range(9)]]
    few = spark.createDataFrame(rows, "id long, lang string")
    return big.union(few).select("id", "lang", digest("id", "lang").alias("leaf"), F.lit("theirs").alias("root"), F.lit(1).alias("tree"))


def test_roots_and_proofs(leaves):
    found = manifest(leaves, "lang", "id").withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 5015 and all(r.tree == 1 for r in found)
    groups = {}
    for r in found:
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subroots = []
    for name in names:
        rows = sorted(groups[name], key=lambda r: (r.id is not None, r.id or 0))
        subroots.append(root_of([r.leaf for r in rows]))
        assert {r.subroot for r in rows} == {subroots[-1]}
    assert {r.root for r in found} == {root_of(subroots)} == {r.folded for r in found}
    steps = {r.lang: len(r.proof) for r in found}
    assert steps == {"big": 6, "nine": 3, None: 2, "": 1, "é": 1}


def test_a_changed_value_is_exposed(leaves):
    found = manifest(leaves, "lang", "id")
    other = fold(digest((F.col("id") + 1).cast("string"), F.col("lang")), F.col("proof"))
    assert found.where((other == F.col("root")) & F.col("id").isNotNull()).count() == 0


def test_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), ("é", "")]
    found = spark.createDataFrame(rows, "x string, y string").select("x", "y", digest("x", "y").alias("d")).collect()
    assert len({r.d for r in found}) == len(rows)
    assert found[2].d == sha("-1:-") and found[5].d == sha("2:é0:")


def test_empty_table(leaves):
    assert manifest(leaves.limit(0), "lang", "id").count() == 0
