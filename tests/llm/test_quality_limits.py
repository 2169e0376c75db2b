"""The share of good documents that all rules together reject, in a made-up stratum."""

import numpy as np
from pyspark.sql import functions as F

from forgemetrics.llm import quality_rules


def test_all_rules_together_keep_the_limit(spark):
    rng = np.random.default_rng(8)
    draw = lambda n: rng.beta(1, 30, (n, len(quality_rules.RULES)))
    good, bad = draw(20_000), rng.beta(3, 10, (5_000, len(quality_rules.RULES)))
    rows = [("en", True, *map(float, r)) for r in good] + [("en", False, *map(float, r)) for r in bad]
    df = spark.createDataFrame(rows, ["stratum", "good", *quality_rules.RULES])
    cutoffs = {r.rule: r.cutoff for r in quality_rules.choose_cutoffs(df).collect()}
    assert set(cutoffs) == set(quality_rules.RULES)
    limits = np.array([cutoffs[rule] for rule in quality_rules.RULES])
    rejected = (draw(200_000) > limits).any(axis=1).mean()
    assert 0 < rejected <= quality_rules.LOSS
    assert (bad > limits).any(axis=1).mean() > 0.5
    strict = quality_rules.choose_cutoffs(df, loss=quality_rules.LOSS / 4)
    assert strict.agg(F.min("cutoff")).first()[0] >= limits.min()
