"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects a document when one of its measures exceeds a cutoff. Cutoffs are chosen per
stratum (the language) from labelled documents: from the most lenient cutoff on, an exact
binomial test asks whether the rule rejects at most ``LOSS`` of the good documents, and stops
at the first cutoff that can't show it. The error chance is shared among all rules and strata,
so with probability ``1 - ERROR`` no chosen rule loses more good documents than allowed.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table, staged

LOSS = 0.02  # share of a stratum's good documents that all rules together may reject
ERROR = 0.05  # chance that they reject more in any stratum
STEPS = 200  # cutoffs tried for each rule between 0 and 1
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of a document's words

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: Measures of a text: counts of words, of code points in words, of symbols and capitals, of
#: lines equal to an earlier one, and of words in a run of three words that occurs again.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def measures_of(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a whole text; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        seen: dict[tuple, int] = {}
        for run in runs:
            seen[run] = seen.get(run, 0) + 1
        covered = 0  # words before this one are counted
        for at, run in enumerate(runs):
            if seen[run] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (
        n,
        len(text) - (len(data) - sum(map(len, words))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(data) - len(data.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def measure(text: Column) -> Column:
    """The ``MEASURES`` of a text column as a struct of numbers."""

    @F.pandas_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures_of(t) for t in texts], columns=MEASURES)

    return run(text.cast("string"))


#: What the rules compare with their cutoffs: one measure's share of another.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def rule_values() -> dict[str, Column]:
    """The value of each rule, 0 where the text has nothing to compare with."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {rule: share(*measures) for rule, measures in RULES.items()}


def at_most(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or fewer hits in ``n`` tries of chance ``p``: exact, as an
    incomplete beta function by its continued fraction, so that its cost hardly grows."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, p)
    return _beta_share(a, b, x)


def _beta_share(a: float, b: float, x: float) -> float:
    front = math.exp(
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    ) / a
    tiny = 1e-300
    value, c, d = 1.0, 1.0, 0.0
    for i in range(100_000):
        m = i // 2
        if i == 0:
            term = 1.0
        elif i % 2 == 0:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1 / ((1 + term * d) or tiny)
        c = (1 + term / c) or tiny
        value *= c * d
        if i and abs(c * d - 1) < 1e-13:
            break
    return front * (value - 1)


def choose_cutoffs(labelled: DataFrame, loss: float = LOSS, error: float = ERROR) -> DataFrame:
    """The cutoff of every rule in every stratum, from rows ``(stratum, good, <rules>)``.

    The rules of a stratum share ``loss`` equally. Of the cutoffs proven to reject at most a rule's
    part of the good rows, takes the one that parts bad from good best, the most lenient of equals. A rule without a proven and useful
    cutoff in a stratum has no row there, and so rejects nothing. Returns ``(stratum, rule,
    cutoff)``. Only counts per stratum, rule and step are brought together.
    """
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES]))
    counts = staged(
        labelled.select("stratum", "good", values.alias("v"))
        .groupBy("stratum", F.col("v.rule").alias("rule"), F.ceil(F.col("v.value") * STEPS).alias("step"))
        .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")),
        "rule-counts",
    )
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    rejected = lambda c: F.coalesce(F.sum(c).over(above), F.lit(0))
    tests = counts.select(
        "stratum", "rule", "step",
        F.sum("good").over(rule).alias("n_good"), F.sum("bad").over(rule).alias("n_bad"),
        rejected("good").alias("lost"), rejected("bad").alias("caught"),
    )
    allowed = error / max(1, counts.select("stratum", "rule").distinct().count())

    @F.pandas_udf("double")
    def chance(lost: pd.Series, n_good: pd.Series) -> pd.Series:
        return pd.Series([at_most(k, n, loss / len(RULES)) for k, n in zip(lost, n_good)], dtype="float64")

    so_far = rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    proven = tests.withColumn("unproven", chance("lost", "n_good") > allowed)
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.greatest("n_good", F.lit(1))
    return (
        proven.withColumn("stopped", F.max("unproven").over(so_far))
        .where(~F.col("stopped") & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct(gain.alias("gain"), "step")).alias("best"))
        .select("stratum", "rule", (F.col("best.step") / STEPS).alias("cutoff"))
    )


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    loss: float = LOSS, error: float = ERROR,
) -> DataFrame:
    """Measure every whole text and judge it by rules fitted to ``labels(doc_id, quality)``.

    Returns one row per input row: ``id_col``, the ``MEASURES``, ``base_failed`` (too few
    words, or too many of them repeated) and ``kept``. Null texts count as empty; rows of a
    null stratum form one of their own; ids with contradicting or null labels are left out
    of the fitting; repeated rows are judged alike. No other input column is read.
    """
    measured = staged(
        docs.select(
            F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
            measure(F.col(text_col)).alias("m"),
        ).select("id", "stratum", "m.*").withColumns(rule_values()),
        "measured-documents",
    )
    known = (
        labels.where(F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where(F.col("least") == F.col("most"))
        .select("id", (F.col("least") == 1).alias("good"))
    )
    cutoffs = choose_cutoffs(measured.join(known, "id"), loss, error)
    of_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    judged = measured.join(staged(of_stratum, "cutoffs"), "stratum", "left")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(F.col(rule) > F.col("cutoffs")[rule], F.lit(False))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    return judged.select(
        F.col("id").alias(id_col), *MEASURES, base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures and whether the quality rules keep it."""
    judged = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
