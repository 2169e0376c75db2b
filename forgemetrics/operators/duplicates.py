"""Issues that probably repeat an earlier one, by the words of their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
REPO = ["org", "repo"]
TOGETHER = 2  # words by which longer titles meet


def likely_duplicates(current_issues: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Each open issue with the earlier issue of its repository that is most similar, if they
    share ``min_similarity`` (above 0) or more of the distinct words in either title.

    Case, punctuation, word order and repeated words don't matter; of equally similar issues
    the one with the smallest number counts. Titles without words are similar to none.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(WORD), F.lit(0))))
    issues = current_issues.select(*REPO, "number", "state", "title", words.alias("words")).where(F.size("words") > 0)
    # An issue whose words were all used before repeats the first one with these words. Only
    # these first ones are compared with each other, however often a title comes back.
    issue = F.struct("number", "state", "title")
    first = issues.groupBy(*REPO, "words").agg(F.min(issue).alias("first")).select(*REPO, "words", "first.*")
    earliest = first.select(*REPO, "words", F.col("number").alias("duplicate_of"))
    is_open = F.col("state") == "open"
    repeated = (
        issues.where(is_open)
        .join(earliest, [*REPO, "words"])
        .where(F.col("number") > F.col("duplicate_of"))
        .select(*REPO, "number", "title", "duplicate_of", F.lit(1.0).alias("similarity"))
    )
    return repeated.unionByName(_most_similar(first, min_similarity))


def _needed(size: Column, least: float) -> Column:
    """How many words a title of ``size`` words shares with any that is similar enough."""
    return F.greatest(F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int"), F.lit(1))


def _groups(words: Column, size: int) -> Column:
    """Every choice of ``size`` of the words, in their order."""
    if size == 1:
        return F.transform(words, lambda w: F.array(w))
    rest = lambda at: F.slice(words, at + 2, F.size(words))
    return F.flatten(F.transform(words, lambda w, at: F.transform(_groups(rest(at), size - 1), lambda more: F.concat(F.array(w), more))))


def _most_similar(first: DataFrame, least: float) -> DataFrame:
    """The match of each open issue among earlier ones with other words.

    Two titles that are similar enough share as many words as the longer one needs. Of those, the
    rarest ones are among the rarest of either title. So issues meet by up to ``TOGETHER`` rare
    words at once: few others have all of them, even where every single word is common.
    """
    spread = first.select(*REPO, "number", F.explode("words").alias("word"))
    counts = spread.groupBy(*REPO, "word").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = (
        spread.join(counts, [*REPO, "word"])
        .groupBy(*REPO, "number")
        .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    )
    needed = _needed(F.size("ranked"), least)
    # The longer title of two says by how many words they meet, so a short one is there for each.
    level = F.least(needed, F.lit(TOGETHER))
    rarest = lambda n: F.slice(F.col("ranked.word"), F.lit(1), F.least(F.size("ranked") - needed + n, F.size("ranked")))
    none = F.array().cast("array<array<string>>")
    keys = [F.when(level <= n, _groups(rarest(n), n)).otherwise(none) for n in range(1, TOGETHER + 1)]
    keyed = first.join(by_rarity, [*REPO, "number"]).withColumn("level", level).withColumn("key", F.explode(F.concat(*keys)))
    later = keyed.where(F.col("state") == "open").select(*REPO, "key", "level", "number", "title", "words")
    earlier = keyed.select(*REPO, "key", F.col("level").alias("other_level"), F.col("number").alias("other"), F.col("words").alias("other_words"))
    sizes = F.size("words"), F.size("other_words")
    alike = F.least(*sizes) >= F.greatest(*sizes) * F.lit(least) - F.lit(1e-9)
    shared = F.size(F.array_intersect("words", "other_words"))
    pairs = (
        later.join(earlier, [*REPO, "key"])
        .where((F.col("other") < F.col("number")) & alike & (F.greatest("level", "other_level") == F.size("key")))
        .withColumn("similarity", shared / (F.size("words") + F.size("other_words") - shared))
        .where(F.col("similarity") >= least)
    )
    best = pairs.groupBy(*REPO, "number", "title").agg(F.max(F.struct("similarity", (-F.col("other")).alias("latest"))).alias("best"))
    return best.select(*REPO, "number", "title", (-F.col("best.latest")).alias("duplicate_of"), "best.similarity")
