"""Judging page addresses by domain rules and by a weighted vocabulary.

A rule names a domain and the start of a path and decides at once. For all other addresses an
Aho-Corasick automaton finds every vocabulary term of the whole address in one pass. A term counts where it stands
alone between signs. One strict term blocks an address; soft terms block it together, once the
weights of the distinct ones add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table

#: Terms that block an address on their own: adult, gambling and malware sites.
STRICT = ("adult", "casino", "escort", "gambling", "hentai", "porn", "pornhub", "sex", "warez", "xxx")
#: Terms that are harmless alone, with the weight each adds.
SOFT = {
    "bet": 1, "bets": 1, "bonus": 1, "cam": 1, "cheap": 1, "click": 1, "crack": 1, "dating": 1, "download": 1,
    "farm": 1, "free": 1, "jackpot": 1, "keygen": 1, "loan": 1, "pills": 1, "poker": 1, "prize": 1, "promo": 1,
    "slots": 1, "spam": 1, "torrent": 1, "viagra": 1, "win": 1, "winner": 1,
}
ENOUGH = 2  # weight of distinct soft terms from which an address is blocked
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, domain, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty without ``://`` or for a null address."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits: the host is the rule's domain or lies
    under it, and the path starts with the rule's. Null if none fits."""
    chosen = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(
            chosen
        )
    return chosen


def vocabulary(strict: Iterable[str], soft: Mapping[str, float]):
    """The automaton over all terms; each carries itself and its weight, infinite if strict."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    weights = dict(soft) | dict.fromkeys(strict, float("inf"))
    for term, weight in weights.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def terms_in(automaton, address: str) -> dict[str, float]:
    """The distinct terms that stand alone in a lower-case address, with their weights."""
    found = {}
    for last, (term, weight) in automaton.iter(address):
        first = last - len(term) + 1
        if not address[max(0, first - 1) : first].isalnum() and not address[last + 1 : last + 2].isalnum():
            found[term] = weight
    return found


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    out_col: str = "judged",
    rules: Iterable[tuple[str, str, str]] = RULES,
    strict: Iterable[str] = STRICT,
    soft: Mapping[str, float] = SOFT,
    enough: float = ENOUGH,
) -> DataFrame:
    """Add ``out_col``: ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``terms``,
    the vocabulary terms found where no rule decides.

    Addresses without ``://`` have an empty host and path and are judged by their terms; null and
    empty ones are allowed; repeated rows are judged alike; a column already named ``out_col`` is replaced.
    """
    strict, soft = tuple(strict), dict(soft)
    if not strict and not soft:
        raise ValueError("the vocabulary has no terms")
    automaton = []

    @F.pandas_udf("terms array<string>, weight double")
    def search(addresses: pd.Series) -> pd.DataFrame:
        if not automaton:
            automaton.append(vocabulary(strict, soft))
        found = [terms_in(automaton[0], a) if a else {} for a in addresses]
        return pd.DataFrame({"terms": [sorted(f) for f in found], "weight": [float(sum(f.values())) for f in found]})

    url = F.col(url_col).cast("string")
    parts = pages.withColumn(out_col, F.struct(host_of(url).alias("host"), path_of(url).alias("path")))
    host, path = F.col(out_col)["host"], F.col(out_col)["path"]
    ruled = parts.withColumn("_rule", matching_rule(host, path, rules))
    address = F.when(F.col("_rule").isNull(), F.translate(url, CAPITALS, SMALL))
    by_terms = F.when(F.col("_found.weight") >= enough, "block").otherwise("allow")
    return (
        ruled.withColumn("_found", search(address))
        .withColumn(
            out_col,
            F.struct(
                host.alias("host"), path.alias("path"), F.col("_rule.rule").alias("rule"),
                F.coalesce("_rule.verdict", by_terms).alias("verdict"), F.col("_found.terms").alias("terms"),
            ),
        )
        .drop("_rule", "_found")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its host and path, and whether its address lets it into the corpus."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
