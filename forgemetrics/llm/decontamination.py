"""Removing benchmark items that have leaked into training texts.

The items are indexed as a generalised suffix automaton over words: one state for each set of
places where a run of words ends. Reading a document word by word and following the automaton
gives, at every word, the longest run ending there that also occurs in some item. Runs as long
as a window, and whole items that are shorter, mark the document's words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table, staged, unused_name
from forgemetrics.llm.spans import replace_spans

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Maps every UTF-8 byte to itself, A-Z to lower case and other ASCII signs to a space.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WINDOW = 10
BLOCK = 200_000  # item words indexed at a time, so that the index fits any worker
SPAN = "struct<start: int, end: int>"
HITS = f"n_words bigint, n_hit bigint, items array<string>, spans array<{SPAN}>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters; A-Z in lower case."""
    return text.encode().translate(_TO_WORDS).split() if text else []


@dataclass
class Hits:
    n_words: int
    runs: list[tuple[int, int]]  # first word and the one after the last
    items: set[str]


class ItemIndex:
    """The suffix automaton of ``items`` (id, text), with the items that a match stands for."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.words: dict[bytes, int] = {}
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in texts]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: By state and length: the items one of whose windows is that run of words.
        self.windows: dict[tuple[int, int], set[str]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            for _, state, length in self._matches(codes):
                if length >= size:
                    self.windows.setdefault((self._holding(state, size), size), set()).add(item)
        self.sizes = sorted({size for _, size in self.windows})

    def _extend(self, last: int, code: int) -> int:
        """Add one word after the run that ends in state ``last``; returns the new run's state."""
        known = self.next[last].get(code)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, code, known)
        state = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][code]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, code, known)
        return state

    def _new(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, code: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        part = self._new(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = part
        while last >= 0 and self.next[last].get(code) == known:
            self.next[last][code] = part
            last = self.link[last]
        return part

    def _matches(self, codes: list[int]):
        """(position, state, length) of the longest indexed run ending at each word. A run longer
        than a window moves up to the state of its last words, so that texts that repeat
        themselves take no more steps than others."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for at, code in enumerate(codes):
            while state and code not in following[state]:
                state = link[state]
                matched = length[state]
            if code in following[state]:
                state = following[state][code]
                matched += 1
            if length[link[state]] >= self.window:
                state = self._holding(state, self.window)
                matched = length[state]
            yield at, state, matched

    def _holding(self, state: int, size: int) -> int:
        """The state that stands for the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def find(self, text: str | None) -> Hits:
        """The runs of words of ``text`` that lie in an occurrence of a window."""
        words = words_of(text)
        hits = Hits(len(words), [], set())
        if not self.sizes:
            return hits
        codes = list(map(self.words.get, words))
        # A word of no item ends every match, so only long enough runs of known words count.
        at, end, shortest = 0, len(codes), self.sizes[0]
        codes.append(None)
        while at < end:
            stop = codes.index(None, at)
            if stop - at >= shortest:
                self._mark(codes[at:stop], at, hits)
            at = stop + 1
        return hits

    def _mark(self, codes: list[int], offset: int, hits: Hits) -> None:
        for at, state, matched in self._matches(codes):
            longest = 0
            for size in self.sizes:
                if size > matched:
                    break
                items = self.windows.get((self._holding(state, size), size))
                if items:
                    hits.items |= items
                    longest = size
            if longest:
                end = offset + at + 1
                first = end - longest
                while hits.runs and hits.runs[-1][1] >= first:
                    first = min(first, hits.runs.pop()[0])
                hits.runs.append((first, end))


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block`` words, parted by a hash of their id."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("id").isNotNull() & F.col("text").isNotNull())
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / (6 * block)))
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    for n in range(parts):
        yield [(r["id"], r["text"]) for r in rows.where(part == n).distinct().collect()]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    out_col: str = "leaks",
    window: int = WINDOW,
) -> DataFrame:
    """Add ``out_col``: how many words each whole text has, how many lie in a run of
    ``window`` consecutive words of an item (or in a whole item, if shorter), the ids of
    those items in order, and the character spans of the runs.

    Items of any number are indexed in blocks of bounded size, and every block is held
    against all texts. Null texts and texts without words have no hits; null ids or texts of
    items are left out; equal items are found each; repeated rows keep their own result; a
    column already named ``out_col`` is replaced.
    """
    earlier = F.array().cast("array<string>"), F.array().cast(f"array<{SPAN}>")
    searched = None
    for block in _item_blocks(items, item_id, item_text, BLOCK):
        docs = docs if searched is None else staged(searched, "leaks")
        searched = docs.withColumn(out_col, _search(block, window)(F.col(text_col).cast("string"), *earlier))
        earlier = F.col(out_col)["items"], F.col(out_col)["spans"]
    return searched


def _search(block: list[tuple[str, str]], window: int):
    index: list[ItemIndex] = []

    @F.pandas_udf(HITS)
    def run(texts: pd.Series, earlier_items: pd.Series, earlier_spans: pd.Series) -> pd.DataFrame:
        if not index:
            index.append(ItemIndex(block, window))
        rows = [_merged(t, index[0].find(t), i, s) for t, i, s in zip(texts, earlier_items, earlier_spans)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return run


def _merged(text: str | None, hits: Hits, items, spans) -> tuple:
    """One text's result, together with what earlier blocks of items gave."""
    if not hits.runs and not len(items):
        return hits.n_words, 0, [], []
    places = [m.span() for m in WORD.finditer(text)]
    runs = [(places[a][0], places[b - 1][1]) for a, b in hits.runs] + [(s["start"], s["end"]) for s in spans]
    joined: list[list[int]] = []
    for start, end in sorted(runs):
        if joined and start < joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    n_hit = sum(len(WORD.findall(text, start, end)) for start, end in joined)
    return hits.n_words, n_hit, sorted(hits.items.union(items)), [{"start": s, "end": e} for s, e in joined]


def remove_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW, most: float = 0.5, **columns
) -> DataFrame:
    """``docs`` without benchmark items: found runs are cut out of the texts, and rows more
    than ``most`` of whose words lie in such runs are dropped. Other rows and columns stay."""
    found = unused_name(docs, "leaks")
    cut = replace_spans(F.col(text_col), F.col(found)["spans"], "")
    hit = F.col(found)["n_hit"]
    searched = find_leaks(docs, items, text_col, out_col=found, window=window, **columns)
    kept = searched.where(hit <= most * F.col(found)["n_words"])
    return kept.withColumn(text_col, F.when(hit > 0, cut).otherwise(F.col(text_col))).drop(found)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats benchmark items, and a digest of which ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))["doc_id", "leaks"]
    return leaks.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )
