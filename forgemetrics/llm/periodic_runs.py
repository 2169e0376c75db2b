"""Stretches of text that repeat themselves word by word, and the texts without the repeats.

A run is a longest possible stretch with smallest period q, the same words q apart, that holds
the period at least ``TIMES`` times. Short periods are found by comparing the words with
themselves, shifted. Longer ones are found at scales that double: a hash of the next words
selects positions in such a way that equal surroundings select equal positions (a string
synchronising set), so that a run has two selected positions one period apart. Selected
positions with equal contexts propose a period, which is then checked and extended word by
word. Windows within runs of much shorter periods, which are known by then, select nothing;
without that they would select every position.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = 3  # repetitions of its period that a run has at least
LEAST = 24  # words that a reported run has at least
SMALLEST = 8  # first scale; periods below twice as many words are found by shifting
GROUP = 500_000  # words that are searched at a time; a longer text is searched on its own
NEVER = np.uint64(2**64 - 1)

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x165667B19E3779F9)
    return mixed ^ (mixed >> np.uint64(32))


def _reach(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` > ``a`` on are equal, going forward or back."""
    total, size = 0, 64
    while True:
        size = min(size, len(words) - b if step > 0 else a + 1)
        if size <= 0:
            return total
        left = words[a : a + size] if step > 0 else words[a - size + 1 : a + 1][::-1]
        right = words[b : b + size] if step > 0 else words[b - size + 1 : b + 1][::-1]
        differ = np.flatnonzero(left != right)
        if len(differ):
            return total + int(differ[0])
        total, a, b, size = total + size, a + step * size, b + step * size, 2 * size


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of periods under ``2 * SMALLEST``."""
    found = []
    for period in range(1, min(2 * SMALLEST, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        for start, size in zip(starts[sizes >= (TIMES - 1) * period], sizes[sizes >= (TIMES - 1) * period]):
            root = words[start : start + period]
            # A root that repeats a shorter one belongs to the run of the shorter one.
            if not any(period % q == 0 and (root[q:] == root[:-q]).all() for q in range(1, period)):
                found.append((int(start), int(size) + period, period))
    return found


def _selected(hashes: np.ndarray, scale: int, known: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions whose next ``scale + 1`` windows have their lowest hash first or last."""
    hashes = hashes.copy()
    for start, length, period in known:
        if period <= scale // 3 and length >= scale:
            hashes[start : start + length - scale + 1] = NEVER
    lowest, width = hashes, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    first, last = hashes[:-scale], hashes[scale:]
    lowest = np.minimum(lowest[: len(last)], last)
    return np.flatnonzero(((first == lowest) | (last == lowest)) & (lowest != NEVER))


def _proposed(places: np.ndarray, contexts: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Pairs ``(period, place)`` of neighbouring places with equal contexts."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    apart = np.diff(places)
    fits = (contexts[1:] == contexts[:-1]) & (apart >= shortest) & (apart <= longest)
    return np.column_stack((apart[fits], places[:-1][fits]))


def runs_of(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in texts of numbered words.

    ``words`` holds the texts one after another, the longest first, each followed by a number
    that occurs nowhere else; ``sizes`` are their word counts without it.
    """
    found = set(_short_periods(words))
    hashes = {1: _mix(words.astype(np.uint64), np.uint64(1) + np.zeros(len(words), np.uint64))}
    ends = np.cumsum(sizes + 1)

    def hashed(width: int, size: int) -> np.ndarray:
        if width not in hashes:
            half = hashed(width // 2, size)
            hashes[width] = _mix(half[: -(width // 2)], half[width // 2 :])
        return hashes[width][: max(size - width + 1, 0)]

    scale = SMALLEST
    while sizes.max(initial=0) >= 2 * TIMES * scale:
        # Texts that can hold a run of this scale come first.
        size = int(ends[np.count_nonzero(sizes >= 2 * TIMES * scale) - 1])
        own, double, fourfold = (hashed(scale * k, size) for k in (1, 2, 4))
        places = _selected(own, scale, [run for run in found if run[0] + run[1] <= size])
        # Contexts at least as long as the period meet again exactly one period later. Three
        # times the scale serves periods up to that, four times the scale the longer ones.
        near = places[places < len(own) - 2 * scale]
        far = places[places < len(fourfold)]
        pairs = np.concatenate((
            _proposed(near, _mix(double[near], own[near + 2 * scale]), 2 * scale, 3 * scale),
            _proposed(far, fourfold[far], 2 * scale, 4 * scale),
        ))
        last, end = 0, 0
        for period, place in np.unique(pairs, axis=0).tolist():
            if period == last and place + period < end:
                continue  # within the stretch found before
            start = place - _reach(words, place - 1, place + period - 1, -1)
            last, end = period, place + period + _reach(words, place, place + period, 1)
            if end - start >= TIMES * period:
                found.add((start, end - start, period))
        for width in [w for w in hashes if w < 2 * scale]:
            del hashes[width]
        scale *= 2
    return sorted((s, n, p) for s, n, p in found if n >= LEAST)


def _search(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, given as words, and the text without their repeats."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number: dict[bytes | int, int] = defaultdict(count().__next__)
    joined: list[int] = []
    for i in order:
        joined.extend(map(number.__getitem__, texts[i]))
        joined.append(number[i])
    sizes = np.array([len(texts[i]) for i in order])
    starts = np.cumsum(sizes + 1) - sizes - 1
    runs: dict[int, list] = defaultdict(list)
    for start, length, period in runs_of(np.array(joined, np.int64), sizes):
        at = int(np.searchsorted(starts, start, side="right")) - 1
        runs[order[at]].append((start - int(starts[at]), length, period))
    out = []
    for i, words in enumerate(texts):
        if i in runs:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs[i]:
                change[start + period] += 1
                change[start + length] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append((runs[i] if i in runs else [], b" ".join(words).decode()))
    return out


def find_runs(text: Column) -> Column:
    """The periodic runs of a text column and the text without their repeats.

    Gives a struct of ``runs``, by start and then period, with ``start`` (word number from 0),
    ``length`` and ``period`` in words; and ``collapsed``, the words that are left when each run
    keeps its first period only, joined by spaces. Words are what stands between ASCII white
    space. Null, empty and blank texts have no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(RUNS)
    def run(texts: pd.Series) -> pd.DataFrame:
        found, waiting, size = [], [], 0
        for text in texts:
            words = text.encode().split() if text else []
            if waiting and size + len(words) > GROUP:
                found += _search(waiting)
                waiting, size = [], 0
            waiting.append(words)
            size += len(words)
        found += _search(waiting)
        runs = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found]
        return pd.DataFrame({"runs": runs, "collapsed": [text for _, text in found]})

    return run(text.cast("string"))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: how many runs its text has, the one with most repetitions (of equal
    ones the first, then that of the shortest period), and digests of all runs and of the text
    without repeats, to compare versions of a corpus.

    Rows without runs, null and empty texts included, have no leading run. Repeated rows and
    null ids are reported like any other; no other column is read.
    """
    rows = docs.select(F.col(id_col), find_runs(F.col(text_col)).alias("found"))
    rows = rows.select(id_col, F.col("found.runs").alias("runs"), F.col("found.collapsed").alias("collapsed"))

    def leads(a: Column, b: Column) -> Column:
        mine, theirs = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(mine != theirs, mine > theirs).otherwise(
            F.struct(a["start"], a["period"]) <= F.struct(b["start"], b["period"]))

    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(leads(best, run), best).otherwise(run))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.withColumn("top", top).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
