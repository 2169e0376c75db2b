"""Finding licence texts and notices in documents by patience alignment.

A template is aligned with a passage as follows: words that occur exactly once in both are
anchors; the longest run of anchors in the same order is kept; the gaps between them are
aligned the same way, and where a gap has no anchors, equal words at its ends are matched. The
share of the template's words that find a partner is its coverage. Versions and variants of a
licence differ in few words, so a passage must also hold a template's decisive phrases unbroken.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.decontamination import WORD
from forgemetrics.llm.shared import read_table

COVERAGE = 0.8  # share of a template's words that a passage must hold

PHRASE = re.compile(r"[^\s{}]*\{[^{}]*\}")
LONG = 500  # words from which a template is tried at every half of its length only

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {1} as published"
    " by the Free Software Foundation}}, either {{version {2} of the License}}, or (at your option) any later version"
)
_AS_IS = (
    "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
    " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the Software), to deal in the Software without restriction, including"
    " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
    " copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided "
)
_BSD_END = (
    " BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED"
    " TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT"
    " SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR"
    " CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,"
    " DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,"
    " STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,"
    " EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"


def _whole(license_id: str) -> str:
    """The full text of a licence; its title, up to the version, is a decisive phrase."""
    text = files("forgemetrics.llm.licenses").joinpath(f"{license_id}.txt").read_text("utf-8")
    return re.sub(r"\A\s*(\w+)(.*?\d+(?:\.\d+)?)", r"\1{\2}", text, count=1, flags=re.DOTALL)


#: Public licence texts and the notices that the licences ask for, by SPDX identifier. Phrases
#: in braces, with the word before if it touches them, tell versions and variants apart.
TEMPLATES = {
    "MIT": (
        "Released under the {MIT License}",
        _MIT,
        f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be"
        f" included in all copies or substantial portions of the Software. {_AS_IS} OR COPYRIGHT HOLDERS BE LIABLE FOR"
        " ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT"
        " OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        _whole("Apache-2.0"),
    ),
    "GPL-3.0": (
        "licensed under the {GNU General Public License, version 3}",
        _GNU.format("program", "General Public License", "3"),
        _whole("GPL-3.0"),
    ),
    "GPL-2.0": (
        "licensed under the {GNU General Public License, version 2}",
        _GNU.format("program", "General Public License", "2"),
        _whole("GPL-2.0"),
    ),
    "LGPL-3.0": (
        "licensed under the {GNU Lesser General Public License, version 3}",
        _GNU.format("library", "Lesser General Public License", "3"),
        _whole("LGPL-3.0"),
    ),
    "LGPL-2.1": (
        "licensed under the {GNU Lesser General Public License, version 2.1}",
        _GNU.format("library", "Lesser General Public License", "2.1"),
        _whole("LGPL-2.1"),
    ),
    "LGPL-2.0": (_GNU.format("library", "Library General Public License", "2"), _whole("LGPL-2.0")),
    "GPL-1.0": (_whole("GPL-1.0"),),
    "AGPL-3.0": (
        "licensed under the {GNU Affero General Public License, version 3}",
        _GNU.format("program", "Affero General Public License", "3"),
        "GNU{ Affero General Public License Version 3}, 19 November 2007",
    ),
    "BSD-3-Clause": (
        "Licensed under the {BSD 3-Clause} License",
        f"{_BSD}with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may"
        " be used to {endorse or promote products} derived from this software without specific prior written permission."
        f" THIS SOFTWARE IS PROVIDED{_BSD_END}",
    ),
    "BSD-2-Clause": (
        "Licensed under the {BSD 2-Clause} License",
        f"{_BSD}{{with the distribution. THIS SOFTWARE IS PROVIDED}}{_BSD_END}",
    ),
    "ISC": (
        f"{_ISC} {{granted, provided that the above copyright notice}} and this permission notice appear in all copies",
    ),
    "0BSD": (f"{_ISC} {{granted. THE SOFTWARE IS PROVIDED AS IS}}",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
        _whole("MPL-2.0"),
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the License); you may not use"
        " this file except in compliance with the License. You may obtain a copy of the License at",
        _whole("MPL-1.1"),
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the"
        " {Eclipse Public License 2.0} which is available at",
        "Eclipse{ Public License - v 2.0}",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the"
        " {Eclipse Public License v1.0} which accompanies this distribution, and is available at",
        "Eclipse{ Public License - v 1.0}",
    ),
    "BSL-1.0": ("Distributed under the {Boost Software License, Version 1.0}",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,"
        " for any purpose, commercial or non-commercial, and by any means",
    ),
    "CC0-1.0": ("Licensed under {CC0 1.0}", _whole("CC0-1.0")),
    "CC-BY-NC-4.0": ("Licensed under {CC BY-NC 4.0}",),
    "CC-BY-SA-4.0": ("Licensed under {CC BY-SA 4.0}",),
    "CC-BY-4.0": ("Licensed under {CC BY 4.0}",),
}


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, ordered by their first numbers, whose second
    numbers rise too: piles of patience sorting, each entry pointing to the pile before."""
    tops: list[int] = []
    top_at: list[int] = []
    back = []
    for at, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        back.append(top_at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [second]
        top_at[pile : pile + 1] = [at]
    chain, at = [], top_at[-1] if top_at else -1
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Partners (place in the text, place in the template), in order, of the patience
    alignment of two lists of words."""
    partners = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            partners.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            partners.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: at for at, word in enumerate(template[b:b_end], b) if in_template[word] == 1}
        anchors = _rising(
            [(at, place[word]) for at, word in enumerate(text[a:a_end], a) if in_text[word] == 1 and word in place]
        )
        partners += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(partners)


class Template:
    """One text of a licence, with words of which any passage that covers it must have one."""

    def __init__(self, license_id: str, text: str, coverage: float):
        self.license_id = license_id
        self.words = [w.lower() for w in WORD.findall(text)]
        self.needed = math.ceil(coverage * len(self.words))
        before = lambda at: len(WORD.findall(text[:at]))
        self.phrases = [(before(m.start()), before(m.end())) for m in PHRASE.finditer(text)]
        self.counts = counts = Counter(self.words)
        self.signals: set[str] = set()
        missed = 0
        for word in sorted(counts, key=lambda w: (-len(w), w)):
            if missed > len(self.words) - self.needed:
                break
            self.signals.add(word)
            missed += counts[word]

    def find(self, words: list[str], vocabulary: set[str]) -> list[tuple[int, int, int]]:
        """(matched words, first word, last word) of every passage that covers enough."""
        if len(words) < self.needed or self.signals.isdisjoint(vocabulary):
            return []
        if sum(n for word, n in self.counts.items() if word in vocabulary) < self.needed:
            return []
        size, found = len(self.words), []
        starts = [at for at, word in enumerate(words) if word in self.signals]
        done = skip = 0
        for at in starts:
            if at < max(done, skip):
                continue
            # A passage may hold other words too, up to a template's length before and after.
            first, last = max(done, at - size), min(len(words), at + 2 * size)
            partners = align(words[first:last], self.words)
            if len(partners) >= self.needed and self._holds_phrases(partners):
                done = first + partners[-1][0] + 1
                found.append((len(partners), first + partners[0][0], done - 1))
            elif size >= LONG:
                skip = at + size // 2
        return found

    def _holds_phrases(self, partners: list[tuple[int, int]]) -> bool:
        place = {b: a for a, b in partners}
        return all(
            first in place and all(place.get(b) == place[first] + b - first for b in range(first, end))
            for first, end in self.phrases
        )


def scan_text(text: str | None, templates: list[Template]) -> list[dict]:
    """All licence passages of a text: licence, coverage, and span in characters. Of passages
    that overlap, the one that matches most words stays, of equals the one that covers its
    template best."""
    if not text:
        return []
    words = [w.lower() for w in WORD.findall(text)]
    vocabulary = set(words)
    found = [
        (-n, -n / len(t.words), first, last, t.license_id)
        for t in templates
        for n, first, last in t.find(words, vocabulary)
    ]
    if not found:
        return []
    places = [m.span() for m in WORD.finditer(text)]
    kept: list[tuple] = []
    for hit in sorted(found):
        if all(hit[3] < other[2] or hit[2] > other[3] for other in kept):
            kept.append(hit)
    kept.sort(key=lambda h: h[2])
    return [
        {"license": name, "coverage": -share, "start": places[first][0], "end": places[last][1]}
        for _, share, first, last, name in kept
    ]


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    out_col: str = "licenses",
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Add ``out_col``: every licence passage ``(license, coverage, start, end)`` of each whole
    text, in order, where a passage holds at least ``coverage`` of a template's words.

    Null and empty texts have none; repeated rows each keep their own; a column already named
    ``out_col`` is replaced.
    """
    ready: list[Template] = []

    @F.pandas_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def run(texts: pd.Series) -> pd.Series:
        if not ready:
            ready.extend(Template(name, text, coverage) for name, all_ in templates.items() for text in all_)
        return pd.Series([scan_text(t, ready) for t in texts])

    return docs.withColumn(out_col, run(F.col(text_col).cast("string")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences its text names or quotes, and where, to decide which
    documents may be used."""
    docs = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
