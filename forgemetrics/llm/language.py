"""The language of texts, by a string kernel.

Two texts are as alike as the n-grams they share: the kernel counts distinct n-grams of one to
``ORDER`` signs that occur in both (a blended spectrum of presence, not of frequency), divided
by the length of both sets. Labelled texts are compared with some of them, the landmarks, which
stand for all in Nyström's approximation; kernel ridge regression then learns one score for
each language against the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table

UNKNOWN = "und"
SAMPLE = 1_200  # labelled texts that a model is fitted on, at most; dealt evenly to languages
LANDMARKS = 240  # of which so many are landmarks
RIDGE = 1e-4
ORDER = 3
GROUP = 1 << 22  # bytes of text that are searched at a time; a longer text is on its own
ROWS = 256  # texts of a matrix product, at most

#: Signs by byte: A-Z as a-z, every byte beyond ASCII as itself, and all else as one blank.
SIGNS = np.zeros(256, np.int32)
SIGNS[97:123] = SIGNS[65:91] = np.arange(1, 27)
SIGNS[128:] = np.arange(27, 155)
BASE = 155
SPACE = BASE**ORDER * 2  # numbers of n-grams are below this


def _numbered(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order the number of every n-gram, and the text that it starts in. N-grams that
    reach over the end of a text are given to a text after the last."""
    padded = [b" " + (text or "").encode() + b" " for text in texts]
    signs = SIGNS[np.frombuffer(b"".join(padded) + b" " * ORDER, np.uint8)]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    ends = np.cumsum(sizes)
    found, grams = [], np.zeros(len(owner), np.int32)
    for order in range(1, ORDER + 1):
        grams = grams * BASE + signs[order - 1 : order - 1 + len(owner)]
        if order > 1:
            owner[ends - order + 1] = len(texts)
        # Each order has numbers of its own: those of its length and a leading one.
        found.append((grams + BASE**order, owner.copy()))
    return found


def spectrum(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text, as numbers in ascending order."""
    return np.unique(np.concatenate([grams[owner == 0] for grams, owner in _numbered([text])]))


@dataclass
class LanguageModel:
    """``grams``: the n-grams of all landmarks; ``weights``: what each adds to the score of each
    of ``languages``. As the kernel is a product of presence vectors, landmarks and their
    coefficients multiply out to these weights once, not for every text."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """One row per text and one column per language."""
        column = np.full(SPACE, len(self.grams), np.int32)
        column[self.grams] = np.arange(len(self.grams), dtype=np.int32)
        out, at = np.zeros((len(texts), len(self.languages))), 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and end - at < ROWS and (end == at or size + len(texts[end] or "") <= GROUP):
                size += len(texts[end] or "")
                end += 1
            present = np.zeros((end - at + 1, len(self.grams) + 1), np.float32)
            for grams, owner in _numbered(texts[at:end]):
                present[owner, column[grams]] = 1
            present = present[:-1, :-1]
            length = np.sqrt(np.maximum(present.sum(axis=1), 1))
            out[at:end] = present @ self.weights / length[:, None]
            at = end
        return out


def fit(spectra: list[np.ndarray], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from n-gram sets and the language of each. The first ones become landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    chosen = spectra[:landmarks]
    grams = np.unique(np.concatenate(chosen))
    basis = np.zeros((len(grams) + 1, len(chosen)), np.float32)
    for k, own in enumerate(chosen):
        basis[np.searchsorted(grams, own), k] = 1 / np.sqrt(len(own))
    kernel = np.zeros((len(spectra), len(chosen)))
    for row, own in zip(kernel, spectra):
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        known = at[grams[at] == own]
        row[:] = basis[known].sum(axis=0) / np.sqrt(max(len(known), 1))
    target = np.array([[float(name == language) for name in names] for language in languages])
    among = kernel[: len(chosen)]
    system = kernel.T @ kernel + RIDGE * len(spectra) * among + 1e-9 * np.eye(len(chosen))
    return LanguageModel(names, grams, basis[:-1] @ np.linalg.lstsq(system, kernel.T @ target)[0].astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept for measuring, never for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on the texts of ``docs(doc_id, text, lang)`` that aren't held out.

    Takes at most ``sample`` texts, as many of each language as there are, chosen by a hash of
    id and text. Repeated rows count once. Null languages and texts without letters are left out.
    Only n-gram sets reach the driver, whose size does not grow with that of the texts.
    """

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([spectrum(text) for text in texts])

    row = F.xxhash64("doc_id", "text")
    usable = F.col("lang").isNotNull() & has_letter(F.col("text")) & ~held_out(F.col("doc_id"))
    known = docs.where(usable).select("lang", row.alias("row"), "text")
    # Spark keeps only the first rows of each language in every task, before it shuffles any.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("row"))
    picked = known.select("lang", "row").distinct().withColumn("rank", rank).where(F.col("rank") <= sample)
    picked = picked.orderBy("rank", "lang").limit(sample)
    texts = known.join(F.broadcast(picked), ["lang", "row"]).groupBy("lang", "row", "rank").agg(F.first("text").alias("text"))
    rows = texts.select("lang", "rank", grams("text").alias("grams")).collect()
    rows.sort(key=lambda r: (r["rank"], r["lang"]))
    return fit([np.array(r["grams"], np.int64) for r in rows], [r["lang"] for r in rows])


def detect(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Add ``out_col``, a struct of the most likely language of each whole text as ``name`` and
    its ``score`` from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as are all if the model knows
    no language. A text none of whose n-grams is known, and ties, get the first language by name.
    A column already named ``out_col`` is replaced.
    """

    @F.pandas_udf("name string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"name": [UNKNOWN] * len(texts), "score": 0.0})
        scores = model.scores(list(texts))
        best = scores.argmax(axis=1)
        name = np.array(model.languages, object)[best]
        return pd.DataFrame({"name": name, "score": np.clip(scores.max(axis=1), 0, 1)})

    text = F.col(text_col).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    return docs.withColumn(out_col, F.when(has_letter(text), run(text)).otherwise(unknown))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language as read from the text alone, and whether its label was held
    out of the training, so that accuracy can be measured on the latter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return detect(docs, learn(docs)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
