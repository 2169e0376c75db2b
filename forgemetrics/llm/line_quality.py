"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from what it and its neighbouring lines look like and from
the label of the line before. Labels exist only for documents, so training starts with each
line taking its document's label and then lets lines of bad documents turn good where the
model says so. A document's quality is the mean chance that its characters lie in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table, unused_name

SAMPLE = 4_000  # labelled documents the model is fitted on, at most
THRESHOLD = 0.3  # scores from which a document counts as good
GROUP = 1 << 22  # bytes of text whose characters are counted at a time

#: Byte classes counted in a line: letters in lower and upper case, digits, white space, signs
#: of markup and tables, marks of a sentence, other ASCII signs, and bytes beyond ASCII.
LOWER, UPPER, DIGIT, BLANK, MARKUP, SENTENCE, SIGN, OTHER = range(8)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, SIGN)
    classes[128:] = OTHER
    for kind, members in (
        (LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (BLANK, b" \t\n\v\f\r"),
        (MARKUP, b"#*$%&|<>"), (SENTENCE, b".,;:?'-\"()"),
    ):
        classes[list(members)] = kind
    return classes


CLASSES = _byte_classes()


def _line_shapes(lines: list[bytes]) -> np.ndarray:
    """What each line looks like, as numbers between 0 and about 1."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = np.zeros((len(lines), 8))
    ends = np.cumsum(sizes)
    first = 0
    while first < len(lines):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP)))
        kinds = CLASSES[np.frombuffer(b"".join(lines[first:last]), np.uint8)]
        at = np.repeat(np.arange(last - first) * 8, sizes[first:last])
        counts[first:last] = np.bincount(at + kinds, minlength=8 * (last - first)).reshape(-1, 8)
        first = last
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    share = counts / np.maximum(sizes, 1)[:, None]
    letters = np.maximum(counts[:, LOWER] + counts[:, UPPER], 1)
    shouting = counts[:, UPPER] / letters
    repeated = 1 - distinct / np.maximum(n_words, 1)
    return np.column_stack([
        share[:, [UPPER, DIGIT, BLANK, MARKUP, SENTENCE, SIGN, OTHER]],
        shouting,
        shouting > 0.5,
        share[:, MARKUP] > 0.04,
        share[:, SIGN] > 0.04,
        repeated,
        (repeated > 0.5) & (n_words > 5),
        np.minimum(np.log1p(n_words) / 5, 1.5),
        np.minimum(sizes / np.maximum(n_words, 1) / 20, 2),
        n_words == 0,
    ])


@dataclass
class Lines:
    """The lines of some documents: what surrounds each line, its weight, and where every
    document's lines start. A text without lines counts as one empty line."""

    features: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def lines_of(texts) -> Lines:
    split = [(text or "").encode().split(b"\n") for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.cumsum(counts) - counts
    lines = [line for text in split for line in text]
    own = _line_shapes(lines)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edge_first, edge_last = np.zeros(len(own), bool), np.zeros(len(own), bool)
    edge_first[starts], edge_last[starts + counts - 1] = True, True
    before[edge_first], after[edge_last] = 0, 0
    features = np.column_stack([own, before, after, edge_first, edge_last, np.ones(len(own))])
    weights = np.fromiter(map(len, lines), np.float64, len(lines)) + 1
    return Lines(features, weights, starts, counts)


@dataclass
class LineModel:
    """``emission``: weights of the features for a good line; ``transition``: logarithms of
    the factors between labels (bad, good) of consecutive lines; ``scale`` and ``shift``:
    from a document's share of good characters to its score."""

    emission: np.ndarray
    transition: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance of being good, by the forward-backward algorithm, and the
        expected number of each pair of consecutive labels. All documents advance together,
        one line at a time, the longest first."""
        good = np.clip(lines.features @ self.emission, -30, 30)
        emit = np.column_stack([np.exp(-np.maximum(good, 0)), np.exp(np.minimum(good, 0))])
        step = np.exp(self.transition)
        order = np.argsort(-lines.counts, kind="stable")
        starts, counts = lines.starts[order], lines.counts[order]
        active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0)), side="left")
        forward = emit / emit.sum(axis=1, keepdims=True)
        for at, n in enumerate(active, 1):
            now = starts[:n] + at
            state = (forward[now - 1] @ step) * emit[now]
            forward[now] = state / state.sum(axis=1, keepdims=True)
        backward = np.ones_like(forward)
        pairs = np.zeros((2, 2))
        for at in range(len(active), 0, -1):
            now = starts[: active[at - 1]] + at
            ahead = emit[now] * backward[now]
            both = forward[now - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            state = ahead @ step.T
            backward[now - 1] = state / state.sum(axis=1, keepdims=True)
        chance = forward * backward
        return chance[:, 1] / chance.sum(axis=1), pairs

    def quality(self, lines: Lines) -> np.ndarray:
        """Each document's mean chance, over its characters, to lie in a good line."""
        if not len(lines.counts):
            return np.empty(0)
        good, _ = self.marginals(lines)
        total = np.add.reduceat(good * lines.weights, lines.starts)
        return total / np.add.reduceat(lines.weights, lines.starts)

    def score(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.quality(lines_of(texts)) + self.shift)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with Adam's step sizes."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def fit(texts: list[str | None], labels: np.ndarray, rounds: int = 3, steps: int = 120) -> LineModel:
    """Fit the field and the document score to texts labelled 1 (good) or 0 (bad).

    Bad documents weigh as much as good ones in all. Without both labels every document gets
    the score of the one label there is, or 1 without any.
    """
    labels = np.asarray(labels, float)
    lines = lines_of(texts)
    n_features = 3 * _line_shapes([b""]).shape[1] + 3
    model = LineModel(np.zeros(n_features), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        model.shift = -20.0 if len(labels) and labels[0] == 0 else 20.0
        return model
    document = np.repeat(np.arange(len(labels)), lines.counts)
    of_bad = labels[document] == 0
    target = labels[document]
    follows = np.ones(len(target), bool)
    follows[lines.starts] = False
    later = np.flatnonzero(follows)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[later - 1].astype(int), target[later].astype(int)), 1)

        def gradient(x: np.ndarray) -> np.ndarray:
            now = LineModel(x[:-4], x[-4:].reshape(2, 2))
            good, pairs = now.marginals(lines)
            slope = np.concatenate((lines.features.T @ (target - good), (seen - pairs).ravel()))
            return slope / len(target) - 1e-4 * x

        x = _ascend(gradient, np.concatenate((model.emission, model.transition.ravel())), steps, 0.1)
        model = LineModel(x[:-4], x[-4:].reshape(2, 2))
        good, _ = model.marginals(lines)
        # The worst line of a bad document stays bad, whatever the model says.
        worst = np.minimum.reduceat(good, lines.starts)[document]
        target = np.where(of_bad, (good > 0.5) & (good > worst), 1).astype(float)
    quality = np.column_stack([model.quality(lines), np.ones(len(labels))])
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())

    def fit_score(x: np.ndarray) -> np.ndarray:
        return quality.T @ (weight * (labels - 1 / (1 + np.exp(-quality @ x)))) - 1e-4 * x

    model.scale, model.shift = _ascend(fit_score, np.zeros(2), 1500, 0.1)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fit a model on ``labels(doc_id, quality)`` that aren't held out.

    Takes at most ``sample`` documents, chosen by a hash of their id, so the size of the
    training set is bounded while the corpus grows. Null labels and ids with contradicting
    labels are left out.
    """
    known = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where(F.col("quality") == F.col("other"))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").limit(2 * sample).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def score(docs: DataFrame, model: LineModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the quality of each whole text between 0 and 1.

    Null and empty texts count as one empty line; repeated rows score alike; a column already
    named ``out_col`` is replaced.
    """

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.score(texts[i : i + 500]) for i in range(0, len(texts), 500)] or [[]]))

    return docs.withColumn(out_col, run(F.col(text_col).cast("string")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score under ``threshold``; columns are unchanged."""
    found = unused_name(docs, "score")
    return score(docs, learn(docs, labels), out_col=found).where(F.col(found) >= threshold).drop(found)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, whether it passes, and whether its label was held
    out of the training, so that accuracy can be measured on the latter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, data_dir, "labels"))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
