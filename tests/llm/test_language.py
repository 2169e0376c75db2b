"""The language model against the kernel written out, and its accuracy on texts it never saw."""

import numpy as np
from pyspark.sql import functions as F

from forgemetrics.llm import language


def grams(text):
    signs = "".join(c.lower() if c.isascii() and c.isalpha() else " " if c.isascii() else c for c in f" {text} ")
    return {signs[i : i + n] for n in (1, 2, 3) for i in range(len(signs) - n + 1)}


def test_spectrum_counts_distinct_grams():
    for text in ("", "a", "Aa aA", "one, two; ONE two", "x" * 5000):
        assert len(language.spectrum(text)) == len(grams(text))
    both = np.intersect1d(language.spectrum("the cat"), language.spectrum("THE hat!"))
    assert len(both) == len(grams("the cat") & grams("the hat "))


def test_scores_are_those_of_the_kernel():
    texts = ["the cat and the dog", "le chat et le chien", "der hund und die katze", "and then the end", "et la fin"]
    names = ["en", "fr", "de", "en", "fr"]
    model = language.fit([language.spectrum(t) for t in texts], names, landmarks=3)
    sets = [grams(t) for t in texts]
    known = set().union(*sets[:3])

    def kernel(a, b):
        return len(a & b & known) / (len(a & known) * len(b & known)) ** 0.5

    k = np.array([[kernel(a, b) for b in sets[:3]] for a in sets])
    target = np.array([[float(n == m) for m in model.languages] for n in names])
    system = k.T @ k + language.RIDGE * 5 * k[:3]
    expected = k @ np.linalg.solve(system, k.T @ target)
    assert np.allclose(model.scores(texts), expected, atol=1e-3)
    assert np.allclose(model.scores(texts[:1] * 600), expected[0], atol=1e-3)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.detect(docs, language.learn(docs)).where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    right = found.agg(F.avg((F.col("language.name") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 34!", "en"), (4, "人人生而自由", None), (4, "人人生而自由", None), (None, "word " * 200_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit(1))
    model = language.learn(docs)
    assert model.languages == ["en"]
    found = language.detect(docs, model)
    assert found.columns == docs.columns and found.count() == len(rows)
    assert [r.language.name for r in found.collect()] == ["und", "und", "und", "en", "en", "en"]
    nothing = language.learn(docs.limit(0))
    assert {r.language.name for r in language.detect(docs, nothing).collect()} == {"und"}
    assert language.detect(docs.limit(0), nothing).count() == 0
