"""Suggested duplicates and reviewers on small hand-built rows."""

import random
import re

from pyspark.sql import functions as F

from forgemetrics.operators.activity import current_pull_table
from forgemetrics.operators.duplicates import _most_similar, likely_duplicates
from forgemetrics.operators.reviewers import leading_reviewers, recommended_reviewers, reviewer_habits, suggest_reviewers, traits


def test_duplicates_are_the_most_similar_earlier_issues(spark):
    rows = [
        ("r", 1, "closed", "Crash on start"), ("r", 2, "open", "crash: START on, on"), ("r", 3, "open", "Crash on stop"),
        ("r", 4, "open", "Crash on start"), ("r", 5, "open", "..."), ("r", 6, "open", None), ("r", 7, "open", "..."),
        ("r", 8, "closed", "Crash on stop"), ("q", 9, "open", "Crash on start"), ("r", 10, "open", "café"),
        ("r", 11, "open", "cafe"), ("r", 12, "open", "Crash now"), ("r", 13, "open", "now"),
    ]
    table = spark.createDataFrame(rows, "repo string, number int, state string, title string").withColumn("org", F.lit("o"))
    got = {r["number"]: (r["duplicate_of"], r["similarity"]) for r in likely_duplicates(table).collect()}
    assert got == {2: (1, 1.0), 3: (1, 0.5), 4: (1, 1.0), 13: (12, 0.5)}


def test_common_words_alone_bring_few_titles_together(spark):
    # Made-up titles of a small vocabulary, so that every word is common.
    pick = random.Random(5)
    titles = sorted({tuple(sorted(pick.sample("abcdefghijkl", pick.choice((1, 2, 3, 4, 5, 6, 8))))) for _ in range(150)})
    pick.shuffle(titles)
    rows = [("o", "r", n, "open", " ".join(words), list(words)) for n, words in enumerate(titles)]
    first = spark.createDataFrame(rows, "org string, repo string, number int, state string, title string, words array<string>")
    alike = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    for least in (0.3, 0.5, 0.8):
        best = {n: max(((alike(a, b), -m) for m, b in enumerate(titles[:n])), default=(0, 0)) for n, a in enumerate(titles)}
        found = _most_similar(first, least)
        assert {r.number: (r.similarity, -r.duplicate_of) for r in found.collect()} == {n: b for n, b in best.items() if b[0] >= least}
    # Titles are dealt out by several words at once, not by one.
    joins = re.findall(r"Join Inner, .*", found._jdf.queryExecution().optimizedPlan().toString())
    assert re.search(r"\(key#\d+ = key#\d+\)", joins[0])


def test_reviewers_come_from_similar_pull_requests(spark):
    # Made-up pull requests: ann reviews documentation, bob reviews the parser.
    columns = "org string, repo string, number int, title string, author string, login string"
    past = [("o", "r", n, "docs: guide" if n % 2 else "fix: parser", "eve", "ann" if n % 2 else "bob") for n in range(20)]
    habits = reviewer_habits(spark.createDataFrame(past, columns))
    new = [("o", "r", 30, "docs: new guide", None), ("o", "r", 31, "fix: parser loop", "zoe"),
           ("o", "r", 32, "docs: guide", "ann"), ("o", "s", 33, "docs: guide", "eve")]
    pulls = spark.createDataFrame(new, "org string, repo string, number int, title string, author string")
    got = {r["number"]: [p["login"] for p in r["reviewers"]] for r in suggest_reviewers(pulls, habits).collect()}
    assert got == {30: ["ann", "bob"], 31: ["bob", "ann"], 32: ["bob"], 33: []}


def test_every_reviewer_of_a_trait_counts(spark):
    # Made-up reviews: zed reviews few parser changes, but all those of eve.
    columns = "org string, repo string, number int, title string, author string, login string"
    past = [("o", "r", n, "parser", "ann", f"p{n % 30:02}") for n in range(90)] + [("o", "r", 99, "parser", "eve", "zed")]
    habits = reviewer_habits(spark.createDataFrame(past, columns))
    pulls = spark.createDataFrame([("o", "r", 100, "parser", "eve")], "org string, repo string, number int, title string, author string")
    got = suggest_reviewers(pulls, habits, top=99).first()["reviewers"]
    # One of 91 reviews of the word, the title prefix and the repository, and one of one of the author.
    assert len(got) == 31 and got[0]["login"] == "zed" and abs(got[0]["score"] - (1 / 3 + 3 / 93)) < 1e-9


def test_occasional_reviewers_meet_only_pull_requests_they_suit(spark):
    # Made-up reviews: four people do most of them, 300 others one each.
    pick = random.Random(3)
    columns = "org string, repo string, number int, title string, author string, login string"
    title = lambda: " ".join(pick.sample(["parser", "index", "cache", "guide", f"rare{pick.randrange(60)}"], 3))
    past = [("o", "r", n, title(), f"a{pick.randrange(40)}", f"core{n % 4}" if n < 900 else f"p{n}") for n in range(1200)]
    pulls = spark.createDataFrame(
        [("o", "r", 2000 + n, title(), f"core{n % 4}" if n % 3 else f"a{n % 40}") for n in range(60)],
        "org string, repo string, number int, title string, author string",
    )
    habits = reviewer_habits(spark.createDataFrame(past, columns)).cache()
    assert leading_reviewers(habits, 3).where("kind = 'repo'").count() == 4
    # The result is that of comparing each pull request with all reviewers.
    share = {(r.kind, r.trait, r.login): r.share for r in habits.collect()}
    people, wanted = {login for _, _, login in share}, {}
    for t in traits(pulls).collect():
        wanted.setdefault((t.number, t.author), []).append((t.kind, t.trait))
    got = {r.number: [(p.login, round(p.score, 9)) for p in r.reviewers] for r in suggest_reviewers(pulls, habits).collect()}
    for (number, author), known in wanted.items():
        scores = {}
        for login in people - {author}:
            parts = {}
            for kind, trait in known:
                if (kind, trait, login) in share:
                    parts.setdefault(kind, []).append(share[kind, trait, login])
            scores[login] = round(sum(sum(p) / len(p) for p in parts.values()), 9)
        assert [score for _, score in got[number]] == sorted(scores.values(), reverse=True)[:3]
        assert all(scores[login] == score for login, score in got[number])


def test_only_pull_requests_without_requests_get_reviewers(spark, data_root):
    pulls, events = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("pull_requests", "pull_events"))
    got = recommended_reviewers(pulls, events)
    keys = [(r["org"], r["repo"], r["number"]) for r in got.collect()]
    asked = {r["pull_id"] for r in events.where("event = 'review_requested'").collect()}
    ids = {(r["org"], r["repo"], r["number"]): r["id"] for r in pulls.collect()}
    open_pulls = {(r["org"], r["repo"], r["number"]) for r in current_pull_table(pulls).where("state = 'open'").collect()}
    assert keys and len(keys) == len(set(keys))
    assert set(keys) <= open_pulls and not asked & {ids[k] for k in keys}
