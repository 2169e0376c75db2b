"""Learned scores on made-up rows with a known pattern, and the search of titles."""

import datetime as dt
import random
from forgemetrics.operators.scoring import merge_likelihood
from forgemetrics.plans import questions

QUESTIONS = (
    "question_id bigint, tags array<string>, is_answered boolean, view_count bigint, answer_count bigint, score bigint, "
    "last_activity_date bigint, creation_date bigint, link string, title string, "
    "owner struct<user_id: bigint, display_name: string>, fetched_at timestamp"
)


def _auc(scored):
    """How often a positive case scores above a negative one."""
    good, bad = [s for s, label in scored if label], [s for s, label in scored if not label]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_merge_scores_follow_what_led_to_merging(spark):
    pick, time = random.Random(5), dt.datetime(2024, 1, 1)
    rows, truth = [], {}
    for n in range(1500):
        member, kind = pick.random() < 0.5, pick.choice(["fix", "wip"])
        likely = pick.random() < (0.9 if member and kind == "fix" else 0.15)
        is_open = n % 3 == 0
        truth[n] = likely
        rows.append(("o", "r", n, "open" if is_open else "closed", f"{kind}: x", "in" if member else "out", None, None, "[]", time if likely and not is_open else None))
    schema = "org string, repo string, number int, state string, title string, author string, merges string, assignee string, requested_reviewers string, merged_at timestamp"
    members = spark.createDataFrame([("o", "r", "in", "write", time)] * 2, "owner string, repo string, login string, role_name string, fetched_at timestamp")
    scored = merge_likelihood(spark.createDataFrame(rows, schema), members).collect()
    assert len(scored) == 500 and all(0 <= r.merge_probability <= 1 for r in scored)
    assert _auc([(r.merge_probability, truth[r.number]) for r in scored]) > 0.8


def test_search_finds_whole_words_in_decoded_titles(spark, scratch_dir):
    titles = {
        1: "How to merge?", 2: "MERGE&#39;s order", 3: "merges", 4: "re_merge", 5: "a &lt;merge&gt; b", 6: "merge2", 7: "emerge", 8: "Merge",
        9: "&amp;merge", 10: "émerge", 11: "", 12: "merges, then merge",
    }
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    row = lambda n, title, at: (n, ["t"], False, 1, 0, n, 0, 0, "", title, None, at)
    rows = [row(n, title, new) for n, title in titles.items()] + [row(3, "merge", old), row(1, "other", old)]
    spark.createDataFrame(rows, QUESTIONS).write.parquet(f"{scratch_dir}/questions.parquet")
    found = {r.id: r.title_text for r in questions.search_question_titles(spark, scratch_dir).collect()}
    assert set(found) == {1, 2, 5, 8, 9, 12} and found[2] == "MERGE's order" and found[5] == "a <merge> b"
    assert {r.id for r in questions.search_question_titles(spark, scratch_dir, "EMERGE").collect()} == {7}
