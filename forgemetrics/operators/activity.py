"""Pull requests and issues: current state, flattening, scope and quarantine.

Pull requests arrive as flat listing rows (``pull_requests``); issues arrive as raw JSON
records of the issue listing (``issue_feed``), which also lists pull requests. A listing run
(``fetched_at``) can repeat a record on two pages, and later runs list the record again, so
every consumer works on the *current* record per ``(org, repo, number)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemetrics.functions.records import has_key, parse_issue_record, record_keys, reject_reason
from forgemetrics.functions.times import parse_iso_utc
from forgemetrics.operators.common import in_pairs

PULL_KEY = ["org", "repo", "number"]
ISSUE_KEY = ["org", "repo", "number"]

# Published pull request columns, in order (twelve from the listing plus org and repo).
PULL_COLUMNS = [
    "org", "repo", "number", "state", "title", "url", "author", "merges",
    "created_at", "updated_at", "merged_at", "closed_at", "assignee", "requested_reviewers",
]
# Published issue columns, in order (ten from the record plus org and repo).
ISSUE_COLUMNS = [
    "org", "repo", "number", "state", "url", "id", "title",
    "created_at", "updated_at", "user", "user_url", "total_reactions",
]


def in_scope(df: DataFrame, scope: list[tuple[str, str]] | None) -> DataFrame:
    """Keep rows of the given ``(org, repo)`` pairs; ``None`` keeps everything."""
    return df if scope is None else df.where(in_pairs("org", "repo", scope))


def scope_of(org: str, repos) -> list[tuple[str, str]]:
    return [(org, r) for r in repos]


# ---------------------------------------------------------------- pull requests


def listed_pulls(pull_rows: DataFrame) -> DataFrame:
    """Flatten listing rows to the published pull request columns, with ``draft`` and the
    listing run (``fetched_at``) beside them.

    ``author`` is the user's login (null for deleted accounts), ``merges`` carries the
    auto-merge text, and the four lifecycle times become UTC timestamps (null when empty
    or unparseable). Assignee and requested reviewers stay as the JSON text received.
    """
    return pull_rows.select(
        "org", "repo", "number", "state", "title", "url",
        F.col("user.login").alias("author"),
        F.col("auto_merge").alias("merges"),
        parse_iso_utc("created_at").alias("created_at"),
        parse_iso_utc("updated_at").alias("updated_at"),
        parse_iso_utc("merged_at").alias("merged_at"),
        parse_iso_utc("closed_at").alias("closed_at"),
        "assignee", "requested_reviewers", "draft", "fetched_at",
    )


def current_pulls(listed: DataFrame, columns=PULL_COLUMNS) -> DataFrame:
    """The current row of every pull request, from :func:`listed_pulls` rows.

    Per ``(org, repo, number)``: latest ``fetched_at``, then latest ``updated_at`` (null
    earliest), then state ``closed`` before ``open``, then greatest title, then the greatest
    of the other ``columns``, one after another, nulls lowest. Page-shifted and repeated
    copies collapse into one row. Besides the key, only ``columns`` are returned, and no
    others are read and shuffled than these and the ones that decide.
    """
    state_rank = F.when(F.col("state") == "closed", 2).when(F.col("state") == "open", 1).otherwise(0)
    deciding = ["fetched_at", "updated_at", "title"]
    values = [c for c in columns if c not in PULL_KEY]
    row = F.struct(
        "fetched_at", "updated_at", state_rank.alias("_rank"), "title", *[c for c in values if c not in deciding]
    )
    best = listed.groupBy(*PULL_KEY).agg(F.max(row).alias("_best"))
    return best.select(*PULL_KEY, *[F.col("_best")[c].alias(c) for c in values])


def current_pull_table(
    pull_rows: DataFrame, scope: list[tuple[str, str]] | None = None, columns=PULL_COLUMNS
) -> DataFrame:
    """Current, flattened pull requests of the scope (the published pull request table), or
    only some ``columns`` of them."""
    return current_pulls(listed_pulls(in_scope(pull_rows, scope)), columns)


def reviewer_logins(requested_reviewers) -> F.Column:
    """Distinct ``login`` values of the objects in a requested-reviewers JSON array text.
    Elements without a login, and unparseable text, contribute nothing."""
    # Each element by itself: one that is no object must not void the others.
    elements = F.from_json(requested_reviewers, "array<string>")
    logins = F.transform(elements, lambda element: F.get_json_object(element, "$.login"))
    return F.array_distinct(F.filter(logins, lambda x: x.isNotNull()))


def assignee_login(assignee) -> F.Column:
    """The login of an assignee JSON object text, null when absent or unparseable."""
    return F.from_json(assignee, "login string")["login"]


# ---------------------------------------------------------------- issue feed


def classify_records(feed: DataFrame) -> DataFrame:
    """Add ``_parsed`` (issue fields), ``_reason`` (null for valid records) and
    ``_is_pull`` (the record has a ``pull_request`` key) to raw feed rows."""
    keys = record_keys("record")
    parsed = parse_issue_record("record")
    return (
        feed.withColumn("_keys", keys)
        .withColumn("_parsed", parsed)
        .withColumn("_reason", reject_reason(F.col("_keys"), F.col("_parsed")))
        .withColumn("_is_pull", F.array_contains(F.col("_keys"), "pull_request"))
        .drop("_keys")
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose record cannot be read as an issue or pull request, with the reason
    (``malformed`` or ``not_a_record``). Repeated rows stay repeated."""
    return (
        classify_records(feed)
        .where(F.col("_reason").isNotNull())
        .select("org", "repo", "fetched_at", "page", "pos", "record", F.col("_reason").alias("reason"))
    )


def exclude_pulls(feed: DataFrame) -> DataFrame:
    """Drop records that have the key ``pull_request`` (even with a null value). Text that
    is not a JSON object is let through, for validation to reject."""
    return feed.where(~F.coalesce(has_key("record", "pull_request"), F.lit(False)))


def valid_issue_rows(feed: DataFrame) -> DataFrame:
    """Valid issue records (pull requests and rejects removed) with their parsed fields as
    ``_parsed``, one row per feed row."""
    return (
        classify_records(feed)
        .where(F.col("_reason").isNull() & ~F.col("_is_pull"))
        .withColumn("number", F.col("_parsed.number"))
        .drop("_reason", "_is_pull")
    )


def current_issue_rows(feed: DataFrame) -> DataFrame:
    """The current record of every issue: per ``(org, repo, number)`` the latest
    ``fetched_at``, then latest ``updated_at``, then greatest record text."""
    best = F.struct(
        "fetched_at", parse_iso_utc(F.col("_parsed.updated_at")).alias("_updated"), "record", "page", "pos"
    )
    current = valid_issue_rows(feed).groupBy(*ISSUE_KEY).agg(F.max(best).alias("_best"))
    # Only the text is shuffled; its fields are read again from the one record left.
    return current.select(
        *ISSUE_KEY, *[F.col("_best")[c].alias(c) for c in ("fetched_at", "page", "pos", "record")]
    ).withColumn("_parsed", parse_issue_record("record"))


def issues(issue_rows: DataFrame) -> DataFrame:
    """Flatten parsed issue rows to the published issue columns."""
    p = F.col("_parsed")
    return issue_rows.select(
        "org", "repo",
        p["number"].alias("number"),
        p["state"].alias("state"),
        p["html_url"].alias("url"),
        p["id"].alias("id"),
        p["title"].alias("title"),
        parse_iso_utc(p["created_at"]).alias("created_at"),
        parse_iso_utc(p["updated_at"]).alias("updated_at"),
        p["user"]["login"].alias("user"),
        p["user"]["html_url"].alias("user_url"),
        p["reactions"]["total_count"].alias("total_reactions"),
    )


def current_issue_table(feed: DataFrame, scope: list[tuple[str, str]] | None = None) -> DataFrame:
    """Current, flattened issues of the scope (the published issue table)."""
    return issues(current_issue_rows(in_scope(feed, scope)))
