"""Reports and refresh jobs. Each public function takes ``(spark, data_dir, ...)``, reads
the landed tables it needs from ``data_dir`` and returns a DataFrame; refresh jobs also
publish their tables and return what they read back.

``REPORTS`` names every report and job; ``REFERENCE_SQL_DIR`` holds DuckDB SQL stating the
expected rows of the reports that have an exact definition in SQL (used by the tests).
"""

from __future__ import annotations

from pathlib import Path

from forgemetrics.plans import activity, downloads, incremental, overview, questions, repositories, schemas, scores

REFERENCE_SQL_DIR = str(Path(__file__).with_name("sql"))


def _public(module, names):
    return {n: getattr(module, n) for n in names}


REPORTS = {
    **_public(activity, [
        "open_issues_in_scope", "refresh_pull_requests", "refresh_issues", "published_pulls_scan",
        "quarantine_issue_records", "relation_names", "normalize_lifecycle_times", "page_overlap_audit",
        "pull_merge_outcomes_by_repo", "pull_time_to_merge_stats", "approx_pull_merge_time_quantiles",
        "stale_open_pulls", "reviewer_request_load", "assignee_open_workload", "auto_merge_adoption",
        "pull_title_prefix_counts", "author_contribution_ranking", "first_time_contributors_monthly",
        "issue_backlog_aging", "issue_close_latency", "top_reacted_issues", "issue_label_counts",
        "monthly_activity_by_repo", "contributor_retention_monthly", "approx_distinct_authors_monthly",
        "external_contribution_share", "review_turnaround", "pulls_awaiting_review", "issue_first_response_time",
        "likely_duplicate_issues", "recommend_reviewers",
    ]),
    **_public(repositories, [
        "refresh_repositories", "keep_published_versions", "repos_missing_collaborators", "repo_star_growth", "language_license_summary",
        "org_repository_summary", "repository_history", "repo_health_scorecard", "collaborator_repo_counts",
        "collaborator_overlap_pairs",
    ]),
    **_public(questions, [
        "refresh_questions", "top_questions_by_votes", "latest_question_state", "nested_values_as_text",
        "search_question_titles", "question_tag_monthly_trends", "unanswered_question_backlog",
        "question_tag_cooccurrence", "question_score_quantiles_by_tag", "question_answer_rate_monthly",
        "question_crawl_changes",
    ]),
    **_public(downloads, [
        "refresh_daily_download_report", "refresh_recent_download_report", "refresh_downloads_from_log",
        "recent_downloads_from_log", "downloads_without_mirrors", "daily_downloads_with_totals",
        "weekly_downloads", "monthly_download_growth", "rolling_7day_downloads", "daily_package_rank",
        "download_breakdown_by_dimension", "version_adoption_weekly", "report_log_reconciliation",
        "daily_report_validation", "late_event_audit", "download_anomaly_flags", "download_trend_forecast",
        "approx_top_versions", "sampled_daily_downloads_estimate",
    ]),
    **_public(overview, ["cross_source_weekly_activity"]),
    **_public(incremental, ["upsert_pull_request_state", "upsert_issue_state", "ingest_download_events_incremental"]),
    **_public(schemas, ["infer_report_schema", "audit_record_fields"]),
    **_public(scores, ["pull_merge_likelihood", "question_answer_likelihood"]),
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of a report, or None when it has none."""
    p = Path(REFERENCE_SQL_DIR) / f"{name}.sql"
    return p.read_text() if p.exists() else None
