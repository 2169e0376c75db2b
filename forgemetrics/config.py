"""Settings shared by the refresh jobs and reports."""

from __future__ import annotations

from dataclasses import dataclass, field

# Defaults: the main organisation, its tracked repositories, the Q&A search tag and the
# packages it publishes.
DEFAULT_ORG = "tidewell"
DEFAULT_REPOS = ("tidewell", "tidewell-connectors", "tidewell-rs", "tidewell-share", "stream-to-tidewell")
DEFAULT_TAGS = ("tidewell",)
DEFAULT_PACKAGES = ("tidewell", "tidewell-spark", "tidewell-lake")
DEFAULT_DATABASE = "forge_metrics"

# Published relation names.
PULLS_SUFFIX = "_complete_pulls"
ISSUES_SUFFIX = "_complete_issues"
REPOS_TABLE = "repos"
QUESTIONS_TABLE = "stackoverflow_questions"
OVERALL_DOWNLOADS_TABLE = "overall_complete_pypi_stats"
RECENT_DOWNLOADS_TABLE = "recent_complete_pypi_stats"


@dataclass(frozen=True)
class MetricsConfig:
    """What the refresh jobs fetch and where they publish it.

    ``repos`` is the tracked scope of the main organisation; ``None`` in the job
    arguments means every repository present in the input.
    """

    org: str = DEFAULT_ORG
    repos: tuple[str, ...] = DEFAULT_REPOS
    tags: tuple[str, ...] = DEFAULT_TAGS
    packages: tuple[str, ...] = DEFAULT_PACKAGES
    database: str = DEFAULT_DATABASE
    per_page: int = 100
    extra: dict = field(default_factory=dict)

    @property
    def scope(self) -> list[tuple[str, str]]:
        return [(self.org, r) for r in self.repos]
