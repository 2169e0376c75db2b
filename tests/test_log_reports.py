"""Reports over the download log move what they count, not the log."""

import re

import pytest

from forgemetrics.plans import downloads


@pytest.mark.parametrize("report", [
    downloads.download_breakdown_by_dimension,
    downloads.daily_downloads_with_totals,
    downloads.version_adoption_weekly,
    downloads.download_anomaly_flags,
    downloads.refresh_downloads_from_log,
    downloads.rolling_7day_downloads,
    downloads.monthly_download_growth,
    downloads.weekly_downloads,
])
def test_whole_log_rows_are_not_shuffled(spark, data_root, monkeypatch, report):
    written = []
    monkeypatch.setattr(downloads.catalog, "write_snapshot", lambda df, *a, **b: written.append(df))
    monkeypatch.setattr(downloads.catalog, "scan", lambda *a: written[0])
    df = report(spark, f"{data_root}/sf0.001")
    plan = (written or [df])[0]._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(.*", plan)
    assert dealt and not [keys for keys in dealt if "file#" in keys]
