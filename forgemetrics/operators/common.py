"""Helpers shared by the operator modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[Column], extra: list[Column] | None = None
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest, compared left to
    right with nulls lowest. The remaining columns break any tie, so the pick is
    deterministic. ``extra`` are further aggregate columns over all rows of a key, computed
    in the same pass.

    Written as ``max(struct(order..., row))`` rather than a ``row_number`` window: the
    aggregate runs a partial (map-side) step, so repeated listings of the same record are
    collapsed before the shuffle instead of after it.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    extra = extra or []
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"), *extra)
    extra_names = [c for c in best.columns if c not in keys and c != "_best"]
    return best.select(*keys, *[F.col("_best._row")[c].alias(c) for c in payload], *extra_names)


def in_pairs(org_col: str, repo_col: str, scope: list[tuple[str, str]] | None) -> Column:
    """A filter for ``(org, repo)`` pairs, written as ``IN`` lists so the Parquet scan can
    take them as pushed filters. ``None`` means everything."""
    if scope is None:
        return F.lit(True)
    by_org: dict[str, list[str]] = {}
    for org, repo in scope:
        by_org.setdefault(org, []).append(repo)
    cond = F.lit(False)
    for org, repos in sorted(by_org.items()):
        cond = cond | ((F.col(org_col) == org) & F.col(repo_col).isin(sorted(set(repos))))
    return cond
