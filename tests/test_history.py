"""The history of repositories, merged listing by listing."""

import datetime as dt

from forgemetrics.plans.repositories import repository_history

DDL = (
    "id bigint, fetched_at timestamp, owner struct<login: string>, name string, full_name string, "
    "description string, language string, license struct<name: string>"
)


def _row(id_, month, description, license_="MIT"):
    return id_, dt.datetime(2024, month, 1), ("o",), f"r{id_}", f"o/r{id_}", description, None, (license_,)


# 1 changes and reverts, 2 disappears and returns unchanged, 3 disappears and returns changed,
# 4 disappears for good, 5 is new in the end.
LISTINGS = {
    1: [_row(1, 1, "a"), _row(2, 1, None), _row(3, 1, "x"), _row(4, 1, "d")],
    2: [_row(1, 2, "b"), _row(2, 2, None), _row(4, 2, "d"), _row(4, 2, "d")],
    3: [_row(1, 3, "a")],
    4: [_row(1, 4, "a"), _row(2, 4, None), _row(3, 4, "y"), _row(5, 4, "n")],
}
EXPECTED = {
    (1, 1, "a", 1, 2), (1, 2, "b", 2, 3), (1, 3, "a", 3, None), (2, 1, None, 1, None), (3, 1, "x", 1, 4),
    (3, 2, "y", 4, None), (4, 1, "d", 1, 3), (5, 1, "n", 4, None),
}


def _versions(history):
    month = lambda t: t and t.month
    rows = history.collect()
    assert all(r["is_current"] == (r["valid_to"] is None) for r in rows)
    found = [(r["id"], r["version"], r["description"], month(r["valid_from"]), month(r["valid_to"])) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


def _land(spark, scratch_dir, months):
    rows = [row for month in months for row in LISTINGS[month]]
    spark.createDataFrame(rows, DDL).write.mode("append").parquet(f"{scratch_dir}/repositories.parquet")


def test_merging_each_listing_equals_all_at_once(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    for month in LISTINGS:
        _land(spark, scratch_dir, [month])
        merged = repository_history(spark, scratch_dir, state)
    assert _versions(merged) == EXPECTED
    assert _versions(repository_history(spark, scratch_dir, state)) == EXPECTED
    assert _versions(repository_history(spark, scratch_dir)) == EXPECTED


def test_a_listing_that_lands_late_is_not_lost(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    for months in ([1, 3, 4], [2]):
        _land(spark, scratch_dir, months)
        merged = repository_history(spark, scratch_dir, state)
    assert _versions(merged) == EXPECTED
