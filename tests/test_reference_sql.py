"""Each report that has reference SQL must return the same rows as that SQL run by DuckDB
over the same tables, on the regular sample and on the sample with nulls, repeats and
repeated keys."""

from pathlib import Path

import pytest

from forgemetrics.plans import REFERENCE_SQL_DIR, REPORTS
from tests.compare import assert_same

SQL_NAMES = sorted(p.stem for p in Path(REFERENCE_SQL_DIR).glob("*.sql"))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_reference_sql(spark, data_root, name, sample):
    data_dir = f"{data_root}/{sample}"
    sql = (Path(REFERENCE_SQL_DIR) / f"{name}.sql").read_text()
    assert_same(REPORTS[name](spark, data_dir), data_dir, sql)
