"""Jobs against their reference SQL, run in DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from reference_cases import CASES
from rows import assert_same_rows, spark_rows


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sample_dir, name):
    job, sql = CASES[name]
    df = job(spark, sample_dir)
    expected = duck.execute(sql).fetchall()
    assert_same_rows(spark_rows(df), expected, df.columns)
