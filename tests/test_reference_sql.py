"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from harmpulse import jobs
from harmpulse.reference import reference_sql, reference_sql_names
from tests.support import assert_same_rows, data_dir

NAMES = reference_sql_names()


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, copy):
    tables = data_dir(copy)
    assert_same_rows(getattr(jobs, name)(spark, tables), reference_sql(name), tables)
