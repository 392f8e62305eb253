"""Every job that has a DuckDB statement returns the same rows as it."""

import pytest

from postpulse.plans import jobs, statements
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", statements.names())
def test_job_matches_statement(spark, name, folder):
    root = data_dir(folder)
    expected = duck(root, statements.statement(name))
    got = getattr(jobs, name)(spark, root)
    assert_same(got, expected)
