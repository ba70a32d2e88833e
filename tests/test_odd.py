"""The same comparisons on a small copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.oracle import assert_matches_sql
from tests.test_reports import CASES as REPORT_CASES
from tests.test_runs import CASES as RUN_CASES
from tests.test_sources import CASES as SOURCE_CASES

ALL = SOURCE_CASES + RUN_CASES + REPORT_CASES


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("job,sql", ALL, ids=[c[0].__name__ for c in ALL])
def test_odd_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
