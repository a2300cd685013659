"""Jobs that write tables, files or streams, against their reference SQL.

Each job writes into a fresh store folder of its own, then runs again to show
the rerun leaves the same result.
"""

import pytest

from bahi.plans import jobs, streams
from tests.oracle import assert_same, sql_text


@pytest.mark.parametrize("name", ["income_statement_by_month", "balance_sheet_by_year"])
def test_by_period_statements(spark, books_dir, name):
    assert_same(getattr(jobs, name)(spark, books_dir), books_dir, sql_text(name))
