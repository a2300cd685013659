"""Posting, settlement and change-feed queries against their reference SQL."""

import pytest

from bahi.plans import jobs
from tests.oracle import assert_same, sql_text

QUERIES = [ "payment_timeline",
           "detach_rates", "ledger_reconciliation", "payment_audit"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, books_dir, name):
    assert_same(getattr(jobs, name)(spark, books_dir), books_dir, sql_text(name))
