"""Preparation, checks and operations queries against their reference SQL."""

import pytest

from bahi.plans import jobs
from tests.oracle import assert_same, sql_text

QUERIES = ["conform_documents", "validate_documents", "check_keys", "payment_terms",
           "audit_bill_pricing", "price_purchases", "prepare_expenses", "stamp_documents",
           "backfill_totals", "backfill_paid", "prepare_filings", "seed_default_rates",
           "default_listings", "latest_sales", "double_entries", "stock_summary", "stock_totals", "stock_valuation", "target_bands", "salary_slips", "expense_kpis",
           "expenses_by_category", "expense_categories", "search_expenses", "paginate_expenses"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, books_dir, name):
    assert_same(getattr(jobs, name)(spark, books_dir), books_dir, sql_text(name))
