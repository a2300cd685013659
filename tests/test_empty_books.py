"""Every read-only job on books whose tables are all empty: no failures, fixed rows still there."""

import inspect
import datetime as dt
import os
from decimal import Decimal

import pytest

from bahi.plans import jobs
from bahi.schemas import SCHEMAS

READ_ONLY = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if not name.startswith("_") and fn.__module__ == jobs.__name__]


@pytest.fixture(scope="module")
def empty_books(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-books"))
    for name in SCHEMAS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", READ_ONLY)
def test_runs_on_empty_books(spark, empty_books, name):
    rows = getattr(jobs, name)(spark, empty_books).collect()
    fixed = {"income_statement": 7, "financial_summary": 1, "balance_sheet": 9, "balance_sheet_by_year": 54, "gst_summary": 3,
             "tax_position": 1, "tax_calendar": 12, "gstr3b": 2, "ledger_totals": 1,
             "credit_sales_summary": 1, "expense_kpis": 1, "filing_status_counts": 1,
             "period_comparison": 28, "stock_totals": 1, "stock_valuation": 1, "tax_by_rate_totals": 1}
    if name in fixed:
        assert len(rows) == fixed[name]
        for r in rows:
            for v in r:  # names, dates and zeros
                assert v in (None, 0) or isinstance(v, (str, dt.date)) or v == Decimal(0) or isinstance(v, int)
    elif name == "seed_default_rates":
        assert len(rows) == 7
    else:
        assert rows == []
