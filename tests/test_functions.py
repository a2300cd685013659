"""Money rounding, reporting periods, text folding and row numbering."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bahi.functions import periods as p
from bahi.functions.numbering import assign_ids, number_rows
from bahi.functions.text import fold_spellings
from bahi.operators import operations as op
from bahi.operators import prepare as pr
from tests.books import table

D = Decimal


def test_bill_gst_rounds_half_up(spark):
    bills = table(spark, "bills", [{"id": 1, "basic_amount": D("0.25"), "gst_percentage": D("18.00")},
                                   {"id": 2, "basic_amount": D("100.00"), "gst_percentage": None},
                                   {"id": 3, "basic_amount": D("100.00"), "gst_percentage": D("0.00")}])
    got = {r["id"]: (r["gst_amount"], r["total_amount"]) for r in pr.audit_bill_pricing(bills).collect()}
    assert got == {1: (D("0.05"), D("0.30")), 2: (D("0.00"), D("100.00")), 3: (D("0.00"), D("100.00"))}


def test_expense_change_is_half_even(spark):
    ex = table(spark, "expenses", [
        {"id": 1, "amount": D("800.00"), "date": dt.datetime(2025, 5, 3)},
        {"id": 2, "amount": D("801.00"), "date": dt.datetime(2025, 6, 3)},
        {"id": 3, "amount": D("5.00"), "date": dt.datetime(2025, 6, 30, 9, 0)},  # after the month's last midnight
    ])
    (r,) = op.expense_kpis(ex, "2025-06-15").collect()
    assert (r["current_month"], r["previous_month"], r["change_pct"], r["direction"]) == \
        (D("801.00"), D("800.00"), D("0.12"), "increase")
    assert r["year_to_date"] == D("1606.00")


def test_filing_periods():
    assert p.filing_period("Monthly", "2025-01-15") == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert p.filing_period("Quarterly", "2025-01-15") == (dt.date(2024, 10, 1), dt.date(2024, 12, 31))
    assert p.filing_period("Annually", "2025-01-15") == (dt.date(2023, 4, 1), dt.date(2024, 3, 31))
    assert p.fiscal_year("2025-03-31") == (dt.date(2024, 4, 1), dt.date(2025, 3, 31))


def test_named_ranges():
    today = "2025-06-18"  # a Wednesday
    assert p.resolve_period("week", today) == (dt.date(2025, 6, 16), dt.date(2025, 6, 18))
    assert p.resolve_period("quarter", today) == (dt.date(2025, 4, 1), dt.date(2025, 6, 18))
    assert p.resolve_period("last_month", today) == (dt.date(2025, 5, 1), dt.date(2025, 5, 31))
    assert p.resolve_period("2025-01-01_2025-01-31", today) == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert p.resolve_period("nonsense", today) == (dt.date(2025, 6, 1), dt.date(2025, 6, 18))
    assert p.month_period("2025-02") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert p.month_period("2025-13", "2025-06-18") == (dt.date(2025, 6, 1), dt.date(2025, 6, 30))


def test_end_day_counts_only_midnight(spark):
    df = table(spark, "expenses", [{"id": 1, "date": dt.datetime(2025, 5, 9, 0, 0)},
                                   {"id": 2, "date": dt.datetime(2025, 5, 9, 15, 9, 46)}])
    narrow = df.filter(p.in_period(df, "date", "2025-05-01", "2025-05-09")).select("id").collect()
    whole = df.filter(p.in_period(df, "date", "2025-05-01", "2025-05-09", whole_end_day=True)).count()
    assert [r["id"] for r in narrow] == [1] and whole == 2


def test_spellings_fold_ignoring_case_and_accents(spark):
    df = spark.createDataFrame([("Widget", 1), ("widget", 2), ("widget ", 4), ("Wídget", 8), (None, 16)],
                               "name string, q int")
    pre = df.groupBy("name").agg(F.sum("q").alias("q"))
    got = {r["name"]: r["q"] for r in fold_spellings(pre, "name", sums=("q",)).collect()}
    assert got == {"Widget": 11, "widget ": 4, None: 16}


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    out = number_rows(df, [F.col("k").desc(), F.col("v")], partitions=7, with_total="n").collect()
    pos = sorted(out, key=lambda r: r["position"])
    assert [r["position"] for r in pos] == list(range(1, 5001))
    assert all(r["n"] == 5000 for r in out)
    keys = [(-r["k"], r["v"]) for r in pos]
    assert keys == sorted(keys)


def test_assign_ids_continue_above_max(spark):
    existing = spark.createDataFrame([(3,), (41,)], "id bigint")
    rows = spark.createDataFrame([("b",), ("a",)], "name string")
    got = sorted((r["id"], r["name"]) for r in assign_ids(existing, rows, [F.col("name")]).collect())
    assert got == [(42, "a"), (43, "b")]


def test_statement_options(spark, data_root):
    import os

    from bahi.plans import jobs
    books_dir = os.path.join(data_root, "sf0.01")

    def line(df, category):
        return {r["category"]: r["amount"] for r in df.collect()}[category]

    narrow = jobs.income_statement(spark, books_dir)
    whole = jobs.income_statement(spark, books_dir, whole_end_day=True)
    assert line(whole, "Billed Sales") >= line(narrow, "Billed Sales")
    summary = jobs.financial_summary(spark, books_dir).collect()[0]
    with_pu = jobs.income_statement(spark, books_dir, include_non_billed_purchases=True)
    # With non-billed purchases the income statement's net equals the summary's net profit.
    assert line(with_pu, "Net Income") == summary["net_profit"]
