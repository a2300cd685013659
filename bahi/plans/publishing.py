"""Jobs that write reports and returns as files.

Each writes CSV or JSON folders into a new run folder and returns how many
rows it wrote, counted by reading the written files back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.operators import operations as op
from bahi.operators import statements as st
from bahi.operators import tax as tx
from bahi.plans import defaults as d
from bahi.functions.periods import resolve_period
from bahi.sources.exports import export_csv, export_json
from bahi.sources.store import run_folder
from bahi.sources.tables import Books


def _count(spark: SparkSession, label: str, written: dict[str, DataFrame]) -> DataFrame:
    """(label, rows_written) per written folder, zero for one without rows."""
    rows = spark.createDataFrame([(name, 0) for name in written], f"{label} string, n int")
    for name, frame in written.items():
        rows = rows.unionByName(frame.select(F.lit(name).alias(label), F.lit(1).alias("n")))
    return rows.groupBy(label).agg(F.sum("n").cast("bigint").alias("rows_written"))


def gst_return_exports(spark: SparkSession, books_dir: str, month: str = d.TAX_MONTH,
                       out_dir: str | None = None) -> DataFrame:
    """The month's GSTR-1, GSTR-2 and GSTR-3B as CSV folders with headers in fixed column order."""
    books, folder = Books(spark, books_dir), run_folder(spark, "gst_returns", out_dir)
    returns = {
        "gstr1": tx.gstr1(books.bills, books.tax_transactions, books.tax_rates, month),
        "gstr2": tx.gstr2(books.billed_purchases, month),
        "gstr3b": tx.gstr3b(books.tax_transactions, books.tax_rates, month),
    }
    return _count(spark, "return_name", {name: export_csv(frame, f"{folder}/{name}") for name, frame in returns.items()})


# Report name -> (builder over books and period, display names in fixed column order).
def _reports() -> dict[str, tuple[Callable, dict[str, str]]]:
    return {
        "income_statement": (lambda b, s, e: st.income_statement(b, s, e),
                             {"line_type": "Type", "category": "Category", "amount": "Amount"}),
        "balance_sheet": (lambda b, s, e: st.balance_sheet(b, e),
                          {"section": "Type", "category": "Category", "amount": "Amount"}),
        "cash_flow": (lambda b, s, e: st.cash_flow(b.ledger_entries, s, e),
                      {"date": "Date", "amount": "Amount", "transaction_type": "Type",
                       "description": "Description", "reference_type": "Reference Type", "id": "Entry"}),
        "sales": (lambda b, s, e: st.sales_register(b, s, e),
                  {"date": "Date", "customer_name": "Customer", "amount": "Amount", "status": "Status",
                   "sale_type": "Type", "id": "Number"}),
        "expenses": (lambda b, s, e: st.expense_register(b.expenses, s, e),
                     {"date": "Date", "expense_name": "Description", "amount": "Amount",
                      "category": "Category", "id": "Number"}),
        "salary": (lambda b, s, e: st.salary_register(b.salary, s, e),
                   {"date": "Date", "employee_name": "Employee", "amount": "Amount", "id": "Number"}),
        "receivables": (lambda b, s, e: st.receivables(b.bills),
                        {"date": "Date", "customer_name": "Customer", "amount": "Amount", "id": "Number"}),
        "payables": (lambda b, s, e: st.payables(b.billed_purchases),
                     {"date": "Date", "vendor_name": "Vendor", "amount": "Amount", "id": "Number"}),
        "gst_summary": (lambda b, s, e: tx.gst_summary(b, s, e), {"category": "Category", "amount": "Amount"}),
    }


REPORT_NAMES = tuple(_reports())


def report(books: Books, name: str, start, end) -> DataFrame:
    """One named report for a period, with display column names in fixed order.

    The balance sheet is taken as of the period end. An unknown name is an error.
    """
    reports = _reports()
    if name not in reports:
        raise ValueError(f"unknown report {name!r}; expected one of {', '.join(reports)}")
    build, names = reports[name]
    frame = build(books, start, end)
    return frame.select(*[F.col(c).alias(names[c]) for c in names if c in frame.columns])


def report_download(spark: SparkSession, books_dir: str, name: str = "income_statement",
                    start=d.REPORT_START, end=d.REPORT_END, fmt: str = "csv",
                    out_dir: str | None = None, period: str | None = None, as_of=d.RUN_DATE) -> DataFrame:
    """Write one named report as a CSV (or JSON) download; returns rows written.

    ``period`` names a range up to ``as_of`` (``today``, ``week``, ``month``, ``quarter``, ``year``,
    ``last_month`` or two dates joined by ``_``) and goes before ``start`` and ``end``.
    """
    if period:
        start, end = resolve_period(period, as_of)
    frame = report(Books(spark, books_dir), name, start, end)
    path = f"{run_folder(spark, 'reports', out_dir)}/{name}"
    written = export_json(frame, path) if fmt == "json" else export_csv(frame, path, timestamp_format="yyyy-MM-dd")
    return _count(spark, "report_name", {name: written})


EXPENSE_CSV_HEADER = {"date": "Date", "expense_name": "Expense", "category": "Category",
                      "amount": "Amount", "gst": "GST"}


def export_expense_list(spark: SparkSession, books_dir: str, text=d.SEARCH_TEXT, category=d.SEARCH_CATEGORY,
                        window=d.SEARCH_WINDOW, as_of=d.RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """The whole expense search result (every page) as a CSV with header Date,Expense,Category,Amount,GST."""
    found = op.search_expenses(Books(spark, books_dir).expenses, text, category, window, as_of, keep=["gst"])
    rows = found.orderBy(*op.expense_list_order()).select(
        F.to_date("date").alias("date"), "expense_name", "category",
        F.col("amount").cast("decimal(18,2)").alias("amount"), F.col("gst").cast("decimal(18,2)").alias("gst"))
    written = export_csv(rows, f"{run_folder(spark, 'exports', out_dir)}/expense_list", headers=EXPENSE_CSV_HEADER)
    return _count(spark, "name", {"expense_list": written}).select("rows_written")


def export_report_json(spark: SparkSession, books_dir: str, start=d.REPORT_START, end=d.REPORT_END,
                       out_dir: str | None = None) -> DataFrame:
    """The sales register as JSON records: amounts as numbers, dates as yyyy-MM-dd."""
    frame = st.sales_register(Books(spark, books_dir), start, end)
    written = export_json(frame, f"{run_folder(spark, 'exports', out_dir)}/sales_register")
    return written.agg(F.count(F.lit(1)).alias("records_written"))
