"""One job per query: ``job(spark, books_dir, **params) -> DataFrame``.

``books_dir`` holds one parquet table per book table (``bills.parquet``, ...).
Parameters default to the values in :mod:`bahi.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bahi.functions.periods import resolve_period
from bahi.operators import accounts as ac
from bahi.operators import history
from bahi.operators import ledger as lg
from bahi.operators import operations as op
from bahi.operators import prepare as pr
from bahi.operators import statements as st
from bahi.operators import tax as tx
from bahi.plans import defaults as d
from bahi.plans.bookkeeping import tax_settings
from bahi.sources.tables import Books


def _books(spark: SparkSession, books_dir: str) -> Books:
    return Books(spark, books_dir)


# ---------------------------------------------------------------- statements and registers

def financial_summary(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END,
                      whole_end_day=False) -> DataFrame:
    """One row: revenue, expenses, purchases, salary, net profit, receivables, payables."""
    return st.financial_summary(_books(spark, books_dir), start, end, whole_end_day)


def income_statement(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END, whole_end_day=False,
                     include_non_billed_purchases=False) -> DataFrame:
    """Income statement of a period: revenue, expense and total lines."""
    return st.income_statement(_books(spark, books_dir), start, end, whole_end_day,
                               include_non_billed_purchases)


def income_statement_by_month(spark, books_dir) -> DataFrame:
    """Income statement lines for every calendar month of the books, in one pass."""
    return st.income_statement_by_month(_books(spark, books_dir))


def period_comparison(spark, books_dir, as_of=d.RUN_DATE, periods=d.COMPARED_PERIODS) -> DataFrame:
    """Income statement lines of several named periods side by side, as seen on ``as_of``."""
    return st.period_comparison(_books(spark, books_dir), {name: resolve_period(name, as_of) for name in periods})


def budget_variance(spark, books_dir) -> DataFrame:
    """Results of every financial year against its budget and forecast, per account."""
    return st.budget_variance(_books(spark, books_dir))


def balance_sheet(spark, books_dir, as_of=d.BALANCE_AS_OF, whole_end_day=False) -> DataFrame:
    """Balance sheet as of a date; it need not balance."""
    return st.balance_sheet(_books(spark, books_dir), as_of, whole_end_day)


def balance_sheet_by_year(spark, books_dir, first_close="2020-03-31", last_close="2025-03-31") -> DataFrame:
    """Balance sheet at every financial-year close between two closes, in one pass."""
    return st.balance_sheet_by_year(_books(spark, books_dir), first_close=first_close, last_close=last_close)


def cash_flow(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """Ledger movements of a period in date order; there is no running balance."""
    return st.cash_flow(_books(spark, books_dir).ledger_entries, start, end)


def sales_register(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """Bills and non-billed sales of a period; every non-billed sale shows Paid."""
    return st.sales_register(_books(spark, books_dir), start, end)


def expense_register(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """Expenses of a period with date, name, amount and category."""
    return st.expense_register(_books(spark, books_dir).expenses, start, end)


def salary_register(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """Salary payments of a period with date, employee and amount."""
    return st.salary_register(_books(spark, books_dir).salary, start, end)


def receivables(spark, books_dir) -> DataFrame:
    """Pending bills at full total, oldest first; part-payments are not subtracted."""
    return st.receivables(_books(spark, books_dir).bills)


def payables(spark, books_dir) -> DataFrame:
    """Credit, Pending billed purchases at exact gross, oldest first."""
    return st.payables(_books(spark, books_dir).billed_purchases)


def credit_sales(spark, books_dir) -> DataFrame:
    """Credit sales of both sales tables with true outstanding balances, newest first."""
    return st.credit_sales(_books(spark, books_dir))


def credit_sales_summary(spark, books_dir) -> DataFrame:
    """Number of credit sales and their total outstanding balance."""
    return st.credit_sales_summary(_books(spark, books_dir))


def credit_purchases(spark, books_dir) -> DataFrame:
    """Credit purchases of both purchase tables at pre-tax amounts, newest first."""
    return st.credit_purchases(_books(spark, books_dir))


def receivables_ageing(spark, books_dir, as_of=d.BALANCE_AS_OF) -> DataFrame:
    """Open credit-sale balances per customer by age on ``as_of``: up to 30, 60 and 90 days, and over."""
    return st.receivables_ageing(_books(spark, books_dir), as_of)


def payables_ageing(spark, books_dir, as_of=d.BALANCE_AS_OF) -> DataFrame:
    """Open credit-purchase balances (pre-tax) per vendor by age on ``as_of``."""
    return st.payables_ageing(_books(spark, books_dir), as_of)


def party_balances(spark, books_dir) -> DataFrame:
    """Outstanding credit balance per customer and per vendor."""
    return st.party_balances(_books(spark, books_dir))


def party_statements(spark, books_dir) -> DataFrame:
    """Statement of account of every customer and vendor, with the balance after each entry."""
    return ac.party_statements(_books(spark, books_dir))


def ledger_export(spark, books_dir) -> DataFrame:
    """The whole ledger newest first, with formatted times and a readable source label."""
    return st.ledger_export(_books(spark, books_dir).ledger_entries)


def ledger_totals(spark, books_dir) -> DataFrame:
    """Total credits, total debits and balance over every ledger row."""
    return st.ledger_totals(_books(spark, books_dir).ledger_entries)


# ---------------------------------------------------------------- ledger, settlement, changes

def post_documents(spark, books_dir) -> DataFrame:
    """One ledger posting per document, cash or credit alike."""
    return lg.post_documents(_books(spark, books_dir))


def settle_payments(spark, books_dir, settle_gross=False) -> DataFrame:
    """Final paid amount, status and type of every existing document with payments."""
    return lg.settle_payments(_books(spark, books_dir), settle_gross=settle_gross)


def payment_timeline(spark, books_dir) -> DataFrame:
    """Paid amount, status and type of a document after each of its payments."""
    return lg.payment_timeline(_books(spark, books_dir))


def post_payments(spark, books_dir) -> DataFrame:
    """One posting per distinct positive payment on a known document, uncapped."""
    return lg.post_payments(_books(spark, books_dir))


def apply_document_changes(spark, books_dir) -> DataFrame:
    """Edits and deletions of the change feed, resolved per existing document and repriced."""
    return lg.changed_documents(_books(spark, books_dir))


def delete_documents(spark, books_dir) -> DataFrame:
    """Ledger rows that deleting the requested documents removes: their own postings only."""
    return lg.removed_postings(_books(spark, books_dir))


def detach_rates(spark, books_dir) -> DataFrame:
    """Rate references to removed rates set to NULL, as the rate key does on delete."""
    b = _books(spark, books_dir)
    return lg.detach_rates(b.tax_transactions, b.tax_rates)


def ledger_reconciliation(spark, books_dir) -> DataFrame:
    """Documents whose postings are missing, repeated or of another amount, and orphan postings."""
    return lg.ledger_reconciliation(_books(spark, books_dir))


def payment_audit(spark, books_dir) -> DataFrame:
    """Flags per distinct payment id: repeated, unknown document, not positive, before its document, late."""
    return lg.payment_audit(_books(spark, books_dir))


# ---------------------------------------------------------------- tax

def gst_summary(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """GST collected on bills, paid on billed purchases, and the net payable, from the documents."""
    return tx.gst_summary(_books(spark, books_dir), start, end)


def tax_position(spark, books_dir, start=d.TAX_START, end=d.TAX_END) -> DataFrame:
    """Collected, paid, liability and row counts of the tax fact in a period."""
    return tx.tax_position(_books(spark, books_dir).tax_transactions, start, end)


def filing_status_counts(spark, books_dir, start=d.REPORT_START, end=d.REPORT_END) -> DataFrame:
    """Pending, Filed and Late Filed counts of filings wholly inside the period."""
    return tx.filing_status_counts(_books(spark, books_dir).tax_filing, start, end)


def recent_tax_transactions(spark, books_dir, k=d.TOP_K) -> DataFrame:
    """The ``k`` latest tax rows (ties: higher id first) with their rate's name and value."""
    b = _books(spark, books_dir)
    return tx.recent_tax_transactions(b.tax_transactions, b.tax_rates, k)


def tax_by_rate(spark, books_dir, fy_start=d.FY_START) -> DataFrame:
    """Per rate id in a financial year: collected, paid, net and distinct documents of each."""
    b = _books(spark, books_dir)
    return tx.tax_by_rate(b.tax_transactions, b.tax_rates, fy_start)


def approx_tax_by_rate(spark, books_dir, fy_start=d.FY_START) -> DataFrame:
    """Per rate id in a financial year: collected, paid, net and distinct documents of each."""
    b = _books(spark, books_dir)
    return tx.tax_by_rate(b.tax_transactions, b.tax_rates, fy_start, approximate=True)


def tax_by_rate_totals(spark, books_dir) -> DataFrame:
    """Tax per rate for every financial year, with a line per year and one for all years."""
    b = _books(spark, books_dir)
    return tx.tax_by_rate_totals(b.tax_transactions, b.tax_rates)


def monthly_tax_trend(spark, books_dir, fy_start=d.FY_START) -> DataFrame:
    """Collected, paid and liability per month of the year that has tax rows."""
    return tx.monthly_tax_trend(_books(spark, books_dir).tax_transactions, fy_start)


def tax_calendar(spark, books_dir, year=d.CALENDAR_YEAR) -> DataFrame:
    """Twelve rows, January to December, zero-filled."""
    return tx.tax_calendar(_books(spark, books_dir).tax_transactions, year)


def filing_stats(spark, books_dir, fy_start=d.FY_START) -> DataFrame:
    """Per filing type in a financial year: counts by status and the summed net payable."""
    return tx.filing_stats(_books(spark, books_dir).tax_filing, fy_start)


def hsn_summary(spark, books_dir, fy_start=d.FY_START, k=d.TOP_K) -> DataFrame:
    """Top ``k`` (goods code, rate) groups of a financial year by taxable value."""
    b = _books(spark, books_dir)
    return tx.hsn_summary(b.tax_transactions, b.tax_rates, fy_start, k)


def gstr1(spark, books_dir, month=d.TAX_MONTH) -> DataFrame:
    """Sales return: each bill of the month with each of its tax rows, newest first."""
    b = _books(spark, books_dir)
    return tx.gstr1(b.bills, b.tax_transactions, b.tax_rates, month)


def gstr2(spark, books_dir, month=d.TAX_MONTH) -> DataFrame:
    """Purchase return: each billed purchase of the month with unrounded tax and value."""
    return tx.gstr2(_books(spark, books_dir).billed_purchases, month)


def gstr3b(spark, books_dir, month=d.TAX_MONTH) -> DataFrame:
    """Summary return: outward and inward taxable value and tax per rate value, with total and net tax."""
    b = _books(spark, books_dir)
    return tx.gstr3b(b.tax_transactions, b.tax_rates, month)


def active_rates(spark, books_dir, as_of=d.RUN_DATE) -> DataFrame:
    """Rates in force on ``as_of``: active and inside their validity interval."""
    return tx.active_rates(_books(spark, books_dir).tax_rates, as_of)


def rate_listing(spark, books_dir) -> DataFrame:
    """Every rate with its list position: type in declared order, then rate, then id."""
    return tx.rate_listing(_books(spark, books_dir).tax_rates)


def pending_filings(spark, books_dir, as_of=d.FILINGS_AS_OF) -> DataFrame:
    """Pending filings due on or after ``as_of``, soonest first."""
    return tx.pending_filings(_books(spark, books_dir).tax_filing, as_of)


def overdue_filings(spark, books_dir, as_of=d.FILINGS_AS_OF) -> DataFrame:
    """Pending filings due before ``as_of``, oldest first."""
    return tx.overdue_filings(_books(spark, books_dir).tax_filing, as_of)


def filing_listing(spark, books_dir, as_of=d.FILINGS_AS_OF) -> DataFrame:
    """Every filing with its list position and overdue and refundable flags."""
    return tx.filing_listing(_books(spark, books_dir).tax_filing, as_of)


def filing_audit(spark, books_dir) -> DataFrame:
    """Every tax filing against the tax facts of its period: amounts, due date and days late."""
    b = _books(spark, books_dir)
    return tx.filing_audit(b.tax_filing, b.tax_transactions, tax_settings(b))


def gst_reconciliation(spark, books_dir) -> DataFrame:
    """Per month: GST on the documents against GST in the tax fact, and the differences."""
    return tx.gst_reconciliation(_books(spark, books_dir))


# ---------------------------------------------------------------- preparation and checks

def conform_documents(spark, books_dir) -> DataFrame:
    """The four document tables in one shape, with the defaults for missing terms."""
    return pr.conform_documents(_books(spark, books_dir))


def validate_documents(spark, books_dir) -> DataFrame:
    """(kind, id, reasons) of every rejected document row."""
    return pr.validate_documents(_books(spark, books_dir))


def check_keys(spark, books_dir) -> DataFrame:
    """Duplicate keys, repeated rate (name, type) pairs and dangling rate references."""
    return pr.check_keys(_books(spark, books_dir))


def double_entries(spark, books_dir) -> DataFrame:
    """Rows keyed in more than once under different ids, each with the entry it repeats."""
    return pr.double_entries(_books(spark, books_dir))


def payment_terms(spark, books_dir) -> DataFrame:
    """Starting terms of each document: Credit only for exactly ``Credit``, else Cash."""
    return pr.payment_terms(_books(spark, books_dir))


def audit_bill_pricing(spark, books_dir, default_rate=0) -> DataFrame:
    """Repriced GST and total per bill, and whether the stored values agree."""
    return pr.audit_bill_pricing(_books(spark, books_dir).bills, default_rate)


def price_purchases(spark, books_dir) -> DataFrame:
    """Tax and gross of each billed purchase, exact and unrounded, 18% and CGST_SGST by default."""
    return pr.price_purchases(_books(spark, books_dir).billed_purchases)


def prepare_expenses(spark, books_dir, as_of=d.RUN_DATE) -> DataFrame:
    """Missing GST is 18% of the amount (rounded half-up); a missing date is ``as_of``."""
    return pr.prepare_expenses(_books(spark, books_dir).expenses, as_of)


def stamp_documents(spark, books_dir) -> DataFrame:
    """Business timestamp of date-only documents: the date at the time of day of entry."""
    return pr.stamp_documents(_books(spark, books_dir))


def backfill_totals(spark, books_dir) -> DataFrame:
    """Totals of legacy bills rebuilt from basic amount and GST where missing or 0."""
    return pr.backfill_totals(_books(spark, books_dir).bills)


def backfill_paid(spark, books_dir) -> DataFrame:
    """A missing paid amount: the settlement amount for Paid documents, else 0."""
    return pr.backfill_paid(_books(spark, books_dir))


def prepare_filings(spark, books_dir) -> DataFrame:
    """Amounts default to 0 and the net payable is collected less paid."""
    return pr.prepare_filings(_books(spark, books_dir).tax_filing)


def seed_default_rates(spark, books_dir) -> DataFrame:
    """Existing rates (seeded false) plus each default whose (name, type) is missing."""
    return pr.seed_default_rates(_books(spark, books_dir).tax_rates)


# ---------------------------------------------------------------- operations

def default_listings(spark, books_dir) -> DataFrame:
    """Every row of every dated book table with its list position: business date newest first, then id."""
    return op.default_listings(_books(spark, books_dir))


def latest_sales(spark, books_dir, k=d.LATEST_K) -> DataFrame:
    """The ``k`` highest ids of each sales table, with payment type and status."""
    return op.latest_sales(_books(spark, books_dir), k)


def salary_slips(spark, books_dir, business_name=d.BUSINESS_NAME) -> DataFrame:
    """One four-line text slip per salary row, with its file stem."""
    return op.salary_slips(_books(spark, books_dir).salary, business_name)


def expense_kpis(spark, books_dir, as_of=d.RUN_DATE) -> DataFrame:
    """This month, last month and the year so far, with the month-on-month change."""
    return op.expense_kpis(_books(spark, books_dir).expenses, as_of)


def expenses_by_category(spark, books_dir) -> DataFrame:
    """All-time total per category (spellings equal ignoring case and accents merged), largest first."""
    return op.expenses_by_category(_books(spark, books_dir).expenses)


def expense_categories(spark, books_dir) -> DataFrame:
    """Distinct categories, one per spelling group, ascending."""
    return op.expense_categories(_books(spark, books_dir).expenses)


def search_expenses(spark, books_dir, text=d.SEARCH_TEXT, category=d.SEARCH_CATEGORY,
                    window=d.SEARCH_WINDOW, as_of=d.RUN_DATE) -> DataFrame:
    """Expenses whose name contains ``text`` (ignoring case), in ``category`` (exactly) and the time window."""
    return op.search_expenses(_books(spark, books_dir).expenses, text, category, window, as_of)


def paginate_expenses(spark, books_dir, page=d.PAGE, size=d.PAGE_SIZE, text=d.SEARCH_TEXT,
                      category=d.SEARCH_CATEGORY, window=d.SEARCH_WINDOW, as_of=d.RUN_DATE) -> DataFrame:
    """(id, position, page_count) of one page of the expense search, newest first."""
    return op.paginate_expenses(_books(spark, books_dir).expenses, page, size, text=text,
                                category=category, window=window, as_of=as_of)


def stock_summary(spark, books_dir) -> DataFrame:
    """Received quantity per stock item, largest first."""
    return op.stock_summary(_books(spark, books_dir).stock)


def stock_totals(spark, books_dir) -> DataFrame:
    """Number of distinct stock items and the total quantity received."""
    return op.stock_totals(_books(spark, books_dir).stock)


def stock_valuation(spark, books_dir, as_of=d.BALANCE_AS_OF) -> DataFrame:
    """Inventory at cost on a date, per item and in total."""
    return op.stock_valuation(_books(spark, books_dir).stock_items, as_of)


def target_bands(spark, books_dir) -> DataFrame:
    """Staff sales targets banded by the achievement percentage typed in."""
    return op.target_bands(_books(spark, books_dir).employee_targets)


def budget_listing(spark, books_dir) -> DataFrame:
    """Budget lines by year, account and version."""
    return op.budget_listing(_books(spark, books_dir).budget)


def return_amendments(spark, books_dir) -> DataFrame:
    """Invoices changed or deleted after their GST return was filed, with filed and current figures."""
    return history.return_amendments(_books(spark, books_dir))
