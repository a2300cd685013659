"""Expenses, listings, salary slips, stock, staff targets and budget lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import money, sum0
from bahi.functions.numbering import number_rows, running_totals
from bahi.functions.periods import add_months, month_end, to_date, up_to
from bahi.functions.templates import render
from bahi.functions.text import fold_spellings
from bahi.schemas import BUDGET_VERSIONS, MONEY

# ---------------------------------------------------------------- E1 to E5: expenses


def _ts(d: dt.date) -> Column:
    return F.lit(d).cast(T.TimestampNTZType())


def expense_kpis(expenses: DataFrame, as_of) -> DataFrame:
    """This month, last month and the year so far, with the month-on-month change.

    A month runs from its first day to its last day at 00:00:00. The year so
    far has no upper bound. The change is half-even rounded, and 0 unless the
    previous month is above 0.
    """
    today = to_date(as_of)
    this_start = today.replace(day=1)
    prev_start = add_months(today, -1)
    c = F.col("date")
    cur = sum0(F.when((c >= _ts(this_start)) & (c <= _ts(month_end(this_start))), F.col("amount")))
    prev = sum0(F.when((c >= _ts(prev_start)) & (c <= _ts(month_end(prev_start))), F.col("amount")))
    ytd = sum0(F.when(c >= _ts(dt.date(today.year, 1, 1)), F.col("amount")))
    f = expenses.agg(money(cur).alias("current_month"), money(prev).alias("previous_month"),
                     money(ytd).alias("year_to_date"))
    change = F.when(F.col("previous_month") > 0, money(F.bround(
        (F.col("current_month") - F.col("previous_month")) / F.col("previous_month") * 100, 2))) \
        .otherwise(F.lit(0).cast(MONEY))
    f = f.withColumn("change_pct", change)
    direction = (F.when(F.col("change_pct") > 0, F.lit("increase"))
                 .when(F.col("change_pct") < 0, F.lit("decrease")).otherwise(F.lit("no change")))
    return f.withColumn("direction", direction)


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    """All-time total per category (spellings equal ignoring case and accents merged), largest first."""
    spelled = expenses.groupBy("category").agg(sum0("amount").alias("total"))
    out = fold_spellings(spelled, "category", sums=("total",))
    return out.select("category", money("total").alias("total")).orderBy(F.col("total").desc(), "category")


def expense_categories(expenses: DataFrame) -> DataFrame:
    """Distinct categories, one per spelling group, ascending."""
    spelled = expenses.select("category").distinct()
    return fold_spellings(spelled, "category").orderBy(F.col("category").asc_nulls_first())


def search_expenses(expenses: DataFrame, text: str = "", category: str = "", window: str = "",
                    as_of=None, keep: list[str] | None = None) -> DataFrame:
    """Expenses whose name contains ``text`` (ignoring case), in ``category`` (exactly),
    dated in ``window`` (this-month, last-month or this-year of ``as_of``, whole days).

    Empty ``text``, ``category`` or ``window`` means no filter on it. ``keep`` adds columns.
    """
    cond = F.lit(True)
    if text:
        cond = cond & F.lower(F.col("expense_name")).contains(text.lower())
    if category:
        cond = cond & (F.col("category") == F.lit(category))
    if window:
        today = to_date(as_of)
        if window == "this-month":
            lo, hi = today.replace(day=1), month_end(today)
        elif window == "last-month":
            lo = add_months(today, -1)
            hi = month_end(lo)
        elif window == "this-year":
            lo, hi = dt.date(today.year, 1, 1), dt.date(today.year, 12, 31)
        else:
            raise ValueError(f"unknown window {window!r}")
        cond = cond & (F.col("date") >= _ts(lo)) & (F.col("date") < _ts(hi + dt.timedelta(days=1)))
    return (expenses.filter(cond).select("id", "date", "expense_name", "category", "amount", *(keep or []))
            .orderBy(F.col("date").desc_nulls_last(), F.col("id").desc()))


def paginate(rows: DataFrame, order: list[Column], page: int, size: int = 10) -> DataFrame:
    """One page of ``rows`` in ``order``, with its positions and the page count."""
    total = rows.agg(F.count(F.lit(1))).scalar()
    # Each task keeps its first page x size rows, so only those are sorted together and numbered.
    first = rows.orderBy(*order).limit(page * size)
    return (first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .filter(F.col("position") > (page - 1) * size)
            .withColumn("page_count", F.ceil(total / F.lit(size)).cast("bigint")).orderBy("position"))


def expense_list_order() -> list[Column]:
    """The expense list's order: newest first, NULL dates last, then id descending."""
    return [F.col("date").desc_nulls_last(), F.col("id").desc()]


def paginate_expenses(expenses: DataFrame, page: int, size: int, **search) -> DataFrame:
    """(id, position, page_count) of one page of the expense search, newest first.

    With no matching rows the page is empty (and the page count 0).
    """
    found = search_expenses(expenses, **search)
    page_rows = paginate(found.select("id", "date"), expense_list_order(), page, size)
    return page_rows.select("id", "position", "page_count")


# ---------------------------------------------------------------- E9, E10: listings

# Business date column of each table in its default list order (newest first).
LISTING_DATE = {"bills": "date", "non_billed_sales": "date", "billed_purchases": "date",
                "purchases": "date", "ledger_entries": "date", "expenses": "date", "salary": "date"}


# Tables listed by another column (newest first), or by id alone (None).
LISTING_OTHER = {"stock": None, "employees": None, "employee_targets": "created_at"}


def default_listing(table: DataFrame, date_col: str | None = "date") -> DataFrame:
    """Every row with its list position: ``date_col`` descending (NULL last), then id descending.

    With no date column (stock, staff) rows are listed by id descending and
    ``listed_at`` is NULL.
    """
    listed = (F.col(date_col).cast(T.TimestampNTZType()) if date_col
              else F.lit(None).cast(T.TimestampNTZType()))
    rows = table.select("id", listed.alias("listed_at"))
    out = number_rows(rows, [F.col("listed_at").desc_nulls_last(), F.col("id").desc()])
    return out.orderBy("position")


def default_listings(books) -> DataFrame:
    """Every row of the dated tables with its position in its table's list: newest first, undated last, then id descending.

    All tables are numbered together, table after table.
    """
    rows = None
    for name, date_col in LISTING_DATE.items():
        listed = books.table(name).select(F.lit(name).alias("table_name"), "id", F.col(date_col).cast(T.TimestampNTZType()).alias("listed_at"))
        rows = listed if rows is None else rows.unionByName(listed)
    return running_totals(rows, [F.col("listed_at").desc_nulls_last(), F.col("id").desc()], by=("table_name",), position="position")


def latest_sales(books, k: int = 5) -> DataFrame:
    """The ``k`` highest ids of each sales table, with payment type and status."""
    def top(df, kind):
        return (df.select(F.lit(kind).alias("kind"), "id", "payment_type", "payment_status")
                .orderBy(F.col("id").desc()).limit(k))
    return top(books.bills, "bill").unionByName(top(books.non_billed_sales, "non_billed_sale"))


# ---------------------------------------------------------------- salary slips

# The four lines of a salary slip, and its file stem.
SLIP_LINES = ["Salary Slip - {business}", "Employee: {employee}", "Amount: Rs. {amount}", "Date: {date}"]
SLIP_STEM = "salary_slip_{id}"


def salary_slips(salary: DataFrame, business_name: str) -> DataFrame:
    """One four-line text slip per salary row, with its file stem."""
    fields = {"business": F.lit(business_name), "employee": F.col("employee_name"),
              "amount": F.col("amount").cast("decimal(18,2)"),
              "date": F.date_format("date", "yyyy-MM-dd"), "id": F.col("id")}
    slip = render("\n".join(SLIP_LINES), **fields)
    return salary.select("id", render(SLIP_STEM, **fields).alias("file_stem"), slip.alias("slip_text"))


# ---------------------------------------------------------------- stock, targets, budget

def stock_summary(stock: DataFrame) -> DataFrame:
    """Received quantity per item name (names equal ignoring case and accents merged), largest first."""
    spelled = stock.groupBy("item_name").agg(F.sum("quantity").alias("total_quantity"))
    out = fold_spellings(spelled, "item_name", sums=("total_quantity",))
    return out.select("item_name", F.col("total_quantity").cast("bigint")) \
        .orderBy(F.col("total_quantity").desc_nulls_last(), "item_name")


def stock_totals(stock: DataFrame) -> DataFrame:
    """Distinct item names (by the same folding) and total quantity (NULL when empty)."""
    spelled = stock.groupBy("item_name").agg(F.sum("quantity").alias("q"))
    items = fold_spellings(spelled, "item_name", sums=("q",))
    return items.agg(F.count("item_name").alias("distinct_items"),
                     F.sum("q").cast("bigint").alias("total_quantity"))


def stock_valuation(stock_items: DataFrame, as_of) -> DataFrame:
    """Quantity and cost of each item held on ``as_of``, and of all items together (line ``total``).

    Lots without a date are left out. A missing quantity adds nothing, a missing rate no value;
    names equal ignoring case and accents are one item, outer spaces make another.
    """
    lots = stock_items.where(up_to(stock_items, "date_added", as_of))
    spelled = lots.groupBy("item_name").agg(F.sum("quantity").alias("quantity"),
                                            F.sum((F.col("quantity") * F.col("rate")).cast("decimal(38,2)")).cast("decimal(38,2)").alias("value"))
    items = fold_spellings(spelled, "item_name", sums=("quantity", "value"))
    total = items.agg(F.sum("quantity").alias("quantity"), F.sum("value").alias("value"))
    lines = items.select(F.lit("item").alias("line"), "item_name", "quantity", "value").unionByName(
        total.select(F.lit("total").alias("line"), F.lit(None).cast("string").alias("item_name"), "quantity", "value"))
    return lines.select("line", "item_name", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("value")).orderBy("line", "item_name")


def target_bands(targets: DataFrame) -> DataFrame:
    """Band each staff target: success at 75% or more, warning at 50% or more, else danger."""
    pct = F.col("percentage_achieved")
    band = F.when(pct >= 75, F.lit("success")).when(pct >= 50, F.lit("warning")).otherwise(F.lit("danger"))
    return targets.select("id", "name", "percentage_achieved", band.alias("band"))


def budget_listing(budget: DataFrame) -> DataFrame:
    """Budget lines by year, account and version (declared order Actual, Budget, Forecast; Budget if none is given)."""
    budget = budget.withColumn("version", F.coalesce("version", F.lit("Budget")))
    pos = F.array_position(F.array(*[F.lit(v) for v in BUDGET_VERSIONS]), F.col("version"))
    return budget.orderBy("year", "account_name", F.when(pos > 0, pos).otherwise(F.lit(99)), "id")
