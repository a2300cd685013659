"""Financial statements and registers.

Every statement is one pass over each table it needs: each table is filtered
at its scan, projected to a few tagged amount columns, unioned, and reduced by
one aggregate (partial per task, final on a handful of rows). No statement
joins fact tables, so none of them shuffles fact rows.

Conventions kept from the books' own reports:

* A credit document is posted in full when it is entered and again as it is
  paid, so ledger totals and the cash line count credit sales twice.
* Receivables and payables count only Pending billed documents at face value;
  :func:`credit_sales` and :func:`credit_purchases` give true balances.
* The income statement leaves non-billed purchases out (they count in the
  summary and in retained earnings); ``include_non_billed_purchases`` adds them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import as_gross, gross, money, round_money, sum0
from bahi.functions.periods import Period, day_of, in_period, month_key, to_date, up_to
from bahi.functions.text import eq_ci, fold_spellings
from bahi.schemas import MONEY

EXACT = T.DecimalType(38, 6)
EPOCH = dt.date(1970, 1, 1)


def _exact(c: Column) -> Column:
    return c.cast(EXACT)


def _date_span(tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row: the smallest and largest business date over several tables.

    Each per-table aggregate reads only the date column of its table (a partial
    aggregate per task); mapping a date to its month or year close is monotonic,
    so the span of the keys follows from the span of the dates.
    """
    out = None
    for df, c in tables:
        one = df.agg(F.min(c).cast(T.TimestampNTZType()).alias("lo"),
                     F.max(c).cast(T.TimestampNTZType()).alias("hi"))
        out = one if out is None else out.unionByName(one)
    return out.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def _stack(df: DataFrame, rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """Turn columns of a frame into rows: each spec is (label..., amount column)."""
    structs = []
    for order, spec in enumerate(rows):
        *labels, amount = spec
        fields = [F.lit(v).alias(n) for v, n in zip(labels, names)]
        structs.append(F.struct(*fields, F.col(amount).alias("amount"),
                                F.lit(order).alias("__order")))
    keep = [c for c in df.columns if c.startswith("__key")]
    return df.select(*keep, F.inline(F.array(*structs)))


# ---------------------------------------------------------------- R1, R3: one-row figures

def _figure_arms(books, keep: callable, ledger: bool = False) -> DataFrame:
    """Tagged union of every amount the summary figures add up.

    Columns rev, exp, pur, sal, ar, ap (and cash with ``ledger``), each NULL
    outside its own table; ``keep(table, date_column)`` filters each table.
    """
    names = ["rev", "exp", "pur", "sal", "ar", "ap"] + (["cash"] if ledger else [])

    def arm(df: DataFrame, date_col: str, **values: Column) -> DataFrame:
        df = df.filter(keep(df, date_col))
        cols = [_exact(values[n]).alias(n) if n in values else F.lit(None).cast(EXACT).alias(n)
                for n in names]
        return df.select(*cols)

    bills, nbs = books.bills, books.non_billed_sales
    bp, pu = books.billed_purchases, books.purchases
    ex, sa = books.expenses, books.salary
    bp_gross = gross(F.col("amount"), F.col("gst_percentage"))
    pending = eq_ci("payment_status", "Pending")
    arms = [
        arm(bills, "date", rev=F.col("total_amount"),
            ar=F.when(pending, F.col("total_amount"))),
        arm(nbs, "date", rev=F.col("amount")),
        arm(bp, "date", pur=bp_gross,
            ap=F.when(eq_ci("payment_type", "Credit") & pending, bp_gross)),
        arm(pu, "date", pur=F.col("amount")),
        arm(ex, "date", exp=F.col("amount")),
        arm(sa, "date", sal=F.col("amount")),
    ]
    if ledger:
        le = books.ledger_entries
        signed = (F.when(eq_ci("transaction_type", "credit"), F.col("amount"))
                  .when(eq_ci("transaction_type", "debit"), -F.col("amount")))
        arms.append(arm(le, "date", cash=signed))
    out = arms[0]
    for a in arms[1:]:
        out = out.unionByName(a)
    return out


def _figures(arms: DataFrame, by: list[str] | None = None) -> DataFrame:
    cols = [c for c in arms.columns if c in ("rev", "exp", "pur", "sal", "ar", "ap", "cash")]
    aggs = [sum0(c).cast(EXACT).alias(c) for c in cols]
    grouped = arms.groupBy(*by) if by else arms
    out = grouped.agg(*aggs)
    return out.withColumn("profit", F.col("rev") - F.col("exp") - F.col("pur") - F.col("sal"))


def financial_summary(books, start, end, whole_end_day: bool = False) -> DataFrame:
    """One row: revenue, expenses, purchases, salary, net profit, receivables, payables.

    Revenue is bill totals plus non-billed sales; purchases are billed gross plus
    non-billed amounts. Receivables and payables count Pending documents of the
    period at face value. Each figure is summed exactly and rounded half-up.
    """
    arms = _figure_arms(books, lambda df, c: in_period(df, c, start, end, whole_end_day))
    f = _figures(arms)
    return f.select(
        round_money("rev").alias("total_revenue"),
        round_money("exp").alias("total_expenses"),
        round_money("pur").alias("total_purchases"),
        round_money("sal").alias("total_salary"),
        round_money("profit").alias("net_profit"),
        round_money("ar").alias("accounts_receivable"),
        round_money("ap").alias("accounts_payable"),
    )


_BALANCE_ROWS = [
    ("Current Assets", "Cash and Bank Balances", "cash"),
    ("Current Assets", "Accounts Receivable", "ar"),
    ("Current Assets", "Inventory", "inventory"),
    ("Current Liabilities", "Accounts Payable", "ap"),
    ("Equity", "Retained Earnings", "profit"),
    ("Total", "Total Assets", "total_assets"),
    ("Total", "Total Liabilities", "ap"),
    ("Total", "Total Equity", "profit"),
    ("Total", "Total Liabilities and Equity", "total_le"),
]


def _balance_rows(f: DataFrame, inventory: Column | None = None) -> DataFrame:
    f = f.withColumn("inventory", inventory if inventory is not None else F.lit(0).cast(EXACT))
    f = (f.withColumn("total_assets", F.col("cash") + F.col("ar") + F.col("inventory"))
          .withColumn("total_le", F.col("ap") + F.col("profit")))
    rows = _stack(f, _BALANCE_ROWS, ("section", "category"))
    return rows


def balance_sheet(books, as_of, whole_end_day: bool = False) -> DataFrame:
    """Balance sheet as of a date; it need not balance.

    Cash is ledger credits less debits (so credit documents count twice, see the
    module notes). Retained earnings are all-time profit up to ``as_of``.
    Inventory is 0: no stock valuation is part of the books.
    """
    arms = _figure_arms(books, lambda df, c: up_to(df, c, as_of, whole_end_day), ledger=True)
    rows = _balance_rows(_figures(arms))
    return (rows.orderBy("__order")
            .select("section", "category", round_money("amount").alias("amount")))


def _close_of(eff_day: Column, fy_start_month: int = 4) -> Column:
    """The financial-year close (day before the FY start) on or after ``eff_day``."""
    shifted = F.add_months(eff_day, -(fy_start_month - 1))
    return F.date_sub(F.make_date(F.year(shifted) + 1, F.lit(fy_start_month), F.lit(1)), 1)


def balance_sheet_by_year(books, first_close=None, last_close=None,
                          fy_start_month: int = 4) -> DataFrame:
    """Balance sheet at every financial-year close in the books, in one pass.

    Each row is bucketed by the first close it counts toward (a timestamp after
    midnight counts from the next day), summed per close, and the per-close sums
    are accumulated over the closes. Without bounds, the closes run from that of
    the earliest business date to the last close on or before the latest one.
    """
    def eff(df: DataFrame, c: str) -> Column:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.TimestampNTZType, T.TimestampType)):
            day = F.to_date(col)
            return F.when(col == day.cast(T.TimestampNTZType()), day).otherwise(F.date_add(day, 1))
        return col

    # Add the close key to every arm before the union: the arms filter nothing.
    names = ["rev", "exp", "pur", "sal", "ar", "ap", "cash"]

    def arm(df, date_col, **values):
        cols = [_exact(values[n]).alias(n) if n in values else F.lit(None).cast(EXACT).alias(n)
                for n in names]
        return df.select(eff(df, date_col).alias("__eff"),
                         F.col(date_col).cast("date").alias("__day"), *cols)

    bills, nbs = books.bills, books.non_billed_sales
    bp, pu, ex, sa, le = (books.billed_purchases, books.purchases, books.expenses,
                          books.salary, books.ledger_entries)
    bp_gross = gross(F.col("amount"), F.col("gst_percentage"))
    pending = eq_ci("payment_status", "Pending")
    signed = (F.when(eq_ci("transaction_type", "credit"), F.col("amount"))
              .when(eq_ci("transaction_type", "debit"), -F.col("amount")))
    arms = [
        arm(bills, "date", rev=F.col("total_amount"), ar=F.when(pending, F.col("total_amount"))),
        arm(nbs, "date", rev=F.col("amount")),
        arm(bp, "date", pur=bp_gross, ap=F.when(eq_ci("payment_type", "Credit") & pending, bp_gross)),
        arm(pu, "date", pur=F.col("amount")),
        arm(ex, "date", exp=F.col("amount")),
        arm(sa, "date", sal=F.col("amount")),
        arm(le, "date", cash=signed),
    ]
    union = arms[0]
    for a in arms[1:]:
        union = union.unionByName(a)
    union = union.filter(F.col("__eff").isNotNull()).withColumn(
        "__key_close", _close_of(F.col("__eff"), fy_start_month))
    if first_close and last_close:
        span = books.spark.range(1).select(F.lit(None).cast(T.TimestampNTZType()).alias("lo"), F.lit(None).cast(T.TimestampNTZType()).alias("hi"))
    else:
        span = _date_span([(bills, "date"), (nbs, "date"), (bp, "date"), (pu, "date"), (ex, "date"),
                           (sa, "date"), (le, "date")])
    first_day = F.to_date("lo")
    first_eff = F.when(F.col("lo") == first_day.cast(T.TimestampNTZType()), first_day).otherwise(
        F.date_add(first_day, 1))
    hi_close = F.date_sub(F.make_date(F.year(F.add_months(F.to_date("hi"), -(fy_start_month - 1))),
                                      F.lit(fy_start_month), F.lit(1)), 1)
    lo = F.lit(to_date(first_close)) if first_close else _close_of(first_eff, fy_start_month)
    hi = F.lit(to_date(last_close)) if last_close else hi_close
    closes = span.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 YEAR"))).alias("__key_close"))
    bucket = F.col("__key_close")
    if first_close:
        # Rows before an explicit first close count toward it.
        bucket = F.greatest(bucket, F.lit(to_date(first_close)))
    sums = union.groupBy(bucket.alias("__key_close")).agg(*[F.sum(n).alias(n) for n in names])
    filled = closes.join(sums, "__key_close", "left")
    running = Window.orderBy("__key_close").rowsBetween(Window.unboundedPreceding, 0)
    acc = filled.select("__key_close", *[
        F.sum(F.coalesce(F.col(n), F.lit(0).cast(EXACT))).over(running).cast(EXACT).alias(n)
        for n in names])
    acc = acc.withColumn("profit", F.col("rev") - F.col("exp") - F.col("pur") - F.col("sal"))
    rows = _balance_rows(acc)
    return (rows.orderBy("__key_close", "__order")
            .select(F.col("__key_close").alias("as_of"), "section", "category",
                    round_money("amount").alias("amount")))


# ---------------------------------------------------------------- R2: income statement

_FIXED_LINES = [("Revenue", "Billed Sales", "billed"), ("Revenue", "Non-Billed Sales", "non_billed"),
                ("Expenses", "Salary", "salary"), ("Expenses", "Purchases", "purchases")]


def _fixed_arms(books, keep, include_non_billed_purchases: bool, key: Callable[[DataFrame, str], Column] | None = None) -> DataFrame:
    """The amounts of the fixed lines, with the column that ``key`` gives for a table and its date column."""
    def arm(df, date_col, line, amount):
        df = df.filter(keep(df, date_col))
        cols = [F.lit(line).alias("line"), _exact(amount).alias("amt")]
        if key:
            cols.insert(0, key(df, date_col))
        return df.select(*cols)

    bills, nbs, sa, bp = books.bills, books.non_billed_sales, books.salary, books.billed_purchases
    arms = [arm(bills, "date", "billed", F.col("total_amount")),
            arm(nbs, "date", "non_billed", F.col("amount")),
            arm(sa, "date", "salary", F.col("amount")),
            arm(bp, "date", "purchases", gross(F.col("amount"), F.col("gst_percentage")))]
    if include_non_billed_purchases:
        pu = books.purchases
        arms.append(arm(pu, "date", "purchases", F.col("amount")))
    out = arms[0]
    for a in arms[1:]:
        out = out.unionByName(a)
    return out


def _fixed_sums(arms: DataFrame, by: list[str]) -> DataFrame:
    aggs = [sum0(F.when(F.col("line") == tag, F.col("amt"))).cast(EXACT).alias(tag)
            for _, _, tag in _FIXED_LINES]
    return (arms.groupBy(*by) if by else arms).agg(*aggs)


def _statement_lines(fixed: DataFrame, cats: DataFrame, by: list[str], with_totals: bool = True) -> DataFrame:
    """Fixed lines, category lines and (if asked) the three totals, as (keys..., line_type, category, amount)."""
    fixed_rows = _stack(fixed, [(t, c, tag) for t, c, tag in _FIXED_LINES], ("line_type", "category"))
    fixed_rows = fixed_rows.withColumn("__order", F.when(F.col("__order") < 2, F.col("__order"))
                                       .otherwise(F.col("__order") + 100))
    cat_rows = cats.select(*by, F.lit("Expenses").alias("line_type"), "category",
                           F.coalesce(F.col("amount"), F.lit(0)).cast(EXACT).alias("amount"),
                           F.lit(50).alias("__order"))
    lines = fixed_rows.unionByName(cat_rows)
    if not with_totals:
        return lines
    totals = (lines.groupBy(*by) if by else lines).agg(
        sum0(F.when(F.col("line_type") == "Revenue", F.col("amount"))).cast(EXACT).alias("rev"),
        sum0(F.when(F.col("line_type") == "Expenses", F.col("amount"))).cast(EXACT).alias("exp"))
    totals = totals.withColumn("net", F.col("rev") - F.col("exp"))
    total_rows = _stack(totals, [("Total", "Total Revenue", "rev"), ("Total", "Total Expenses", "exp"),
                                 ("Total", "Net Income", "net")], ("line_type", "category"))
    total_rows = total_rows.withColumn("__order", F.col("__order") + 200)
    return lines.unionByName(total_rows)


def income_statement(books, start, end, whole_end_day: bool = False,
                     include_non_billed_purchases: bool = False, with_totals: bool = True) -> DataFrame:
    """(line_type, category, amount) for a period.

    Revenue: Billed Sales, Non-Billed Sales. Expenses: one line per expense
    category (spellings equal ignoring case and accents merged), Salary, and
    Purchases at billed gross. Total: Total Revenue, Total Expenses, Net Income (``with_totals``).
    Fixed lines appear at 0; amounts are summed exactly, then rounded half-up.
    """
    def keep(df, c):
        return in_period(df, c, start, end, whole_end_day)

    fixed = _fixed_sums(_fixed_arms(books, keep, include_non_billed_purchases), [])
    ex = books.expenses
    spelled = (ex.filter(keep(ex, "date")).groupBy("category")
               .agg(F.sum("amount").cast(EXACT).alias("amount")))
    cats = fold_spellings(spelled, "category", sums=("amount",))
    lines = _statement_lines(fixed, cats, [], with_totals)
    return (lines.orderBy("__order", "category")
            .select("line_type", "category", round_money("amount").alias("amount")))


def income_statement_by_month(books, include_non_billed_purchases: bool = False) -> DataFrame:
    """Income statement lines for every calendar month of the books, in one pass.

    Rows count by calendar day (a timestamp falls in the month of its day). The
    months run from the earliest to the latest business date of the five
    tables; every month has the fixed lines, at 0 when it is empty.
    """
    def keep(df, c):
        return F.col(c).isNotNull()

    arms = _fixed_arms(books, keep, include_non_billed_purchases,
                       lambda df, c: month_key(day_of(df, c)).alias("__key_month"))
    ex = books.expenses
    ex_m = ex.filter(F.col("date").isNotNull()).select(
        month_key(F.to_date("date")).alias("__key_month"), "category", "amount")
    span = _date_span([(books.bills, "date"), (books.non_billed_sales, "date"),
                       (books.billed_purchases, "date"), (ex, "date"), (books.salary, "date")])
    spine = span.select(F.explode(F.sequence(
        F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("m")).select(month_key(F.col("m")).alias("__key_month"))
    fixed = spine.join(_fixed_sums(arms, ["__key_month"]), "__key_month", "left").select(
        "__key_month", *[F.coalesce(F.col(tag), F.lit(0).cast(EXACT)).alias(tag)
                         for _, _, tag in _FIXED_LINES])
    spelled = ex_m.groupBy("__key_month", "category").agg(F.sum("amount").cast(EXACT).alias("amount"))
    cats = fold_spellings(spelled, "category", by=("__key_month",), sums=("amount",))
    lines = _statement_lines(fixed, cats, ["__key_month"])
    return (lines.orderBy("__key_month", "__order", "category")
            .select(F.col("__key_month").alias("month"), "line_type", "category",
                    round_money("amount").alias("amount")))


def _moment(df: DataFrame, column: str) -> Column:
    """Half days since 1970: an even number for a date or midnight, the next odd one for a later time of that day."""
    day = 2 * F.unix_date(F.to_date(column))
    if isinstance(df.schema[column].dataType, T.DateType):
        return day
    return day + (F.col(column) > F.to_date(column).cast(T.TimestampNTZType())).cast("int")


def period_comparison(books, periods: dict[str, Period], include_non_billed_purchases: bool = False) -> DataFrame:
    """The lines of :func:`income_statement`, without totals, for several named periods that may overlap.

    The periods' bounds cut time into spans. The books are read once and summed per span; the few
    sums then count in each period that holds their span.
    """
    spark = books.spark
    bounds = {name: (2 * (start - EPOCH).days, 2 * (end - EPOCH).days) for name, (start, end) in periods.items()}
    cuts = sorted({first for first, _ in bounds.values()} | {last + 1 for _, last in bounds.values()})
    numbers = {name: number for number, name in enumerate(periods)}
    names = spark.createDataFrame([(numbers[n], n, *periods[n]) for n in periods], "__key_period int, period_name string, period_start date, period_end date")
    holds = spark.createDataFrame([(span, numbers[name]) for name, (first, last) in bounds.items() for span, cut in enumerate(cuts, 1) if first <= cut <= last],
                                  "__key_span int, __key_period int")
    first_day, last_day = min(start for start, _ in periods.values()), max(end for _, end in periods.values())

    def keep(df, c):
        return in_period(df, c, first_day, last_day)

    def span(df, c):
        return sum(((_moment(df, c) >= cut).cast("int") for cut in cuts), F.lit(0)).alias("__key_span")

    ex = books.expenses
    tags = [tag for _, _, tag in _FIXED_LINES]
    sums = _fixed_sums(_fixed_arms(books, keep, include_non_billed_purchases, span), ["__key_span"])
    fixed = names.select("__key_period").join(sums.join(holds, "__key_span"), "__key_period", "left").groupBy("__key_period").agg(
        *[sum0(tag).cast(EXACT).alias(tag) for tag in tags])
    spelled = ex.filter(keep(ex, "date")).groupBy(span(ex, "date"), "category").agg(F.sum("amount").cast(EXACT).alias("amount"))
    spelled = spelled.join(holds, "__key_span").groupBy("__key_period", "category").agg(F.sum("amount").cast(EXACT).alias("amount"))
    cats = fold_spellings(spelled, "category", by=("__key_period",), sums=("amount",))
    lines = _statement_lines(fixed, cats, ["__key_period"], with_totals=False)
    return (lines.join(F.broadcast(names), "__key_period").orderBy("__key_period", "__order", "category")
            .select("period_name", "period_start", "period_end", "line_type", "category", round_money("amount").alias("amount")))


def budget_variance(books, fy_start_month: int = 4) -> DataFrame:
    """Results of every financial year against its budget and forecast, per account.

    Accounts are the lines of the income statement (timestamps count by whole day) and whatever else
    was budgeted; names equal ignoring case and accents are one account under their smallest
    spelling. Both sides are stacked and added up, so an account may lack either. Budget lines of
    version Actual are left out, since the books give the results.
    """
    def year(day: Column) -> Column:
        return F.year(F.add_months(day, 1 - fy_start_month)).alias("__key_year")

    def keep(df, c):
        return F.col(c).isNotNull()

    ex = books.expenses
    fixed = _fixed_sums(_fixed_arms(books, keep, False, lambda df, c: year(day_of(df, c))), ["__key_year"])
    spelled = ex.filter(keep(ex, "date")).groupBy(year(F.to_date("date")), "category").agg(F.sum("amount").cast(EXACT).alias("amount"))
    cats = fold_spellings(spelled, "category", by=("__key_year",), sums=("amount",))
    results = _statement_lines(fixed, cats, ["__key_year"], with_totals=False).select(
        F.col("__key_year").alias("year"), F.col("category").alias("account"), round_money("amount").alias("actual"))
    version = F.coalesce("version", F.lit("Budget"))
    plans = books.budget.where(eq_ci(version, "Budget") | eq_ci(version, "Forecast")).select(
        "year", F.col("account_name").alias("account"), F.when(eq_ci(version, "Budget"), F.col("amount")).alias("budgeted"),
        F.when(eq_ci(version, "Forecast"), F.col("amount")).alias("forecast"))
    # A year with expenses or plans only has the fixed lines too.
    years = plans.select("year").union(cats.select("__key_year")).distinct()
    fixed_names = F.explode(F.array(*[F.lit(name) for _, name, _ in _FIXED_LINES])).alias("account")
    rows = results.unionByName(plans, allowMissingColumns=True).unionByName(years.select("year", fixed_names), allowMissingColumns=True)
    figures = ("actual", "budgeted", "forecast")
    spelled = rows.groupBy("year", "account").agg(*[F.sum(c).alias(c) for c in figures])
    out = fold_spellings(spelled, "account", by=("year",), sums=figures)
    actual, budgeted, forecast = (money(F.coalesce(c, F.lit(0))) for c in figures)
    return out.select("year", "account", actual.alias("actual"), budgeted.alias("budgeted"), forecast.alias("forecast"),
                      money(actual - budgeted).alias("variance")).orderBy("year", "account")


# ---------------------------------------------------------------- R4 to R9: registers

def cash_flow(ledger: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """Ledger movements of a period in date order; there is no running balance."""
    return (ledger.filter(in_period(ledger, "date", start, end, whole_end_day))
            .select("id", "date", "amount", "transaction_type", "description", "reference_type")
            .orderBy("date", "id"))


def sales_register(books, start, end, whole_end_day: bool = False) -> DataFrame:
    """Bills and non-billed sales of a period; every non-billed sale shows Paid."""
    bills, nbs = books.bills, books.non_billed_sales
    billed = bills.filter(in_period(bills, "date", start, end, whole_end_day)).select(
        F.lit("Billed").alias("sale_type"), "id", "date", "customer_name",
        F.col("total_amount").alias("amount"), F.col("payment_status").alias("status"))
    other = nbs.filter(in_period(nbs, "date", start, end)).select(
        F.lit("Non-Billed").alias("sale_type"), "id",
        F.col("date").cast(T.TimestampNTZType()).alias("date"), "customer_name",
        "amount", F.lit("Paid").alias("status"))
    return billed.unionByName(other).orderBy("date", "sale_type", "id")


def expense_register(expenses: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    return (expenses.filter(in_period(expenses, "date", start, end, whole_end_day))
            .select("id", "date", "expense_name", "amount", "category").orderBy("date", "id"))


def salary_register(salary: DataFrame, start, end) -> DataFrame:
    return (salary.filter(in_period(salary, "date", start, end))
            .select("id", "date", "employee_name", "amount").orderBy("date", "id"))


def receivables(bills: DataFrame) -> DataFrame:
    """Pending bills at full total, oldest first; part-payments are not subtracted."""
    return (bills.filter(eq_ci("payment_status", "Pending"))
            .select("id", "date", "customer_name", F.col("total_amount").alias("amount"))
            .orderBy(F.col("date").asc_nulls_first(), "id"))


def payables(billed_purchases: DataFrame) -> DataFrame:
    """Credit, Pending billed purchases at exact gross, oldest first."""
    bp = billed_purchases
    return (bp.filter(eq_ci("payment_type", "Credit") & eq_ci("payment_status", "Pending"))
            .select("id", "date", "vendor_name",
                    as_gross(gross(F.col("amount"), F.col("gst_percentage"))).alias("amount"))
            .orderBy(F.col("date").asc_nulls_first(), "id"))


# ---------------------------------------------------------------- R10 to R12: credit lists

def credit_sales(books) -> DataFrame:
    """Credit sales of both sales tables with true outstanding balances, newest first."""
    bills, nbs = books.bills, books.non_billed_sales

    def side(df, tag, amount, date):
        df = df.filter(eq_ci("payment_type", "Credit"))
        paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
        return df.select(F.lit(tag).alias("sale_type"), "id", "customer_name", date.alias("date"),
                         money(amount).alias("amount"), money(paid).alias("paid_amount"),
                         money(amount - paid).alias("balance"), "payment_status")

    out = side(bills, "bill", F.coalesce("total_amount", "basic_amount"), F.col("date")).unionByName(
        side(nbs, "non_billed", F.col("amount"), F.col("date").cast(T.TimestampNTZType())))
    return out.orderBy(F.col("date").desc_nulls_last(), "sale_type", F.col("id").desc())


def credit_sales_summary(books) -> DataFrame:
    cs = credit_sales(books)
    return cs.agg(F.count(F.lit(1)).alias("credit_sales_count"),
                  money(sum0("balance")).alias("total_outstanding"))


def credit_purchases(books) -> DataFrame:
    """Credit purchases of both purchase tables at pre-tax amounts, newest first."""
    bp, pu = books.billed_purchases, books.purchases

    def side(df, tag, details):
        df = df.filter(eq_ci("payment_type", "Credit"))
        paid = F.coalesce(F.col("paid_amount"), F.lit(0).cast(MONEY))
        return df.select(F.lit(tag).alias("purchase_type"), "id", "vendor_name", "quantity",
                         F.col(details).alias("details"), "date", "amount",
                         money(paid).alias("paid_amount"),
                         money(F.col("amount") - paid).alias("balance"), "payment_status")

    out = side(bp, "billed_purchase", "description").unionByName(side(pu, "purchase", "item_details"))
    return out.orderBy(F.col("date").desc_nulls_last(), "purchase_type", F.col("id").desc())


def party_balances(books) -> DataFrame:
    """Outstanding credit balance per customer and per vendor.

    Parties equal ignoring case and accents are merged under their smallest
    spelling. Overpaid documents lower the balance, so it can be negative.
    """
    sales = credit_sales(books).select(F.lit("receivable").alias("side"),
                                       F.col("customer_name").alias("party"), "balance")
    buys = credit_purchases(books).select(F.lit("payable").alias("side"),
                                          F.col("vendor_name").alias("party"), "balance")
    rows = sales.unionByName(buys)
    spelled = rows.groupBy("side", "party").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count(F.when(F.col("balance") > 0, 1)).alias("open_count"),
        F.sum("balance").alias("outstanding"))
    out = fold_spellings(spelled, "party", by=("side",),
                         sums=("document_count", "open_count", "outstanding"))
    return out.select("side", "party", F.col("document_count").cast("bigint"),
                      F.col("open_count").cast("bigint"),
                      money(F.coalesce("outstanding", F.lit(0))).alias("outstanding")) \
        .orderBy("side", F.col("outstanding").desc(), "party")


AGE_BUCKETS = (("d0_30", 0, 30), ("d31_60", 31, 60), ("d61_90", 61, 90), ("over_90", 91, None))


def receivables_ageing(books, as_of) -> DataFrame:
    """Open credit-sale balances per customer by age on ``as_of``: 0-30, 31-60, 61-90
    and over 90 days since the sale date. Sales dated after ``as_of`` are left out;
    customers equal ignoring case and accents are merged under their smallest spelling."""
    return _ageing(credit_sales(books).withColumnRenamed("customer_name", "__party"), as_of)


def payables_ageing(books, as_of) -> DataFrame:
    """Open credit-purchase balances (pre-tax) per vendor by age on ``as_of``, as
    :func:`receivables_ageing` does for customers."""
    return _ageing(credit_purchases(books).withColumnRenamed("vendor_name", "__party"), as_of)


def _ageing(rows: DataFrame, as_of) -> DataFrame:
    day = F.lit(to_date(as_of))
    open_sales = rows.filter((F.col("balance") > 0) & (F.to_date("date") <= day))
    age = F.datediff(day, F.to_date("date"))
    cols = []
    for name, lo, hi in AGE_BUCKETS:
        inside = age >= lo if hi is None else (age >= lo) & (age <= hi)
        cols.append(F.sum(F.when(inside, F.col("balance"))).alias(name))
    spelled = open_sales.groupBy(F.col("__party").alias("party")).agg(
        F.count(F.lit(1)).alias("open_documents"), *cols, F.sum("balance").alias("outstanding"))
    names = [n for n, _, _ in AGE_BUCKETS]
    out = fold_spellings(spelled, "party", sums=("open_documents", *names, "outstanding"))
    return out.select("party", F.col("open_documents").cast("bigint"),
                      *[money(F.coalesce(n, F.lit(0))).alias(n) for n in names],
                      money("outstanding").alias("outstanding")).orderBy(F.col("outstanding").desc(), "party")


# ---------------------------------------------------------------- R13, R14: ledger

# Display label of each ledger reference type.
SOURCE_LABELS = {
    "purchase": "Purchase",
    "billed_purchase": "Billed Purchase",
    "non_billed_sale": "Non-billed Sale",
    "bill": "Bill",
    "bill_payment": "Bill Payment",
    "non_billed_payment": "Non-billed Sale Payment",
    "billed_purchase_payment": "Billed Purchase Payment",
    "purchase_payment": "Purchase Payment",
}


def source_label(ref_type: Column, ref_id: Column) -> Column:
    label = F.col("reference_type")
    for key, text in reversed(list(SOURCE_LABELS.items())):
        label = F.when(ref_type == key, F.lit(text)).otherwise(label)
    return F.when(ref_type.isNull() | ref_id.isNull(), F.lit("Manual Entry")).otherwise(
        F.concat(label, F.lit(" #"), ref_id.cast("string")))


def ledger_export(ledger: DataFrame) -> DataFrame:
    """The whole ledger newest first, with formatted times and a readable source label."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (ledger.select(
        "id", F.date_format("date", fmt).alias("date_time"), "description", "narration", "amount",
        "transaction_type", source_label(F.col("reference_type"), F.col("reference_id")).alias("source"),
        F.date_format("created_at", fmt).alias("created_at"), F.col("date").alias("__date"))
        .orderBy(F.col("__date").desc_nulls_last(), F.col("id").desc()).drop("__date"))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Total credits, total debits and balance over every ledger row."""
    credits = sum0(F.when(eq_ci("transaction_type", "credit"), F.col("amount")))
    debits = sum0(F.when(eq_ci("transaction_type", "debit"), F.col("amount")))
    out = ledger.agg(money(credits).alias("total_credits"), money(debits).alias("total_debits"))
    return out.withColumn("balance", money(F.col("total_credits") - F.col("total_debits")))
