"""Tax analytics, GST returns and filings.

Two sources of tax figures exist side by side. The documents give GST
collected on bills and paid on billed purchases (:func:`gst_summary`); the tax
fact table ``tax_transactions`` gives collected, paid and adjustment rows per
rate and goods code. :func:`gst_reconciliation` compares them per month.

The tax fact can hold an import batch twice; copies share their id, so every
operator over it first keeps one row per id. ``Adjustment`` rows add to
neither collected nor paid, but they count where rows are counted. The rate
table is a small fixed dimension, so joins to it are planned as broadcast
joins by Spark's size estimate, with a sort-merge join beyond the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bahi.functions.money import as_gross, gross, money, pct_of, round_money, sum0
from bahi.functions.numbering import number_rows
from bahi.functions.periods import (
    day_of, filing_period, fiscal_year_from, in_period, month_key, month_period, on_days, to_date)
from bahi.functions.text import eq_ci
from bahi.schemas import FILING_TYPES, MONEY, RATE, RATE_TYPES
from bahi.session import small_side


FACT_COLUMNS = ["id", "transaction_type", "reference_id", "reference_type", "tax_rate_id",
                "taxable_amount", "tax_amount", "hsn_code", "date"]


def distinct_facts(tax_transactions: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """One row per tax fact id.

    Copies of an import batch are identical in every column, so de-duplicating
    the projected columns keeps one row per id; the projection keeps the scan
    pruned and the de-duplication a hash aggregate with map-side combine.
    """
    return tax_transactions.select(*columns).distinct()

# Columns each query needs from the tax fact (de-duplication keeps only these).
_AMOUNTS = ["id", "transaction_type", "tax_amount"]
_LISTED = ["id", "transaction_type", "reference_type", "taxable_amount", "tax_amount", "date", "tax_rate_id"]
_BY_RATE = ["id", "transaction_type", "reference_id", "tax_rate_id", "tax_amount"]
_BY_MONTH = ["id", "transaction_type", "tax_amount", "date"]
_BY_CODE = ["id", "hsn_code", "tax_rate_id", "taxable_amount", "tax_amount"]
_RETURN = ["id", "transaction_type", "tax_rate_id", "taxable_amount", "tax_amount"]


def _collected(c: str = "tax_amount") -> Column:
    return F.when(eq_ci("transaction_type", "Collected"), F.col(c))


def _paid(c: str = "tax_amount") -> Column:
    return F.when(eq_ci("transaction_type", "Paid"), F.col(c))


def _rates(tax_rates: DataFrame) -> DataFrame:
    return tax_rates.select(F.col("id").alias("__rate_id"), F.col("name").alias("tax_name"),
                            F.col("rate").alias("tax_rate"))


# ---------------------------------------------------------------- T1, T2, T3

def gst_summary(books, start, end, whole_end_day: bool = False) -> DataFrame:
    """GST collected on bills, paid on billed purchases, and the net payable, from the documents."""
    bills, bp = books.bills, books.billed_purchases
    exact = "decimal(38,6)"
    arms = bills.filter(in_period(bills, "date", start, end, whole_end_day)).select(
        F.col("gst_amount").cast(exact).alias("c"), F.lit(None).cast(exact).alias("p")).unionByName(
        bp.filter(in_period(bp, "date", start, end)).select(
            F.lit(None).cast(exact).alias("c"),
            pct_of(F.col("amount"), F.col("gst_percentage")).cast(exact).alias("p")))
    f = arms.agg(sum0("c").alias("c"), sum0("p").alias("p"))
    rows = F.array(
        F.struct(F.lit("GST Collected").alias("category"), round_money("c").alias("amount")),
        F.struct(F.lit("GST Paid (Input Tax Credit)").alias("category"), round_money("p").alias("amount")),
        F.struct(F.lit("Net GST Payable").alias("category"),
                 round_money(F.col("c") - F.col("p")).alias("amount")))
    return f.select(F.inline(rows))


def tax_position(tax_transactions: DataFrame, start, end) -> DataFrame:
    """Collected, paid, liability and row counts of the tax fact in a period."""
    tx = tax_transactions
    rows = distinct_facts(tx.filter(in_period(tx, "date", start, end)), _AMOUNTS)
    out = rows.agg(money(sum0(_collected())).alias("collected"), money(sum0(_paid())).alias("paid"),
                   F.count(_collected()).alias("collected_count"), F.count(_paid()).alias("paid_count"))
    return out.select("collected", "paid", money(F.col("collected") - F.col("paid")).alias("liability"),
                      "collected_count", "paid_count")


def filing_status_counts(filings: DataFrame, start, end) -> DataFrame:
    """Pending, Filed and Late Filed counts of filings wholly inside the period."""
    inside = filings.filter((F.col("period_start") >= F.lit(to_date(start)))
                            & (F.col("period_end") <= F.lit(to_date(end))))
    return inside.agg(*[F.count(F.when(eq_ci("status", s), 1)).alias(a)
                        for s, a in (("Pending", "pending"), ("Filed", "filed"),
                                     ("Late Filed", "late_filed"))])


# ---------------------------------------------------------------- T4 to T9: analytics

def recent_tax_transactions(tax_transactions: DataFrame, tax_rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest tax rows (ties: higher id first) with their rate's name and value."""
    # Copies share a rank, and each task keeps its first k ranks: only those rows are shuffled.
    latest = Window.orderBy(F.col("date").desc_nulls_last(), F.col("id").desc())
    ranked = tax_transactions.withColumn("__rank", F.dense_rank().over(latest)).filter(F.col("__rank") <= k)
    top = distinct_facts(ranked, _LISTED)
    joined = top.join(_rates(tax_rates), top["tax_rate_id"] == F.col("__rate_id"), "left")
    return (joined.select("id", "transaction_type", "reference_type", "taxable_amount", "tax_amount",
                          "date", "tax_name", "tax_rate")
            .orderBy(F.col("date").desc_nulls_last(), F.col("id").desc()))


def tax_by_rate(tax_transactions: DataFrame, tax_rates: DataFrame, fy_start,
                approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per rate id in a financial year: collected, paid, net and distinct documents of each.

    Rows whose rate id is NULL or names no rate form one NULL group. With
    ``approximate`` the distinct counts are HyperLogLog estimates (relative
    standard deviation ``rsd``), which need no exact de-duplication shuffle.
    """
    start, end = fiscal_year_from(fy_start)
    tx = tax_transactions
    rows = distinct_facts(tx.filter(in_period(tx, "date", start, end)), _BY_RATE)
    joined = rows.join(_rates(tax_rates), rows["tax_rate_id"] == F.col("__rate_id"), "left")
    if approximate:
        def count(c):
            return F.approx_count_distinct(c, rsd)
    else:
        def count(c):
            return F.count_distinct(c)
    out = joined.groupBy(F.col("__rate_id").alias("tax_rate_id"), "tax_name", "tax_rate").agg(
        money(sum0(_collected())).alias("collected"), money(sum0(_paid())).alias("paid"),
        count(_collected("reference_id")).alias("collected_count"),
        count(_paid("reference_id")).alias("paid_count"))
    return out.select("tax_rate_id", "tax_name", "tax_rate", "collected", "paid",
                      money(F.col("collected") - F.col("paid")).alias("net"),
                      F.col("collected_count").cast("bigint"), F.col("paid_count").cast("bigint")) \
        .orderBy(F.col("tax_rate").desc_nulls_last(), "tax_rate_id")


def tax_by_rate_totals(tax_transactions: DataFrame, tax_rates: DataFrame, fy_start_month: int = 4) -> DataFrame:
    """:func:`tax_by_rate` for every financial year at once, with a line per year and one for all years.

    Documents are counted once in each line, so the finer counts need not add up. Rows are first
    summed per rate and document; the grouping sets then see one row for each of these.
    """
    tx = distinct_facts(tax_transactions.where(F.col("date").isNotNull()), [*_BY_RATE, "date"])
    shifted = F.add_months("date", 1 - fy_start_month)
    fy = F.make_date(F.year(shifted), F.lit(fy_start_month), F.lit(1))
    joined = tx.withColumn("fy_start", fy).join(_rates(tax_rates), tx["tax_rate_id"] == F.col("__rate_id"), "left")
    line = ["fy_start", "__rate_id", "tax_name", "tax_rate"]
    documents = joined.groupBy(*line, "reference_id").agg(
        F.sum(_collected()).alias("c"), F.sum(_paid()).alias("p"), F.count(_collected()).alias("nc"), F.count(_paid()).alias("np"))
    sets = [[*line, "reference_id"], ["fy_start", "reference_id"], ["reference_id"]]
    per_line = documents.groupingSets(sets, *line, "reference_id").agg(
        (F.grouping("__rate_id") + F.grouping("fy_start")).cast("int").alias("level"),
        *[F.sum(c).alias(c) for c in ("c", "p", "nc", "np")])
    # The line over all years is there without any data too.
    nothing = tx.sparkSession.range(1).select(F.lit(2).alias("level"))
    counted = per_line.unionByName(nothing, allowMissingColumns=True).groupBy("level", *line).agg(
        money(sum0("c")).alias("collected"), money(sum0("p")).alias("paid"),
        F.count(F.when((F.col("nc") > 0) & F.col("reference_id").isNotNull(), 1)).alias("collected_count"),
        F.count(F.when((F.col("np") > 0) & F.col("reference_id").isNotNull(), 1)).alias("paid_count"))
    return counted.select(
        F.element_at(F.array(*map(F.lit, ("rate", "year", "all"))), F.col("level") + 1).alias("level"), "fy_start",
        F.col("__rate_id").alias("tax_rate_id"), "tax_name", "tax_rate", "collected", "paid", money(F.col("collected") - F.col("paid")).alias("net"),
        "collected_count", "paid_count").orderBy(F.col("fy_start").asc_nulls_last(), "level", F.col("tax_rate").desc_nulls_last(), "tax_rate_id")


def monthly_tax_trend(tax_transactions: DataFrame, fy_start) -> DataFrame:
    """Collected, paid and liability per month of the year that has tax rows."""
    start, end = fiscal_year_from(fy_start)
    tx = tax_transactions
    rows = distinct_facts(tx.filter(in_period(tx, "date", start, end)), _BY_MONTH)
    out = rows.groupBy(F.trunc("date", "month").alias("__m")).agg(
        money(sum0(_collected())).alias("collected"), money(sum0(_paid())).alias("paid"))
    return out.select(month_key(F.col("__m")).alias("month"),
                      F.date_format("__m", "MMM yyyy").alias("label"), "collected", "paid",
                      money(F.col("collected") - F.col("paid")).alias("liability")).orderBy("month")


def tax_calendar(tax_transactions: DataFrame, year: int) -> DataFrame:
    """Twelve rows, January to December, zero-filled."""
    tx = tax_transactions
    in_year = in_period(tx, "date", dt.date(year, 1, 1), dt.date(year, 12, 31))
    rows = distinct_facts(tx.filter(in_year), _BY_MONTH)
    agg = rows.groupBy(F.month("date").alias("month")).agg(
        sum0(_collected()).alias("c"), sum0(_paid()).alias("p"))
    spark = tax_transactions.sparkSession
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    joined = spine.join(agg, "month", "left")
    zero = F.lit(0)
    c, p = F.coalesce("c", zero), F.coalesce("p", zero)
    return joined.select(
        "month", F.date_format(F.make_date(F.lit(year), F.col("month"), F.lit(1)), "MMM").alias("month_name"),
        money(c).alias("collected"), money(p).alias("paid"), money(c - p).alias("liability")).orderBy("month")


def filing_stats(filings: DataFrame, fy_start) -> DataFrame:
    """Per filing type in a financial year: counts by status and the summed net payable."""
    start, end = fiscal_year_from(fy_start)
    inside = filings.filter((F.col("period_start") >= F.lit(start)) & (F.col("period_end") <= F.lit(end)))
    counts = [F.count(F.when(eq_ci("status", s), 1)).alias(a)
              for s, a in (("Pending", "pending"), ("Filed", "filed"), ("Late Filed", "late_filed"),
                           ("Under Query", "under_query"))]
    return inside.groupBy("filing_type").agg(
        F.count(F.lit(1)).alias("total_filings"), *counts,
        money(F.sum("net_payable")).alias("total_paid")).orderBy("filing_type")


def hsn_summary(tax_transactions: DataFrame, tax_rates: DataFrame, fy_start, k: int = 10) -> DataFrame:
    """Top ``k`` (goods code, rate) groups of a financial year by taxable value."""
    start, end = fiscal_year_from(fy_start)
    tx = tax_transactions
    coded = in_period(tx, "date", start, end) & F.col("hsn_code").isNotNull()
    rows = distinct_facts(tx.filter(coded), _BY_CODE)
    joined = rows.join(_rates(tax_rates), rows["tax_rate_id"] == F.col("__rate_id"), "left")
    out = joined.groupBy("hsn_code", "tax_rate").agg(
        money(sum0("taxable_amount")).alias("total_taxable"), money(sum0("tax_amount")).alias("total_tax"),
        F.count(F.lit(1)).alias("transaction_count"))
    return out.orderBy(F.col("total_taxable").desc(), "hsn_code", F.col("tax_rate").asc_nulls_first()).limit(k)


# ---------------------------------------------------------------- T10: filing generation

def generate_filing(tax_transactions: DataFrame, as_of, filing_type: str = "GST",
                    period_type: str = "Monthly", due_days: int | Column = 20,
                    fy_start_month: int = 4) -> DataFrame:
    """A Pending filing for the last closed period, with the tax fact's amounts.

    The amounts do not depend on the filing type, and an existing filing for
    the period does not prevent a new one.
    """
    start, end = filing_period(period_type, as_of, fy_start_month)
    pos = tax_position(tax_transactions, start, end)
    return pos.select(
        F.lit(filing_type).alias("filing_type"), F.lit(start).alias("period_start"),
        F.lit(end).alias("period_end"), F.date_add(F.lit(end), due_days).alias("due_date"),
        F.lit("Pending").alias("status"), F.col("collected").alias("collected_amount"),
        F.col("paid").alias("paid_amount"), F.col("liability").alias("net_payable"))


def due_days(settings: DataFrame) -> Column:
    """Days from a period's end to the due date of its filing, from the settings."""
    return settings.select(F.coalesce(F.min_by("gst_filing_due_date", "id"), F.lit(20))).scalar()


def filing_audit(filings: DataFrame, tax_transactions: DataFrame, settings: DataFrame) -> DataFrame:
    """Every filing against the tax facts of its period: amounts, due date and days late.

    A fact counts in every filing whose period holds it. Facts are summed per day and added up over
    the calendar, so a period's sum is the difference of two days' totals: filings look up two rows
    each and never meet the facts, however many periods overlap.
    """
    facts = distinct_facts(tax_transactions, _BY_MONTH).groupBy(F.col("date").alias("day")).agg(F.sum(_collected()).alias("c"), F.sum(_paid()).alias("p"))
    bounds = filings.select(F.explode(F.array(F.date_sub("period_start", 1), F.col("period_end"))).alias("day")).distinct()
    # One row for each day with facts or at a period's bound; there are no more than the calendar has.
    days = bounds.join(facts, "day", "full_outer").where("day is not null")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("c", "p")])
    before, upto = totals.toDF("__before", "c0", "p0"), totals.toDF("__upto", "c1", "p1")
    found = filings.join(before, F.date_sub("period_start", 1) == F.col("__before"), "left").join(upto, F.col("period_end") == F.col("__upto"), "left")

    def amounts(start: str, end: str, stored: str) -> tuple[Column, Column]:
        total = money(F.when(F.col("period_end") >= F.col("period_start"), F.col(end) - F.col(start)).otherwise(F.lit(0)))
        return total, money(total - F.coalesce(stored, F.lit(0)))

    (collected, collected_diff), (paid, paid_diff) = amounts("c0", "c1", "collected_amount"), amounts("p0", "p1", "paid_amount")
    due = F.date_add("period_end", due_days(settings))
    return found.select("id", collected.alias("fact_collected"), collected_diff.alias("collected_diff"), paid.alias("fact_paid"), paid_diff.alias("paid_diff"),
                        due.alias("expected_due_date"), (~F.col("due_date").eqNullSafe(due)).alias("due_date_differs"),
                        F.datediff("filing_date", "due_date").alias("days_late"))


# ---------------------------------------------------------------- T11 to T13: returns

def gstr1(bills: DataFrame, tax_transactions: DataFrame, tax_rates: DataFrame, month: str,
          as_of=None) -> DataFrame:
    """Sales return: each bill of the month with each of its tax rows, newest first.

    A bill with several tax rows repeats at full value, one with none appears
    once. The customer GSTIN is the customer number when it mentions GSTIN.
    """
    start, end = month_period(month, as_of)
    month_bills = bills.filter(on_days(bills, "date", start, end))
    facts = tax_transactions.filter(F.col("reference_type") == "Bill").select(
        F.col("id").alias("tax_transaction_id"), F.col("reference_id").alias("__ref"), "tax_rate_id")
    # The month's bill ids go to the facts, if they are few enough to be sent: only facts of these bills are shuffled.
    named = small_side(month_bills.select(F.col("id").alias("__ref")))
    facts = facts.join(named, "__ref", "left_semi").distinct()
    with_tax = month_bills.join(facts, month_bills["id"] == F.col("__ref"), "left")
    joined = with_tax.join(_rates(tax_rates), F.col("tax_rate_id") == F.col("__rate_id"), "left")
    gstin = F.when(F.upper("customer_number").contains("GSTIN"), F.col("customer_number")).otherwise(F.lit(""))
    return joined.select(
        F.col("id").alias("invoice_number"), "tax_transaction_id",
        F.date_format("date", "dd-MM-yyyy").alias("invoice_date"), "customer_name",
        gstin.alias("customer_gstin"), F.col("basic_amount").alias("taxable_value"),
        F.col("tax_name").alias("tax_description"), "tax_rate", F.col("gst_amount").alias("tax_amount"),
        F.col("total_amount").alias("invoice_value"), F.col("date").alias("__date")) \
        .orderBy(F.col("__date").desc_nulls_last(), F.col("invoice_number").desc(), "tax_transaction_id") \
        .drop("__date")


def gstr2(billed_purchases: DataFrame, month: str, as_of=None) -> DataFrame:
    """Purchase return: each billed purchase of the month with unrounded tax and value."""
    start, end = month_period(month, as_of)
    bp = billed_purchases.filter(in_period(billed_purchases, "date", start, end))
    rate = F.col("gst_percentage")
    return bp.select(
        F.col("id").alias("invoice_number"), F.date_format("date", "dd-MM-yyyy").alias("invoice_date"),
        "vendor_name", F.lit("").alias("vendor_gstin"), F.col("amount").alias("taxable_value"),
        F.concat(F.col("gst_type"), F.lit(" "), rate.cast("string"), F.lit("%")).alias("tax_description"),
        rate.alias("tax_rate"), as_gross(pct_of(F.col("amount"), rate)).alias("tax_amount"),
        as_gross(gross(F.col("amount"), rate)).alias("invoice_value"), F.col("date").alias("__date")) \
        .orderBy(F.col("__date").desc(), F.col("invoice_number").desc()).drop("__date")


def gstr3b(tax_transactions: DataFrame, tax_rates: DataFrame, month: str, as_of=None) -> DataFrame:
    """Summary return: outward and inward taxable value and tax per rate value, then
    ``TOTAL`` and ``NET TAX PAYABLE`` (outward less inward tax), present even with no data."""
    start, end = month_period(month, as_of)
    tx = tax_transactions
    rows = distinct_facts(tx.filter(in_period(tx, "date", start, end)), _RETURN)
    joined = rows.join(_rates(tax_rates), rows["tax_rate_id"] == F.col("__rate_id"), "left")
    groups = joined.groupBy("tax_rate").agg(
        sum0(_collected("taxable_amount")).alias("outward_taxable"),
        sum0(_collected()).alias("outward_tax"),
        sum0(_paid("taxable_amount")).alias("inward_taxable"), sum0(_paid()).alias("inward_tax"))
    amounts = ["outward_taxable", "outward_tax", "inward_taxable", "inward_tax"]
    total = groups.agg(*[sum0(c).alias(c) for c in amounts])
    lines = groups.select(F.col("tax_rate").cast("string").alias("tax_rate"),
                          *[money(c).alias(c) for c in amounts], F.lit(0).alias("__part"),
                          F.col("tax_rate").alias("__rate"))
    total_row = total.select(F.lit("TOTAL").alias("tax_rate"), *[money(c).alias(c) for c in amounts],
                             F.lit(1).alias("__part"), F.lit(None).cast("decimal(10,2)").alias("__rate"))
    null_money = F.lit(None).cast(MONEY)
    net_row = total.select(F.lit("NET TAX PAYABLE").alias("tax_rate"), null_money.alias("outward_taxable"),
                           money(F.col("outward_tax") - F.col("inward_tax")).alias("outward_tax"),
                           null_money.alias("inward_taxable"), null_money.alias("inward_tax"),
                           F.lit(2).alias("__part"), F.lit(None).cast("decimal(10,2)").alias("__rate"))
    return (lines.unionByName(total_row).unionByName(net_row)
            .orderBy("__part", F.col("__rate").asc_nulls_first()).drop("__part", "__rate"))


# ---------------------------------------------------------------- building the tax fact

def tax_facts(books) -> DataFrame:
    """Tax rows of bills (collected), billed purchases and expenses (paid), with the rate in force on their day.

    Rows without a date or tax are left out. Of several fitting rates the one with the smallest id
    counts. The rates of one percentage and type come as one list, so no document is repeated by the join.
    """
    def facts(table: DataFrame, kind: str, side: str, taxable: str, tax: Column, rated: bool = True) -> DataFrame:
        rate, rate_type = F.lit(None), F.lit(None)
        if rated:
            rate, rate_type = F.col("gst_percentage"), F.when(F.upper(F.trim("gst_type")) == "IGST", "IGST").otherwise("GST")
        return table.select(
            F.lit(side).alias("transaction_type"), F.lit(kind).alias("reference_type"), F.col("id").alias("reference_id"),
            money(F.coalesce(F.col(taxable), F.lit(0))).alias("taxable_amount"), money(tax).alias("tax_amount"),
            day_of(table, "date").alias("date"), rate.cast(RATE).alias("__rate"), rate_type.cast("string").alias("__type"))

    rows = (facts(books.bills, "Bill", "Collected", "basic_amount", F.col("gst_amount"))
            .unionByName(facts(books.billed_purchases, "Purchase", "Paid", "amount", round_money(pct_of("amount", "gst_percentage"))))
            .unionByName(facts(books.expenses, "Expense", "Paid", "amount", F.col("gst"), rated=False))
            .where("date is not null and tax_amount is not null"))
    rates = (books.tax_rates.where("is_active").groupBy(F.col("rate").alias("__rate"), F.col("type").alias("__type"))
             .agg(F.sort_array(F.collect_list(F.struct("id", "hsn_code", "effective_from", "effective_to"))).alias("__rates")))
    fitting = F.filter("__rates", lambda r: (r["effective_from"] <= F.col("date"))
                       & (r["effective_to"].isNull() | (r["effective_to"] >= F.col("date"))))
    return (rows.join(rates, ["__rate", "__type"], "left").withColumn("__fits", F.get(fitting, F.lit(0)))
            .select("transaction_type", "reference_type", "reference_id", F.col("__fits.id").alias("tax_rate_id"),
                    "taxable_amount", "tax_amount", F.col("__fits.hsn_code").alias("hsn_code"), "date"))


# ---------------------------------------------------------------- T14 to T19: rates and filings

def active_rates(tax_rates: DataFrame, as_of) -> DataFrame:
    """Rates in force on ``as_of``: active and inside their validity interval."""
    day = F.lit(to_date(as_of))
    live = (F.col("is_active") & (F.col("effective_from") <= day)
            & (F.col("effective_to").isNull() | (F.col("effective_to") >= day)))
    return tax_rates.filter(live).select("id", "name", "type", "rate", "hsn_code").orderBy("type", "rate", "id")


def _declared_order(c: str, domain: tuple[str, ...]) -> Column:
    """Position of a value in its declared domain; values outside it sort last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(domain) + 1))


def rate_listing(tax_rates: DataFrame) -> DataFrame:
    """Every rate with its list position: type in declared order, then rate, then id."""
    keyed = tax_rates.select("id", _declared_order("type", RATE_TYPES).alias("__t"), "rate")
    out = number_rows(keyed, [F.col("__t"), F.col("rate").asc_nulls_first(), F.col("id")])
    return out.select("id", "position").orderBy("position")


def _filings_by_due(filings: DataFrame, due: Column) -> DataFrame:
    return (filings.filter(eq_ci("status", "Pending") & due)
            .select("id", "filing_type", "period_start", "period_end", "due_date")
            .orderBy("due_date", "id"))


def pending_filings(filings: DataFrame, as_of) -> DataFrame:
    """Pending filings due on or after ``as_of``, soonest first."""
    return _filings_by_due(filings, F.col("due_date") >= F.lit(to_date(as_of)))


def overdue_filings(filings: DataFrame, as_of) -> DataFrame:
    """Pending filings due before ``as_of``, oldest first."""
    return _filings_by_due(filings, F.col("due_date") < F.lit(to_date(as_of)))


def filing_listing(filings: DataFrame, as_of) -> DataFrame:
    """Every filing with its list position and overdue and refundable flags."""
    keyed = filings.select(
        "id", "period_end", _declared_order("filing_type", FILING_TYPES).alias("__t"),
        (eq_ci("status", "Pending") & (F.col("due_date") < F.lit(to_date(as_of)))).alias("is_overdue"),
        F.coalesce(F.col("net_payable") < 0, F.lit(False)).alias("is_refundable"))
    out = number_rows(keyed, [F.col("period_end").desc_nulls_last(), F.col("__t"), F.col("id")])
    return out.select("id", "position", F.coalesce("is_overdue", F.lit(False)).alias("is_overdue"),
                      "is_refundable").orderBy("position")


def mark_filed(filings: DataFrame, events: DataFrame) -> DataFrame:
    """Filings with status Filed, filing date, reference number and notes set from ``events``.

    ``events`` has ``id, filing_date, reference_number, notes``; other columns
    stay as they are, and events for unknown ids do nothing. Late Filed is
    chosen by hand, never derived.
    """
    ev = events.select(F.col("id").alias("__eid"), F.col("filing_date").alias("__fd"),
                       F.col("reference_number").alias("__ref"), F.col("notes").alias("__notes"))
    ev = ev.dropDuplicates(["__eid"])
    joined = filings.join(ev, filings["id"] == F.col("__eid"), "left")
    hit = F.col("__eid").isNotNull()
    out = (joined.withColumn("status", F.when(hit, F.lit("Filed")).otherwise(F.col("status")))
           .withColumn("filing_date", F.when(hit, F.col("__fd")).otherwise(F.col("filing_date")))
           .withColumn("reference_number", F.when(hit, F.col("__ref")).otherwise(F.col("reference_number")))
           .withColumn("notes", F.when(hit, F.col("__notes")).otherwise(F.col("notes"))))
    return out.select(*filings.columns)


# ---------------------------------------------------------------- reconciliation

def gst_reconciliation(books) -> DataFrame:
    """Per month: GST on the documents against GST in the tax fact, and the differences."""
    bills, bp = books.bills, books.billed_purchases
    exact = "decimal(38,6)"
    none = F.lit(None).cast(exact)

    def arm(df, day, dc=none, dp=none, fc=none, fp=none):
        return df.filter(day.isNotNull()).select(
            month_key(day).alias("month"), dc.cast(exact).alias("dc"), dp.cast(exact).alias("dp"),
            fc.cast(exact).alias("fc"), fp.cast(exact).alias("fp"))

    facts = distinct_facts(books.tax_transactions, _BY_MONTH)
    union = (arm(bills, F.to_date("date"), dc=F.col("gst_amount"))
             .unionByName(arm(bp, F.col("date"), dp=pct_of(F.col("amount"), F.col("gst_percentage"))))
             .unionByName(arm(facts, F.col("date"), fc=_collected(), fp=_paid())))
    out = union.groupBy("month").agg(*[sum0(c).alias(c) for c in ("dc", "dp", "fc", "fp")])
    dc, dp, fc, fp = (round_money(c) for c in ("dc", "dp", "fc", "fp"))
    return out.select("month", dc.alias("doc_collected"), fc.alias("fact_collected"),
                      money(dc - fc).alias("collected_diff"), dp.alias("doc_paid"),
                      fp.alias("fact_paid"), money(dp - fp).alias("paid_diff")).orderBy("month")
