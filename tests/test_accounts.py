"""Running balances, audits and comparisons on a few rows worked out by hand. Names are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bahi.functions.numbering import running_totals
from bahi.operators import accounts, ledger, operations, prepare, statements, tax
from tests.books import books, table
from tests.test_plans import _nodes

D = Decimal


def test_running_totals_carry_over_tasks(spark):
    # One party has nine tenths of all rows.
    rows = [(i, "busy" if i % 10 else f"p{i % 30}" if i % 20 else None, D(i % 7 - 3)) for i in range(3000)]
    df = running_totals(spark.createDataFrame(rows, "id bigint, party string, amount decimal(18,2)"), [F.col("id")], "amount", by=("party",), position="place")
    expected, sums, places = {}, {}, {}
    for i, party, amount in rows:
        sums[party], places[party] = sums.get(party, 0) + amount, places.get(party, 0) + 1
        expected[i] = (sums[party], places[party])
    assert {r["id"]: (r["balance"], r["place"]) for r in df.collect()} == expected
    held = df.where("party = 'busy'").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 2000  # no task has the whole party


def test_party_statement(spark):
    bill = {"payment_type": "Credit", "total_amount": D("100.00"), "date": dt.datetime(2025, 1, 5, 9)}
    b = books(spark, bills=[{"id": 1, "customer_name": "Zoë", **bill}, {"id": 2, "customer_name": "zoe", **bill, "date": None, "total_amount": None}],
              non_billed_sales=[{"id": 1, "customer_name": "ZOE", "amount": D("50.00"), "paid_amount": D("20.00"), "date": dt.date(2025, 1, 7), "payment_type": "credit"}],
              payments=[{"id": i, "kind": "bill", "document_id": doc, "amount": D(a), "paid_at": dt.datetime(2025, 1, day, 9)}
                        for i, doc, a, day in ((8, 1, "30.00", 5), (8, 1, "30.00", 5), (9, 1, "-10.00", 6), (10, 77, "5.00", 6))])
    got = accounts.party_statements(b).orderBy(F.col("entry_time").asc_nulls_first(), "entry").collect()
    assert {r["party"] for r in got} == {"ZOE"}
    assert [(r["kind"], r["payment_id"], r["amount"], r["balance"]) for r in got] == [
        ("bill", None, D(0), D(0)), ("bill", None, D(100), D(100)), ("bill", 8, D(-30), D(70)), ("bill", 9, D(10), D(80)), ("non_billed_sale", None, D(30), D(110))]


def test_rebuilt_ledger_replaces_postings_only(spark):
    def entry(number, kind, ref, amount="1.00", side="credit"):
        return {"id": number, "date": dt.datetime(2025, 1, 1), "amount": D(amount), "description": "x", "transaction_type": side,
                "reference_type": kind, "reference_id": ref}

    b = books(spark, bills=[{"id": 1, "customer_name": "A", "date": dt.datetime(2025, 1, 2), "total_amount": D("10.00")}],
              payments=[{"id": 5, "kind": "bill", "document_id": 1, "amount": D("4.00"), "paid_at": dt.datetime(2025, 1, 3)}],
              ledger_entries=[entry(1, "bill", 99), entry(2, "bill", None), entry(3, "bill_payment", 1), entry(4, "bill_payment", 99), entry(5, None, None, "2.50", "DEBIT"),
                              entry(6, "Bill", 1)])
    got = accounts.rebuild_ledger(b).orderBy("id").collect()
    assert [(r["id"], r["entry_source"], r["source_id"], r["balance"]) for r in got] == [
        (1, "kept", 5, D("-2.50")), (2, "kept", 6, D("-1.50")), (3, "kept", 2, D("-0.50")), (4, "kept", 4, D("0.50")),
        (5, "document", 1, D("10.50")), (6, "payment", 5, D("14.50"))]


def test_overlapping_filings_and_settings(spark):
    facts = table(spark, "tax_transactions", [
        {"id": i, "transaction_type": kind, "reference_id": i, "reference_type": "Bill", "taxable_amount": D(0), "tax_amount": D(a), "date": day}
        for i, kind, a, day in ((1, "collected", 10, dt.date(2025, 1, 1)), (1, "collected", 10, dt.date(2025, 1, 1)), (2, "Paid", 4, dt.date(2025, 1, 31)),
                                (3, "Collected", 1, dt.date(2025, 2, 1)), (4, "Adjustment", 9, dt.date(2025, 1, 9)))])
    def filing(number, start, end, **more):
        return {"id": number, "filing_type": "GST", "status": "Filed", "period_start": start, "period_end": end, "due_date": end + dt.timedelta(20), **more}
    filings = table(spark, "tax_filing", [
        filing(1, dt.date(2025, 1, 1), dt.date(2025, 1, 31), collected_amount=D(12), filing_date=dt.date(2025, 2, 18)),
        filing(2, dt.date(2025, 1, 2), dt.date(2025, 3, 31)), filing(3, dt.date(2030, 1, 1), dt.date(2030, 1, 31))])
    rates = table(spark, "tax_rates", [{"id": 3, "name": "GST 18%"}])
    default = prepare.seed_default_settings(table(spark, "tax_settings", []), rates)
    (row,) = default.collect()
    assert (row["id"], row["tax_period"], row["gst_filing_due_date"], row["default_tax_rate_id"]) == (1, "Monthly", 20, 3)
    got = {r["id"]: tuple(r)[1:] for r in tax.filing_audit(filings, facts, default).collect()}
    assert got[1] == (D(10), D(-2), D(4), D(4), dt.date(2025, 2, 20), False, -2)
    assert got[2][:4] == (D(1), D(1), D(4), D(4)) and got[3][:4] == (0, 0, 0, 0)
    own = prepare.seed_default_settings(table(spark, "tax_settings", [{"id": 1, "gst_filing_due_date": 25}]), rates)
    assert all(r["due_date_differs"] for r in tax.filing_audit(filings, facts, own).collect())


def test_periods_share_their_rows(spark):
    b = books(spark, bills=[{"id": i, "date": at, "total_amount": D(a)} for i, at, a in (
        (1, dt.datetime(2025, 6, 15), 1), (2, dt.datetime(2025, 6, 15, 0, 1), 10), (3, dt.datetime(2025, 6, 14, 23), 100))],
        expenses=[{"id": 1, "category": "rent", "amount": D(5), "date": dt.datetime(2025, 6, 1)}, {"id": 2, "category": "Rent", "amount": D(7), "date": dt.datetime(2025, 6, 15)}])
    day, month = dt.date(2025, 6, 15), dt.date(2025, 6, 1)
    got = {(r["period_name"], r["category"]): r["amount"] for r in statements.period_comparison(b, {"day": (day, day), "month": (month, day)}).collect()}
    assert got == {(p, c): D(0) for p in ("day", "month") for c in ("Non-Billed Sales", "Salary", "Purchases")} | {
        ("day", "Billed Sales"): D(1), ("month", "Billed Sales"): D(101), ("day", "Rent"): D(7), ("month", "Rent"): D(12)}
    lines = statements.income_statement(b, month, day, with_totals=False).collect()
    assert {r["line_type"] for r in lines} == {"Revenue", "Expenses"}


def test_budget_meets_results_by_name(spark):
    b = books(spark, expenses=[{"id": 1, "category": "Café", "amount": D(30), "date": dt.datetime(2025, 3, 31, 9)}, {"id": 2, "category": None, "amount": D(2), "date": dt.datetime(2025, 3, 1)}],
              budget=[{"id": i, "year": y, "account_name": n, "amount": D(a), "version": v} for i, y, n, a, v in (
                  (1, 2024, "CAFE", 20, None), (2, 2024, "cafe", 5, "Budget"), (3, 2024, "Cafe", 9, "Forecast"), (4, 2024, "AAA cafe", 1, "Actual"), (5, 2026, "salary", 8, "Budget"))])
    got = {(r["year"], r["account"]): tuple(r)[2:] for r in statements.budget_variance(b).collect()}
    assert got[2024, "CAFE"] == (D(30), D(25), D(9), D(5)) and got[2024, None] == (D(2), 0, 0, D(2))
    assert got[2026, "Salary"] == (0, D(8), 0, D(-8)) and len(got) == 4 + 2 + 4


def test_double_entries_treat_missing_values_as_equal(spark):
    rows = [{"id": i, "employee_name": n, "amount": a, "date": None} for i, n, a in ((4, "Ada", None), (2, "Ada", None), (9, "Ada", None), (5, "ada", None), (6, None, D(1)), (7, None, D(1)))]
    got = prepare.double_entries(books(spark, salary=rows)).collect()
    assert sorted((r["table_name"], r["id"], r["original_id"]) for r in got) == [("salary", 4, 2), ("salary", 7, 6), ("salary", 9, 2)]


def test_inventory_at_cost(spark):
    lots = table(spark, "stock_items", [{"id": i, "item_name": n, "quantity": q, "rate": r, "date_added": day} for i, (n, q, r, day) in enumerate((
        ("Bolt", 3, D(2), dt.date(2025, 3, 31)), ("bolt", -1, D(5), dt.date(2025, 1, 1)), ("bolt ", 4, None, dt.date(2025, 1, 1)), ("Nut", None, D(9), dt.date(2025, 1, 1)),
        ("Nut", 1, D(9), dt.date(2025, 4, 1)), ("Nut", 1, D(9), None)))])
    got = {(r["line"], r["item_name"]): (r["quantity"], r["value"]) for r in operations.stock_valuation(lots, "2025-03-31").collect()}
    assert got == {("item", "Bolt"): (2, D(1)), ("item", "bolt "): (4, 0), ("item", "Nut"): (0, 0), ("total", None): (6, D(1))}


def test_the_caller_orders_changes_of_one_row(spark):
    salary = table(spark, "salary", [{"id": 1, "employee_name": "Ada", "amount": D(1)}])
    changes = table(spark, "salary", [{"id": 1, "employee_name": "Ada", "amount": D(9)}, {"id": 1, "employee_name": "Ada", "amount": D(5)}]).withColumn("made", -F.col("amount"))
    assert [r["amount"] for r in ledger.upsert(salary, changes, latest_by=["made"]).collect()] == [D(5)]
    assert [r["amount"] for r in ledger.upsert(salary, changes).collect()] == [D(9)]


def test_edits_rewrite_their_postings(spark):
    day = dt.datetime(2025, 1, 1)
    b = books(spark, bills=[{"id": i, "customer_name": "A", "date": day, "total_amount": D(1)} for i in (1, 2, 3)],
              ledger_entries=[{"id": 10 * i, "date": day, "amount": D(1), "description": "Bill for A", "transaction_type": "credit", "reference_id": i, "reference_type": "bill"} for i in (1, 2, 3)],
              document_changes=[{"change_id": 1, "kind": "bill", "document_id": 1, "op": "update", "changed_at": day, "party_name": "B", "amount": D(100), "quantity": 2,
                                 "gst_percentage": D(18), "payment_type": "Cash", "doc_date": dt.date(2025, 2, 2)},
                                {"change_id": 2, "kind": "bill", "document_id": 2, "op": "delete", "changed_at": day}])
    changed = ledger.changed_documents(b)
    after = b.replace(bills=ledger.apply_changes_to_table(b.bills, "bill", changed))
    got = {r["id"]: (r["date"], r["amount"], r["description"]) for r in ledger.repost_changed(b.ledger_entries, after, changed).collect()}
    assert got == {10: (dt.datetime(2025, 2, 2), D(118), "Bill from B (Qty: 2)"), 30: (day, D(1), "Bill for A")}


def test_returns_send_only_facts_of_the_month(spark):
    b = books(spark, bills=[{"id": i, "date": dt.datetime(2025, 3 if i < 5 else 4, 1)} for i in range(50)],
              tax_transactions=[{"id": i, "reference_id": i % 50, "reference_type": "Bill", "transaction_type": "Collected"} for i in range(1000)])
    rows = tax.gstr1(b.bills, b.tax_transactions, b.tax_rates, "2025-03")
    assert rows.count() == 100
    rows.collect()
    sent = [n.metrics().apply("shuffleRecordsWritten").value() for n in _nodes(rows._jdf.queryExecution().executedPlan())
            if n.getClass().getSimpleName() == "ShuffleExchangeExec"]
    assert max(sent) <= 100
