"""The books' long-standing conventions, each on a few built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bahi.operators import ledger as lg
from bahi.operators import prepare as pr
from bahi.operators import statements as st
from bahi.operators import tax as tx
from tests.books import books, table

D = Decimal
DAY = dt.date(2025, 4, 16)
# Party names below are made up for the test.


def test_billed_purchases_settle_pre_tax_unless_asked(spark):
    b = books(spark,
              billed_purchases=[{"id": 6, "vendor_name": "Kaveri Supplies", "amount": D("100.00"),
                                 "gst_percentage": D("18.00"), "date": DAY, "payment_type": "Credit",
                                 "payment_status": "Pending"}],
              payments=[{"id": 1, "kind": "billed_purchase", "document_id": 6, "amount": D("100.00"),
                         "paid_at": dt.datetime(2025, 4, 20)}])
    (pre_tax,) = lg.settle_payments(b).collect()
    (on_gross,) = lg.settle_payments(b, settle_gross=True).collect()
    assert (pre_tax["payment_status"], pre_tax["payment_type"]) == ("Paid", "Cash")
    assert (on_gross["paid_amount"], on_gross["payment_status"]) == (D("100.00"), "Partially Paid")


def test_new_cash_documents_start_paid_with_nothing_paid(spark):
    b = books(spark, purchases=[{"id": 1, "vendor_name": "Kaveri Supplies", "amount": D("300.00"), "date": DAY,
                                 "item_details": "tape", "payment_type": "Cash", "payment_subtype": "UPI"},
                                {"id": 2, "vendor_name": "Kaveri Supplies", "amount": D("50.00"), "date": DAY,
                                 "item_details": "tape", "payment_type": "credit"}])
    got = {r["id"]: r for r in pr.payment_terms(b).collect()}
    assert (got[1]["payment_status"], got[1]["payment_subtype"], got[1]["paid_amount"]) == ("Paid", "Cash", D("0.00"))
    assert (got[2]["payment_type"], got[2]["payment_status"], got[2]["payment_subtype"]) == ("Cash", "Paid", "Cash")


def test_deleting_a_document_keeps_its_payment_postings(spark):
    b = books(spark,
              bills=[{"id": 29, "customer_name": "Nila Stores", "date": dt.datetime(2025, 5, 9), "basic_amount": D("10.00"),
                      "total_amount": D("10.00")}],
              ledger_entries=[{"id": 1, "date": dt.datetime(2025, 5, 9), "amount": D("10.00"), "description": "Bill for Nila",
                               "transaction_type": "credit", "reference_id": 29, "reference_type": "bill"},
                              {"id": 2, "date": dt.datetime(2025, 5, 10), "amount": D("4.00"), "description": "part",
                               "transaction_type": "credit", "reference_id": 29, "reference_type": "bill_payment"},
                              {"id": 3, "date": dt.datetime(2025, 5, 10), "amount": D("4.00"), "description": "legacy",
                               "transaction_type": "credit", "reference_id": 29, "reference_type": "Bill"}],
              document_changes=[{"change_id": 1, "kind": "bill", "document_id": 29, "op": "delete",
                                 "changed_at": dt.datetime(2025, 6, 1)},
                                {"change_id": 2, "kind": "bill", "document_id": 404, "op": "delete",
                                 "changed_at": dt.datetime(2025, 6, 1)}])
    assert sorted(r["id"] for r in lg.removed_postings(b).collect()) == [1, 3]


def test_gstr1_repeats_a_bill_per_tax_row(spark):
    b = books(spark,
              bills=[{"id": 10, "customer_name": "Nila Stores", "customer_number": "gstin 29ABCDE1234F1Z5",
                      "date": dt.datetime(2025, 3, 31, 18, 0), "basic_amount": D("100.00"), "gst_amount": D("18.00"),
                      "total_amount": D("118.00")},
                     {"id": 11, "customer_name": "Walk-in Customer", "date": dt.datetime(2025, 3, 2),
                      "basic_amount": D("400.00"), "gst_amount": D("0.00"), "total_amount": D("400.00")}],
              tax_rates=[{"id": 5, "name": "CGST 9%", "type": "CGST", "rate": D("9.00"), "is_active": True},
                         {"id": 6, "name": "SGST 9%", "type": "SGST", "rate": D("9.00"), "is_active": True}],
              tax_transactions=[{"id": i, "transaction_type": "Collected", "reference_id": 10, "reference_type": "Bill",
                                 "tax_rate_id": r, "taxable_amount": D("100.00"), "tax_amount": D("9.00"),
                                 "date": dt.date(2025, 3, 31)} for i, r in ((1, 5), (2, 6), (2, 6))])
    rows = tx.gstr1(b.bills, b.tax_transactions, b.tax_rates, "2025-03").collect()
    assert sorted((r["invoice_number"], r["tax_transaction_id"]) for r in rows if r["tax_transaction_id"]) == \
        [(10, 1), (10, 2)]
    assert [r["invoice_value"] for r in rows if r["invoice_number"] == 10] == [D("118.00")] * 2
    assert [r["customer_gstin"] for r in rows if r["invoice_number"] == 11] == [""]


def test_adjustments_count_rows_but_not_totals(spark):
    facts = table(spark, "tax_transactions", [
        {"id": 1, "transaction_type": "Collected", "reference_id": 10, "reference_type": "Bill", "tax_rate_id": 5,
         "taxable_amount": D("100.00"), "tax_amount": D("9.00"), "hsn_code": "1001", "date": dt.date(2025, 4, 2)},
        {"id": 4, "transaction_type": "Adjustment", "reference_id": 1, "reference_type": "Other", "tax_rate_id": 5,
         "taxable_amount": D("50.00"), "tax_amount": D("9.00"), "hsn_code": "1001", "date": dt.date(2025, 4, 3)}])
    rates = table(spark, "tax_rates", [{"id": 5, "name": "CGST 9%", "type": "CGST", "rate": D("9.00"), "is_active": True}])
    (pos,) = tx.tax_position(facts, "2025-04-01", "2025-04-30").collect()
    assert (pos["collected"], pos["paid"], pos["collected_count"]) == (D("9.00"), D("0.00"), 1)
    (code,) = tx.hsn_summary(facts, rates, "2025-04-01").collect()
    assert (code["total_taxable"], code["total_tax"], code["transaction_count"]) == (D("150.00"), D("18.00"), 2)


def test_generated_filings_may_repeat_a_period(spark):
    facts = table(spark, "tax_transactions", [
        {"id": 1, "transaction_type": "Collected", "reference_id": 1, "reference_type": "Bill", "tax_amount": D("28.00"),
         "taxable_amount": D("1.00"), "date": dt.date(2025, 4, 10)},
        {"id": 2, "transaction_type": "Paid", "reference_id": 2, "reference_type": "Purchase", "tax_amount": D("18.00"),
         "taxable_amount": D("1.00"), "date": dt.date(2025, 4, 11)}])
    filings = table(spark, "tax_filing", [{"id": 3, "filing_type": "GST", "period_start": dt.date(2025, 4, 1),
                                           "period_end": dt.date(2025, 4, 30), "due_date": dt.date(2025, 5, 20),
                                           "status": "Filed"}])
    (f,) = tx.generate_filing(facts, "2025-05-10", "GST", "Monthly", 20).collect()
    assert (f["period_start"], f["due_date"], f["net_payable"], f["status"]) == \
        (dt.date(2025, 4, 1), dt.date(2025, 5, 20), D("10.00"), "Pending")
    new = lg.upsert(filings, tx.generate_filing(facts, "2025-05-10").select(
        F.lit(None).cast("bigint").alias("id"), "filing_type", "period_start", "period_end", "due_date",
        F.lit(None).cast("date").alias("filing_date"), "status", "collected_amount", "paid_amount",
        "net_payable", *[F.lit(None).cast(t).alias(c) for c, t in
                         (("reference_number", "string"), ("notes", "string"),
                          ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"))]))
    assert sorted(r["id"] for r in new.collect()) == [3, 4]


def test_mark_filed_changes_only_its_four_fields(spark):
    filings = table(spark, "tax_filing", [{"id": 1, "filing_type": "GST", "period_start": dt.date(2025, 3, 1),
                                           "period_end": dt.date(2025, 3, 31), "due_date": dt.date(2025, 4, 20),
                                           "status": "Pending", "collected_amount": D("5.00"), "notes": "old"}])
    events = spark.createDataFrame([(1, dt.date(2025, 4, 18), "ARN-1", None), (9, dt.date(2025, 4, 1), "X", "x")],
                                   "id bigint, filing_date date, reference_number string, notes string")
    (row,) = tx.mark_filed(filings, events).collect()
    assert (row["status"], row["filing_date"], row["reference_number"], row["notes"]) == \
        ("Filed", dt.date(2025, 4, 18), "ARN-1", None)
    assert (row["collected_amount"], row["due_date"]) == (D("5.00"), dt.date(2025, 4, 20))


def test_receivables_leave_out_partly_paid_bills(spark):
    b = books(spark, bills=[{"id": 1, "customer_name": "Nila Stores", "date": dt.datetime(2025, 4, 1),
                             "total_amount": D("10.00"), "payment_status": "Pending"},
                            {"id": 2, "customer_name": "Nila Stores", "date": dt.datetime(2025, 4, 1),
                             "total_amount": D("20.00"), "payment_status": "Partially Paid"},
                            {"id": 3, "customer_name": "Nila Stores", "date": dt.datetime(2025, 4, 1),
                             "total_amount": D("30.00"), "payment_status": "PENDING"}])
    assert sorted(r["id"] for r in st.receivables(b.bills).collect()) == [1, 3]
