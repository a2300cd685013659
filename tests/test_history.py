"""Document versions and the returns they amend, on a few built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bahi.operators import tax
from bahi.sources.tables import Books
from tests.books import books

D = Decimal


def _bill(number: int, day: dt.datetime) -> dict:
    return {"id": number, "customer_name": "Nila Stores", "date": day, "basic_amount": D("100.00"), "gst_percentage": D("18.00"),
            "gst_amount": D("18.00"), "total_amount": D("118.00"), "payment_type": "Cash", "payment_status": "Paid"}


def _edit(change: int, bill: int, at: dt.datetime, amount: str, day: dt.date) -> dict:
    return {"change_id": change, "kind": "bill", "document_id": bill, "op": "update", "changed_at": at, "party_name": "Nila Stores",
            "amount": D(amount), "gst_percentage": D("18.00"), "payment_type": "Cash", "doc_date": day}


def _filed_books(spark):
    """Made-up bills of May 2025, whose return was filed on 11 June."""
    may, filed = dt.datetime(2025, 5, 9, 10), dt.date(2025, 6, 11)
    moved = _edit(4, 3, dt.datetime(2025, 6, 12), "100", dt.date(2025, 6, 1))
    changes = [_edit(1, 1, dt.datetime(2025, 6, 11, 23, 59), "150", may.date()),  # on the filing date: part of the return
               _edit(2, 2, dt.datetime(2025, 6, 12), "200", may.date()),
               moved, dict(moved),  # delivered twice
               {"change_id": 5, "kind": "bill", "document_id": 4, "op": "delete", "changed_at": dt.datetime(2025, 7, 1)},
               _edit(6, 4, dt.datetime(2025, 7, 2), "999", may.date()),  # after its deletion
               _edit(7, 404, dt.datetime(2025, 7, 2), "999", may.date())]  # no such bill
    returns = [{"id": 1, "filing_type": "GST", "period_start": dt.date(2025, 5, 1), "period_end": dt.date(2025, 5, 31), "filing_date": filed},
               {"id": 2, "filing_type": "GST", "period_start": dt.date(2025, 6, 1), "period_end": dt.date(2025, 6, 30), "filing_date": filed},
               {"id": 3, "filing_type": "GST", "period_start": dt.date(2025, 5, 1), "period_end": dt.date(2025, 5, 31)}]
    return books(spark, bills=[_bill(n, may) for n in range(1, 6)], document_changes=changes, tax_filing=returns)


def test_bill_facts_add_up_to_the_months_bills(spark, books_dir):
    b = Books(spark, books_dir)
    facts = (tax.tax_facts(b).where("reference_type = 'Bill'").groupBy(F.date_format("date", "yyyy-MM").alias("month"))
             .agg(F.sum("tax_amount").alias("tax")))
    wrong = facts.join(tax.gst_reconciliation(b), "month").where("tax <> doc_collected")
    assert wrong.isEmpty()
