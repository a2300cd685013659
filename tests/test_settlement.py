"""Settlement of part-payments: fixed cases and a property check against the one-at-a-time fold."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bahi.operators import ledger as lg
from bahi.session import joins_keep_places
from bahi.sources.store import places
from tests.books import books, table

D = Decimal
T0 = dt.datetime(2025, 4, 1, 10, 0)


def _credit_bill(total="100.00", paid=None):
    # The customer is made up for the test.
    return {"id": 1, "customer_name": "Asha Traders", "date": T0, "basic_amount": D(total),
            "total_amount": D(total), "gst_percentage": D("0.00"), "gst_amount": D("0.00"),
            "payment_type": "Credit", "payment_status": "Pending", "paid_amount": paid}


def _payments(amounts, start_id=1):
    return [{"id": start_id + i, "kind": "bill", "document_id": 1, "amount": D(a),
             "paid_at": T0 + dt.timedelta(days=i)} for i, a in enumerate(amounts)]


def _settle(spark, amounts):
    b = books(spark, bills=[_credit_bill()], payments=_payments(amounts))
    rows = lg.settle_payments(b).collect()
    posted = [r["amount"] for r in lg.post_payments(b).orderBy("payment_id").collect()]
    return rows, posted


def test_fixed_cases(spark):
    cases = [
        (["0"], D("0"), "Pending", "Credit", []),
        (["40"], D("40"), "Partially Paid", "Credit", [D("40")]),
        (["40", "60"], D("100"), "Paid", "Cash", [D("40"), D("60")]),
        (["150"], D("100"), "Paid", "Cash", [D("150")]),
        (["150", "-30"], D("70"), "Partially Paid", "Credit", [D("150")]),
    ]
    for amounts, paid, status, ptype, posted in cases:
        rows, got_posted = _settle(spark, amounts)
        assert [(r["paid_amount"], r["payment_status"], r["payment_type"]) for r in rows] == \
            [(paid, status, ptype)], amounts
        assert got_posted == posted, amounts


def test_unknown_documents_and_repeats(spark):
    pays = _payments(["30", "30"]) + [{"id": 9, "kind": "bill", "document_id": 77, "amount": D("5"),
                                       "paid_at": T0}]
    pays.append(dict(pays[0]))  # the same request delivered twice
    b = books(spark, bills=[_credit_bill()], payments=pays)
    rows = lg.settle_payments(b).collect()
    assert [(r["document_id"], r["paid_amount"]) for r in rows] == [(1, D("60"))]


def _fold(total, start, amounts):
    p = start
    for x in amounts:
        p = min(total, p + x)
    return p


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-5000, max_value=9000), min_size=1, max_size=12),
       st.integers(min_value=0, max_value=3000), st.integers(min_value=0, max_value=10000),
       st.randoms())
def test_matches_sequential_fold(spark, cents, start_cents, total_cents, rnd):
    amounts = [D(c) / 100 for c in cents]
    pays = _payments([str(a) for a in amounts])
    # Payments are spread over few days so several share a day, and they arrive shuffled.
    for i, p in enumerate(pays):
        p["paid_at"] = T0 + dt.timedelta(days=i // 3, minutes=i)
    rnd.shuffle(pays)
    bill = _credit_bill(str(D(total_cents) / 100), D(start_cents) / 100)
    b = books(spark, bills=[bill], payments=pays)
    (row,) = lg.settle_payments(b).collect()
    expected = _fold(D(total_cents) / 100, D(start_cents) / 100, amounts)
    assert row["paid_amount"] == expected
    total = D(total_cents) / 100
    assert row["payment_status"] == ("Paid" if expected >= total else
                                     "Partially Paid" if expected > 0 else "Pending")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5000, max_value=9000), min_size=1, max_size=10),
       st.integers(min_value=0, max_value=10000))
def test_timeline_matches_each_step_of_the_fold(spark, cents, total_cents):
    amounts = [D(c) / 100 for c in cents]
    pays = _payments([str(a) for a in amounts])
    for i, p in enumerate(pays):
        p["paid_at"] = T0 + dt.timedelta(days=i // 4, minutes=i)
    total = D(total_cents) / 100
    b = books(spark, bills=[_credit_bill(str(total))], payments=pays)
    steps = [r["paid_after"] for r in lg.payment_timeline(b).orderBy("paid_at", "payment_id").collect()]
    expected = [_fold(total, D(0), amounts[: k + 1]) for k in range(len(amounts))]
    assert steps == expected


def _settled(spark, *ids):
    return spark.createDataFrame([("bill", i, D("5.00"), "Partially Paid", "Credit") for i in ids],
                                 "kind string, document_id long, paid_amount decimal(18,2), payment_status string, payment_type string")


def test_whole_documents_are_shuffled_once(spark):
    bills = table(spark, "bills", [_credit_bill()]).withColumn("business_month", F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("")))
    written = lg.apply_settlement(bills, "bill", _settled(spark, 1).hint("merge")).repartition(*places("business_month", "id"))
    with joins_keep_places(spark):
        plan = written._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(business_month") == 1 and "hashpartitioning(id" not in plan
