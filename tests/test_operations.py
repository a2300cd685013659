"""Operators checked on built rows or against exact twins."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from bahi.operators import operations as op
from bahi.plans import jobs
from tests.books import table


def test_approximate_counts_within_five_percent(spark, data_root):
    books_dir = os.path.join(data_root, "sf0.1") if os.path.isdir(os.path.join(data_root, "sf0.1")) \
        else os.path.join(data_root, "sf0.01")
    exact = {r["tax_rate_id"]: r for r in jobs.tax_by_rate(spark, books_dir).collect()}
    approx = {r["tax_rate_id"]: r for r in jobs.approx_tax_by_rate(spark, books_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a["collected"], a["paid"], a["net"]) == (e["collected"], e["paid"], e["net"])
        for c in ("collected_count", "paid_count"):
            if e[c] == 0:
                assert a[c] == 0
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_target_bands(spark):
    # Made-up staff targets for the test.
    targets = spark.createDataFrame(
        [(1, "A", 75.0), (2, "B", 74.99), (3, "C", 50.0), (4, "D", 10.0), (5, "E", None)],
        "id bigint, name string, percentage_achieved double")
    got = {r["id"]: r["band"] for r in op.target_bands(targets).collect()}
    assert got == {1: "success", 2: "warning", 3: "warning", 4: "danger", 5: "danger"}


def test_budget_listing_orders_versions(spark):
    budget = spark.createDataFrame(
        [(1, 2024, "Rent", Decimal("10.00"), "Forecast", None), (2, 2024, "Rent", Decimal("9.00"), "Actual", None),
         (3, 2024, "Rent", Decimal("11.00"), "Budget", None), (4, 2023, "Rent", Decimal("8.00"), "Actual", None)],
        "id bigint, year int, account_name string, amount decimal(18,2), version string, created_at timestamp_ntz")
    assert [r["id"] for r in op.budget_listing(budget).collect()] == [4, 2, 3, 1]


def test_salary_slip_text(spark):
    # The employee is made up for the test.
    salary = table(spark, "salary", [{"id": 7, "employee_name": "Meena", "amount": Decimal("12000.5")},
                                     {"id": 8}])
    slips = {r["id"]: r for r in op.salary_slips(salary, "Example Traders").collect()}
    assert slips[7]["file_stem"] == "salary_slip_7"
    assert slips[7]["slip_text"] == ("Salary Slip - Example Traders\nEmployee: Meena\n"
                                     "Amount: Rs. 12000.50\nDate: ")
    assert slips[8]["slip_text"].splitlines()[1:] == ["Employee: ", "Amount: Rs. ", "Date: "]


def test_stock_names_fold(spark):
    # Made-up stock receipts for the test.
    stock = spark.createDataFrame([(1, "Widget", 2), (2, "widget", 3), (3, "widget ", 4), (4, "Gear", None)],
                                  "id bigint, item_name string, quantity int")
    got = {r["item_name"]: r["total_quantity"] for r in op.stock_summary(stock).collect()}
    assert got == {"Widget": 5, "widget ": 4, "Gear": None}
    (totals,) = op.stock_totals(stock).collect()
    assert (totals["distinct_items"], totals["total_quantity"]) == (3, 9)


def test_seeding_modes_and_append(spark):
    from bahi.operators import ledger as lg
    from bahi.operators import prepare as pr
    rates = table(spark, "tax_rates", [{"id": 4, "name": "gst 18%", "type": "GST", "rate": Decimal("18.00"),
                                        "is_active": True}])
    seeded = pr.seed_default_rates(rates).filter("seeded").orderBy("id").collect()
    assert [(r["id"], r["name"]) for r in seeded][:2] == [(5, "GST 5%"), (6, "GST 12%")]
    assert "GST 18%" not in [r["name"] for r in seeded] and len(seeded) == 6
    assert pr.seed_default_rates(rates, mode="empty").filter("seeded").count() == 0
    empty = table(spark, "tax_rates", [])
    assert pr.seed_default_rates(empty, mode="empty").filter("seeded").count() == 7
    # Staff names are made up for the test.
    salary = table(spark, "salary", [{"id": 10, "employee_name": "Ravi", "amount": Decimal("5.00")}])
    new = spark.createDataFrame([("Uma", Decimal("7.00"))], "employee_name string, amount decimal(18,2)")
    out = lg.append_rows(salary, new, [F.col("employee_name")], stamp_col=None).orderBy("id").collect()
    assert [(r["id"], r["employee_name"]) for r in out] == [(10, "Ravi"), (11, "Uma")]
    assert [r["id"] for r in lg.lookup(salary, [10, 99]).collect()] == [10]


def test_listing_without_date(spark):
    stock = spark.createDataFrame([(3, "a"), (9, "b"), (5, "c")], "id bigint, item_name string")
    got = [(r["id"], r["position"]) for r in op.default_listing(stock, None).collect()]
    assert got == [(9, 1), (5, 2), (3, 3)]
