"""Files written by the export jobs: headers, column order, footer rows, formats."""

import csv
import glob
import json
import os

import pytest

from bahi.plans import jobs, publishing
from bahi.sources.exports import export_csv
from bahi.sources.tables import Books


def _lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(part) as fh:
            lines.append(fh.read().splitlines())
    return lines


def test_gst_returns_have_fixed_headers_and_footer(spark, data_root, scratch):
    books_dir = os.path.join(data_root, "sf0.01")
    counts = {r["return_name"]: r["rows_written"]
              for r in publishing.gst_return_exports(spark, books_dir, out_dir=scratch).collect()}
    assert counts == {"gstr1": jobs.gstr1(spark, books_dir).count(),
                      "gstr2": jobs.gstr2(spark, books_dir).count(),
                      "gstr3b": jobs.gstr3b(spark, books_dir).count()}
    gstr3b = [line for part in _lines(os.path.join(scratch, "**", "gstr3b")) for line in part]
    assert gstr3b[0] == "tax_rate,outward_taxable,outward_tax,inward_taxable,inward_tax"
    assert gstr3b[-2].startswith("TOTAL,") and gstr3b[-1].startswith("NET TAX PAYABLE,,")
    gstr2 = _lines(os.path.join(scratch, "**", "gstr2"))
    header = ("invoice_number,invoice_date,vendor_name,vendor_gstin,taxable_value,tax_description,"
              "tax_rate,tax_amount,invoice_value")
    assert all(part[0] == header for part in gstr2)


def test_expense_csv_header_and_formats(spark, data_root, scratch):
    books_dir = os.path.join(data_root, "sf0.01")
    (row,) = publishing.export_expense_list(spark, books_dir, out_dir=scratch).collect()
    parts = _lines(os.path.join(scratch, "**", "expense_list"))
    data = [line for part in parts for line in part[1:]]
    assert all(part[0] == "Date,Expense,Category,Amount,GST" for part in parts)
    assert len(data) == row["rows_written"] == jobs.search_expenses(spark, books_dir).count()
    assert all(line.split(",")[0][4] == "-" for line in data)


def test_report_json_records(spark, data_root, scratch):
    books_dir = os.path.join(data_root, "sf0.01")
    (row,) = publishing.export_report_json(spark, books_dir, out_dir=scratch).collect()
    records = [json.loads(line) for part in _lines(os.path.join(scratch, "**", "sales_register"))
               for line in part]
    assert len(records) == row["records_written"] == jobs.sales_register(spark, books_dir).count()
    assert all(len(r["date"]) == 10 for r in records)
    assert all(isinstance(r["amount"], (int, float)) for r in records if r["amount"] is not None)


def test_every_report_downloads_and_unknown_name_fails(spark, data_root, scratch):
    books_dir = os.path.join(data_root, "sf0.001")
    for name in publishing.REPORT_NAMES:
        (row,) = publishing.report_download(spark, books_dir, name=name, out_dir=scratch).collect()
        assert row["report_name"] == name and row["rows_written"] >= 0
    with pytest.raises(ValueError):
        publishing.report(Books(spark, books_dir), "profit_forecast", "2024-04-01", "2025-03-31")


def test_csv_keeps_every_character(spark, scratch):
    texts = [" Asha ", 'say "hi"', "a,b", "two\nlines", "back\\slash", "tab\t"]
    written = export_csv(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, name string"), f"{scratch}/x")
    assert written.count() == len(texts)
    found = {}
    for part in glob.glob(f"{scratch}/x/part-*"):
        with open(part, newline="") as lines:
            found |= {int(r["id"]): r["name"] for r in csv.DictReader(lines)}
    assert [found[i] for i in range(len(texts))] == texts


def test_download_takes_a_named_period(spark, data_root, scratch):
    books_dir = os.path.join(data_root, "sf0.001")
    named = publishing.report_download(spark, books_dir, "sales", period="quarter", as_of="2025-03-20", out_dir=scratch)
    dated = publishing.report_download(spark, books_dir, "sales", start="2025-01-01", end="2025-03-20", out_dir=scratch)
    assert named.collect() == dated.collect()
