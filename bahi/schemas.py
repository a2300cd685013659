"""Declared schemas and value domains of the book tables.

Money is DECIMAL(18,2) in rupees, percentages DECIMAL(5,2) (18.00 means 18%),
tax rates DECIMAL(10,2), business timestamps wall-clock TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PCT = T.DecimalType(5, 2)
RATE = T.DecimalType(10, 2)
# Exact product of money and (1 + pct/100): six decimals, never rounded.
GROSS = T.DecimalType(38, 6)

_TYPES = {
    "id": T.LongType(),
    "int": T.IntegerType(),
    "str": T.StringType(),
    "money": MONEY,
    "pct": PCT,
    "rate": RATE,
    "ts": T.TimestampNTZType(),
    "date": T.DateType(),
    "bool": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "bills": _struct(
        "id id, customer_name str, customer_number str, customer_address str,"
        "shipping_address str, date ts, amount money, basic_amount money, quantity int,"
        "gst_type str, gst_percentage pct, gst_amount money, total_amount money,"
        "paid_amount money, payment_type str, payment_subtype str, payment_status str,"
        "payment_date date"
    ),
    "non_billed_sales": _struct(
        "id id, customer_name str, contact_number str, item_details str, quantity int,"
        "amount money, date date, notes str, payment_date date, created_at ts,"
        "paid_amount money, payment_type str, payment_subtype str, payment_status str"
    ),
    "billed_purchases": _struct(
        "id id, vendor_name str, amount money, paid_amount money, quantity int,"
        "payment_type str, payment_subtype str, payment_status str, gst_type str,"
        "gst_percentage pct, date date, description str, created_at ts"
    ),
    "purchases": _struct(
        "id id, vendor_name str, amount money, quantity int, date date, item_details str,"
        "notes str, created_at ts, paid_amount money, payment_type str,"
        "payment_subtype str, payment_status str"
    ),
    "payments": _struct("id id, kind str, document_id id, amount money, paid_at ts"),
    "ledger_entries": _struct(
        "id id, date ts, amount money, description str, transaction_type str,"
        "reference_id id, reference_type str, created_at ts, payment_note str, narration str"
    ),
    "expenses": _struct(
        "id id, expense_name str, amount money, category str, date ts, gst money"
    ),
    "salary": _struct("id id, employee_name str, amount money, date date"),
    "tax_rates": _struct(
        "id id, name str, type str, rate rate, description str, is_active bool,"
        "hsn_code str, effective_from date, effective_to date, created_at ts, updated_at ts"
    ),
    "tax_transactions": _struct(
        "id id, transaction_type str, reference_id id, reference_type str, tax_rate_id id,"
        "taxable_amount money, tax_amount money, hsn_code str, date date, created_at ts,"
        "updated_at ts"
    ),
    "tax_filing": _struct(
        "id id, filing_type str, period_start date, period_end date, due_date date,"
        "filing_date date, status str, collected_amount money, paid_amount money,"
        "net_payable money, reference_number str, notes str, created_at ts, updated_at ts"
    ),
    "document_changes": _struct(
        "change_id id, kind str, document_id id, op str, changed_at ts, party_name str,"
        "amount money, quantity int, gst_percentage pct, payment_type str, doc_date date,"
        "details str"
    ),
    # One row of settings; books without it get the defaults.
    "tax_settings": _struct(
        "id id, business_name str, gstin str, pan str, tax_period str, financial_year_start date,"
        "gst_filing_due_date int, default_tax_rate_id id, created_at ts, updated_at ts"
    ),
    # Stock receipts and lots, staff targets and budget lines.
    "stock_items": _struct("id id, item_name str, quantity int, rate money, date_added date"),
    "stock": _struct("id id, item_name str, quantity int, added_at ts"),
    "employee_targets": _struct(
        "id id, name str, target_per_year int, target_per_month int,"
        "achieved_target_year int, achieved_target_month int, created_at ts"
    ).add("percentage_achieved", T.DoubleType()),
    "budget": _struct("id id, year int, account_name str, amount money, version str, created_at ts"),
}

BOOK_TABLES = (
    "bills",
    "non_billed_sales",
    "billed_purchases",
    "purchases",
    "payments",
    "ledger_entries",
    "expenses",
    "salary",
    "tax_rates",
    "tax_transactions",
    "tax_filing",
    "document_changes",
)

# The four document kinds; each kind is also the ledger reference_type of its posting.
DOC_KINDS = ("bill", "non_billed_sale", "billed_purchase", "purchase")
DOC_TABLE = {
    "bill": "bills",
    "non_billed_sale": "non_billed_sales",
    "billed_purchase": "billed_purchases",
    "purchase": "purchases",
}

# Value domains, in declaration order (declaration order is also sort order).
PAYMENT_TYPES = ("Cash", "Credit")
PAYMENT_SUBTYPES = ("Cash", "Bank")
PAYMENT_STATUSES = ("Pending", "Partially Paid", "Paid")
GST_TYPES = ("CGST_SGST", "IGST")
LEDGER_TYPES = ("credit", "debit")
EXPENSE_CATEGORIES = (
    "Office Supplies", "Utilities", "Rent", "Salaries", "Travel", "Maintenance", "Marketing", "Other",
)
RATE_TYPES = ("GST", "IGST", "CGST", "SGST", "Income Tax", "Other")
TAX_PERIODS = ("Monthly", "Quarterly", "Annually")
TAX_TRANSACTION_TYPES = ("Collected", "Paid", "Adjustment")
TAX_REFERENCE_TYPES = ("Bill", "Purchase", "Expense", "Other")
FILING_TYPES = ("GST", "Income Tax", "TDS", "Other")
FILING_STATUSES = ("Pending", "Filed", "Late Filed", "Under Query")
BUDGET_VERSIONS = ("Actual", "Budget", "Forecast")
