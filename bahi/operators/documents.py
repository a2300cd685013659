"""One view of the four document kinds.

Bills, non-billed sales, billed purchases and purchases differ only in column
names and in a few amounts, so operators are written once over a conformed
projection. Each kind keeps its own ids; a document is identified by
``(kind, id)``. Only the requested columns are projected, so each scan reads
just what the operator needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import DEFAULT_PURCHASE_RATE, gross, money, round_money
from bahi.functions.templates import render
from bahi.schemas import DOC_KINDS, DOC_TABLE, MONEY, PCT

# Kind -> side of the ledger its posting goes to, payment reference type, and noun.
POSTING_SIDE = {"bill": "credit", "non_billed_sale": "credit",
                "billed_purchase": "debit", "purchase": "debit"}
PAYMENT_REFERENCE = {"bill": "bill_payment", "non_billed_sale": "non_billed_payment",
                     "billed_purchase": "billed_purchase_payment", "purchase": "purchase_payment"}
PAYMENT_NOUN = {"bill": "bill", "non_billed_sale": "non-billed sale",
                "billed_purchase": "billed purchase", "purchase": "non-billed purchase"}

_SALES = ("bill", "non_billed_sale")


def _time_of_day_on(date_col: Column, stamp: Column) -> Column:
    """``date_col`` at the time of day of ``stamp`` (midnight when ``stamp`` is NULL)."""
    midnight = date_col.cast(T.TimestampNTZType())
    return F.coalesce(midnight + (stamp - F.date_trunc("day", stamp)), midnight)


def _party(kind: str) -> Column:
    return F.col("customer_name" if kind in _SALES else "vendor_name")


def _details(kind: str) -> Column:
    if kind == "bill":
        return F.lit(None).cast("string")
    return F.col("description" if kind == "billed_purchase" else "item_details")


def _amount(kind: str) -> Column:
    return F.col("basic_amount" if kind == "bill" else "amount")


def _doc_date(kind: str) -> Column:
    return F.to_date("date") if kind == "bill" else F.col("date")


def _business_time(kind: str) -> Column:
    if kind == "bill":
        return F.col("date")
    return _time_of_day_on(F.col("date"), F.col("created_at"))


def settlement_amount(kind: str) -> Column:
    """What payments settle against: a bill's total, otherwise the stored (pre-tax) amount."""
    return F.col("total_amount") if kind == "bill" else F.col("amount")


def posting_amount(kind: str) -> Column:
    """Amount of a document's ledger posting."""
    if kind == "bill":
        basic, total = F.col("basic_amount"), F.col("total_amount")
        repair = (total.isNull() | (total == 0)) & (basic > 0)
        return F.when(repair, money(basic + F.coalesce(F.col("gst_amount"), F.lit(0)))).otherwise(total)
    if kind == "billed_purchase":
        rate = F.coalesce(F.col("gst_percentage"), F.lit(DEFAULT_PURCHASE_RATE).cast(PCT))
        return round_money(gross(F.col("amount"), rate))
    return F.col("amount")


# Ledger descriptions of document postings, as the books write them.
POSTING_TEXT = {
    "bill": "Bill for {party}",
    "non_billed_sale": "Sale to {party}: {details} (Qty: {quantity})",
    "billed_purchase": "Purchase from {party}: {details} (Qty: {quantity})",
    "purchase": "Purchase from {party}: {details} (Qty: {quantity})",
}
# Ledger description of a payment posting.
PAYMENT_TEXT = "Partial payment for {noun} #{document_id}"


def posting_description(kind: str) -> Column:
    """Ledger description of a document's posting; NULL text renders empty, NULL quantity as 1."""
    return render(POSTING_TEXT[kind], party=_party(kind), details=_details(kind),
                  quantity=F.coalesce(F.col("quantity"), F.lit(1)))


def _typed_null(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)


# Conformed column name -> function of kind giving its expression on that kind's table.
FIELDS: dict[str, Callable[[str], Column]] = {
    "id": lambda k: F.col("id"),
    "party_name": _party,
    "amount": _amount,
    "quantity": lambda k: F.col("quantity"),
    "doc_date": _doc_date,
    "business_time": _business_time,
    "details": _details,
    "gst_percentage": lambda k: (F.col("gst_percentage") if k in ("bill", "billed_purchase")
                                 else _typed_null(PCT)),
    "gst_amount": lambda k: F.col("gst_amount") if k == "bill" else _typed_null(MONEY),
    "total_amount": lambda k: F.col("total_amount") if k == "bill" else _typed_null(MONEY),
    "settlement_amount": settlement_amount,
    "paid_amount": lambda k: F.col("paid_amount"),
    "payment_type": lambda k: F.col("payment_type"),
    "payment_subtype": lambda k: F.col("payment_subtype"),
    "payment_status": lambda k: F.col("payment_status"),
    "created_at": lambda k: (F.col("created_at") if k != "bill"
                             else _typed_null(T.TimestampNTZType())),
    "posting_amount": posting_amount,
    "posting_description": posting_description,
}


def kind_frame(table: DataFrame, kind: str, columns: Iterable[str]) -> DataFrame:
    """Project one document table onto conformed columns, with a ``kind`` tag first."""
    return table.select(F.lit(kind).alias("kind"), *[FIELDS[c](kind).alias(c) for c in columns])


def all_documents(books, columns: Iterable[str], kinds: Iterable[str] = DOC_KINDS,
                  where: Callable[[DataFrame, str], Column] | None = None) -> DataFrame:
    """Union of the conformed projections of several kinds.

    ``where(table, kind)`` filters each table before projecting, so filters on
    stored columns are pushed into each scan.
    """
    columns = list(columns)
    frames = []
    for kind in kinds:
        table = books.table(DOC_TABLE[kind])
        if where is not None:
            table = table.filter(where(table, kind))
        frames.append(kind_frame(table, kind, columns))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
