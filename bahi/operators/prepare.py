"""Cleaning, pricing and validation of raw book rows.

These re-state what the entry forms and start-up migrations do to one row at
a time as projections over whole tables. None of them drops or merges rows
unless it says so; free text is kept exactly as stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import (
    DEFAULT_PURCHASE_RATE, ZERO, as_gross, bill_gst, gross, money, pct_of, round_money)
from bahi.functions.periods import to_date
from bahi.functions.text import ci_ai, eq_ci
from bahi.operators.documents import all_documents
from bahi.schemas import BOOK_TABLES, DOC_KINDS, DOC_TABLE, MONEY, PAYMENT_STATUSES, PCT, RATE
from bahi.session import checkpointed, small_side

# ---------------------------------------------------------------- N1, N2, N3

CONFORMED = ["id", "party_name", "amount", "quantity", "doc_date", "payment_type",
             "payment_subtype", "payment_status", "paid_amount"]


def conform_documents(books, kinds=DOC_KINDS) -> DataFrame:
    """The four document tables in one shape, with the defaults for missing terms.

    NULL quantity becomes 1, NULL payment type and subtype Cash, NULL status
    Paid. Everything else is kept as stored.
    """
    docs = all_documents(books, CONFORMED, kinds)
    return docs.select(
        "kind", "id", "party_name", "amount",
        F.coalesce("quantity", F.lit(1)).alias("quantity"), "doc_date",
        F.coalesce("payment_type", F.lit("Cash")).alias("payment_type"),
        F.coalesce("payment_subtype", F.lit("Cash")).alias("payment_subtype"),
        F.coalesce("payment_status", F.lit("Paid")).alias("payment_status"), "paid_amount")


def conform_table(table: DataFrame) -> DataFrame:
    """One stored document table with the same defaults, keeping its own columns."""
    defaults = {"quantity": F.lit(1), "payment_type": F.lit("Cash"),
                "payment_subtype": F.lit("Cash"), "payment_status": F.lit("Paid")}
    return table.select(*[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
                          for c in table.columns])


# Required text or values per kind, as the stored column names.
REQUIRED = {
    "bill": ["basic_amount", "date"],
    "non_billed_sale": ["customer_name", "amount", "date"],
    "billed_purchase": ["vendor_name", "amount", "date"],
    "purchase": ["vendor_name", "amount", "date", "item_details"],
}


def document_reasons(table: DataFrame, kind: str) -> Column:
    """Sorted distinct reasons a stored document row is rejected (empty when valid)."""
    checks = []
    for c in REQUIRED[kind]:
        missing = F.col(c).isNull()
        if isinstance(table.schema[c].dataType, T.StringType):
            missing = missing | F.col(c).rlike(r"^\s*$")
        checks.append(F.when(missing, F.lit(f"missing_{c}")))
    checks.append(F.when(F.col("quantity") < 1, F.lit("quantity_below_1")))
    amount = "basic_amount" if kind == "bill" else "amount"
    checks.append(F.when(F.col(amount) < 0, F.lit("negative_amount")))
    if kind in ("bill", "billed_purchase"):
        checks.append(F.when((F.col("gst_percentage") < 0) | (F.col("gst_percentage") > 100),
                             F.lit("rate_out_of_range")))
    status = F.col("payment_status")
    checks.append(F.when(status.isNotNull() & ~status.isin(*PAYMENT_STATUSES), F.lit("bad_payment_status")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_documents(books, kinds=DOC_KINDS) -> DataFrame:
    """(kind, id, reasons) of every rejected document row."""
    out = None
    for kind in kinds:
        table = books.table(DOC_TABLE[kind])
        rows = table.select(F.lit(kind).alias("kind"), "id", document_reasons(table, kind).alias("reasons"))
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.size("reasons") > 0)


def split_valid(table: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with reasons) of one document table."""
    tagged = table.withColumn("__reasons", document_reasons(table, kind))
    accepted = tagged.filter(F.size("__reasons") == 0).drop("__reasons")
    rejected = tagged.filter(F.size("__reasons") > 0).select(
        F.lit(DOC_TABLE[kind]).alias("table_name"), "id", F.col("__reasons").alias("reasons"))
    return accepted, rejected


def check_keys(books, tables=BOOK_TABLES) -> DataFrame:
    """Duplicate keys, repeated rate (name, type) pairs and dangling rate references."""
    frames = []
    for name in tables:
        t = books.table(name)
        key = t.columns[0]
        frames.append(t.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                      .filter(F.col("row_count") > 1)
                      .select(F.lit(name).alias("table_name"), F.lit("duplicate_id").alias("problem"),
                              F.col(key).cast("string").alias("key_value"), "row_count"))
    rates = books.tax_rates
    spelled = rates.groupBy("name", "type").agg(F.count(F.lit(1)).alias("n"))
    pairs = spelled.groupBy(ci_ai("name").alias("__n"), ci_ai("type").alias("__t")).agg(
        F.min(F.concat(F.col("name"), F.lit("|"), F.col("type"))).alias("key_value"),
        F.sum("n").alias("row_count"))
    frames.append(pairs.filter(F.col("row_count") > 1).select(
        F.lit("tax_rates").alias("table_name"), F.lit("duplicate_name_type").alias("problem"),
        "key_value", "row_count"))
    tx = books.tax_transactions.filter(F.col("tax_rate_id").isNotNull())
    dangling = tx.join(rates.select(F.col("id").alias("tax_rate_id")), "tax_rate_id", "left_anti")
    frames.append(dangling.groupBy("tax_rate_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("tax_transactions").alias("table_name"), F.lit("dangling_rate").alias("problem"),
        F.col("tax_rate_id").cast("string").alias("key_value"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "problem", "key_value", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------------- N4 to N13

def payment_terms(books, kinds=DOC_KINDS) -> DataFrame:
    """Starting terms of each document: Credit only for exactly ``Credit``; Credit starts
    Pending, Cash starts Paid; the subtype (Cash or Bank) is kept only for Cash; paid 0."""
    docs = all_documents(books, ["id", "payment_type", "payment_subtype"], kinds)
    credit = F.col("payment_type") == "Credit"
    subtype = F.when(credit, F.lit(None).cast("string")).when(
        F.col("payment_subtype").isin("Cash", "Bank"), F.col("payment_subtype")).otherwise(F.lit("Cash"))
    return docs.select("kind", "id",
                       F.when(credit, F.lit("Credit")).otherwise(F.lit("Cash")).alias("payment_type"),
                       subtype.alias("payment_subtype"),
                       F.when(credit, F.lit("Pending")).otherwise(F.lit("Paid")).alias("payment_status"),
                       F.lit(ZERO).cast(MONEY).alias("paid_amount"))


def price_bills(bills: DataFrame, default_rate=0) -> DataFrame:
    """GST and total of each bill: GST is basic x rate / 100 rounded half-up when the
    rate is above 0, else 0; quantity is not a multiplier."""
    rate = F.coalesce(F.col("gst_percentage"), F.lit(Decimal(str(default_rate))).cast(PCT))
    gst = bill_gst(F.col("basic_amount"), rate)
    return bills.withColumn("gst_amount", gst).withColumn(
        "total_amount", money(F.col("basic_amount") + F.col("gst_amount")))


def audit_bill_pricing(bills: DataFrame, default_rate=0) -> DataFrame:
    """Repriced GST and total per bill, and whether the stored values agree."""
    priced = price_bills(bills.select("id", "basic_amount", "gst_percentage",
                                      F.col("gst_amount").alias("__g"),
                                      F.col("total_amount").alias("__t")), default_rate)
    same = (F.coalesce(F.col("__g") == F.col("gst_amount"), F.lit(False))
            & F.coalesce(F.col("__t") == F.col("total_amount"), F.lit(False)))
    return priced.select("id", "gst_amount", "total_amount", same.alias("matches_stored"))


def price_purchases(billed_purchases: DataFrame) -> DataFrame:
    """Tax and gross of each billed purchase, exact and unrounded, 18% and CGST_SGST by default."""
    rate = F.coalesce(F.col("gst_percentage"), F.lit(DEFAULT_PURCHASE_RATE).cast(PCT))
    return billed_purchases.select(
        "id", F.coalesce(F.col("gst_type"), F.lit("CGST_SGST")).alias("gst_type"),
        rate.alias("gst_percentage"), as_gross(pct_of(F.col("amount"), rate)).alias("tax_amount"),
        as_gross(gross(F.col("amount"), rate)).alias("gross_amount"))


def prepare_expenses(expenses: DataFrame, as_of) -> DataFrame:
    """Missing GST is 18% of the amount (rounded half-up); a missing date is ``as_of``."""
    gst = F.coalesce(F.col("gst"), round_money(pct_of(F.col("amount"), F.lit(DEFAULT_PURCHASE_RATE))))
    day = F.lit(to_date(as_of)).cast(T.TimestampNTZType())
    return expenses.select("id", "amount", money(gst).alias("gst"), F.coalesce("date", day).alias("date"))


def stamp_documents(books, kinds=("non_billed_sale", "billed_purchase", "purchase")) -> DataFrame:
    """Business timestamp of date-only documents: the date at the time of day of entry."""
    docs = all_documents(books, ["id", "doc_date", "business_time", "created_at"], kinds)
    late = F.coalesce(F.to_date("created_at") > F.col("doc_date"), F.lit(False))
    return docs.select("kind", "id", F.col("business_time").alias("doc_time"), late.alias("entered_late"))


def backfill_totals(bills: DataFrame) -> DataFrame:
    """Totals of legacy bills rebuilt from basic amount and GST where missing or 0."""
    total = F.col("total_amount")
    repair = (total.isNull() | (total == 0)) & (F.col("basic_amount") > 0)
    fixed = money(F.col("basic_amount") + F.coalesce(F.col("gst_amount"), F.lit(0)))
    return bills.select("id", F.when(repair, fixed).otherwise(total).alias("total_amount"),
                        F.coalesce(repair, F.lit(False)).alias("backfilled"))


def backfill_paid(books, kinds=DOC_KINDS) -> DataFrame:
    """A missing paid amount: the settlement amount for Paid documents, else 0."""
    docs = all_documents(books, ["id", "paid_amount", "payment_status", "settlement_amount"], kinds)
    missing = F.col("paid_amount").isNull()
    fill = F.when(eq_ci("payment_status", "Paid"), F.coalesce("settlement_amount", F.lit(0))).otherwise(F.lit(0))
    return docs.select("kind", "id", money(F.when(missing, fill).otherwise(F.col("paid_amount"))).alias("paid_amount"),
                       missing.alias("backfilled"))


def prepare_filings(filings: DataFrame) -> DataFrame:
    """Amounts default to 0 and the net payable is collected less paid."""
    collected = F.coalesce("collected_amount", F.lit(0)).cast(MONEY)
    paid = F.coalesce("paid_amount", F.lit(0)).cast(MONEY)
    net = money(collected - paid)
    changed = F.coalesce(F.col("net_payable") != net, F.lit(True))
    return filings.select("id", collected.alias("collected_amount"), paid.alias("paid_amount"),
                          net.alias("net_payable"), changed.alias("net_changed"), "filing_date")


def normalise_filings(filings: DataFrame) -> DataFrame:
    """Stored filings with the normalised amounts, all other columns kept."""
    fixed = prepare_filings(filings).drop("net_changed", "filing_date")
    rest = filings.drop("collected_amount", "paid_amount", "net_payable")
    return rest.join(fixed, "id").select(*filings.columns)


def manual_entries(raw: DataFrame) -> DataFrame:
    """Ledger rows from hand-typed entries.

    ``raw`` has ``date_text`` (yyyy-MM-dd), ``time_text`` (HH:mm, may be empty),
    ``amount``, ``description``, ``transaction_type`` and ``narration``. The
    time falls back to midnight and the date text to NULL when unreadable; the
    type defaults to credit and the narration to empty text. No reference.
    """
    date_text = F.trim("date_text")
    with_time = F.try_to_timestamp(F.concat_ws(" ", date_text, F.trim("time_text")),
                                   F.lit("yyyy-MM-dd HH:mm"))
    midnight = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd"))
    when = F.coalesce(with_time, midnight).cast(T.TimestampNTZType())
    ttype = F.coalesce(F.nullif(F.trim("transaction_type"), F.lit("")), F.lit("credit"))
    return raw.select(
        when.alias("date"), money("amount").alias("amount"), "description",
        ttype.alias("transaction_type"), F.lit(None).cast("bigint").alias("reference_id"),
        F.lit(None).cast("string").alias("reference_type"),
        F.coalesce(F.col("narration"), F.lit("")).alias("narration"))


def prepare_rates(raw: DataFrame) -> DataFrame:
    """Rate rows from form input: active only for ``on``; an empty end date is NULL.

    ``raw`` has ``id`` (NULL for a new rate), ``name``, ``type``, ``rate``,
    ``description``, ``is_active`` (form checkbox text), ``hsn_code``,
    ``effective_from`` and ``effective_to`` as text.
    """
    return raw.select(
        "id", "name", F.coalesce(F.nullif(F.col("type"), F.lit("")), F.lit("GST")).alias("type"),
        F.col("rate").cast(RATE).alias("rate"), "description",
        F.col("is_active").eqNullSafe(F.lit("on")).alias("is_active"), "hsn_code",
        F.try_to_date(F.col("effective_from"), "yyyy-MM-dd").alias("effective_from"),
        F.try_to_date(F.nullif(F.trim("effective_to"), F.lit("")), "yyyy-MM-dd").alias("effective_to"))


# The project's default GST rates: (name, type, rate), in seeding order.
DEFAULT_RATES = [
    ("GST 5%", "GST", "5"), ("GST 12%", "GST", "12"), ("GST 18%", "GST", "18"), ("GST 28%", "GST", "28"),
    ("CGST 9%", "CGST", "9"), ("SGST 9%", "SGST", "9"), ("IGST 18%", "IGST", "18"),
]
DEFAULT_RATES_FROM = "2025-01-01"


def seed_default_rates(tax_rates: DataFrame, defaults=DEFAULT_RATES, effective_from=DEFAULT_RATES_FROM,
                       mode: str = "missing") -> DataFrame:
    """Existing rates (seeded false) plus each default whose (name, type) is missing,
    compared ignoring case and accents, with ids above the current maximum.

    With ``mode="empty"`` the defaults are added only when the table has no rows at all.
    """
    spark = tax_rates.sparkSession
    seed = spark.createDataFrame(
        [(i, n, t, Decimal(r)) for i, (n, t, r) in enumerate(defaults)],
        "__ord int, name string, type string, rate decimal(10,2)")
    have = tax_rates.select(ci_ai("name").alias("__n"), ci_ai("type").alias("__t")).distinct()
    if mode == "empty":
        rows_now = tax_rates.select(F.count(F.lit(1))).scalar()
        missing = seed.filter(rows_now == 0)
    elif mode == "missing":
        missing = seed.join(have, (ci_ai(seed["name"]) == F.col("__n")) & (ci_ai(seed["type"]) == F.col("__t")),
                            "left_anti")
    else:
        raise ValueError(f"unknown seeding mode {mode!r}")
    from bahi.functions.numbering import assign_ids
    added = assign_ids(tax_rates, missing, [F.col("__ord")])
    existing = tax_rates.select("id", "name", "type", "rate", "is_active", "effective_from",
                                F.lit(False).alias("seeded"))
    new = added.select("id", "name", "type", "rate", F.lit(True).alias("is_active"),
                       F.lit(to_date(effective_from)).alias("effective_from"), F.lit(True).alias("seeded"))
    return existing.unionByName(new)


DEFAULT_RATE_NAME = "GST 18%"


def seed_default_settings(settings: DataFrame, tax_rates: DataFrame, business_name: str = "", due_days: int = 20) -> DataFrame:
    """The tax settings, or one default row if there are none: monthly filings, due ``due_days`` after the period.

    The default rate is the one named ``GST 18%``, null if there is none.
    """
    present = settings.select(F.count(F.lit(1))).scalar()
    rate = tax_rates.where(F.col("name") == DEFAULT_RATE_NAME).select(F.min("id")).scalar()
    values = {"id": F.lit(1), "business_name": F.lit(business_name), "tax_period": F.lit("Monthly"), "gst_filing_due_date": F.lit(due_days),
              "default_tax_rate_id": rate}
    default = settings.sparkSession.range(1).where(present == 0).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in settings.schema.fields])
    return settings.unionByName(default)


# Tables that are typed in, and what each shows as an entry's amount.
ENTERED = {"bills": "total_amount", "non_billed_sales": "amount", "billed_purchases": "amount", "purchases": "amount",
           "ledger_entries": "amount", "expenses": "amount", "salary": "amount"}


def repeated_rows(table: DataFrame, amount: str) -> DataFrame:
    """``id``, ``original_id`` and ``amount`` of every row that equals one of a smaller id in all but id and entry time.

    A fingerprint of each row finds the few that may have a copy; only these are compared in full.
    Missing values equal each other, and text compares exactly.
    """
    values = [c for c in table.columns if c not in ("id", "created_at")]
    # Hashes skip nulls, so which values are missing is hashed too.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in values])
    marked = table.select("id", F.struct(*values).alias("row"), F.xxhash64(missing, *values).alias("print"))
    shared = checkpointed(marked.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print"))
    rows = marked.join(small_side(shared), "print", "left_semi")
    # Within rows, missing values count as equal.
    first = rows.groupBy("row").agg(F.min("id").alias("original_id"))
    return rows.join(first, "row").where(F.col("id") > F.col("original_id")).select("id", "original_id", F.col("row")[amount].alias("amount"))


def double_entries(books) -> DataFrame:
    """Documents, ledger entries, expenses and salaries keyed in more than once, each with the entry it repeats."""
    out = None
    for name, amount in ENTERED.items():
        found = repeated_rows(books.table(name), amount).select(F.lit(name).alias("table_name"), "id", "original_id", "amount")
        out = found if out is None else out.unionByName(found)
    return out
