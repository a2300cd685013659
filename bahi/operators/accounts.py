"""Accounts with running balances: the rebuilt ledger, and a statement for every customer and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import money
from bahi.functions.numbering import running_totals
from bahi.functions.text import ci_ai, eq_ci
from bahi.operators.documents import PAYMENT_REFERENCE, all_documents
from bahi.operators.ledger import by_kind, post_documents, post_payments
from bahi.operators.statements import credit_purchases, credit_sales
from bahi.schemas import DOC_KINDS
from bahi.session import checkpointed, small_side


def kept_entries(books) -> DataFrame:
    """The ledger rows that no document or payment posting replaces.

    Postings of documents go, whether or not their document still exists; postings of payments go
    if it does. Entries typed by hand and those with other labels stay.
    """
    ledger = books.ledger_entries
    of_document = F.coalesce(F.col("reference_type").isin(*DOC_KINDS) & F.col("reference_id").isNotNull(), F.lit(False))
    documents = all_documents(books, ["id"]).select(by_kind(F.col("kind"), PAYMENT_REFERENCE).alias("reference_type"), F.col("id").alias("reference_id"))
    return ledger.where(~of_document).join(documents, ["reference_type", "reference_id"], "left_anti").select(*ledger.columns)


def rebuild_ledger(books) -> DataFrame:
    """The whole ledger anew, in date order: postings of all documents and payments, and the entries that stay.

    ``id`` numbers the entries from 1, ``entry_source`` (document, payment or kept) and ``source_id``
    tell where each comes from, and ``balance`` is credits less debits up to and with the entry. The
    other columns are those of the ledger.
    """
    def entries(rows: DataFrame, source: str, key: str) -> DataFrame:
        extra = {"created_at": F.col("date"), "payment_note": F.lit(None).cast("string"), "narration": F.lit(None).cast("string")}
        return rows.select(F.lit(source).alias("entry_source"), F.col(key).alias("source_id"), "reference_type", "reference_id", "date", "amount",
                           "transaction_type", "description", *[F.col(c) if c in rows.columns else extra[c].alias(c) for c in extra])

    rows = (entries(post_documents(books), "document", "reference_id")
            .unionByName(entries(post_payments(books), "payment", "payment_id"))
            .unionByName(entries(kept_entries(books), "kept", "id")))
    signed = F.when(eq_ci("transaction_type", "credit"), F.col("amount")).when(eq_ci("transaction_type", "debit"), -F.col("amount"))
    order = [F.col("date"), F.col("entry_source"), F.col("reference_type").asc_nulls_first(), F.col("source_id")]
    out = running_totals(rows.withColumn("__signed", signed), order, "__signed", position="id")
    return out.select("id", *rows.columns, "balance")


def party_statements(books) -> DataFrame:
    """Every credit document and its payments per customer and vendor, in time order, with the balance after each.

    A document counts with its outstanding balance, a payment lowers the balance by its whole amount,
    refunds raise it. Names equal ignoring case and accents are one party under their smallest
    spelling. Undated documents come first, and a document before payments of the same time.
    """
    sales = credit_sales(books).select(
        F.lit("receivable").alias("side"), F.col("customer_name").alias("spelling"),
        F.when(F.col("sale_type") == "non_billed", "non_billed_sale").otherwise(F.col("sale_type")).alias("kind"),
        F.col("id").alias("document_id"), F.col("date").alias("entry_time"), "balance")
    buys = credit_purchases(books).select(
        F.lit("payable").alias("side"), F.col("vendor_name").alias("spelling"), F.col("purchase_type").alias("kind"),
        F.col("id").alias("document_id"), F.col("date").cast(T.TimestampNTZType()).alias("entry_time"), "balance")
    documents = sales.unionByName(buys)
    # One row for each spelling, so the busiest party's name is as light as any other's.
    spellings = documents.select("side", "spelling").distinct()
    parties = spellings.groupBy("side", ci_ai("spelling").alias("folded")).agg(F.min("spelling").alias("party"))
    named = checkpointed(spellings.alias("s").join(
        parties.alias("p"), (F.col("s.side") == F.col("p.side")) & (ci_ai("spelling") == F.col("folded"))).select("s.side", "spelling", "party"))
    documents = documents.join(small_side(named), ["side", "spelling"], "left").drop("spelling")  # a missing name stays missing
    payments = books.payments.select("id", "kind", "document_id", "amount", "paid_at").distinct()
    paid = payments.join(documents.select("side", "party", "kind", "document_id"), ["kind", "document_id"]).select(
        "side", "party", F.lit("payment").alias("entry"), "kind", "document_id", F.col("id").alias("payment_id"), F.col("paid_at").alias("entry_time"),
        money(-F.col("amount")).alias("amount"))
    entries = documents.select(
        "side", "party", F.lit("document").alias("entry"), "kind", "document_id", F.lit(None).cast("bigint").alias("payment_id"), "entry_time",
        money(F.coalesce("balance", F.lit(0))).alias("amount")).unionByName(paid)
    order = [F.col("entry_time").asc_nulls_first(), F.col("entry"), F.col("kind"), F.col("document_id"), F.col("payment_id")]
    return running_totals(entries, order, "amount", by=("side", "party"))
