"""Ledger posting, payment settlement and document changes, as batch jobs.

Each operator returns new rows or new table versions; nothing is updated in
place. Documents are identified by ``(kind, id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.functions.money import bill_gst, money
from bahi.functions.numbering import assign_ids
from bahi.functions.templates import render
from bahi.operators.documents import (
    PAYMENT_NOUN, PAYMENT_REFERENCE, PAYMENT_TEXT, POSTING_SIDE, all_documents)
from bahi.schemas import DOC_KINDS, PCT
from bahi.session import checkpointed
from bahi.sources.store import places


def by_kind(kind_col: Column, mapping: dict[str, str]) -> Column:
    out = None
    for key, value in mapping.items():
        out = (F.when(kind_col == key, F.lit(value)) if out is None
               else out.when(kind_col == key, F.lit(value)))
    return out


# ---------------------------------------------------------------- L1: document postings

def post_documents(books, kinds=DOC_KINDS) -> DataFrame:
    """One ledger posting per document, cash or credit alike.

    Sales are credits, purchases debits. Documents whose amount or date is NULL
    are not posted. See :mod:`bahi.operators.documents` for amounts, dates and
    descriptions.
    """
    docs = all_documents(books, ["id", "business_time", "posting_amount", "posting_description"],
                         kinds)
    return (docs.filter(F.col("posting_amount").isNotNull() & F.col("business_time").isNotNull())
            .select(F.col("kind").alias("reference_type"), F.col("id").alias("reference_id"),
                    F.col("business_time").alias("date"),
                    money("posting_amount").alias("amount"),
                    by_kind(F.col("kind"), POSTING_SIDE).alias("transaction_type"),
                    F.col("posting_description").alias("description")))


def ledger_rows(postings: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Postings in the ledger's column layout (without ids)."""
    return postings.select(
        "date", "amount", "description", "transaction_type", "reference_id", "reference_type",
        (created_at if created_at is not None else F.col("date")).alias("created_at"),
        F.lit(None).cast("string").alias("payment_note"),
        F.lit(None).cast("string").alias("narration"))


def new_ledger_rows(ledger: DataFrame, postings: DataFrame) -> DataFrame:
    """``postings`` as ledger rows with ascending ids above the ledger's maximum,
    in (date, reference type, reference id) order."""
    return assign_ids(ledger, ledger_rows(postings),
                      [F.col("date"), F.col("reference_type"), F.col("reference_id")])


def append_to_ledger(ledger: DataFrame, postings: DataFrame) -> DataFrame:
    """The ledger with ``postings`` appended under ids above its current maximum."""
    return ledger.unionByName(new_ledger_rows(ledger, postings).select(*ledger.columns))


# ---------------------------------------------------------------- L4: settlement

def _distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with identical repeats removed, clustered by (kind, document_id, day).

    Copies of a payment share every column, so they land in the same cluster and
    the de-duplication needs no shuffle of its own.
    """
    day = F.to_date("paid_at").alias("__day")
    clustered = payments.select("id", "kind", "document_id", "amount", "paid_at", day) \
        .repartition("kind", "document_id", "__day")
    return clustered.dropDuplicates()


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per (kind, document_id): the sum of payments and the largest prefix sum.

    Payments are applied in (paid_at, id) order. The capped fold
    ``p = min(T, p + x)`` then ends at ``S + min(p0, T - M)``, where ``S`` is
    the sum of payments and ``M`` the largest prefix sum. Prefix sums are
    worked out per day first and then per document over its days, so one
    document with very many payments is still spread over many tasks.
    """
    distinct = _distinct_payments(payments)
    in_day = Window.partitionBy("kind", "document_id", "__day").orderBy("paid_at", "id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    days = (distinct.withColumn("__prefix", F.sum("amount").over(in_day))
            .groupBy("kind", "document_id", "__day")
            .agg(F.sum("amount").alias("__s"), F.max("__prefix").alias("__m"),
                 F.count(F.lit(1)).alias("__n")))
    return join_days(days)


def join_days(days: DataFrame) -> DataFrame:
    """Totals per (kind, document_id) from the sum ``__s``, largest prefix sum ``__m`` and count ``__n`` of each ``__day``.

    A day may be any stretch of time, as long as those of a document do not overlap.
    """
    before = Window.partitionBy("kind", "document_id").orderBy("__day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__before", F.coalesce(F.sum("__s").over(before), F.lit(0)))
    return days.groupBy("kind", "document_id").agg(
        F.sum("__s").alias("paid_sum"),
        F.max(F.col("__before") + F.col("__m")).alias("max_prefix"),
        F.sum("__n").alias("payment_count"))


def payment_timeline(books, kinds=DOC_KINDS) -> DataFrame:
    """Paid amount, status and type of a document after each of its payments.

    One row per distinct payment on an existing document, in (paid_at, id)
    order. After payment k the fold has reached ``S_k + min(p0, T - M_k)``,
    with ``S_k`` the sum of the first k payments and ``M_k`` the largest such
    sum so far. Both are computed per (document, day) and carried across days
    from a per-day table, so no task holds a whole busy document.
    """
    distinct = _distinct_payments(books.payments)
    in_day = Window.partitionBy("kind", "document_id", "__day").orderBy("paid_at", "id")
    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    local = (distinct.withColumn("__s", F.sum("amount").over(running))
             .withColumn("__m", F.max("__s").over(running)))
    days = local.groupBy("kind", "document_id", "__day").agg(
        F.sum("amount").alias("__day_s"), F.max("__s").alias("__day_m"))
    before = Window.partitionBy("kind", "document_id").orderBy("__day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__c", F.coalesce(F.sum("__day_s").over(before), F.lit(0)))
    days = days.withColumn("__mx", F.max(F.col("__c") + F.col("__day_m")).over(before)) \
        .select("kind", "document_id", "__day", "__c", "__mx")
    steps = local.join(days, ["kind", "document_id", "__day"])
    prefix = F.col("__c") + F.col("__s")
    top = F.greatest(F.col("__mx"), F.col("__c") + F.col("__m"))
    docs = all_documents(books, ["id", "settlement_amount", "paid_amount"], kinds) \
        .withColumnRenamed("id", "document_id")
    joined = steps.join(docs, ["kind", "document_id"])
    paid, status, ptype = settled_terms(F.col("settlement_amount"), F.col("paid_amount"), prefix, top)
    return joined.select("kind", "document_id", F.col("id").alias("payment_id"), "paid_at", "amount",
                         paid.alias("paid_after"), status.alias("payment_status"),
                         ptype.alias("payment_type"))


def settled_terms(target: Column, start: Column, total: Column, max_prefix: Column):
    t = F.coalesce(target, F.lit(0))
    p0 = F.coalesce(start, F.lit(0))
    paid = money(total + F.least(p0, t - max_prefix))
    status = (F.when(paid >= t, F.lit("Paid")).when(paid > 0, F.lit("Partially Paid"))
              .otherwise(F.lit("Pending")))
    ptype = F.when(paid >= t, F.lit("Cash")).otherwise(F.lit("Credit"))
    return paid, status, ptype


def settle_payments(books, kinds=DOC_KINDS, settle_gross: bool = False) -> DataFrame:
    """Final paid amount, status and type of every existing document with payments.

    A document is Paid (and becomes Cash) once its paid amount reaches the
    settlement amount, Partially Paid (Credit) above 0, else Pending (Credit).
    Zero, negative and excess payments are applied as given; payments naming
    unknown documents are ignored. Billed purchases settle against their
    pre-tax amount (``settle_gross`` uses the gross instead).
    """
    return settle_totals(books, payment_totals(books.payments), kinds, settle_gross)


def settle_totals(books, totals: DataFrame, kinds=DOC_KINDS, settle_gross: bool = False) -> DataFrame:
    """The settled terms that follow from payment totals; see :func:`settle_payments`."""
    docs = all_documents(books, ["id", "settlement_amount", "paid_amount", "gst_percentage"], kinds)
    if settle_gross:
        from bahi.functions.money import DEFAULT_PURCHASE_RATE, gross, round_money
        rate = F.coalesce("gst_percentage", F.lit(DEFAULT_PURCHASE_RATE).cast(PCT))
        docs = docs.withColumn("settlement_amount", F.when(
            F.col("kind") == "billed_purchase",
            round_money(gross(F.col("settlement_amount"), rate))).otherwise(F.col("settlement_amount")))
    joined = totals.join(docs.withColumnRenamed("id", "document_id"), ["kind", "document_id"])
    paid, status, ptype = settled_terms(F.col("settlement_amount"), F.col("paid_amount"),
                                         F.col("paid_sum"), F.col("max_prefix"))
    return joined.select("kind", "document_id", paid.alias("paid_amount"),
                         status.alias("payment_status"), ptype.alias("payment_type"))


def apply_settlement(table: DataFrame, kind: str, settled: DataFrame) -> DataFrame:
    """A new version of one document table with settled terms; other documents unchanged.

    ``table`` has the ``business_month`` it is written by, which must not be null. The narrow settled
    terms look up the months of their documents and go where these are written. So whole documents
    are shuffled once, for the join and for the writing, within :func:`bahi.session.joins_keep_places`.
    """
    mine = settled.filter(F.col("kind") == kind).select(
        F.col("document_id").alias("__sid"), F.col("paid_amount").alias("__paid"),
        F.col("payment_status").alias("__status"), F.col("payment_type").alias("__type"))
    months = table.select(F.col("id").alias("__sid"), F.col("business_month").alias("__month")).repartition("__sid").distinct()
    here, there = places("business_month", "id"), places("__month", "__sid")
    same_place = [a == b for a, b in zip(here, there, strict=True)]
    joined = table.repartition(*here).join(mine.join(months, "__sid").repartition(*there),
                                           [*same_place, F.col("id") == F.col("__sid")], "left")
    hit = F.col("__sid").isNotNull()
    out = (joined.withColumn("paid_amount", F.when(hit, F.col("__paid")).otherwise(F.col("paid_amount")))
           .withColumn("payment_status", F.when(hit, F.col("__status")).otherwise(F.col("payment_status")))
           .withColumn("payment_type", F.when(hit, F.col("__type")).otherwise(F.col("payment_type"))))
    return out.select(*table.columns)


# ---------------------------------------------------------------- L5: payment postings

def post_payments(books, kinds=DOC_KINDS) -> DataFrame:
    """One posting per distinct positive payment on a known document, uncapped."""
    pays = (books.payments.filter(F.col("amount") > 0)
            .select("id", "kind", "document_id", "amount", "paid_at")
            .dropDuplicates())  # spread by payment, so a busy document is not one task
    docs = all_documents(books, ["id"], kinds).withColumnRenamed("id", "document_id")
    known = pays.join(docs, ["kind", "document_id"], "left_semi")
    side = by_kind(F.col("kind"), POSTING_SIDE)
    noun = by_kind(F.col("kind"), PAYMENT_NOUN)
    return known.select(
        F.col("id").alias("payment_id"),
        by_kind(F.col("kind"), PAYMENT_REFERENCE).alias("reference_type"),
        F.col("document_id").alias("reference_id"), F.col("paid_at").alias("date"), "amount",
        side.alias("transaction_type"),
        render(PAYMENT_TEXT, noun=noun, document_id=F.col("document_id")).alias("description"))


# ---------------------------------------------------------------- L2, L3: document changes

CHANGE_FIELDS = ["party_name", "amount", "quantity", "gst_percentage", "payment_type",
                  "doc_date", "details"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per (kind, document_id): whether any change deletes it, and its latest update.

    Redelivered copies change neither the latest update nor the delete flag, so
    no de-duplication pass is needed; the aggregate combines partially per task.
    """
    order = F.when(F.col("op") == "update", F.struct("changed_at", "change_id"))
    values = F.struct(*CHANGE_FIELDS)
    return changes.groupBy("kind", "document_id").agg(
        F.bool_or(F.col("op") == "delete").alias("deleted"),
        F.max_by(values, order).alias("__latest"))


def changed_documents(books, kinds=DOC_KINDS) -> DataFrame:
    """Edits and deletions of the change feed, resolved per existing document and repriced.

    Payment terms restart from the payment type (Credit only when exactly
    ``Credit``); a bill's total is its amount plus GST at the new rate.
    """
    return resolve_changes(books, latest_changes(books.document_changes), kinds)


def edited_values(v: Column) -> dict[str, Column]:
    """What an edit with the fields ``v`` makes of a document of the row's ``kind``."""
    is_bill = F.col("kind") == "bill"
    credit = v["payment_type"] == "Credit"
    rate = F.when(F.col("kind").isin("bill", "billed_purchase"), v["gst_percentage"]).cast(PCT)
    total = F.when(is_bill, money(v["amount"] + bill_gst(v["amount"], rate))).otherwise(v["amount"])
    return {"party_name": v["party_name"], "amount": v["amount"], "quantity": v["quantity"], "gst_percentage": rate,
            "total_amount": money(total),
            "payment_type": F.when(credit, F.lit("Credit")).otherwise(F.lit("Cash")),
            "payment_status": F.when(credit, F.lit("Pending")).otherwise(F.lit("Paid")),
            "doc_date": v["doc_date"], "details": v["details"]}


def resolve_changes(books, latest: DataFrame, kinds=DOC_KINDS) -> DataFrame:
    """Resolve aggregated changes (see :func:`latest_changes`) against the existing documents."""
    docs = all_documents(books, ["id"], kinds).withColumnRenamed("id", "document_id")
    known = latest.join(docs, ["kind", "document_id"], "left_semi")
    values = edited_values(F.col("__latest"))
    return known.select("kind", "document_id", "deleted",
                        *[F.when(~F.col("deleted"), value).alias(name) for name, value in values.items()])


# Stored column of each conformed change field, per kind (None: the kind has no such column).
_STORED = {
    "bill": {"party_name": "customer_name", "amount": "basic_amount", "quantity": "quantity",
             "gst_percentage": "gst_percentage", "details": None},
    "non_billed_sale": {"party_name": "customer_name", "amount": "amount", "quantity": "quantity",
                        "gst_percentage": None, "details": "item_details"},
    "billed_purchase": {"party_name": "vendor_name", "amount": "amount", "quantity": "quantity",
                        "gst_percentage": "gst_percentage", "details": "description"},
    "purchase": {"party_name": "vendor_name", "amount": "amount", "quantity": "quantity",
                 "gst_percentage": None, "details": "item_details"},
}


def apply_changes_to_table(table: DataFrame, kind: str, changed: DataFrame) -> DataFrame:
    """A new version of one document table: edits applied (paid amount kept), deletions removed."""
    mine = changed.filter(F.col("kind") == kind)
    cols = {c: F.col(f"__c_{c}") for c in mine.columns if c not in ("kind",)}
    renamed = mine.select(*[F.col(c).alias(f"__c_{c}") for c in mine.columns if c != "kind"])
    joined = table.join(renamed, table["id"] == renamed["__c_document_id"], "left")
    joined = joined.filter(~F.coalesce(cols["deleted"], F.lit(False)))
    hit = cols["document_id"].isNotNull()
    out = joined
    for field, stored in _STORED[kind].items():
        if stored:
            out = out.withColumn(stored, F.when(hit, cols[field]).otherwise(F.col(stored)))
    if kind == "bill":
        new_gst = bill_gst(cols["amount"], cols["gst_percentage"])
        new_date = cols["doc_date"].cast(T.TimestampNTZType())
        out = (out.withColumn("gst_amount", F.when(hit, new_gst).otherwise(F.col("gst_amount")))
               .withColumn("total_amount", F.when(hit, cols["total_amount"]).otherwise(F.col("total_amount")))
               .withColumn("date", F.when(hit, new_date).otherwise(F.col("date"))))
    else:
        out = out.withColumn("date", F.when(hit, cols["doc_date"]).otherwise(F.col("date")))
    out = (out.withColumn("payment_type", F.when(hit, cols["payment_type"]).otherwise(F.col("payment_type")))
           .withColumn("payment_status", F.when(hit, cols["payment_status"]).otherwise(F.col("payment_status"))))
    return out.select(*table.columns)


def repost_changed(ledger: DataFrame, books_after, changed: DataFrame) -> DataFrame:
    """The ledger with postings of edited documents rewritten and of deleted ones removed.

    An edit that leaves a document without amount or date removes its posting, as such a document
    would not be posted. Payment postings and manual entries stay as they are.
    """
    edited = changed.filter(~F.col("deleted")).select(
        F.col("kind").alias("reference_type"), F.col("document_id").alias("reference_id"),
        F.when(F.col("kind") == "bill", F.format_string(
            "Bill from %s (Qty: %s)", F.coalesce("party_name", F.lit("")), F.coalesce(F.col("quantity").cast("string"), F.lit("0")))
        ).alias("edit_text"))
    fresh = (post_documents(books_after).join(edited, ["reference_type", "reference_id"])
             .withColumn("description", F.coalesce("edit_text", "description")).drop("edit_text"))
    gone = changed.select(F.col("kind").alias("__k"), F.col("document_id").alias("__d")).join(
        fresh.select(F.col("reference_type").alias("__k"), F.col("reference_id").alias("__d")), ["__k", "__d"], "left_anti")
    key_type = F.lower(F.col("reference_type"))
    kept = ledger.join(gone, (key_type == F.col("__k")) & (F.col("reference_id") == F.col("__d")),
                       "left_anti")
    new = fresh.select(F.col("reference_type").alias("__k"), F.col("reference_id").alias("__d"),
                       F.col("date").alias("__date"), F.col("amount").alias("__amount"),
                       F.col("description").alias("__desc"))
    joined = kept.join(new, (key_type == F.col("__k")) & (F.col("reference_id") == F.col("__d")), "left")
    hit = F.col("__k").isNotNull()
    out = (joined.withColumn("date", F.when(hit, F.col("__date")).otherwise(F.col("date")))
           .withColumn("amount", F.when(hit, F.col("__amount")).otherwise(F.col("amount")))
           .withColumn("description", F.when(hit, F.col("__desc")).otherwise(F.col("description"))))
    return out.select(*ledger.columns)


def delete_requests(books, kinds=DOC_KINDS) -> DataFrame:
    """(kind, document_id) of existing documents named by a delete change."""
    deletes = (books.document_changes.filter(F.col("op") == "delete")
               .select("kind", "document_id").distinct())
    docs = all_documents(books, ["id"], kinds).withColumnRenamed("id", "document_id")
    return deletes.join(docs, ["kind", "document_id"], "left_semi")


def removed_postings(books, kinds=DOC_KINDS) -> DataFrame:
    """Ledger rows that deleting the requested documents removes: their own postings only."""
    targets = delete_requests(books, kinds).select(F.col("kind").alias("__k"),
                                                   F.col("document_id").alias("__d"))
    le = books.ledger_entries.filter(F.lower("reference_type").isin(*kinds))
    hit = le.join(targets, (F.lower(le["reference_type"]) == F.col("__k"))
                  & (le["reference_id"] == F.col("__d")), "left_semi")
    return hit.select("id", "reference_type", "reference_id")


# ---------------------------------------------------------------- checks of the ledger

def ledger_reconciliation(books, kinds=DOC_KINDS) -> DataFrame:
    """Documents whose postings are missing, repeated or of another amount, and orphan postings."""
    le = books.ledger_entries
    posted = (le.filter(F.col("reference_type").isin(*kinds) & F.col("reference_id").isNotNull())
              .groupBy(F.col("reference_type").alias("kind"), F.col("reference_id").alias("document_id"))
              .agg(F.sum("amount").alias("posted_amount"), F.count(F.lit(1)).alias("posting_count")))
    docs = all_documents(books, ["id", "business_time", "posting_amount"], kinds).select(
        "kind", F.col("id").alias("document_id"),
        F.when(F.col("business_time").isNotNull(), money("posting_amount")).alias("expected_amount"),
        F.lit(True).alias("__exists"))
    both = docs.join(posted, ["kind", "document_id"], "full_outer")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    n = F.coalesce(F.col("posting_count"), F.lit(0))
    issue = (F.when(~exists, F.lit("orphan_posting"))
             .when((n == 0) & F.col("expected_amount").isNotNull(), F.lit("missing_posting"))
             .when(n > 1, F.lit("duplicate_posting"))
             .when((n == 1) & ~F.col("expected_amount").eqNullSafe(F.col("posted_amount")),
                   F.lit("amount_differs")))
    return both.select("kind", "document_id", issue.alias("issue"), "expected_amount",
                       money("posted_amount").alias("posted_amount"),
                       n.cast("bigint").alias("posting_count")).filter(F.col("issue").isNotNull())


def payment_audit(books, kinds=DOC_KINDS) -> DataFrame:
    """Flags per distinct payment id: repeated, unknown document, non-positive,
    dated before its document, or arrived after a later-dated payment.

    Ids follow arrival order. "Arrived late" needs the latest paid_at among all
    smaller ids: a running maximum in id order, worked out inside ranges of ids and
    then carried across them. There are as many ranges as shuffle partitions,
    however sparse the ids, so no task sees the whole table.
    """
    # Copies of a payment are identical, so grouping on every column is grouping by id.
    per_id = (books.payments.groupBy("id", "kind", "document_id", "amount", "paid_at")
              .agg(F.count(F.lit(1)).alias("__copies")))
    parts = int(per_id.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the parts are kept once and read twice.
    per_id = checkpointed(per_id.repartitionByRange(parts, "id").withColumn("__part", F.spark_partition_id()))
    known = F.when(F.col("id").isNotNull(), F.col("paid_at"))  # a missing id comes before no other
    earlier = Window.partitionBy("__part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    carried = per_id.groupBy("__part").agg(F.max(known).alias("__part_max")).select(
        "__part", F.max("__part_max").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    per_id = per_id.withColumn("__max_before", F.max(known).over(earlier)).join(F.broadcast(carried), "__part")
    docs = all_documents(books, ["id", "doc_date"], kinds).select(
        "kind", F.col("id").alias("document_id"), "doc_date", F.lit(True).alias("__known"))
    out = per_id.join(docs, ["kind", "document_id"], "left")
    latest_before = F.greatest("__max_before", "__carry")
    return out.select(
        "id", "kind", "document_id", "amount", "paid_at",
        (F.col("__copies") > 1).alias("repeated"),
        F.col("__known").isNull().alias("unknown_document"),
        (F.col("amount") <= 0).alias("non_positive"),
        F.coalesce(F.to_date("paid_at") < F.col("doc_date"), F.lit(False)).alias("before_document"),
        F.coalesce(latest_before > F.col("paid_at"), F.lit(False)).alias("late_arrival"))


# ---------------------------------------------------------------- generic table changes

def append_rows(table: DataFrame, rows: DataFrame, order: list[Column], key: str = "id",
                stamp_col: str | None = "created_at", stamp=None) -> DataFrame:
    """``table`` with ``rows`` inserted under ascending ids above its maximum, in ``order``.

    Columns ``rows`` lacks are NULL; ``stamp_col`` is set to ``stamp`` (a literal
    entry time) where the row has none.
    """
    cols = table.columns
    fill = [F.col(c) if c in rows.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
            for c in cols if c != key]
    new = rows.select(*fill)
    if stamp_col and stamp_col in cols and stamp is not None:
        new = new.withColumn(stamp_col, F.coalesce(F.col(stamp_col), F.lit(stamp).cast(
            table.schema[stamp_col].dataType)))
    added = assign_ids(table, new, order, id_col=key)
    return table.unionByName(added.select(*cols))


def lookup(table: DataFrame, keys, key: str = "id") -> DataFrame:
    """Rows of ``table`` with the given keys: a literal list, or a frame of keys (semi-join)."""
    if isinstance(keys, DataFrame):
        return table.join(keys.select(key).distinct(), key, "left_semi")
    return table.filter(F.col(key).isin(list(keys)))


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys``; no cascade."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


def upsert(table: DataFrame, changes: DataFrame, key: str = "id",
           order: list[Column] | None = None, latest_by: list[str] | None = None) -> DataFrame:
    """Rows with a key update that row (an unknown key is a no-op); rows without are inserted.

    Of several updates of one key the last counts, in the order of the columns ``latest_by`` of
    ``changes`` (say, when each was made). Without that order, and among equals, it is the one with
    the greatest values, compared column by column.

    Updates set every column, NULL included. Inserted rows get ids above the
    current maximum, in ``order`` (default: the table's columns).
    """
    cols = table.columns
    updates = changes.filter(F.col(key).isNotNull())
    inserts = changes.filter(F.col(key).isNull())
    values = F.struct(*[F.col(c) for c in cols if c != key])
    upd = (updates.groupBy(F.col(key).alias("__key")).agg(F.max_by(values, F.struct(*(latest_by or []), values)).alias("__u"))
           .select("__key", *[F.col("__u")[c].alias(f"__u_{c}") for c in cols if c != key]))
    joined = table.join(upd, table[key] == upd["__key"], "left")
    hit = F.col("__key").isNotNull()
    updated = joined.select(*[F.col(c) if c == key else
                              F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    order = order or [F.col(c) for c in cols if c != key]
    added = assign_ids(table, inserts.select(*[c for c in cols if c != key]), order, id_col=key)
    return updated.unionByName(added.select(*cols))


def detach_rates(tax_transactions: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Rate references to removed rates set to NULL, as the rate key does on delete."""
    tx = tax_transactions.select("id", "tax_rate_id").distinct()
    rate_ids = tax_rates.select(F.col("id").alias("__rid")).distinct()
    joined = tx.join(rate_ids, tx["tax_rate_id"] == rate_ids["__rid"], "left")
    dangling = F.col("tax_rate_id").isNotNull() & F.col("__rid").isNull()
    return joined.select("id", F.when(dangling, F.lit(None).cast("bigint"))
                         .otherwise(F.col("tax_rate_id")).alias("tax_rate_id"),
                         dangling.alias("detached"))
