"""Streams fed in several files, out of order and with repeats, stopped and restarted midway."""

import os

from pyspark.sql import functions as F

from bahi.operators import ledger as lg
from bahi.operators import statements as st
from bahi.schemas import DOC_TABLE, SCHEMAS
from bahi.sources.tables import Books
from bahi.streaming import changes, ledger_totals, postings, settlement
from tests.oracle import bag


def _drop_in(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files, newest rows first, so earlier rows arrive late."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("__piece", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.filter(F.col("__piece") == i).drop("__piece").write.parquet(path)
        paths.append(path)
    return paths


def _move(spark, src, dst_folder, n):
    """Make piece ``src`` arrive in the watched folder as one file, number ``n`` (an atomic rename)."""
    staging = f"{src}-staged"
    spark.read.parquet(src).coalesce(1).write.mode("errorifexists").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(dst_folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(dst_folder, f"batch{n}.parquet"))


def test_settlement_stream_with_late_repeats_and_restart(spark, data_root, scratch):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    pays = books.payments
    pieces = _drop_in(pays.unionByName(pays.limit(50)), f"{scratch}/pieces", 3, "paid_at")
    watched = f"{scratch}/landing"
    folder = f"{scratch}/state"
    for n, piece in enumerate(pieces[:2]):
        _move(spark, piece, watched, n)
    settlement.run_settlement(spark, watched, folder, max_files=1).awaitTermination()
    _move(spark, pieces[2], watched, 2)
    settlement.run_settlement(spark, watched, folder, max_files=1).awaitTermination()
    got = settlement.current_settlement(spark, books, folder).collect()
    assert bag(got) == bag(lg.settle_payments(books).collect())


def test_postings_stream_resumes_without_repeats(spark, data_root, scratch):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    sources, later = {}, {}
    for kind, table in DOC_TABLE.items():
        pieces = _drop_in(books.table(table), f"{scratch}/pieces/{table}", 2, "date")
        watched = f"{scratch}/landing/{table}"
        _move(spark, pieces[0], watched, 0)
        sources[kind], later[kind] = watched, pieces[1]
    folder = f"{scratch}/state"
    postings.run_postings(spark, sources, folder).awaitTermination()
    for kind, piece in later.items():
        _move(spark, piece, sources[kind], 1)
    postings.run_postings(spark, sources, folder).awaitTermination()
    postings.run_postings(spark, sources, folder).awaitTermination()
    got = postings.read_postings(spark, folder).collect()
    assert bag(got) == bag(lg.post_documents(books).collect())


def test_ledger_totals_stream_counts_late_entries_once(spark, data_root, scratch):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    pieces = _drop_in(books.ledger_entries, f"{scratch}/pieces", 3, "date")
    watched, folder = f"{scratch}/landing", f"{scratch}/state"
    _move(spark, pieces[0], watched, 0)
    ledger_totals.run_ledger_totals(spark, watched, folder).awaitTermination()
    _move(spark, pieces[1], watched, 1)
    _move(spark, pieces[2], watched, 2)
    ledger_totals.run_ledger_totals(spark, watched, folder, max_files=1).awaitTermination()
    ledger_totals.run_ledger_totals(spark, watched, folder).awaitTermination()
    got = ledger_totals.read_totals(spark, folder).collect()
    assert bag(got) == bag(st.ledger_totals(books.ledger_entries).collect())


def test_change_stream_out_of_order_with_redeliveries(spark, data_root, scratch):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    ch = books.document_changes
    pieces = _drop_in(ch.unionByName(ch.limit(40)), f"{scratch}/pieces", 3, "changed_at")
    watched, folder = f"{scratch}/landing", f"{scratch}/state"
    _move(spark, pieces[0], watched, 0)
    changes.run_changes(spark, books, watched, folder).awaitTermination()
    _move(spark, pieces[1], watched, 1)
    _move(spark, pieces[2], watched, 2)
    changes.run_changes(spark, books, watched, folder, max_files=1).awaitTermination()
    got = changes.current_changes(spark, books, folder).collect()
    assert bag(got) == bag(lg.changed_documents(books).collect())


def test_tables_are_current_after_every_batch_of_changes(spark, data_root, scratch):
    books = Books(spark, os.path.join(data_root, "sf0.001"))
    pieces = _drop_in(books.document_changes, f"{scratch}/pieces", 2, "changed_at")
    watched, folder = f"{scratch}/landing", f"{scratch}/state"
    for n, piece in enumerate(pieces):
        _move(spark, piece, watched, n)
        changes.run_changes(spark, books, watched, folder).awaitTermination()
        so_far = lg.changed_documents(books.replace(document_changes=spark.read.parquet(watched)))
        after = {table: lg.apply_changes_to_table(books.table(table), kind, so_far) for kind, table in DOC_TABLE.items()}
        expected = after | {"ledger_entries": lg.repost_changed(books.ledger_entries, books.replace(**after), so_far)}
        for table, rows in expected.items():
            assert bag(changes.current_table(spark, books, folder, table).collect()) == bag(rows.collect()), table


def _batches(folder, name):
    """The stream batches that a job's checkpoint below ``folder`` has finished."""
    return sum(len([f for f in files if f.isdigit()]) for at, _, files in os.walk(folder) if at.endswith("checkpoint/commits") and name in at)


def test_settlement_without_payments_is_empty(spark, scratch):
    b = Books(spark, scratch)
    os.makedirs(f"{scratch}/landing")
    settlement.run_settlement(spark, f"{scratch}/landing", f"{scratch}/state").awaitTermination()
    for table in DOC_TABLE.values():
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    assert settlement.current_settlement(spark, b, f"{scratch}/state").count() == 0
