"""Apply document edits and deletions as the change feed arrives.

Per document, the delete flag (any delete) and the latest update (by changed_at, then change_id) do
not depend on arrival order and ignore redelivered copies, so they are kept as a streaming aggregate
in the checkpointed state store. Each batch resolves the documents whose aggregate changed, reprices
them, and stores the rows that this changes in the document tables and in the ledger. The tables are
merged on read, the starting rows with the latest stored ones, so they are current after every batch.
A batch replayed after a stop is worked out and written again, and its last attempt counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.operators import ledger as lg
from bahi.schemas import DOC_KINDS, DOC_TABLE, SCHEMAS
from bahi.session import checkpointed
from bahi.sources.store import column_list, latest_rows, read_batches, write_batch
from bahi.streaming.sources import read_stream


def _touched(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after``, and those of ``before`` that are gone, marked ``removed``."""
    gone = before.join(after.select("id"), "id", "left_anti")
    return after.withColumn("removed", F.lit(False)).unionByName(gone.withColumn("removed", F.lit(True)))


def store_changed_rows(books, changed: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rows of the document tables and the ledger that the resolved changes touch."""
    named = changed.select("kind", "document_id")
    after = {}
    for kind, table in DOC_TABLE.items():
        mine = named.where(F.col("kind") == kind).select(F.col("document_id").alias("id"))
        before = books.table(table).join(mine, "id", "left_semi")
        after[table] = lg.apply_changes_to_table(before, kind, changed)
        write_batch(_touched(before, after[table]), f"{folder}/{table}", batch_id)
    ledger = books.ledger_entries
    postings = ledger.join(named, (F.lower("reference_type") == F.col("kind")) & (F.col("reference_id") == F.col("document_id")), "left_semi")
    write_batch(_touched(postings, lg.repost_changed(postings, books.replace(**after), changed)), f"{folder}/ledger_entries", batch_id)


def run_changes(spark: SparkSession, books, changes_path: str, folder: str,
                max_files: int | None = None, available_now: bool = True, kinds=DOC_KINDS):
    """Start the change stream; ``books`` holds the tables as they were before any change."""

    def apply(updated: DataFrame, batch_id: int) -> None:
        changed = checkpointed(lg.resolve_changes(books, updated, kinds))
        store_changed_rows(books, changed, folder, batch_id)
        write_batch(changed, f"{folder}/changed_documents", batch_id)

    changes = read_stream(spark, changes_path, "document_changes", max_files)
    state = lg.latest_changes(changes)
    writer = (state.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_changes(spark: SparkSession, books, folder: str) -> DataFrame:
    """The latest resolved change of every changed document."""
    columns = column_list(lg.changed_documents(books).schema)
    return latest_rows(read_batches(spark, f"{folder}/changed_documents", columns), ["kind", "document_id"])


def current_table(spark: SparkSession, books, folder: str, name: str) -> DataFrame:
    """A document table or the ledger (``ledger_entries``) as all changes so far leave it."""
    stored = read_batches(spark, f"{folder}/{name}", f"{column_list(SCHEMAS[name])}, removed boolean")
    latest = latest_rows(stored, ["id"])
    base = books.table(name)
    return base.join(latest.select("id"), "id", "left_anti").select(*base.columns).unionByName(
        latest.where("not removed").select(*base.columns))
