"""Stream jobs over a books folder: run until every arrived row is processed, then return the
stream's current result. Sink and checkpoint lie in a folder named by the job and its input tables,
in every session the same, so running again goes on with the files that arrived since."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bahi.schemas import DOC_TABLE
from bahi.sources.tables import Books, table_path
from bahi.streaming import changes, ledger_totals, postings, settlement
from bahi.streaming.sources import stream_folder


def _folder(spark: SparkSession, job: str, books_dir: str, tables: Iterable[str], out_dir: str | None, fixed: Iterable[str] = ()) -> str:
    streamed, start = ({name: table_path(books_dir, name) for name in names} for names in (tables, fixed))
    return stream_folder(spark, job, streamed, out_dir, start)


def stream_postings(spark: SparkSession, books_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post the four document tables as streams into a ledger sink."""
    folder = _folder(spark, "stream_postings", books_dir, DOC_TABLE.values(), out_dir)
    sources = {kind: table_path(books_dir, table) for kind, table in DOC_TABLE.items()}
    postings.run_postings(spark, sources, folder).awaitTermination()
    return postings.read_postings(spark, folder)


def stream_settlement(spark: SparkSession, books_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle the payment stream against the document tables as they are."""
    folder = _folder(spark, "stream_settlement", books_dir, ["payments"], out_dir)
    settlement.run_settlement(spark, table_path(books_dir, "payments"), folder).awaitTermination()
    return settlement.current_settlement(spark, Books(spark, books_dir), folder)


def stream_ledger_totals(spark: SparkSession, books_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live credits, debits and balance of the ledger stream."""
    folder = _folder(spark, "stream_ledger_totals", books_dir, ["ledger_entries"], out_dir)
    ledger_totals.run_ledger_totals(spark, table_path(books_dir, "ledger_entries"), folder).awaitTermination()
    return ledger_totals.read_totals(spark, folder)


def stream_document_changes(spark: SparkSession, books_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change-feed stream to the document tables and the ledger, batch by batch."""
    books = Books(spark, books_dir)
    folder = _folder(spark, "stream_document_changes", books_dir, ["document_changes"], out_dir, [*DOC_TABLE.values(), "ledger_entries"])
    changes.run_changes(spark, books, table_path(books_dir, "document_changes"), folder).awaitTermination()
    return changes.current_changes(spark, books, folder)
