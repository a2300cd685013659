"""Keep each document's paid amount, status and type current as payments arrive.

Settlement is an ordered fold, and payments can arrive late, out of order and twice. Payments are
therefore kept as streaming state per document and hour, as a set, so that copies count once. A
batch looks up only the hours it brings payments for, works out their sum and largest prefix sum
again and stores these. Reading the settlement joins the hours of each document in their order:
after every batch it is what all payments so far amount to, and no batch reads earlier payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.operators.ledger import join_days, settle_totals
from bahi.schemas import DOC_KINDS
from bahi.sources.store import latest_rows, read_batches, write_batch
from bahi.streaming.sources import read_stream

HOURS = "kind string, document_id bigint, hour timestamp_ntz, total decimal(38,2), highest decimal(38,2), payments bigint"


def _running(payments: Column) -> Column:
    """Sum and largest prefix sum of payments (time, id, amount) in their order."""
    start = F.struct(F.lit(0).cast("decimal(38,2)").alias("total"), F.lit(None).cast("decimal(38,2)").alias("highest"))

    def add(so_far: Column, payment: Column) -> Column:
        total = (so_far["total"] + F.coalesce(payment["amount"], F.lit(0))).cast("decimal(38,2)")
        return F.struct(total.alias("total"), F.greatest(so_far["highest"], total).alias("highest"))

    return F.aggregate(F.array_sort(payments), start, add)


def run_settlement(spark: SparkSession, payments_path: str, folder: str, max_files: int | None = None, available_now: bool = True):
    """Start the settlement stream over the payments that arrive at ``payments_path``."""

    def publish(hours: DataFrame, batch_id: int) -> None:
        rows = hours.withColumn("sums", _running(F.col("payments"))).select(
            "kind", "document_id", "hour", "sums.total", "sums.highest", F.size("payments").cast("bigint").alias("payments"))
        write_batch(rows, f"{folder}/hours", batch_id)

    payments = read_stream(spark, payments_path, "payments", max_files)
    hours = payments.groupBy("kind", "document_id", F.date_trunc("hour", "paid_at").cast("timestamp_ntz").alias("hour")).agg(
        F.collect_set(F.struct("paid_at", "id", "amount")).alias("payments"))
    writer = hours.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_settlement(spark: SparkSession, books, folder: str, kinds=DOC_KINDS) -> DataFrame:
    """The settled terms of every document of ``books`` that the stream has seen payments for."""
    hours = latest_rows(read_batches(spark, f"{folder}/hours", HOURS), ["kind", "document_id", "hour"])
    days = hours.withColumnsRenamed({"hour": "__day", "total": "__s", "highest": "__m", "payments": "__n"})
    return settle_totals(books, join_days(days), kinds)
