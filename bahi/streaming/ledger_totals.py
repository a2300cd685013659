"""Live ledger totals: credits, debits and balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.functions.money import money, sum0
from bahi.functions.text import eq_ci
from bahi.sources.store import read_batches, write_batch
from bahi.streaming.sources import read_stream

TOTALS_SCHEMA = "total_credits decimal(18,2), total_debits decimal(18,2), balance decimal(18,2)"


def totals_stream(ledger: DataFrame) -> DataFrame:
    """Running totals over every entry that has arrived; late entries are counted, never dropped."""
    credits = sum0(F.when(eq_ci("transaction_type", "credit"), F.col("amount")))
    debits = sum0(F.when(eq_ci("transaction_type", "debit"), F.col("amount")))
    return ledger.agg(money(credits).alias("total_credits"), money(debits).alias("total_debits"))


def run_ledger_totals(spark: SparkSession, path: str, folder: str, max_files: int | None = None,
                      available_now: bool = True):
    """Keep the totals in state (checkpointed) and store each batch's totals once.

    The aggregate state commits with the checkpoint, and of a batch replayed after a restart
    the last attempt counts, so nothing is counted twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("balance", money(F.col("total_credits") - F.col("total_debits")))
        write_batch(rows, f"{folder}/totals", batch_id)

    ledger = read_stream(spark, path, "ledger_entries", max_files)
    writer = (totals_stream(ledger).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of the last batch; only that batch's file is read."""
    return read_batches(spark, f"{folder}/totals", TOTALS_SCHEMA, only_last=True).drop("batch_id")
