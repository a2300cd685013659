"""Price and post documents to the ledger as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.functions.money import money
from bahi.operators.documents import POSTING_SIDE, kind_frame
from bahi.operators.ledger import by_kind
from bahi.schemas import DOC_TABLE
from bahi.streaming.sources import read_stream

_POSTING_COLS = ["id", "business_time", "posting_amount", "posting_description"]


def postings_stream(spark: SparkSession, sources: dict[str, str], max_files: int | None = None) -> DataFrame:
    """The postings of every document as it arrives; ``sources`` maps kind to its table path.

    Each posting depends only on its own document row, so the stream needs no
    state, and back-dated documents are posted like any other.
    """
    out = None
    for kind, path in sources.items():
        docs = read_stream(spark, path, DOC_TABLE[kind], max_files)
        frame = kind_frame(docs, kind, _POSTING_COLS)
        out = frame if out is None else out.unionByName(frame)
    return (out.filter(F.col("posting_amount").isNotNull() & F.col("business_time").isNotNull())
            .select(F.col("kind").alias("reference_type"), F.col("id").alias("reference_id"),
                    F.col("business_time").alias("date"), money("posting_amount").alias("amount"),
                    by_kind(F.col("kind"), POSTING_SIDE).alias("transaction_type"),
                    F.col("posting_description").alias("description")))


def run_postings(spark: SparkSession, sources: dict[str, str], folder: str,
                 max_files: int | None = None, available_now: bool = True):
    """Start the posting stream into a parquet ledger sink under ``folder``.

    The file sink and the checkpoint together give exactly-once output: a
    restart continues after the last committed batch. With ``available_now``
    the query processes what has arrived and stops.
    """
    writer = (postings_stream(spark, sources, max_files).writeStream.format("parquet")
              .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(f"{folder}/postings")


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/postings")
