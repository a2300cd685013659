"""Written tables and the typed load of a books folder."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bahi.sources.store import read_batches, write_batch, write_table
from bahi.sources.tables import SchemaMismatch, read_table


def test_partitioned_tables_keep_rows_also_when_empty(spark, scratch):
    df = spark.range(100).withColumn("m", F.format_string("2025-%02d", (F.col("id") % 12 + 1).cast("int")))
    back = write_table(df, f"{scratch}/some", partition_by="m")
    assert back.count() == 100 and back.select("m").distinct().count() == 12
    assert write_table(df.limit(0), f"{scratch}/none", partition_by="m").count() == 0


def test_replayed_batches_count_once(spark, scratch):
    for rows, batch in ((5, 0), (3, 1), (4, 1)):
        write_batch(spark.range(rows), f"{scratch}/b", batch)
    assert read_batches(spark, f"{scratch}/b", "id bigint").count() == 9
    assert read_batches(spark, f"{scratch}/b", "id bigint", only_last=True).count() == 4


def test_typed_read_rejects_other_columns(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.01", "salary.parquet")
    bad = os.path.join(scratch, "salary.parquet")
    spark.read.parquet(src).withColumn("amount", F.col("amount").cast("double")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "salary", strict=True)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_typed_read_round_trips_text_formats(spark, scratch, data_root, fmt):
    src = spark.read.parquet(os.path.join(data_root, "sf0.01", "bills.parquet"))
    path = os.path.join(scratch, f"bills.{fmt}")
    text = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
    writer = src.write.options(**text) if fmt == "csv" else src.write
    getattr(writer, fmt)(path)
    back = read_table(spark, path, "bills", fmt=fmt, options={"nullValue": "\\N"} if fmt == "csv" else None)
    assert back.schema == read_table(spark, os.path.join(data_root, "sf0.01", "bills.parquet"), "bills").schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
