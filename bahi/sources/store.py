"""Written tables: every run writes a new folder, so a result always follows from the present input.

A run's tables lie at ``{root}/{job}/run={time}-{id}/{table}.parquet``. Spark shows a folder's
files only once it is complete, nothing is ever deleted or overwritten, and a run that is
started again after a stop writes a folder of its own. Written book tables can be read back by
pointing :class:`~bahi.sources.tables.Books` at the run's folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bahi.session import shared_dir

_SALTS = 16


def run_name() -> str:
    """A name that sorts by time and is never used twice."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of a job, under ``out_dir`` or the shared folder."""
    return f"{(out_dir or f'{shared_dir(spark)}/bahi').rstrip('/')}/{job}/run={run_name()}"


def places(partition_by: str, key: str) -> list[Column]:
    """What rows are dealt by before they are written: their partition column and a salt from ``key``."""
    return [F.col(partition_by), F.pmod(F.xxhash64(key), F.lit(_SALTS))]


def write_table(df: DataFrame, path: str, partition_by: str | None = None, key: str | None = None,
                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return what was written, also when it is empty.

    With ``partition_by`` rows are dealt by that column and a salt from ``key``, so a task writes
    few partition folders and a busy partition is still shared by several tasks. Spark leaves this
    shuffle out for rows that lie in these :func:`places` already.
    """
    rows = df
    if partition_by:
        rows = df.repartition(*places(partition_by, key or df.columns[0]))
    writer = rows.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(_nullable(df.schema)).format(fmt).options(**(options or {})).load(path)


def write_tables(frames: dict[str, DataFrame], folder: str, partition_by: dict[str, str | None] | None = None,
                 parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables side by side as ``{folder}/{name}.parquet`` and return them."""
    partition_by = partition_by or {}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = {name: pool.submit(write_table, df, f"{folder}/{name}.parquet", partition_by.get(name))
                   for name, df in frames.items()}
        return {name: job.result() for name, job in written.items()}


def _nullable(schema: StructType) -> StructType:
    out = StructType.fromJson(schema.jsonValue())
    for field in out.fields:
        field.nullable = True
    return out


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a stream's batch; a batch that is replayed after a stop replaces its earlier attempt."""
    df.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={run_name()}")


def read_batches(spark: SparkSession, path: str, schema: str, only_last: bool = False) -> DataFrame:
    """All batches' rows with ``batch_id``, each from its last attempt; ``only_last`` reads one batch."""
    rows = read_or_empty(spark, path, f"{schema}, batch_id bigint, attempt string")
    if only_last:
        rows = rows.where(F.col("batch_id") == (rows.agg(F.max("batch_id")).first()[0] or 0))
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of each key's rows the one of the last batch, without ``batch_id``. Every batch has one row of a key at most."""
    latest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__r", F.row_number().over(latest)).where("__r = 1").drop("__r", "batch_id")


def column_list(schema: StructType) -> str:
    """The schema as text, as reading functions take it."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
