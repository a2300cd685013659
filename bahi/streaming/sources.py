"""Streaming reads of book tables and the folders streams keep their state in."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.schemas import SCHEMAS
from bahi.session import shared_dir
from bahi.sources.store import read_or_empty, run_name


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one book table with its declared schema.

    ``path`` is a folder that files arrive in, or a single parquet file (then
    its folder is watched for that file name).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path, name):
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, name: str) -> bool:
    """Whether ``path`` names one parquet file rather than a folder files arrive in."""
    if not path.rstrip("/").endswith(".parquet"):
        return False
    try:
        files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    except AnalysisException:
        return False
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf)


INPUTS = "path string, modified timestamp, size bigint"


def _input_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The files of the given tables as they are now."""
    out = None
    for name, path in paths.items():
        files = spark.read.schema(SCHEMAS[name]).parquet(path).select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_size").alias("size")).distinct()
        out = files if out is None else out.unionByName(files)
    return out


def stream_folder(spark: SparkSession, job: str, paths: dict[str, str], root: str | None = None,
                  fixed: dict[str, str] | None = None) -> str:
    """The folder of a stream's sink and checkpoint, the same in every session for the same input tables.

    ``paths`` maps each streamed table to where it lies. Files may arrive between two runs; the stream
    goes on with them. If a file that an earlier run knew has been rewritten or removed, the results
    no longer follow from the input, and a new folder starts the stream anew. So does any change of
    the ``fixed`` tables, which the stream starts from.
    """
    start_from = _input_files(spark, fixed).agg(F.bit_xor(F.xxhash64("path", "modified", "size"))).first()[0] if fixed else None
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{' '.join(paths.values())} {start_from}").hex[:16]
    base = f"{(root or f'{shared_dir(spark)}/bahi').rstrip('/')}/streams/{job}/{name}"
    now = _input_files(spark, paths)
    known = read_or_empty(spark, f"{base}/inputs", f"{INPUTS}, start string")
    start = known.agg(F.max("start")).first()[0]
    if start is None or not known.where(F.col("start") == start).join(now, ["path", "modified", "size"], "left_anti").isEmpty():
        start = run_name()
    now.withColumn("start", F.lit(start)).write.mode("append").parquet(f"{base}/inputs")
    return f"{base}/from={start}"
