"""Session settings and the shared folder used for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit the jobs: adaptive execution re-plans joins and
# partition counts at run time, and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle output to the advisory size (64 MB) rather than to the core
    # count, so written tables get fewer, larger files.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "bahi", **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def joins_keep_places(spark: SparkSession) -> Iterator[None]:
    """Within this block, joins leave rows where ``repartition`` put them if both sides are dealt by some of the join keys.

    Spark otherwise shuffles such sides again by all keys. The results are the same either way.
    """
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor and the driver can reach, the same in every session.

    It is ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir``. A session
    in one process needs no shared storage and falls back to a folder in the machine's
    temporary folder; on a cluster a missing setting is an error, since each machine would
    otherwise write to a disk of its own.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir")
    if not folder and context.getCheckpointDir():
        folder = context.getCheckpointDir().rstrip("/").rpartition("/")[0]  # Spark adds a folder per session
    if not folder:
        master = context.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        folder = f"{tempfile.gettempdir()}/bahi"
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that lost executors cost nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new table in the shared folder: smaller than a checkpoint, and read by column."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/bahi/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(stored: DataFrame, rows: int = 200_000) -> DataFrame:
    """A stored table for a join: broadcast if it has few rows, else left for Spark to shuffle and split."""
    return F.broadcast(stored) if stored.count() <= rows else stored
