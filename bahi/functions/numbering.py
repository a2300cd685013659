"""Dense row numbering and id assignment without a single-partition window.

A global ``row_number()`` with no partition moves every row into one task. Here
rows are range-partitioned on the sort keys, numbered inside each partition,
and shifted by the row counts of the partitions before them. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not the data.

The range bounds come from sampling, which is not repeatable, so the
partitioned and numbered rows are checkpointed once; the per-partition counts
and the positions are then read from the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bahi.session import checkpointed

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                partitions: int | None = None, with_total: str | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame.

    Rows tied on every key get consecutive numbers in some order. With
    ``with_total`` the total row count is added as a column of that name.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = checkpointed(ranged.withColumn("__rid", F.monotonically_increasing_id())
                          .withColumn("__part", F.shiftright("__rid", _PART_BITS))
                          .withColumn("__idx", F.col("__rid").bitwiseAND((1 << _PART_BITS) - 1)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    out = tagged.join(F.broadcast(offsets), "__part").withColumn(
        name, F.col("__offset") + F.col("__idx") + F.lit(1))
    keep = [c for c in df.columns] + [name]
    if with_total:
        out = out.withColumn(with_total, F.col("__total"))
        keep.append(with_total)
    return out.select(*keep)


def running_totals(df: DataFrame, order: list[Column], amount: str | None = None, by: tuple[str, ...] = (),
                   name: str = "balance", position: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``amount`` up to each row in ``order``, and ``position`` (1, 2, ...), within each ``by`` group.

    Rows are range-partitioned by group and order, so a group that holds a large part of all rows is
    spread over many tasks. Each task adds up its own rows; what earlier tasks have of the same group
    is carried over from a table of task totals. Only the first group of a task can have begun
    before, so that table has no more rows than there are tasks. Null amounts add nothing.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + order
    placed = checkpointed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                          .withColumn("__rid", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__rid", _PART_BITS)))
    value = F.coalesce(F.col(amount), F.lit(0)).cast("decimal(38,2)") if amount else F.lit(0).cast("decimal(38,2)")
    parts = placed.groupBy("__part", *by).agg(F.sum(value).alias("__sum"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("__part").alias("__at"), *[F.col(c).alias(f"__by_{c}") for c in by], F.sum("__sum").over(before).alias("__carry"),
                           F.sum("__n").over(before).alias("__before")).where("__before is not null")
    same = F.col("__part") == F.col("__at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    inside = Window.partitionBy("__part", *by).orderBy("__rid")
    out = placed.join(F.broadcast(carried), same, "left")
    added = []
    if amount:
        total = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)) + F.coalesce("__carry", F.lit(0))
        added.append(total.cast("decimal(38,2)").alias(name))
    if position:
        added.append((F.row_number().over(inside) + F.coalesce("__before", F.lit(0))).alias(position))
    return out.select(*df.columns, *added)


def assign_ids(existing: DataFrame, rows: DataFrame, order: list[Column],
               id_col: str = "id") -> DataFrame:
    """Give ``rows`` ascending ids above the current maximum of ``existing``, in ``order``."""
    base = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    numbered = number_rows(rows, order, name="__pos")
    return numbered.withColumn(id_col, base + F.col("__pos")).drop("__pos")
