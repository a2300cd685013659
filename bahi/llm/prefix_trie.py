"""Prefix trie of conversations, built by van Emde Boas recursion.

A trie of some height is cut at half of it. The prefixes that reach the cut are named; what lies
above is the upper trie, what follows each named prefix a lower one, and both are built the same way.
The recursion ends at tries of eight levels. All tries of one size are built by one job, so the number
of jobs grows with the logarithm of the longest conversation. On the way back each lower trie is
grafted onto the upper one: its totals are added to all nodes above its root.

Prefixes are named by 128-bit digests, which stand for their texts; no text is moved after that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bahi.functions.numbering import number_rows
from bahi.session import checkpointed, small_side

HEIGHT = 8  # levels of the smallest tries
_ROOT = bytes(16)


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row for each distinct prefix, ``ends`` the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _steps(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv``, ``place`` (from 0), ``element`` (a digest of role and text) and ``size`` of every turn."""
    said, by = (F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary") for c in (text, role))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.octet_length(said).cast("long").alias("size"),
        _digest(F.octet_length(by).cast("string").cast("binary"), F.lit(b":"), by, said).alias("element"))
    # All turns are numbered in one order, spread over tasks, so that no long conversation is sorted by one task.
    numbered = number_rows(rows, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("element")])
    first = numbered.groupBy("conv").agg(F.min("position").alias("first"))
    return numbered.join(first, "conv").select("conv", (F.col("position") - F.col("first")).alias("place"), "element", "size")


def _cut_names(parts: DataFrame, convs: DataFrame, levels: int) -> DataFrame:
    """``conv``, ``part``, ``start`` and ``size``: the name of each prefix at which a smallest trie begins.

    ``size`` is that of the prefix's last text.
    """
    whole = [parts.where(F.size("turns") == HEIGHT).select(
        "conv", "part", _digest(F.lit(b"part"), *[F.col("turns")[i]["element"] for i in range(HEIGHT)]).alias("name"),
        F.col("turns")[HEIGHT - 1]["size"].alias("size"))]
    for _ in range(1, levels):
        both = whole[-1].groupBy("conv", F.floor(F.col("part") / 2).alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("part", "name", "size"))).alias("halves")).where(F.size("halves") == 2)
        whole.append(checkpointed(both.select("conv", "part", _digest(F.lit(b"both"), F.col("halves")[0]["name"], F.col("halves")[1]["name"]).alias("name"),
                                              F.col("halves")[1]["size"].alias("size"))))
    names = convs.select("conv", F.lit(0).cast("long").alias("part"), F.lit(_ROOT).alias("start"), F.lit(0).cast("long").alias("size"))
    for level in range(levels - 1, -1, -1):
        upper = whole[level].withColumnsRenamed({"size": "last"}).withColumn("part", F.col("part") * (1 << level))
        cut = (names.where(F.col("part") % (2 << level) == 0).drop("size").join(upper, ["conv", "part"])
               .select("conv", (F.col("part") + (1 << level)).alias("part"), _digest(F.lit(b"cut"), "start", "name").alias("start"),
                       F.col("last").alias("size")))
        names = checkpointed(names.unionByName(cut))
    return names


def _grafted(totals: DataFrame, roots: DataFrame, lines: DataFrame, level: int) -> DataFrame:
    """``totals`` with those of each lower trie added to all nodes of the upper trie above its root."""
    lower = (roots.where((F.col("part") % (2 << level)) == (1 << level)).join(totals, "node")
             .select("conv", F.explode(F.sequence(F.col("part") - (1 << level), F.col("part") - 1)).alias("part"), "n_leaves", "saved"))
    added = lower.join(lines, ["conv", "part"]).select(F.explode("line").alias("node"), "n_leaves", "saved")
    return checkpointed(totals.unionByName(added).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations, each ordered by turn (null first; equal turns in a fixed order).

    ``nodes`` has ``node`` (its name), ``conv_id`` (the smallest conversation that begins with the
    prefix), ``depth`` (turns in it, 0 at the root), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, itself included) and ``saved`` (bytes of text in the
    subtree that need not be read again, as a node's last text serves all its conversations).
    ``conversations`` may name further ones, without turns, which end at the root. Null roles and texts
    are empty, turns without conversation are left out, repeated rows are repeated turns and other
    columns are ignored. Without conversations there are no nodes.
    """
    steps = _steps(turns, conv, turn, role, text)
    parts = checkpointed(steps.groupBy("conv", F.floor(F.col("place") / HEIGHT).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "element", "size"))).alias("turns")))
    convs = parts.select("conv").where("part = 0")
    if conversations is not None:
        convs = convs.union(conversations.select(F.col(conv).cast("long")).where(F.col(conv).isNotNull())).distinct()
    # The last part may be full, and a trie then begins after it.
    levels = (parts.agg(F.coalesce(F.max(F.col("part") + F.when(F.size("turns") == HEIGHT, 1).otherwise(0)), F.lit(0))).first()[0]).bit_length()

    names = _cut_names(parts, convs, levels)
    inner = F.filter(F.coalesce("turns", F.expr("cast(array() as array<struct<place:long,element:binary,size:long>>)")), lambda _, i: i < HEIGHT - 1)
    follow = F.transform(inner, lambda _, i: _digest(F.aggregate(F.slice(inner, 1, i + 1), F.col("start"), lambda name, t: F.concat(name, t["element"]))))
    # The nodes that a conversation passes in one part, from the trie's root down.
    lines = checkpointed(names.join(parts, ["conv", "part"], "left").select(
        "conv", "part", F.concat(F.array("start"), follow).alias("line"),
        F.concat(F.array("size"), F.transform(inner, lambda t: t["size"])).alias("sizes"),
        (F.coalesce(F.size("turns"), F.lit(0)) < HEIGHT).alias("last")))
    passed = lines.select("conv", "part", "line", F.posexplode("line").alias("slot", "node"), "sizes")
    nodes = checkpointed(passed.groupBy("node").agg(
        F.min("conv").alias("conv"), F.first("part").alias("part"), F.first("slot").alias("slot"), F.count(F.lit(1)).alias("n_convs"),
        F.first(F.col("sizes")[F.col("slot")]).alias("size"), F.first(F.slice("line", F.lit(1), F.col("slot") + 1)).alias("above")))

    before = lines.select("conv", (F.col("part") + 1).alias("part"), F.lit(0).alias("slot"), F.element_at("line", -1).alias("over"))
    placed = checkpointed(nodes.join(before, ["conv", "part", "slot"], "left").withColumn(
        "parent", F.when(F.col("slot") > 0, F.element_at("above", F.greatest("slot", F.lit(1)))).otherwise(F.col("over"))))
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    placed = checkpointed(placed.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    totals = checkpointed(placed.select(F.explode("above").alias("node"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
                          .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    roots = placed.where("slot = 0 and part > 0").select("node", "conv", "part")
    for level in range(levels):
        totals = _grafted(totals, roots, lines.select("conv", "part", "line"), level)

    parents = checkpointed(placed.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id")))
    out = placed.join(small_side(parents), "parent", "left").join(totals, "node").select(
        "node", F.col("conv").alias("conv_id"), (F.col("part") * HEIGHT + F.col("slot")).alias("depth"), "parent_conv_id",
        "n_convs", "n_children", "n_leaves", "saved")
    return Trie(out, lines.where("last").select(F.element_at("line", -1).alias("node"), F.col("conv").alias("conv_id")))


def digest_lists(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``sha256`` of its comma-joined values in ascending order.

    The values of a key pass through one hash in their order, which no number of tasks can share; they
    are sorted on disk and read one by one, so a long list takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, state = None, None
        for batch in batches:
            done = []
            for name, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or name != here:
                    if state is not None:
                        done.append((here, state.hexdigest()))
                    here, state = name, hashlib.sha256(str(member).encode())
                else:
                    state.update(f",{member}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([here], pa.binary()), pa.array([state.hexdigest()])], names=["key", "sha256"])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select(key, value).repartition(tasks, key).sortWithinPartitions(key, value)
            .mapInArrow(digest, "key binary, sha256 string").withColumnRenamed("key", key))
