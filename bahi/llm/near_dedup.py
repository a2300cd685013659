"""Near-duplicate detection by circulant MinHash with exact verification.

A text's set of five-word shingles is hashed into a circle of places (the first permutation).
Signature coordinate k is the smallest value, under the second permutation turned by k, of the
set's places. One table serves all coordinates: those of a shingle are neighbours in it.

Documents with equal sets become one node. Runs of coordinates (bands) put similar nodes into
common buckets. Every link is confirmed on the full sets, in two steps, so that a group of many
thousand copies never expands into all its pairs: first each node meets the leader of each of its
buckets; then only what this left apart meets the rest of its buckets. That happens inside tasks, a
block of a bucket at a time: one more bit of each coordinate rules out most unlike pairs, and a task
gives out one row for each node with the partners left to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bahi.llm.components import connected_components
from bahi.llm.exact_dedup import text_key, without_rows
from bahi.session import joins_keep_places, small_side, stored

WORDS = 5
PERCENT = 75
COORDINATES = 512
BANDS, ROWS = 51, 5  # at similarity 0.75 one pair in a million shares no band: (1 - 0.75^5)^51
_CIRCLE = 1 << 20
_SKETCH = COORDINATES // 64
# Bits of two sketches differ with probability (1 - similarity) / 2; six deviations above that.
_DIFFERENT_BITS = 64 + 45
# About how many sets, and shingles in them, a task holds while others are compared with them.
_BLOCK_SETS, _BLOCK_SHINGLES = 1024, 1 << 20
_SLICE = 500  # texts worked on at once
_FEW_PLACES = 500_000  # so many places of sets are broadcast at most

SKETCHES = ("doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, "
            + ", ".join(f"bits{i} long" for i in range(_SKETCH)))


@lru_cache(maxsize=1)
def _tables() -> dict[str, np.ndarray]:
    random = np.random.default_rng(20_240_501)
    turned = random.permutation(_CIRCLE).astype(np.uint32)
    return {
        "byte": random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1),
        "place": random.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1),
        "windows": np.lib.stride_tricks.sliding_window_view(np.concatenate([turned, turned[:COORDINATES]]), COORDINATES),
    }


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for texts of up to ``length`` bytes."""
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(length, b, np.uint64))])
                     for b in (_BASE, _INVERSE))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are what ASCII white space parts, with A-Z in lower case. Fewer words than a shingle
    has make one shingle together; without words the set is empty.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    letter = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    tables = _tables()
    up, down = _powers(1 << max(16, len(data).bit_length()))
    # Word hashes are differences of one running polynomial, turned back to the word's start.
    running = np.concatenate([[np.uint64(0)], np.cumsum(tables["byte"][data] * up[:len(data)])])
    words = _mixed((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = total + words[k:k + count] * tables["place"][k]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a set with one shingle at least."""
    windows = _tables()["windows"]
    places = (shingles >> np.uint64(44)).astype(np.int64)
    lowest = windows[places[:512]].min(0)
    for start in range(512, len(places), 512):
        np.minimum(lowest, windows[places[start:start + 512]].min(0), out=lowest)
    return lowest


def _sketch(text: str | None) -> tuple:
    shingles = shingle_set(text)
    if not len(shingles):
        return (0, 0, 0, [], *[0] * _SKETCH)
    low = signature(shingles)
    name = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)
    bands = low[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.full(BANDS, np.uint64(1))
    for row in range(ROWS):
        keys = _mixed(keys * np.uint64(_BASE) + bands[:, row])
    bits = np.packbits((low & 1).astype(bool)).view(np.int64)
    return (len(shingles), int(name[0]), int(name[1]), keys.view(np.int64), *bits.tolist())


def sketches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Text key, set size, set name, band keys and one-bit sketch of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                columns = list(zip(*[_sketch(t.as_py()) for t in part.column(1)], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), *[pa.array(c, pa.list_(pa.int64()) if i == 3 else pa.int64())
                                       for i, c in enumerate(columns)]],
                    names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands", *[f"bits{i}" for i in range(_SKETCH)]])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"), text_key(F.col(text))).mapInArrow(sketch, SKETCHES)


def _in_places(rows: DataFrame) -> DataFrame:
    """The rows brought together by ``home`` and ``block``; at each place those that wait come before those that ask."""
    return rows.repartition("home", "block").sortWithinPartitions("home", "block", "asks")


def confirmed(asked: DataFrame, nodes: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The links ``a``, ``b`` whose full shingle sets are similar enough.

    ``asked`` has places (``home``, ``block``) where nodes wait (``partners`` null) and others ask for
    some of them. A set travels once to each of its places, however many partners it has there.
    """
    place = ["home", "block"]
    asked = stored(asked.withColumn("asks", F.col("partners").isNotNull()))
    rows = stored(asked.groupBy("node").agg(F.collect_list(F.struct(*place, "asks")).alias("places")).join(
        nodes.select("node", F.col("first_id").alias("__id"), F.col("text_key").alias("__key")), "node"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                sets = [shingle_set(t.as_py()).tobytes() for t in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sets, pa.binary())], names=["node", "places", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting = None, {}
        for batch in batches:
            found: list[tuple[int, int]] = []
            for home, block, node, partners, shingles in zip(*[batch.column(c).to_pylist() for c in (*place, "node", "partners")], batch.column("shingles"), strict=True):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if (home, block) != here:
                    here, waiting = (home, block), {}
                if partners is None:
                    waiting[node] = own.copy()
                    continue
                for start in range(0, len(partners), _BLOCK_SETS):
                    others = [(b, waiting[b]) for b in partners[start:start + _BLOCK_SETS] if b in waiting]
                    if not others:
                        continue
                    sizes, flat = np.array([len(s) for _, s in others]), np.concatenate([s for _, s in others])
                    same = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
                    common = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
                    alike = 100 * common >= PERCENT * (len(own) + sizes - common)
                    found += [(node, others[i][0]) for i in np.flatnonzero(alike)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    texts = docs.select(F.col(doc_id).cast("long").alias("__id"), text_key(F.col(text)).alias("__key"), F.col(text).cast("string").alias("__text"))
    few = asked.count() <= _FEW_PLACES
    sets = (texts.join(small_side(rows) if few else rows, ["__id", "__key"]).select("node", "places", "__text")
            .mapInArrow(shingle, "node long, places array<struct<home:long,block:int,asks:boolean>>, shingles binary")
            .select("node", "shingles", F.inline("places")))
    # Sets are wide and go straight to their places; the narrow lists of partners join them there.
    with joins_keep_places(docs.sparkSession):
        rows = sets.repartition(*place).join(asked.repartition(*place), [*place, "asks", "node"])
        return stored(_in_places(rows).mapInArrow(compare, "a long, b long").distinct())


def _candidates(members: DataFrame) -> DataFrame:
    """What :func:`confirmed` has to compare among ``members``, who wait or ask in the blocks of their buckets.

    Nodes of one component are linked already. A pair that shares several buckets is compared in the
    first of them only, which the keys of both tell.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, table, needed = None, [], None, set()
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("home", "block", "band", "node", "component", "apart", "n_shingles", "asks")]
            bits = np.stack([batch.column(f"bits{i}").to_numpy() for i in range(_SKETCH)], 1)
            keys = batch.column("bands").flatten().to_numpy().reshape(-1, BANDS)
            for row, (home, block, band, node, component, apart, size, asks) in enumerate(zip(*columns, strict=True)):
                if (home, block) != here:
                    here, waiting, table, needed = (home, block), [], None, set()
                if not asks:
                    waiting.append((node, component, apart, size, bits[row], keys[row]))
                    continue
                if not waiting:
                    continue
                table = table or [np.array(c) for c in zip(*waiting, strict=True)]
                nodes, components, parted, sizes, sketched, bands = table
                near = np.flatnonzero((components != component) & (~parted | (nodes < node))
                                      & (100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)))
                near = near[np.bitwise_count((sketched[near] ^ bits[row]).view(np.uint64)).sum(1) <= _DIFFERENT_BITS]
                partners = nodes[near[(bands[near] == keys[row]).argmax(1) == band]].tolist()
                if partners:
                    out.append((home, block, node, partners))
                    out += [(home, block, partner, None) for partner in partners if partner not in needed]
                    needed.update(partners)
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
                                             names=["home", "block", "node", "partners"])

    return _in_places(members).mapInArrow(meet, "home long, block int, node long, partners array<long>")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """A row for each node in each bucket (``home``) with several ``members``, and the bucket's ``leader``.

    The leader is the set with most copies, which near copies are most often made of.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (nodes.select("node", "copies", "n_shingles", F.posexplode("bands").alias("band", "key"))
               .select("node", "copies", "n_shingles", "band", F.xxhash64("band", "key").alias("home")).repartition(tasks, "home"))
    bucket = (Window.partitionBy("home").orderBy(F.col("copies").desc(), "node")
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return members.select("home", "node", "n_shingles", "band", F.count("*").over(bucket).alias("members"),
                          F.first("node").over(bucket).alias("leader")).where("members > 1")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    Texts are linked when 100 x common shingles >= 75 x all shingles of both; a component is
    named by its smallest id, which is the one that stays. Texts without words are linked with
    nothing. Rows that share an id are judged each by its text; rows without id are never linked and stay.
    A pair right at the threshold shares no band, and is not seen, about once in a million pairs;
    more alike ones are missed far more rarely still.
    """
    sketch = [f"bits{i}" for i in range(_SKETCH)]
    all_rows = stored(sketches(docs, doc_id, text))
    first = F.min(F.struct("doc_id", "text_key"))
    nodes = stored(all_rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                   .agg(first["doc_id"].alias("first_id"), first["text_key"].alias("text_key"), F.count("*").alias("copies"),
                        *[F.first(c).alias(c) for c in ("bands", "n_shingles", *sketch)]))
    # A node bears its first document's id. Where one id has several texts, their nodes get names of their own.
    several = stored(nodes.groupBy(F.col("first_id").alias("__several")).agg(F.count("*").alias("n")).where("n > 1").select("__several"))
    nodes = nodes.join(small_side(several), F.col("first_id") == F.col("__several"), "left").withColumn(
        "node", F.when(F.col("__several").isNull(), F.col("first_id")).otherwise(F.xxhash64("set_a", "set_b"))).drop("__several")
    # Narrow rows find the buckets with several members; keys and sketches join only what is left of them.
    shared = stored(shared_buckets(nodes))

    led = shared.where("node <> leader").select("leader", "node").distinct()
    traits = nodes.select("node", "n_shingles", *sketch)
    leading = traits.select(F.col("node").alias("leader"), F.col("n_shingles").alias("l_shingles"), *[F.col(b).alias(f"l_{b}") for b in sketch])
    different = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"l_{b}"))) for b in sketch), F.lit(0))
    alike = (100 * F.least("n_shingles", "l_shingles") >= PERCENT * F.greatest("n_shingles", "l_shingles")) & (different <= _DIFFERENT_BITS)
    near = stored(led.join(traits, "node").join(leading, "leader").where(alike).select(F.col("leader").alias("home"), "node"))
    crowds = near.groupBy("home").agg(F.ceil(F.count("*") / 4096).alias("blocks"))
    asking = near.join(crowds, "home").select("home", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", F.array("home").alias("partners"))
    leaders_wait = asking.select("home", "block", F.col("home").alias("node"), F.lit(None).cast("array<long>").alias("partners")).distinct()
    links = confirmed(asking.unionByName(leaders_wait), nodes, docs, doc_id, text)
    joined = connected_components(links)

    # What is still apart from its bucket's leader meets the others of the bucket, if there are any.
    parted = stored(shared.where("members > 2").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
                    .join(joined.toDF("leader", "leading"), "leader", "left").where("node <> leader")
                    .select("home", "band", "node", "n_shingles", "component", (F.col("component") != F.coalesce("leading", "leader")).alias("apart")))
    share = F.greatest(F.lit(1 / _BLOCK_SETS), F.col("n_shingles") / _BLOCK_SHINGLES)
    open_buckets = parted.groupBy("home").agg(F.ceil(F.sum(share)).cast("int").alias("blocks"), F.max("apart").alias("open"), F.count("*").alias("left")).where("open and left > 1")
    left = parted.join(open_buckets.select("home", "blocks"), "home")
    waits = left.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("asks", F.lit(False))
    asks = left.where("apart").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    met = waits.unionByName(asks).drop("blocks").join(nodes.select("node", "bands", *sketch), "node")
    more = confirmed(_candidates(met), nodes, docs, doc_id, text)
    components = connected_components(links.union(more))

    reached = stored(nodes.select("set_a", "set_b", "node", "first_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = reached.join(reached.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("set_a", "set_b", "component_id")
    return (all_rows.select("doc_id", "text_key", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document of each component, with all columns. Rows are told apart by id and text."""
    dropped = near_duplicates(docs, doc_id, text).where("not kept").select("doc_id", "text_key").distinct()
    return without_rows(docs, stored(dropped), doc_id, text)
