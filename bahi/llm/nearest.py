"""Approximate nearest neighbours by inner product: one navigable small-world graph per shard.

A shard's graph is a few flat arrays: the vectors, sorted so that each layer's nodes come first,
and for each layer one table of neighbour numbers. Searches walk all their queries at once,
layer by layer, and the shards' nearest are merged. Equal vectors form one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bahi.session import checkpointed

_EMPTY = -1


@dataclass
class Graph:
    """Vectors (rows) and, from the lowest layer up, neighbours of the first rows (``-1``: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, breadth: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Node numbers and inner products of the best found for each query, best first."""
        # The highest layer is small: all its nodes are compared, so no group of vectors is out of reach.
        top = queries @ self.vectors[:len(self.layers[-1])].T
        entry = np.argsort(-top, 1, kind="stable")
        for layer in range(len(self.layers) - 1, down_to - 1, -1):
            width = breadth if layer == down_to else min(breadth, 16)
            entry, score = _walk(self.vectors, self.layers[layer], queries, entry, width)
        return entry, score


def _products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of each row's own set of vectors with the row's vector."""
    return np.matmul(rows, others[:, :, None])[:, :, 0]


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int):
    """Best-first walks of all queries through one layer, each keeping its ``width`` best nodes."""
    count = len(queries)
    rows = np.arange(count)
    seen = np.zeros((count, len(links) + 1), bool)  # the last column stands for "none"
    seen[:, _EMPTY] = True
    nodes = np.full((count, width), _EMPTY, np.int64)
    score = np.full((count, width), -np.inf, np.float32)
    start = entry[:, :width]
    nodes[:, :start.shape[1]] = start
    score[:, :start.shape[1]] = np.where(start == _EMPTY, -np.inf, _products(vectors[start], queries))
    seen[rows[:, None], start] = True
    opened = nodes == _EMPTY
    active = rows
    while len(active):
        waiting = np.where(opened[active], -np.inf, score[active])
        best = waiting.argmax(1)
        going = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        opened[active, best] = True
        near = links[nodes[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.where(fresh, _products(vectors[near], queries[active]), -np.inf)
        all_score = np.concatenate([score[active], found], 1)
        top = np.argpartition(-all_score, width - 1, 1)[:, :width]
        pick = np.arange(len(active))[:, None]
        score[active] = all_score[pick, top]
        nodes[active] = np.where(score[active] > -np.inf, np.concatenate([nodes[active], near], 1)[pick, top], _EMPTY)
        opened[active] = np.concatenate([opened[active], ~fresh], 1)[pick, top]
    order = np.argsort(-score, 1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)


def _spread(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, best first, those closer to the row than to any one chosen before."""
    score = np.where(near == _EMPTY, -np.inf, _products(vectors[near], vectors[own]))
    order = np.argsort(-score, 1, kind="stable")
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    repeated = np.zeros(near.shape, bool)
    among = np.matmul(vectors[near], vectors[near].transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    taken = np.zeros(len(near), np.int64)
    for i in range(near.shape[1]):
        closer = ((among[:, i, :] > score[:, i, None]) & chosen).any(1)
        repeated[:, i] = ((near == near[:, i, None]) & chosen).any(1)
        take = ~closer & ~repeated[:, i] & (near[:, i] != _EMPTY) & (near[:, i] != own) & (taken < degree)
        chosen[:, i] = take
        taken += take
    # Free places go to the best of the others, which keeps dense regions connected.
    place = np.argsort(np.where(chosen, 0, np.where((near == _EMPTY) | (near == own[:, None]) | repeated, 2, 1)), 1, kind="stable")
    usable = np.take_along_axis((near != _EMPTY) & (near != own[:, None]) & ~repeated, place, 1)
    out = np.where(usable, np.take_along_axis(near, place, 1), _EMPTY)[:, :degree]
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=_EMPTY)


def build_graph(vectors: np.ndarray, degree: int = 16, breadth: int = 64, batch: int = 512) -> Graph:
    """The graph of distinct vectors; their order decides which ones reach the higher layers.

    Vectors get one more coordinate that makes them equally long, so nearness among them is a
    metric even where lengths differ; queries have 0 there and inner products stay as they are.
    """
    square = np.einsum("ij,ij->i", vectors, vectors)
    data = np.concatenate([vectors, np.sqrt(np.maximum(square.max(initial=0) - square, 0))[:, None]], 1).astype(np.float32)
    sizes = [len(data)]
    while sizes[-1] > 4 * degree:
        sizes.append(-(-sizes[-1] // degree))
    graph = Graph(data, [np.full((n, degree * (2 if i == 0 else 1)), _EMPTY, np.int64) for i, n in enumerate(sizes)])
    for layer in range(len(sizes) - 1, -1, -1):
        links = graph.layers[layer]
        done = 0
        while done < len(links):
            # A batch is no larger than what it searches, but for the first.
            new = np.arange(done, min(len(links), done + min(batch, max(done, 128))))
            inside = data[new] @ data[new].T
            np.fill_diagonal(inside, -np.inf)
            near = new[np.argsort(-inside, 1)[:, :breadth // 2]]
            if done:
                partial = Graph(data, [*graph.layers[:layer], links[:done], *graph.layers[layer + 1:]])
                if layer + 1 < len(sizes) and done < sizes[layer + 1]:
                    partial = Graph(data, [*graph.layers[:layer], links[:done]])
                near = np.concatenate([partial.search(data[new], breadth, layer)[0], near], 1)
            links[new] = _spread(data, new, near, links.shape[1])
            _link_back(data, links, new)
            done = int(new[-1]) + 1
    return graph


def _link_back(data: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer each new node to its neighbours, which keep the best spread of old and new ones."""
    degree = links.shape[1]
    to, source = links[new].ravel(), np.repeat(new, degree)
    to, source = to[to != _EMPTY], source[to != _EMPTY]
    order = np.lexsort((-np.einsum("ij,ij->i", data[to], data[source]), to))
    to, source = to[order], source[order]
    nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
    rank = np.arange(len(to)) - np.repeat(first, counts)
    offered = np.full((len(nodes), degree), _EMPTY, np.int64)
    keep = rank < degree
    offered[np.repeat(np.arange(len(nodes)), counts)[keep], rank[keep]] = source[keep]
    for start in range(0, len(nodes), 1024):
        part = nodes[start:start + 1024]
        links[part] = _spread(data, part, np.concatenate([links[part], offered[start:start + 1024]], 1), degree)


INDEX = "shard int, size int, width int, members array<array<long>>, vectors binary, layer_sizes array<int>, links array<binary>"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has a component other than 0, and none is null or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def build_index(rows: DataFrame, most: int, key: str = "vec_id", vector: str = "embedding", shard_rows: int = 100_000,
                least_shards: int = 4) -> DataFrame:
    """One row per shard with its graph, over all usable vectors with an id.

    Of equal vectors the ``most`` smallest ids are kept: they are as near as each other and ties go
    to the smaller id, so no search for fewer results can miss one. Vectors of one length only.
    """
    good = rows.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<float>").alias("vector"))
    shards = max(least_shards, -(-good.count() // shard_rows))
    first = Window.partitionBy("vector").orderBy("key")
    nodes = (good.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") <= most)
             .groupBy("vector").agg(F.array_sort(F.collect_set("key")).alias("keys"))
             .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")))

    def build(table: pa.Table) -> pa.Table:
        members, vectors = table.column("keys").to_pylist(), np.array(table.column("vector").to_pylist(), np.float32)
        order = np.random.default_rng(7).permutation(np.argsort([m[0] for m in members], kind="stable"))
        graph = build_graph(vectors[order])
        row = {"shard": table.column("shard")[0].as_py(), "size": len(order), "width": vectors.shape[1],
               "members": [members[i] for i in order], "vectors": graph.vectors.tobytes(),
               "layer_sizes": [len(layer) for layer in graph.layers], "links": [layer.astype("<i4").tobytes() for layer in graph.layers]}
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("shard", pa.int32()), ("size", pa.int32()), ("width", pa.int32()), ("members", pa.list_(pa.list_(pa.int64()))),
            ("vectors", pa.binary()), ("layer_sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.binary()))]))

    return checkpointed(nodes.groupBy("shard").applyInArrow(build, INDEX))


def search_index(index: DataFrame, queries: DataFrame, nearest: int, key: str = "vec_id", vector: str = "embedding",
                 breadth: int = 96, exclude_own: bool = True) -> DataFrame:
    """The ``nearest`` found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every shard's graph travels to one task and the queries stream past it, so memory holds one
    graph and one batch of queries. Scores are computed in double precision on the given vectors.
    ``exclude_own`` leaves out the row with the query's own id.
    """
    wanted = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<float>").alias("query"))
    last = index.agg(F.max("shard")).first()[0]
    asked = wanted.select(F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias("shard"), "query_id", "query")
    rows = (index.unionByName(asked, allowMissingColumns=True).repartition("shard")
            .sortWithinPartitions("shard", F.col("query_id").asc_nulls_first()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, members, width, shard = None, [], 0, None
        for batch in batches:
            ids, shards = batch.column("query_id"), batch.column("shard").to_pylist()
            at = 0
            while at < batch.num_rows:
                if not ids[at].is_valid:
                    row = {name: batch.column(name)[at].as_py() for name in ("shard", "width", "members", "vectors", "layer_sizes", "links")}
                    width, members, shard = row["width"], row["members"], row["shard"]
                    graph = Graph(np.frombuffer(row["vectors"], np.float32).reshape(-1, width + 1),
                                  [np.frombuffer(b, "<i4").astype(np.int64).reshape(n, -1)
                                   for n, b in zip(row["layer_sizes"], row["links"], strict=True)])
                    at += 1
                    continue
                end, own = at + 1, shards[at]
                while end < batch.num_rows and end < at + 256 and ids[end].is_valid and shards[end] == own:
                    end += 1
                if own == shard:  # a shard without vectors has no graph
                    yield _answers(graph, members, ids.slice(at, end - at).to_pylist(),
                                   np.array(batch.column("query").slice(at, end - at).to_pylist(), np.float32))
                at = end

    def _answers(graph: Graph, members: list, ids: list[int], vectors: np.ndarray) -> pa.RecordBatch:
        found, _ = graph.search(np.pad(vectors, ((0, 0), (0, 1))), max(breadth, nearest + 1))
        exact = _products(graph.vectors[found, :-1].astype(np.float64), vectors.astype(np.float64))
        exact[found == _EMPTY] = -np.inf
        out: list[tuple] = []
        for query, nodes, scores in zip(ids, found, exact, strict=True):
            best = sorted((-s, m) for n, s in zip(nodes.tolist(), scores.tolist(), strict=True) if n != _EMPTY
                          for m in members[n] if not (exclude_own and m == query))
            out += [(query, m, -s) for s, m in best[:nearest]]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
