"""Token ids in compressed files: range asymmetric numeral coding with one shared frequency table.

All ids are counted once, and every block is coded with the same static table. Inside a block
many interleaved lanes take turns, so a step of coding or decoding is one vector operation.
Blocks are independent and carry a checksum; checkpoints inside a block hold the lanes' states,
so a reader can begin there. A file set is a Parquet table with one row for each block, in
ascending document order by ``part`` and ``block``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bahi.llm.token_ids import word_encoder

SCALE_BITS = 20  # frequencies of the table add up to 2 ** SCALE_BITS
LANES = 2048
CHECKPOINT_STEPS = 512
_LOW = np.uint64(1 << 31)  # a state is kept at this or above by reading 32 bits more
_HEADER = struct.Struct("<4sQII")
_MAGIC = b"TRA1"

BLOCKS = ("part int, block int, start long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "checksum long, data binary")


class Table:
    """Frequencies scaled to a power of two, each id that occurs keeping at least one."""

    def __init__(self, counts: np.ndarray):
        scale = 1 << SCALE_BITS
        counts = np.asarray(counts, np.float64)
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / max(counts.sum(), 1) * scale)), 0).astype(np.int64)
        # Rounding is evened out on the most frequent ids, where it matters least.
        order, over = np.argsort(-scaled, kind="stable"), int(scaled.sum()) - scale
        for i in order:
            if over == 0:
                break
            change = min(over, int(scaled[i]) - 1) if over > 0 else over
            scaled[i] -= change
            over -= change
        self.size = scaled.astype(np.uint64)
        self.first = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.id_of = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode_block(ids: np.ndarray, table: Table, lanes: int = LANES) -> bytes:
    """Ids of one block as bytes. Ids must have counted in the table; there is one at least."""
    lanes = min(lanes, len(ids))
    steps = -(-len(ids) // lanes)
    grid = np.resize(ids, steps * lanes).reshape(steps, lanes)  # the last step is filled up with the first ids
    state = np.full(lanes, _LOW, np.uint64)
    words, written, checkpoints = [], 0, []
    shift, scale = np.uint64(32), np.uint64(SCALE_BITS)
    limit = np.uint64(31 - SCALE_BITS + 32)
    for step in range(steps - 1, -1, -1):
        size = table.size[grid[step]]
        full = state >= size << limit
        if full.any():
            low = state[full].astype(np.uint32)
            words.append(low)
            written += len(low)
            state = np.where(full, state >> shift, state)
        whole = state // size
        state = (whole << scale) + (state - whole * size) + table.first[grid[step]]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, state))
    # Decoding runs the other way: last written, first read.
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    body = b"".join(struct.pack("<Q", written - at) + s.astype("<u8").tobytes() for at, s in reversed(checkpoints))
    return _HEADER.pack(_MAGIC, len(ids), lanes, len(checkpoints)) + body + stream.astype("<u4").tobytes()


def decode_block(data: bytes, table: Table, checkpoint: int = 0, until: int | None = None) -> np.ndarray:
    """The ids of a block, or only those from one checkpoint up to another."""
    magic, count, lanes, checkpoints = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    entry = 8 + 8 * lanes
    at = _HEADER.size + checkpoint * entry
    (word,) = struct.unpack_from("<Q", data, at)
    state = np.frombuffer(data, "<u8", lanes, at + 8).copy()
    stream = np.frombuffer(data, "<u4", offset=_HEADER.size + checkpoints * entry)
    steps = -(-count // lanes)
    first = checkpoint * CHECKPOINT_STEPS
    last = steps if until is None else min(steps, until * CHECKPOINT_STEPS)
    out = np.empty((last - first, lanes), np.uint32)
    shift, scale, mask = np.uint64(32), np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for step in range(last - first):
        slot = state & mask
        ids = table.id_of[slot]
        out[step] = ids
        state = table.size[ids] * (state >> scale) + slot - table.first[ids]
        short = np.flatnonzero(state < _LOW)
        state[short] = (state[short] << shift) | stream[word:word + len(short)]
        word += len(short)
    return out.ravel()[:count - first * lanes]


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, in the tokenizer's narrowest integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.asarray([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [i + end for i in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def count_ids(encoded: DataFrame, dtype: str, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents; one row for each id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                ids = np.frombuffer(b"".join(batch.column(0).slice(start, 1000).to_pylist()), dtype)
                total += np.bincount(ids, minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


@lru_cache(maxsize=2)
def _table(counts: bytes) -> Table:
    return Table(np.frombuffer(counts, np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", block_tokens: int = 1 << 21, parts: int | None = None) -> None:
    """Encode all documents in ascending id order into a new folder ``path``.

    Null texts count as empty and have only the end id; null ids come first. Documents with one
    id are written next to each other. A document is never split over blocks.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoder = word_encoder(tokenizer)
    dtype, vocabulary = encoder.dtype.str, encoder.tokenizer.get_vocab_size()
    staged = f"{path}/ids"
    encoded_documents(docs, tokenizer, end_id, doc_id, text).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    counts = count_ids(encoded, dtype, vocabulary).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = _table(counts), TaskContext.get().partitionId()
        held: list[tuple] = []
        block = start = tokens = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(h[1] for h in held), dtype)
            data = encode_block(ids, table)
            row = {"part": part, "block": block, "start": start, "tokens": len(ids), "doc_ids": [h[0] for h in held],
                   "doc_tokens": [len(h[1]) // ids.itemsize for h in held], "checksum": zlib.crc32(data), "data": data}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                ("checksum", pa.int64()), ("data", pa.binary())]))

        for batch in batches:
            for row_id, ids in zip(batch.column(0), batch.column(1), strict=True):
                held.append((row_id.as_py(), ids.as_py()))
                tokens += len(held[-1][1]) // np.dtype(dtype).itemsize
                if tokens >= block_tokens:
                    yield flush()
                    block, start, tokens, held = block + 1, start + tokens, 0, []
        if held:
            yield flush()

    (encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks"))
    frequencies = spark.createDataFrame([(counts,)], "counts binary")
    frequencies.coalesce(1).write.parquet(f"{path}/table")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A damaged block is an error.
    """
    counts = bytes(spark.read.parquet(f"{path}/table").first()["counts"])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each part, so its window and broadcast are bounded by the number of parts.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
               .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(counts)
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, doc_tokens, checksum, data = (batch.column(i)[row].as_py() for i in range(6))
                if zlib.crc32(data) != checksum:
                    raise ValueError(f"damaged block in part {part}")
                ids = decode_block(data, table).astype("<u4")
                ends = np.cumsum(doc_tokens)
                for first in range(0, len(doc_ids), 1000):
                    to = ends[first:first + 1000]
                    begin = to - np.asarray(doc_tokens[first:first + 1000])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part] * len(to), pa.int32()), pa.array(doc_ids[first:first + 1000], pa.int64()),
                        pa.array(begin + start), pa.array(to - begin),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begin, to, strict=True)], pa.binary()),
                    ], names=["part", "doc_id", "inside", "n_tokens", "ids"])

    rows = (blocks.select("part", "start", "doc_ids", "doc_tokens", "checksum", "data")
            .mapInArrow(read, "part int, doc_id long, inside long, n_tokens long, ids binary"))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids"))
