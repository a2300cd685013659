"""Packing documents into training sequences by best-fit decreasing.

Overlong documents are first cut into full windows. The remaining pieces are placed longest
first, each into the open window it fills best; a segment tree over the remaining capacities
finds that window. Every task packs its own documents, group by group, so nothing is shuffled
and memory is bounded by the tokens of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bahi.llm.token_ids import word_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
# Words whose ids a worker remembers while it packs: about 200 bytes each.
REMEMBER = 500_000
_SLICE = 1000  # texts read, or pieces given out, at once


class OpenWindows:
    """Open windows by remaining capacity; a segment tree tells which capacities have any."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        node = capacity + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """The window with the smallest capacity of at least ``need``, and that capacity."""
        node = need + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: what is larger lies right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            while node and not (node < self.leaves and (self.any[2 * node] or self.any[2 * node + 1])):
                self.any[node] = 0
                node >>= 1
        return window, capacity


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece; no piece is longer than ``window``."""
    open_windows = OpenWindows(window)
    number, offset = [0] * len(lengths), [0] * len(lengths)
    used = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take_tightest(lengths[i])
        if found is None:
            found, used = (used, window), used + 1
        number[i], capacity = found
        offset[i] = window - capacity
        if capacity > lengths[i]:
            open_windows.add(capacity - lengths[i], number[i])
    return number, offset


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text", group_tokens: int = 1 << 22) -> DataFrame:
    """One row per piece: its place in the document and in its sequence, and its ids.

    A document is its ids and ``end_id``; null and empty texts are just that. ``ids`` holds
    little-endian unsigned 32-bit integers. Rows that repeat an id are packed each on its own.
    """

    def place(pieces: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        """The pieces with their places, in short batches; returns the next free sequence number."""
        number, offset = best_fit_decreasing([p[2] for p in pieces], window)
        for at in range(0, len(pieces), _SLICE):
            part = pieces[at:at + _SLICE]
            arrays = [pa.array(c, pa.int64()) for c in zip(*[p[:4] for p in part], strict=True)]
            arrays += [pa.array([first + n for n in number[at:at + _SLICE]], pa.int64()), pa.array(offset[at:at + _SLICE], pa.int64()),
                       pa.array([np.frombuffer(p[4], p[5]).astype("<u4").tobytes() for p in part], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        return first + max(number) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, REMEMBER)
        width, end = encoder.dtype.itemsize, np.asarray([end_id], encoder.dtype).tobytes()
        # The task's number in the high bits keeps sequences of different tasks apart.
        sequence = TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in (b.slice(at, _SLICE) for b in batches for at in range(0, b.num_rows, _SLICE)):
            for row_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                tokens = len(ids) // width
                for start in range(0, tokens, window):
                    part = ids[start * width:(start + window) * width]
                    pieces.append((row_id, start, len(part) // width, tokens, part, encoder.dtype))
                    held += len(part) // width
                    if held >= group_tokens:
                        sequence = yield from place(pieces, sequence)
                        pieces, held = [], 0
        if pieces:
            yield from place(pieces, sequence)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(pack, PIECES)
