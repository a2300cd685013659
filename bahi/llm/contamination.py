"""Benchmark decontamination: a prefix-filtered join of item windows with all documents.

An item is cut into windows of a few words; a document is hit where the words of a window occur in
their order. A window holds shingles of three words, ordered by how rare they are in all documents.
To hold the whole window, a document must hold its rarest shingle (the prefix that full containment
needs), so only places of those shingles are looked at. The shingle's place in the window then gives
the only place where the window can begin, the number of words before and after bounds it, and the
words of that window-sized stretch are compared one by one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bahi.functions.numbering import number_rows
from bahi.llm.words import lower_bytes, run_hashes, word_hashes
from bahi.session import checkpointed

SHINGLE = 3
# Digits, letters and everything beyond ASCII make words.
IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
# Windows compared by one worker, which holds about 300 bytes for each. Further windows make further blocks.
BLOCK = 1 << 18
_CHAINED = 4  # blocks whose workers run side by side
# Bytes of short texts that are looked through together, since each step over words has a fixed cost.
_TOGETHER = 1 << 16


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = lower_bytes(text)
    return data, *word_hashes(data, IN_WORD)


def together(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts' bytes, with A-Z in lower case, in groups of neighbours. A long text is a group of its own."""
    group, size = [], 0
    for text in texts:
        data = lower_bytes(text).tobytes()
        if group and size + len(data) >= _TOGETHER:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield group


def _group_words(group: list[bytes]) -> tuple[tuple, np.ndarray]:
    """The words of a group as those of one text, and the number of each text's first word, with the number of all at the end."""
    data = np.frombuffer(b" ".join(group), np.uint8)
    words = word_hashes(data, IN_WORD)
    begins = np.cumsum([0, *[len(text) + 1 for text in group]])
    return (data, *words), np.searchsorted(words[0], begins)


def _stretch(text: tuple, start: int, length: int) -> bytes:
    """The ``length`` words from number ``start`` on, with one space between."""
    data, starts, ends, _ = text
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts[start:start + length], ends[start:start + length], strict=True))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item`` (the id as a string), ``words`` of each of its windows and ``shingles``, the hashes of the window's shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = _words(content.as_py())
                length = min(window, len(words[1]))
                for start in range(len(words[1]) - length + 1 if length else 0):
                    shingles = run_hashes(words[3][start:start + length], min(SHINGLE, length)).view(np.int64)
                    rows.append((item, _stretch(words, start, length), length, shingles))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int32(), pa.list_(pa.int64())), strict=True)],
                names=["item", "words", "length", "shingles"])

    return (items.select(F.col(item_id).cast("string"), F.col(text).cast("string"))
            .mapInArrow(cut, "item string, words binary, length int, shingles array<long>").where("item is not null")
            .dropDuplicates(["item", "words"]))


def shingles_found(group: list[bytes], wanted: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Where in ``wanted`` (sorted hashes) the texts' shingles of these ``lengths`` are, once for each time they occur."""
    words, first = _group_words(group)
    text_of, found = np.repeat(np.arange(len(group)), np.diff(first)), []
    for length in lengths:
        runs = run_hashes(words[3], length).view(np.int64)
        runs = runs[text_of[:len(runs)] == text_of[length - 1:]]  # without those that pass from one text to the next
        at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
        found.append(at[wanted[at] == runs])
    return np.concatenate(found)


def _shingle_counts(docs: DataFrame, text: str, wanted: np.ndarray, lengths: list[int]) -> dict[int, int]:
    """How often each of the ``wanted`` shingles (sorted hashes), which have these ``lengths``, occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for group in together(content.as_py() for content in batch.column(0)):
                np.add.at(found, shingles_found(group, wanted, lengths), 1)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some]), pa.array(found[some])], names=["shingle", "n"])

    if not len(wanted):
        return {}
    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, "shingle long, n long")
    return {r["shingle"]: r["n"] for r in parts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}


class Windows:
    """Distinct windows by their rarest shingle: where it lies in the window, the window's length, words and items."""

    def __init__(self, rows: list, counts: dict[int, int]):
        items = defaultdict(set)
        for row in rows:
            items[bytes(row["words"]), row["length"], tuple(row["shingles"])].add(row["item"])
        found = []
        for (words, length, shingles), holders in items.items():
            place = min(range(len(shingles)), key=lambda i: (counts.get(shingles[i], 0), shingles[i]))
            found.append((shingles[place], place, length, words, sorted(holders)))
        found.sort()
        self.rarest = np.array([f[0] for f in found], np.int64)
        self.windows = [f[1:] for f in found]
        self.shingle_lengths = sorted({min(SHINGLE, f[2]) for f in found})

    def search(self, group: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text of a group the number of words, the stretches of words (start, end) that windows cover, and the items these belong to."""
        words, first = _group_words(group)
        first = first.tolist()
        covered, items = [set() for _ in group], [set() for _ in group]
        for shingle in self.shingle_lengths:
            runs = run_hashes(words[3], shingle).view(np.int64)
            lowest = np.searchsorted(self.rarest, runs)
            for at in np.flatnonzero(self.rarest[np.minimum(lowest, len(self.rarest) - 1)] == runs).tolist():
                window, text = int(lowest[at]), bisect_right(first, at) - 1
                while window < len(self.rarest) and self.rarest[window] == runs[at]:
                    place, length, wanted, holders = self.windows[window]
                    start = at - place
                    if start >= first[text] and start + length <= first[text + 1] and _stretch(words, start, length) == wanted:
                        covered[text].add((start - first[text], start - first[text] + length))
                        items[text].update(holders)
                    window += 1
        return [(first[i + 1] - first[i], merged(covered[i]), items[i]) for i in range(len(group))]


def merged(spans) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _searched(rows: DataFrame, windows: Windows, keep_text: bool) -> DataFrame:
    """``rows`` (``doc_id``, ``text`` and what earlier blocks found) with what these windows add."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            totals, spans, items = [], [], []
            searched = (result for group in together(content.as_py() for content in batch.column(1)) for result in table.search(group))
            for (total, found, holders), old_spans, old_items in zip(searched, batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                totals.append(total)
                spans.append([{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in old_spans] + found)])
                items.append(sorted(holders.union(old_items)))
            text = batch.column(1) if keep_text else pa.nulls(batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), text, pa.array(totals, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text", "n_words", "spans", "items"])

    return rows.mapInArrow(search, rows.schema)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", block: int = BLOCK) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. An item is
    cut into all its windows of ``window`` words; one of fewer words is a single window, one without
    words or id is found nowhere. ``spans`` are the stretches of words (start, end) covered by windows,
    in order and apart from each other, and ``items`` the ids, as sorted strings, of the items they
    come from. A null text has no words; repeated rows and ids are each searched, and other columns
    are ignored. Without items, or without documents, nothing is found.
    """
    numbered = number_rows(item_windows(items, item_id, item_text, window), [F.col("words"), F.col("item")])
    blocks = max(1, -(-numbered.count() // block))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    for number in range(blocks):
        part = numbered.where((F.col("position") > number * block) & (F.col("position") <= (number + 1) * block)).collect()
        wanted = np.unique(np.array([s for row in part for s in row["shingles"]], np.int64))
        lengths = sorted({min(SHINGLE, row["length"]) for row in part})  # windows of few words have short shingles
        last = number == blocks - 1
        rows = _searched(rows, Windows(part, _shingle_counts(docs, text, wanted, lengths)), keep_text=not last)
        if not last and number % _CHAINED == _CHAINED - 1:
            rows = checkpointed(rows)
    return rows.select("doc_id", "n_words", "spans", "items")
