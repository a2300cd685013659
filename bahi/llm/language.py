"""Language identification by compression.

Each language gets a zstandard dictionary of raw sample text. All blocks of a text are compressed
with every dictionary; the language whose dictionary makes their sum smallest wins, and the margin
to the second smallest tells how sure that is. Each block starts afresh from the dictionary, since
a long text compressed in one piece soon draws on itself alone, and its margin would fade.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 1 << 17  # bytes


def learn_dictionaries(labelled: DataFrame, samples: int = 384, sample_chars: int = 400,
                       lang: str = "lang", text: str = "text") -> dict[str, bytes]:
    """Raw-content dictionaries by language, of passages of ``sample_chars`` characters from up to ``samples`` texts.

    The sample is fixed by the hash of the texts: one text for each of ``samples`` hash cells, and a
    passage from anywhere in it. Rows without a language or text teach nothing.
    """
    order = F.xxhash64(F.col(text))
    start = F.pmod(order, F.greatest(F.length(text) - sample_chars, F.lit(0)) + 1).cast("int") + 1
    excerpt = F.substring(F.col(text), start, F.lit(sample_chars))
    chosen = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
              .select(F.col(lang).alias("lang"), excerpt.alias("excerpt"), order.alias("order"),
                      F.pmod(order, F.lit(samples)).alias("cell"))
              .groupBy("lang", "cell").agg(F.min_by("excerpt", "order").alias("excerpt")))
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        texts.setdefault(row["lang"], []).append(row["excerpt"])
    return {name: "\n".join(parts).lower().encode() for name, parts in texts.items()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for name, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        out.append((name, zstandard.ZstdCompressor(dict_data=data, level=level, write_content_size=False,
                                                   write_dict_id=False)))
    return out


def predict(text: str | None, compressors: list) -> tuple[str, float]:
    """The language of one text and its score: 0 for a tie, near 1 where one dictionary explains all."""
    if text is None or not compressors or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[start:start + BLOCK] for start in range(0, len(data), BLOCK)]
    sizes = sorted((sum(len(c.compress(block)) for block in blocks), name) for name, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def _judge(texts, compressors: list, least_margin: float) -> list[tuple[str, float, bool]]:
    found = [predict(t.as_py(), compressors) for t in texts]
    return [(name, score, name != UNKNOWN and score >= least_margin) for name, score in found]


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", level: int = 6,
                        least_margin: float = 0.002) -> DataFrame:
    """The documents that :func:`identify_language` accepts, with all their columns, whatever these are named.

    Only the texts pass through Python.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        return pa.array([a for _, _, a in _judge(texts, _compressors(known, level), least_margin)], pa.bool_())

    return docs.where(accepted(F.col(text)))


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", level: int = 6,
                      least_margin: float = 0.002, carry: list[str | Column] | None = None) -> DataFrame:
    """``carry`` columns (all by default) with ``lang_pred``, ``score`` and ``accepted``.

    Null texts and texts without a letter are ``und``. A text is accepted when it has a language
    and the smallest size lies below the second by the part ``least_margin`` or more.
    """
    known = tuple(sorted(dictionaries.items()))
    carried = docs.select(*(carry if carry is not None else docs.columns), F.col(text).alias("__text"))
    kept = carried.drop("__text")
    names = [*kept.columns, "lang_pred", "score", "accepted"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(known, level)
        for batch in batches:
            found = _judge(batch.column(batch.num_columns - 1), compressors, least_margin)
            extra = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *extra], names=names)

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    for field in schema.fields[-3:]:
        field.nullable = False
    return carried.mapInArrow(identify, schema)
