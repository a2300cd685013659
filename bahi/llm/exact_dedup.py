"""Exact deduplication by content-defined chunk recipes.

Texts are compared without their ASCII white space. A text is cut where its own characters
say so, so copies are cut alike, and each chunk gets an identifier. The distinct chunks are
brought together once to verify that no two of them share an identifier; from then on a
document is its recipe, the ordered list of identifiers, and only recipes are grouped and
joined, never the long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bahi.session import small_side, stored

# A chunk has 512 characters or more and ends before a vowel, two consonants of the first and
# second half of the alphabet, and a vowel; text without such a place is cut at 8192 characters.
CHUNK = r"(?s).{512,8191}?(?=[aeiou][b-m][n-t][aeiou])|.{1,8192}"


def without_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    out = F.coalesce(text, F.lit(""))
    for space in " \t\n\v\f\r":  # plain replacements take half the time of a pattern
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def identifier(attempt: int) -> Callable[[Column], Column]:
    """A 128-bit identifier of a chunk as two longs; each attempt hashes in another way."""
    return lambda chunk: F.array(F.xxhash64(F.lit(2 * attempt), chunk), F.xxhash64(F.lit(2 * attempt + 1), chunk))


def chunks(text: Column) -> Column:
    """The chunks of a text without its white space; none for an empty text."""
    return F.regexp_extract_all(without_space(text), F.lit(CHUNK), F.lit(0))


def chunk_table(docs: DataFrame, name: Callable[[Column], Column], text: str = "text") -> DataFrame:
    """The distinct chunks of all documents with their identifiers."""
    return (docs.select(F.explode(chunks(F.col(text))).alias("chunk"))
            .select(name(F.col("chunk")).alias("chunk_id"), "chunk").distinct())


def verified_identifier(docs: DataFrame, text: str = "text",
                        identifiers: Callable[[int], Callable] = identifier) -> Callable[[Column], Column]:
    """The first way of naming chunks under which different chunks have different identifiers."""
    attempt = 0
    while True:
        name = identifiers(attempt)
        shared = chunk_table(docs, name, text).groupBy("chunk_id").count().where("count > 1")
        if shared.isEmpty():
            return name
        attempt += 1


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                identifiers: Callable[[int], Callable] = identifier, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of equal texts the longest original stays, then the smallest id; null text counts as
    empty, and a null id comes after all others. Rows that repeat an id share its decision.
    """
    name = verified_identifier(docs, text, identifiers)
    recipes = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
        F.flatten(F.transform(chunks(F.col(text)), name)).alias("recipe"),
        *[column.alias(alias) for alias, column in (carry or {}).items()],
    ).withColumn("parts", F.size("recipe"))
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = recipes.groupBy("recipe").agg(
        F.first("parts").alias("parts"), best.getField("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"))
    # The second join column deals both sides anew, which lets Spark split a large group's rows.
    return recipes.join(groups, ["recipe", "parts"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *(carry or {}))


def text_key(text: Column) -> Column:
    """A hash that, with a document's id, names its row."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without_rows(docs: DataFrame, dropped: DataFrame, doc_id: str, text: str, anti: bool = True) -> DataFrame:
    """``docs`` without the rows whose id and text are named in ``dropped`` (``doc_id``, ``text_key``), or (not ``anti``) only these."""
    names = small_side(dropped.select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key")))
    return docs.join(names, F.col(doc_id).eqNullSafe(F.col("__doc_id")) & (text_key(F.col(text)) == F.col("__text_key")), "left_anti" if anti else "left_semi")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Rows are told apart by id and text, so rows with one id and different texts are judged each on
    its own, and of fully repeated rows one stays. Null is an id like others.
    """
    judged = stored(copy_groups(docs, doc_id, text, carry={"text_key": text_key(F.col(text))}).where("group_size > 1")
                    .groupBy("doc_id", "text_key", "kept").agg(F.count(F.lit(1)).alias("rows")))
    stay = without_rows(docs, judged.where("not kept"), doc_id, text)
    again = judged.where("kept and rows > 1")
    if again.isEmpty():
        return stay
    one_each = without_rows(docs, again, doc_id, text, anti=False).dropDuplicates([doc_id, text])
    return without_rows(stay, again, doc_id, text).unionByName(one_each)
