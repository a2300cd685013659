"""Grouping of spelling variants by PartEnum signatures over letter multisets.

A word is taken as the multiset of its letters, a binary vector with one place for the first, second
and further use of each letter. One inserted, deleted or replaced letter changes at most two places.
The letters are dealt into parts, and a signature names what a word holds outside two of the parts:
whichever two parts the changes fall into, the signature without them is equal. So words one edit
apart share a signature for certain; an equi-join finds them, and the edit itself is verified.

One edit also leaves the front or the back half of both words as it was, so a signature holds one
half as well. That changes no result and rules out most words that merely share their letters.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bahi.session import checkpointed

RUN = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(text: Column) -> Column:
    """The letter runs of a text in their order, with A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower()), F.lit(RUN), F.lit(0))


def count_words(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of each word that is long and frequent enough; ``words`` has one row for each occurrence."""
    return (words.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _letter_parts(counts: DataFrame) -> list[str]:
    """All letters in use, dealt into parts of about equal use. There are no more letters than Unicode has."""
    letters = (counts.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter")
               .agg(F.count(F.lit(1)).alias("uses")).where("letter <> ''").orderBy(F.desc("uses"), "letter").collect())
    parts = [""] * PARTS
    for rank, row in enumerate(letters):
        turn, place = divmod(rank, PARTS)
        parts[place if turn % 2 == 0 else PARTS - 1 - place] += row["letter"]
    return parts


def _signed(counts: DataFrame) -> DataFrame:
    """``word``, ``n`` and its signatures: letters outside each two parts, joined with each half that an edit may spare.

    ``own`` tells whether the halves are those of the word's own length. As the longer of a pair,
    a word is halved as the shorter one is.
    """
    left_out = [F.translate("letters", "".join(two), "").alias(f"kept{i}") for i, two in enumerate(combinations(_letter_parts(counts), 2))]
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = (counts.repartition(tasks, "word").withColumn("letters", F.array_join(F.sort_array(F.split("word", "")), ""))
            .select("word", "n", *left_out))
    found = []
    for own in (True, False):
        size = F.length("word") - (0 if own else 1)
        front = F.floor(size / 2).cast("int")
        for side, half in enumerate((F.substring(F.col("word"), F.lit(1), front), F.substring(F.col("word"), front - size, size - front))):
            found += [F.struct(F.xxhash64(F.lit(2 * i + side), size, half, f"kept{i}").alias("signature"), F.lit(own).alias("own"))
                      for i in range(len(left_out))]
    return kept.select("word", "n", F.inline(F.array(*found)))


def near_words(counts: DataFrame) -> DataFrame:
    """The pairs ``word``, ``near`` (with its ``near_n``) that differ by one inserted, deleted or replaced letter, both ways round."""
    signed = _signed(counts)
    one, other = signed.alias("one"), signed.alias("other")
    pairs = (one.join(other, "signature")
             .where((F.col("one.word") < F.col("other.word")) & (F.col("one.own") | F.col("other.own"))
                    & (F.levenshtein("one.word", "other.word", 1) == 1))
             .select(F.col("one.word").alias("a"), F.col("one.n").alias("a_n"), F.col("other.word").alias("b"), F.col("other.n").alias("b_n"))
             .distinct())
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms, reached by doubling the steps. Forms never run in a circle."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpointed(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            return reached


def spelling_groups(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """One row for each frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row for each occurrence of a word (see :func:`text_words`); null and short words
    and other columns are ignored. ``form`` is the most frequent word one edit away (the first in code
    point order among equals), if it is at least ``dominance`` times as frequent, else null. ``root``
    is what the forms lead to in the end, the word itself if it has none. ``n_near`` counts all words
    one edit away. No words give no rows.
    """
    counts = checkpointed(count_words(words, word, least_length, least_count))
    best = (near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
    taken = F.col("form_n") >= dominance * F.col("n")
    known = checkpointed(counts.join(best, "word", "left").select(
        "word", F.when(taken, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(taken, F.col("form_n")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
