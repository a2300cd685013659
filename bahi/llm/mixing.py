"""Temperature mixing of sources.

The token share of each source is raised to an exponent between 1 (as the corpus is) and 0
(all sources alike) and normalised. The exponent is found by bisection: the largest one whose
weights reach a target entropy, or the smallest under which no source is repeated more often
than allowed. Each source then fills its token budget with whole passes over its documents
and the first part of one more pass, taken in hashed order from whole blocks; only the block
in which the budget runs out is looked at document by document.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bahi.session import checkpointed, small_side



def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, at least one."""
    return F.ceil((F.octet_length(F.coalesce(text, F.lit(""))) + 1) / 4).cast("long")


def _bisect(enough, steps: int = 40) -> float:
    """The largest exponent in [0, 1] for which ``enough`` holds; it holds below and fails above."""
    if enough(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if enough(middle) else (low, middle)
    return low


def mixing_weights(totals: DataFrame, entropy: float | None = None,
                   repetitions: float | None = None, budget: float | None = None) -> DataFrame:
    """Weight and number of passes of each source, from its ``tokens``.

    ``entropy`` is the target as a part of the highest possible one; ``repetitions`` is the most
    passes over any source. Sources without tokens get no weight. ``budget`` is the number of
    tokens to deal out; without it the largest source is passed once and no document is left out. A
    budget that no weights can fill within ``repetitions`` is an error.
    """
    if (entropy is None) == (repetitions is None):
        raise ValueError("give either entropy or repetitions")
    some = totals.where("tokens > 0").withColumn("tokens", F.col("tokens").cast("double"))
    whole = some.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least"),
                     F.count("*").alias("sources")).first()
    if not whole["sources"]:
        return totals.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(0.0).alias("passes"))
    share = F.col("tokens") / F.lit(whole["all"])

    def norm(exponent: float) -> float:
        return some.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]

    def even_enough(exponent: float) -> bool:
        power = F.pow(share, F.lit(exponent))
        row = some.agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("s")).first()
        return log(row["z"]) - row["s"] / row["z"] >= entropy * log(whole["sources"]) - 1e-12

    def within_limit(exponent: float) -> bool:
        # The smallest source is repeated most; its passes fall as the exponent rises to 1.
        if budget is None:
            return (whole["most"] / whole["least"]) ** (1 - exponent) <= repetitions
        return budget * (whole["least"] / whole["all"]) ** exponent / norm(exponent) / whole["least"] <= repetitions

    if entropy is not None:
        exponent = _bisect(even_enough)
    else:
        if not within_limit(1.0):
            raise ValueError(f"a budget of {budget} tokens repeats every source more than {repetitions} times")
        exponent = 1 - _bisect(lambda flattening: within_limit(1 - flattening))
    z = norm(exponent)
    tokens_out = budget if budget is not None else whole["most"] / ((whole["most"] / whole["all"]) ** exponent / z)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(whole["all"]), F.lit(exponent)) / F.lit(z)).otherwise(0.0)
    # A pass too many by rounding would repeat a document, so passes are rounded to 9 places.
    return totals.withColumn("weight", weight).withColumn("passes", F.when(
        F.col("tokens") > 0, F.round(F.lit(float(tokens_out)) * F.col("weight") / F.col("tokens"), 9)).otherwise(0.0))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                tokens: Column | None = None, entropy: float | None = None, repetitions: float | None = None,
                budget: float | None = None, seed: int = 0, names: tuple[str, str] = ("pass_no", "pass_order")) -> DataFrame:
    """The documents as often as the mixing weights ask, with ``pass_no`` and ``pass_order``.

    A reader that takes rows by ``pass_no`` and ``pass_order`` sees each source in a new order
    in each pass. ``names`` gives these two columns other names, as documents with columns of the
    same name need. Null is a source like others; documents with null ids or repeated ids are
    ordered by the hash of their id, so repeated ids are taken or left together.
    """
    if taken := set(names) & set(docs.columns):
        raise ValueError(f"the documents have columns named {', '.join(sorted(taken))}; give other names")
    size = tokens if tokens is not None else estimated_tokens(F.col(text))
    # 40 bits of the hash order the last, partial pass; their highest 12 bits name the block.
    place = F.xxhash64(F.lit(seed), F.col(doc_id)).bitwiseAND(F.lit((1 << 40) - 1))
    block = F.shiftright(place, 28)
    blocks = checkpointed(docs.groupBy(F.col(source).alias("source"), block.alias("block"))
                          .agg(F.sum(size).alias("tokens")))
    weights = mixing_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")),
                             entropy, repetitions, budget)
    plan = checkpointed(weights.select(
        "source", "weight", F.floor("passes").cast("int").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).cast("long").alias("rest")))
    upto = Window.partitionBy("source").orderBy("block")
    last = (blocks.join(plan.withColumnRenamed("source", "p_source"), F.col("source").eqNullSafe(F.col("p_source")))
            .withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
            .where("before <= rest and rest < before + tokens")
            .select(F.col("source").alias("p_source"), F.col("block").alias("p_block"),
                    (F.col("rest") - F.col("before")).alias("left_over")))
    last = checkpointed(last)
    rows = docs.select(F.col(source).alias("source"), place.alias("place"), block.alias("block"), size.alias("tokens"))
    running = Window.partitionBy("source").orderBy("place")
    cut = (rows.join(small_side(last), F.col("source").eqNullSafe(F.col("p_source")) & (F.col("block") == F.col("p_block")))
           .withColumn("through", F.sum("tokens").over(running)).where("through > left_over")
           .groupBy("source").agg(F.min("place").alias("cut")))
    plan = checkpointed(plan.join(cut.withColumnRenamed("source", "c_source"), F.col("source").eqNullSafe(F.col("c_source")), "left")
                        .select(F.col("source").alias("__source"), F.col("whole").alias("__whole"),
                                F.coalesce("cut", F.lit(0)).alias("__cut")))
    times = F.col("__whole") + (place < F.col("__cut")).cast("int")
    dealt = (docs.join(small_side(plan), F.col(source).eqNullSafe(F.col("__source")))
             .withColumn("__times", times).where("__times > 0")
             .withColumn("__pass", F.explode(F.sequence(F.lit(1), F.col("__times")))))
    return dealt.select(*[docs[c] for c in docs.columns], F.col("__pass").alias(names[0]),
                        F.xxhash64(F.lit(seed), F.col("__pass"), F.col(doc_id)).alias(names[1]))
