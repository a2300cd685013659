"""Secret scanning with multipart credential linking.

Strong findings stand alone: an assignment to a secret-like name, a cloud access identifier, a
long hexadecimal string. Weak candidates (a bare 40-character secret, a client id, a service
address) are common in clean text, so they are reported only when a complementary part lies
within reach: an interval join of identifiers, secrets and endpoints inside each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bahi.session import checkpointed

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Weak parts: kind, pattern. They count only beside a complementary part.
WEAK = {
    "secret": r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "client": r"(?i)\b(?:client|account|user|access|key)[_-]?id[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{4,}",
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}",
}

# Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", *WEAK]
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret",
        "secret": "secret", "client": "identifier", "endpoint": "endpoint"}

SPAN = "array<struct<start:int,kind:int,end:int>>"
_SIZES = "struct<gap:int,size:int,counts:boolean>"
_GROUP = 256


def spans(text: Column, kind: str, pattern: str, keep_group: int = 0, at_least: int = 0) -> Column:
    """Code-point spans of the leftmost non-overlapping matches, without those whose group is short.

    The pieces between the matches and the matches themselves add up to the positions. They are added
    up in groups of a few hundred, so that a text full of matches takes time in proportion.
    """
    matches = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(keep_group)),
                         lambda match, part: F.struct(F.length(match).alias("size"), (F.length(part) >= at_least).alias("counts")))
    sizes = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match["size"].alias("size"), match["counts"].alias("counts")))

    def place(so_far: Column, s: Column) -> Column:
        start, end = so_far["at"] + s["gap"], so_far["at"] + s["gap"] + s["size"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(s["counts"], F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    def place_group(groups: Column, group: Column) -> Column:
        start = F.coalesce(F.try_element_at(groups, F.lit(-1))["at"], F.lit(0))
        return F.concat(groups, F.array(F.aggregate(group, F.struct(start.alias("at"), F.array().cast(SPAN).alias("found")), place)))

    # The last piece has no match after it.
    grouped = F.aggregate(F.array(F.filter(sizes, lambda s: s["size"].isNotNull())), F.array().cast(f"array<array<{_SIZES}>>"), lambda _, all_sizes: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_sizes) / _GROUP).cast("int")), lambda i: F.slice(all_sizes, i * _GROUP + 1, F.lit(_GROUP))))
    placed = F.aggregate(grouped, F.array().cast(f"array<struct<at:int,found:{SPAN}>>"), place_group)
    return F.when(text.rlike(pattern), F.flatten(F.transform(placed, lambda group: group["found"]))).otherwise(F.array().cast(SPAN))


def strong_spans(text: Column) -> Column:
    """Spans that are reported on their own, by start and kind."""
    return F.array_sort(F.concat(spans(text, "assign", ASSIGN, keep_group=2, at_least=6),
                                 spans(text, "access", ACCESS), spans(text, "hex", HEX)))


def weak_spans(text: Column) -> Column:
    """Spans of weak parts, also where strong spans lie."""
    return F.concat(*[spans(text, kind, pattern) for kind, pattern in WEAK.items()])


def _same(keys: list[str], mark: str) -> Column:
    """Whether the keys equal those whose names begin with ``mark``, missing ones included."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{mark}{k}"))
    return same


def _marked(df: DataFrame, mark: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{mark}{c}") for c in df.columns])


def free_weak(found: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """``keys`` and ``span`` of the weak parts that no strong span overlaps."""
    def spread(name: str) -> DataFrame:
        return found.select(*keys, F.explode(name).alias("span")).withColumn(
            "cell", F.explode(F.expr(f"sequence(span.start div {reach}, (span.end - 1) div {reach})")))

    weak = found.select(*keys, F.explode("weak").alias("span"))
    overlaps = (F.col("cell") == F.col("s_cell")) & (F.col("s_span.start") < F.col("span.end")) & (F.col("span.start") < F.col("s_span.end"))
    taken = spread("weak").join(_marked(spread("strong"), "s_"), _same(keys, "s_") & overlaps, "left_semi").drop("cell").distinct()
    return weak.join(_marked(taken, "t_"), _same([*keys, "span"], "t_"), "left_anti")


def link_parts(found: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """The weak spans of each document that have a complementary part within ``reach`` characters.

    The distance runs from the end of the earlier part to the start of the later one. A part lies
    in every cell, as wide as the reach, from its start to its end, so a partner shares a cell with
    it or has one beside it. The parts of a cell count through their first start and last end, so
    a document with very many parts gives a few rows for each of its cells and no pairs.
    """
    role = F.element_at(F.array(*[F.lit(ROLE[k]) for k in KINDS]), F.col("span.kind") + 1)
    with_weak = found.where(F.size("weak") > 0).distinct()
    free = checkpointed(free_weak(with_weak, keys, reach))
    parts = (with_weak.select(*keys, F.explode("strong").alias("span")).unionByName(free)
             .select(*keys, role.alias("role"), "span.start", "span.end",
                     F.explode(F.expr(f"sequence(span.start div {reach}, span.end div {reach})")).alias("cell")))
    anchors = _marked(parts.groupBy(*keys, "role", "cell").agg(F.min("start").alias("first"), F.max("end").alias("last")), "a_")
    weak = (free.withColumn("role", role)
            .withColumn("from", F.expr(f"span.start div {reach}")).withColumn("to", F.expr(f"span.end div {reach}"))
            .withColumn("cell", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1))))
    complement = (F.col("role") != F.col("a_role")) & ((F.col("role") == "secret") | (F.col("a_role") == "secret"))
    near = (F.col("cell").between(F.col("from"), F.col("to"))
            | ((F.col("cell") < F.col("from")) & (F.col("span.start") - F.col("a_last") <= reach))
            | ((F.col("cell") > F.col("to")) & (F.col("a_first") - F.col("span.end") <= reach)))
    return (weak.join(anchors, _same([*keys, "cell"], "a_") & complement & near, "left_semi")
            .groupBy(*keys).agg(F.collect_set("span").alias("linked")))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``strong`` and ``linked`` spans (start, kind, end).

    ``kind`` is the position in :data:`KINDS`; ends are exclusive. A null text has no spans.
    Rows that repeat both id and text get the same spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Kept once: the patterns read every text, the joins below only the spans.
    found = checkpointed(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_key"),
                    strong_spans(whole).alias("strong"), whole.alias("whole"))
        .select("doc_id", "text_key", "strong", weak_spans(F.col("whole")).alias("weak")))
    linked = link_parts(found, ["doc_id", "text_key"], reach).select(
        F.col("doc_id").alias("l_id"), F.col("text_key").alias("l_key"), "linked")
    return (found.join(linked, F.col("doc_id").eqNullSafe(F.col("l_id")) & (F.col("text_key") == F.col("l_key")), "left")
            .select("doc_id", "strong", F.coalesce("linked", F.array().cast(SPAN)).alias("linked")))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end`` by start and kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
