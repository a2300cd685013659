"""Jobs over a folder of corpus tables, each returning one row per document, piece or result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bahi.llm import contamination, exact_dedup, language, mixing, near_dedup, nearest, packing, quality, secret_scan, sharding, token_files
from bahi.session import shared_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one shard more."""
    tree = sharding.balanced_tree(shards)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _documents(spark, folder).select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.number_in_shards(sharding.place(rows, "doc_id", tree), "shard", "doc_id")
    return sharding.place(placed.withColumn("slot", F.col("slot").cast("long")), "doc_id",
                          sharding.add_shard(tree, shards), "grown_shard")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies: which document of each group stays, and the hash of the compared text."""
    docs = _documents(spark, folder)
    return exact_dedup.copy_groups(docs, carry={"text_sha256": F.sha2(exact_dedup.without_space(F.col("text")), 256)})


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; ``kept`` where good is likely enough."""
    docs = _documents(spark, folder)
    ratings = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null and quality is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    return quality.grade_documents(docs, quality.learn_grades(docs, ratings), least_probability=0.4)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, and all spans with linked weak parts."""
    found = secret_scan.find_secrets(_documents(spark, folder))

    def count(kind: str):
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("strong", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_list(F.col("strong")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.concat("strong", "linked")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back and digest each document's ids."""
    path = f"{shared_dir(spark)}/bahi/tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str, nearest_rows: int = 20, every: int = 20) -> DataFrame:
    """The nearest other vectors of each vector whose id ``every`` divides, among all vectors."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = nearest.build_index(rows, most=nearest_rows + 1)
    return nearest.search_index(index, rows.where(F.col("vec_id") % every == 0), nearest_rows)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix reads, and in which pass, with sources evened out up to four passes over the smallest."""
    return mixing.mix_sources(_documents(spark, folder), repetitions=4.0).select("doc_id", "source", "pass_no", "pass_order")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in windows of benchmark items, and of which items."""
    found = contamination.find_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them and held against the rest."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    docs = _documents(spark, folder)
    known = language.learn_dictionaries(docs.where(~held_out))
    return language.identify_language(docs, known, carry=["doc_id", held_out.alias("held_out")])
