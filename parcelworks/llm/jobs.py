"""Corpus jobs over a folder of tables: each reads whole tables and returns one digest row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm import (language, licenses, packing, pieces, quality_rules, sharding, similarity_join,
                             token_files, toxicity, vector_search, web_archive)
from parcelworks.llm.common import materialize, table
from parcelworks.llm.tokens import read_tokenizer
from parcelworks.plans.stages import new_run_folder


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, and the checksum of its ids."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), read_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", *(f"counts.{c}" for c in quality_rules.COUNTS), "base_failed", "kept")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, size and checksum as read back from token files."""
    return token_files.token_file_digest(table(spark, data_dir, "documents"), read_tokenizer(), new_run_folder(spark, "token-files"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, eight shards of equal row counts and equal mixtures."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return (sharding.interleaved_shards(docs, 8, ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = vector_search.quantized(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and return each capture's payload and what it refers to."""
    path = new_run_folder(spark, "archives")
    web_archive.write_archives(table(spark, data_dir, "pages"), path)
    captures = web_archive.assemble_captures(materialize(web_archive.read_records(spark, path, with_payload=False), "archive-records"))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.col("response.fields")["content-length"].cast("long").alias("payload_bytes"),
        F.when(F.col("response.record_type") == "response", F.col("response.payload_sha1"))
        .otherwise(F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.col("metadata.fields")["original-page-id"].cast("long").alias("refers_to"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents, chosen by id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.with_language(docs, model, keep=["doc_id", "held_out"]).select("row.*", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document: linked are texts that share 85% of their four-word shingles."""
    return similarity_join.similar_groups(table(spark, data_dir, "documents"), width=4, percent=85)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's notices name; empty without a notice."""
    return licenses.with_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the checksum of the text decoded from them."""
    vocabulary = pieces.piece_table(spark)
    return pieces.decode(pieces.encode(table(spark, data_dir, "documents"), vocabulary), vocabulary).select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents, chosen by id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = toxicity.fit_toxicity_model(docs.where("NOT held_out"), table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model, keep=["doc_id", "held_out"]).select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
