"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (language, licenses, line_rules, near_copies, packing, piece_transducer, quality_model, repeats, sharding,
                           spelling_variants, token_alignment, token_files, vector_search)
from reelstats.session import ensure_checkpoint_dir

WINDOW = 2048
SHARDS = 16


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files, with a checksum of its ids,
    as read back from the files."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of each document lie where in which training sequence."""
    pieces = packing.cut_pieces(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), 1, WINDOW)
    placed = packing.with_offsets(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and boilerplate in each document, and whether it is kept."""
    return line_rules.quality_report(_documents(spark, data_dir)).drop("text_key")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and the text that they decode to."""
    return piece_transducer.encode_pieces(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies.near_duplicates(_documents(spark, data_dir), shingle_words=3, min_percent=85)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot in it for each document, by size in bytes."""
    placed = sharding.assign_shards(_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags in each document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document. A quarter of the documents, by
    checksum of their ids, is held out of training."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(language.training_lines(docs.where("NOT held_out")))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur again."""
    return repeats.removal_report(_documents(spark, data_dir), length=200)


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality. A third of the documents, by
    checksum of their ids, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = quality_model.train(quality_model.training_texts(docs, labels))
    return quality_model.with_quality(docs, model, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents, each with the usual spelling that it is a variant of."""
    return spelling_variants.variants(_documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document."""
    return token_alignment.alignment_report(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
