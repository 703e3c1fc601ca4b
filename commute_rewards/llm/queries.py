"""Corpus queries: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from commute_rewards.llm import (
    bpe, inner_product, language, lines, mixing, neighbours, quality, repeats, resampling, scoring, simhash, token_files)
from commute_rewards.llm.text import share_of
from commute_rewards.session import scratch_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is each document written? A quarter of the documents is held out of training."""
    documents = read(spark, folder, "documents").withColumn("held_out", share_of(F.col("doc_id"), 4) == 2)
    model = language.fit_languages(documents.where(~F.col("held_out")))
    return language.identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the vocabulary in $TOKENIZER_DIR and decode it again, as digests."""
    vocabulary = bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.digests(bpe.encode_texts(documents, vocabulary, decode=True))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document? A third of the documents is held out of training."""
    held_out = share_of(F.col("doc_id"), 3) == 1
    documents = read(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = quality.fit_quality_by_key(documents, read(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(documents, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does the mixture of all sources take from each document?"""
    plan = mixing.plan_mixture(read(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).cast("long").alias("taken"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near-copies of each other?"""
    grouped = simhash.near_duplicates(read(spark, folder, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def greatest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Which five other vectors have the greatest inner product with each fiftieth one?"""
    return inner_product.top_inner_products(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten other vectors are nearest to each hundredth one?"""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once in the corpus."""
    cut = repeats.remove_repeats(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document by models of the corpus? A fifth of the documents is held out of training."""
    documents = read(spark, folder, "documents")
    held_out = share_of(F.col("doc_id"), 5) == 1
    scored = scoring.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that are nearly the same as an earlier line of the corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    cut = lines.remove_repeated_lines(documents)
    return cut.select("doc_id", "n_lines", "n_removed", "n_links", F.sha2("text", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to binary files in order of doc_id, and read each back by its key."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        description = file.read()
    documents, out = read(spark, folder, "documents"), scratch_folder(spark, "token_files")
    token_files.write_token_files(documents, out, description)
    found = token_files.read_token_files(spark, out, documents.select("doc_id"))
    return found.select(F.col("key").alias("doc_id"), "start",
                        F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents so that their words are distributed as in the benchmark."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
