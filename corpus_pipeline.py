"""Turn a table of documents into a training corpus: known languages, no repeats, weighted sources, tokens.

Each stage takes the documents that the one before kept, as Parquet, and returns documents of the same columns; the
last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commute_rewards.llm import bpe, language, lines, mixing, simhash
from commute_rewards.session import scratch_folder

LEAST_LANGUAGE_SCORE = 0.3


def row_key(docs: DataFrame) -> Column:
    """A key that only copies of a row share, in order of doc_id with nulls last."""
    number = F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType))
    return F.struct(F.col("doc_id").isNull().alias("missing"), number.alias("number"),
                    F.xxhash64(*docs.columns).alias("content"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language is hardly more than a guess."""
    model = language.fit_languages(docs)
    judged = language.identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line; n_chars follows the text."""
    rest = F.struct(*[name for name in docs.columns if name != "text"]).alias("rest")
    cut = lines.remove_repeated_lines(docs.select(row_key(docs).alias("row_key"), "text", rest), key="row_key")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(name, F.col("rest")[name]).alias(name) for name in docs.columns])


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, keep the document with the smallest ID; one without an ID if none has any."""
    keyed = docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("document"))
    groups = simhash.near_duplicates(keyed.select("row_key", "document.text"), key="row_key", shingle=3, most=2)
    chosen = groups.where(F.col("row_key") == F.col("component_id")).select("row_key")
    return keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as tokens, and whether these decode to the same text."""
    vocabulary = bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.encode_texts(docs, vocabulary, decode=True)
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_copies),
    ("source mixing", mix_sources),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a folder; each result is stored under the shared checkpoint folder."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
