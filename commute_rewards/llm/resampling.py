"""Draw documents so that their words and phrases are distributed as in a target corpus.

Features are runs of words, hashed into buckets. A document weighs the more, the likelier its features are in the
target than among all documents; random noise on top turns the highest scores into a sample without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import sliced

#: Letters, digits and everything beyond ASCII, in texts with A-Z in lower case.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SENTINEL = b"\x00"  # never part of a word
BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20


def features(texts: list[bytes | None], longest: int = LONGEST_RUN,
             buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then owner and bucket of each feature, for a batch of texts.

    The texts are joined with a sentinel between them, and one pass of a regular expression finds the words of all.
    Where a word stands tells its text; runs that would cross into another text are masked out. A run's bucket is its
    CRC-32, carried on from the run without the last word.
    """
    texts = [text or b"" for text in texts]
    starts = np.cumsum([0, *map(len, texts)]) + np.arange(len(texts) + 1)
    found = [(m.start(), m[0]) for m in WORDS.finditer(SENTINEL.join(texts).lower())]
    owner = np.searchsorted(starts, np.fromiter((place for place, _ in found), np.int64, len(found)), side="right") - 1
    words = [word for _, word in found]
    hashes = list(map(crc32, words))
    owners, hashed = [owner], [np.array(hashes, np.int64)]
    spaced = list(map(add, repeat(b" "), words))
    for length in range(2, longest + 1):
        hashes = list(map(crc32, spaced[length - 1 :], hashes))
        same = owner[length - 1 :] == owner[: len(hashes)]
        owners.append(owner[: len(hashes)][same])
        hashed.append(np.array(hashes, np.int64)[same])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(hashed) % buckets


def feature_counts(documents: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Every task sends one count per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in sliced(batches, "text"):
            total += np.bincount(features(batch["text"].cast(pa.binary()).to_pylist(), buckets=buckets)[2],
                                 minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # `buckets` rows at most
        total[row["bucket"]] = row["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    s, t = source.astype(float) + 1, target.astype(float) + 1
    return np.floor(1000 * np.log(t * (source.sum() + len(s)) / (s * (target.sum() + len(t))))).astype(np.int64)


def resample(
    documents: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 5, seed: int = 42,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Weigh all documents and draw `percent` of those with at least `least_words` words.

    Returns key, n_features, weight, score and rank: 1 for the first document drawn, null for those left out. Equal
    scores go by the key, nulls first. The noise depends on seed and key only, so a document keeps it in every run, and
    documents that share a key share it. Null and empty texts have no features and weigh nothing; a column named like
    a result is ignored. Scores are sorted in ranges that many tasks share.
    """
    bonus = gains(feature_counts(documents, text), feature_counts(target, text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            n_words, owner, bucket = features(batch["text"].cast(pa.binary()).to_pylist())
            weight = np.bincount(owner, bonus[bucket], len(n_words)).astype(np.int64)  # exact: far below 2 ** 53
            columns = [batch["key"], *map(pa.array, (n_words, np.bincount(owner, minlength=len(n_words)), weight))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed)).withColumn(
        "open", F.col("n_words") >= least_words)
    order = [F.desc("open"), F.desc("score"), F.asc("key"), F.asc("weight"), F.asc("n_features")]
    ranged = stored(scored).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged)  # so that each row keeps its part
    parts = ranged.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("open").alias("candidates"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(F.sum("candidates").over(Window.partitionBy()) * percent / 100)
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"), drawn.alias("drawn"))  # a row per part
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return ranged.join(parts, "part").withColumn("place", place).select(
        F.col("key").alias(key), "n_features", "weight", "score",
        F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the hash of seed and key; a null key counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))
