"""Text quality scores from a linear support vector machine on Naive Bayes features.

Features say which byte n-grams a text holds, and whether it holds runs of one repeated word. Each is scaled by the log of how much likelier it is in good texts
than in bad ones; a linear model with hinge loss is fitted on that by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from commute_rewards.llm.text import sliced, utf8, word_hashes
from commute_rewards.operators.common import small_side

ORDERS = (1, 2, 3, 4)
HASHED = 1 << 16
RUNS = (2, 3, 5, 9)
BUCKETS = HASHED + len(RUNS)
DAMPING = 100


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the distinct buckets of its byte n-grams and of its runs of a word by length."""
    code = np.zeros(len(data), np.uint32)
    buckets = []
    for order in range(1, max(ORDERS) + 1):
        code = (code[: len(data) - order + 1] << np.uint32(8)) | data[order - 1 :]
        if order in ORDERS:
            buckets.append((((code + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16))
    runs = _longest_runs(data, offsets)
    seen = np.zeros(BUCKETS, bool)
    for start, end, run in zip(offsets[:-1].tolist(), offsets[1:].tolist(), runs.tolist(), strict=True):
        for order, found in zip(ORDERS, buckets, strict=True):
            seen[found[start : max(start, end - order + 1)]] = True
        seen[HASHED:] = [run >= length for length in RUNS]
        held = np.flatnonzero(seen)
        seen[held] = False
        yield held


def _longest_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The most times that a word stands in a row, for each text."""
    words, bounds = word_hashes(data, offsets)
    starts = np.append(True, words[1:] != words[:-1])[: len(words)]
    starts[bounds[:-1][bounds[:-1] < len(words)]] = True
    firsts = np.flatnonzero(starts)
    longest = np.zeros(len(offsets) - 1, np.int64)
    owner = np.searchsorted(bounds, firsts, side="right") - 1
    np.maximum.at(longest, owner, np.diff(np.append(firsts, len(words))))
    return longest


def fit_quality(
    labelled: DataFrame, *, text: str = "text", label: str = "quality", key: str = "doc_id",
    per_class: int = 3000, epochs: int = 10, cost: float = 1.0, seed: int = 7,
) -> QualityModel:
    """Learn which texts are labelled 1 rather than 0.

    The model is fitted on about `per_class` whole texts of each label, chosen by a hash of the key. Rows with a
    null or other label teach nothing. With one label only, every text scores towards that one; with none, 0.5.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text"))
    sample, counts = _sampled(rows, per_class, seed)
    return _learned(sample, counts, epochs, cost, seed)


def fit_quality_by_key(
    documents: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "quality", key: str = "doc_id",
    per_class: int = 3000, epochs: int = 10, cost: float = 1.0, seed: int = 7,
) -> QualityModel:
    """Learn as `fit_quality` does from labels in a table of their own.

    The sample is chosen among the labels, so only a few keys meet the texts, and no text is shuffled. Labels without a
    document teach nothing but how frequent each label is.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
    chosen, counts = _sampled(rows, per_class, seed)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _learned(texts.join(small_side(chosen), "key"), counts, epochs, cost, seed)


def _sampled(rows: DataFrame, per_class: int, seed: int) -> tuple[DataFrame, dict[int, int]]:
    """About `per_class` rows of either label by a hash of their key, and how many rows each label has."""
    rows = rows.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("int")).withColumn(
        "h", F.xxhash64("key", F.lit(seed)))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_class / counts.get(1, 1)).otherwise(per_class / counts.get(0, 1))
    return rows.where(F.pmod("h", F.lit(1 << 20)) < share * (1 << 20)), counts


def _learned(rows: DataFrame, counts: dict[int, int], epochs: int, cost: float, seed: int) -> QualityModel:
    if len(counts) < 2:
        return QualityModel(np.zeros(BUCKETS), {0: -1.0, 1: 1.0}.get(next(iter(counts), None), 0.0))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            held = [found.astype(np.int32).tobytes() for found in features(*utf8(batch["text"]))]
            yield pa.RecordBatch.from_arrays([batch["label"], batch["h"], pa.array(held, pa.binary())],
                                             ["label", "h", "held"])

    sample = rows.select("label", "h", "text").mapInArrow(extract, "label int, h long, held binary").toPandas()
    sample = sample.sort_values(["h", "label"])
    examples = [np.frombuffer(held, np.int32) for held in sample["held"]]
    return _fit(examples, sample["label"].to_numpy(), [counts[0], counts[1]], epochs, cost, seed)


def _scale(held: int | np.ndarray) -> float | np.ndarray:
    """Keeps long texts from outweighing short ones, and short texts near the bias."""
    return (held + DAMPING) ** -0.5


def _fit(
    examples: list[np.ndarray], labels: np.ndarray, totals: list[int], epochs: int, cost: float, seed: int,
) -> QualityModel:
    """totals: how many texts have either label beyond the sample, for the weight of its rows."""
    counts = np.ones((2, BUCKETS))
    for held, label in zip(examples, labels, strict=True):
        counts[label, held] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scale = [ratio[held] * _scale(len(held)) for held in examples]
    sides = 2 * labels - 1
    costs = cost * np.array(totals) / np.maximum(np.bincount(labels, minlength=2), 1) * len(labels) / sum(totals)
    norms = [float(x @ x) + 1 for x in scale]
    weights, bias, alphas = np.zeros(BUCKETS), 0.0, np.zeros(len(labels))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)).tolist():
            held, x, side = examples[i], scale[i], sides[i]
            slack = side * (float(weights[held] @ x) + bias) - 1
            alpha = min(max(alphas[i] - slack / norms[i], 0.0), costs[labels[i]])
            if change := side * (alpha - alphas[i]):
                weights[held] += change * x
                bias += change
                alphas[i] = alpha
    return QualityModel(weights * ratio, bias)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add score, from 0 to 1 and higher for better texts, to every document, judged by its whole text.

    A null or empty text has no features and gets the score of the bias alone. An input column named score is
    replaced.
    """
    kept = documents.drop("score")
    return kept.mapInArrow(_scorer(model, text), T.StructType([*kept.schema.fields,
                                                              T.StructField("score", T.DoubleType())]))


def _scorer(model: QualityModel, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            margins = np.array([model.weights[held].sum() * _scale(len(held))
                                for held in features(*utf8(batch[text]))]) + model.bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-2 * margins)))],
                                             [*batch.schema.names, "score"])

    return score
