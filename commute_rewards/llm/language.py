"""Language identification with a bidirectional recurrent network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from commute_rewards.llm import gru
from commute_rewards.llm.text import sliced, unused, utf8

UNKNOWN = "und"
WINDOW = 64
BATCH = 1024


@dataclass
class LanguageModel:
    languages: list[str]
    network: gru.ByteGRU | None


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every text into windows of WINDOW bytes, the last one padded; with the text each belongs to."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    firsts = np.repeat((np.cumsum(counts) - counts) * WINDOW - offsets[:-1], sizes)
    out = np.full(counts.sum() * WINDOW, gru.PAD, np.uint8)
    out[np.arange(len(data)) + firsts] = data
    return out.reshape(-1, WINDOW), owner


def fit_languages(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
    per_language: int = 1500, steps: int = 120, seed: int = 7,
) -> LanguageModel:
    """Learn the languages of labelled texts.

    The network is fitted on a sample of about `per_language` texts of each language, chosen by a hash of the
    key. These are taken whole, and each counts alike, however long it is. Rows without a label, or without a
    letter in the text, teach nothing. Without labelled rows the model knows no language.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(key), F.lit(seed)).alias("h"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], None)
    limits = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    sample = (
        rows.where(F.pmod("h", F.lit(1 << 20)) < limits[F.col("lang")] * (1 << 20))
        .where(F.col("text").rlike(r"\p{L}"))
        .toPandas().sort_values(["h", "lang", "text"])
    )
    languages = sorted(set(sample["lang"]))
    if len(languages) < 2:
        return LanguageModel(languages, None)
    inputs, counts = _training_windows(sample)
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    return LanguageModel(languages, gru.fit(inputs, counts, labels, len(languages), steps=steps, hidden=6, seed=seed))


def _training_windows(sample: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts in order, and how many each text has; cut in slices, as texts may be long."""
    inputs, counts = [], []
    rows = pa.RecordBatch.from_arrays([pa.array(sample["text"], pa.large_string())], ["text"])
    for batch in sliced(iter([rows]), "text"):
        cut, owner = windows(*utf8(batch["text"]))
        inputs.append(cut)
        counts.append(np.bincount(owner, minlength=len(batch)))
    return np.concatenate(inputs), np.concatenate(counts)


def document_probabilities(network: gru.ByteGRU, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Label every byte, then average the probabilities of each text's bytes: (texts, languages)."""
    inputs, owner = windows(data, offsets)
    total = np.zeros((len(offsets) - 1, len(network.bias)))
    for first in range(0, len(inputs), BATCH):
        part = inputs[first : first + BATCH]
        labels = gru.softmax(network.logits(part), axis=1)
        labels *= (part.T != gru.PAD)[:, None]
        np.add.at(total, owner[first : first + BATCH], labels.sum(0).T)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every document, judged by its whole text.

    A null text, or one without a letter, is `und` with score 0, as is every text when the model knows no
    language. A model of one language gives that one with score 1. Input columns named like a result are
    replaced; all others are kept.
    """
    kept = documents.drop("lang_pred", "score")
    flag = unused("has_letter", kept.columns)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    rows = kept.withColumn(flag, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(_labeller(model, text, flag), schema)


def _labeller(
    model: LanguageModel, text: str, flag: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in sliced(batches, text):
            readable = batch[flag].to_numpy(zero_copy_only=False)
            if model.network is None:
                best, score = np.zeros(len(batch), int), np.ones(len(batch))
            else:
                probabilities = document_probabilities(model.network, *utf8(batch[text]))
                best, score = probabilities.argmax(1), probabilities.max(1)
            best = np.where(readable, best, len(names) - 1)
            score = np.where(best < len(names) - 1, score, 0.0)
            kept = [name for name in batch.schema.names if name != flag]
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in kept], pa.array(names[best], pa.string()), pa.array(score)],
                [*kept, "lang_pred", "score"])

    return label
