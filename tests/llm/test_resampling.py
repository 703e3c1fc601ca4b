"""Importance resampling against a plain version, on small rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from commute_rewards.llm.resampling import resample


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def _plain(documents, target):
    source, aim = (Counter(b for _, text in rows for b in _features(text)[1]) for rows in (documents, target))
    s_all, t_all = source.total(), aim.total()
    out = {}
    for key, text in documents:
        n_words, buckets = _features(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [n_words, len(buckets), weight, score]
    enough = sorted((-v[3], k) for k, v in out.items() if v[0] >= 20)
    ranks = {k: n + 1 for n, (_, k) in enumerate(enough[: 5 * len(enough) // 100])}
    return {k: (*v[1:], ranks.get(k)) for k, v in out.items()}


def test_draw_equals_a_plain_version(spark):
    draw = random.Random(3)
    known = ["The", "été", "A1", "b_c", "Ä", "x", "straße", "42", "ÉÉ", "\x00q", "don't"]
    texts = [draw.choice([" ", "\n", ", ", "—"]).join(draw.choices(known, k=draw.randrange(60))) for _ in range(600)]
    texts[3:6] = [None, "", " \t"]
    texts[9] = "long word " * 30000
    documents = list(enumerate(texts))
    target = [(0, "The été The été A1"), (1, None), (2, "x x x x")]
    kinds = "doc_id long, text string"
    table = spark.createDataFrame(documents, kinds).repartition(7).withColumns(
        {"score": F.lit("a"), "key": F.lit("b"), "part": F.lit(1), "n_words": F.lit(2)})
    got = {r.doc_id: tuple(r)[1:] for r in resample(table, spark.createDataFrame(target, kinds)).collect()}
    assert got == _plain(documents, target)


def test_null_and_repeated_keys_and_empty_tables(spark):
    kinds = "doc_id long, text string"
    text = "word " * 25
    rows = [(None, text)] * 30 + [(1, text)] * 30
    table, nothing = spark.createDataFrame(rows, kinds), spark.createDataFrame([], kinds)
    got = resample(table, nothing).collect()
    assert len(got) == 60 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resample(nothing, table).count() == 0
