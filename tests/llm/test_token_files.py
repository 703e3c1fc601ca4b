"""Binary token files: exact encodings and round trips by key, on small rows made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commute_rewards.llm import token_files
from commute_rewards.llm.perfect_hash import PerfectHash, name_of
from commute_rewards.llm.token_files import WordEncoder, read_token_files, write_token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(how_many):
    draw = random.Random(8)
    parts = ["Hello", "l'été", "DON'T", "é", "́", "ΟΔΟΣ", "İ", "a b", "\x1c", "\x85", " ", "42", "<|endoftext|>",
             "a<|startoftext|>B", "<|end", "'s", "…", "👩‍👧", "汉字", "ﬁ", "﻿", "-", "x" * 300, "\x00", "'", "ll"]
    return ["".join(draw.choice(parts) + draw.choice(["", " ", "\n", "\t\t", " \x0b", "\x0c"]) for _ in range(draw.randrange(12)))
            for _ in range(how_many)]


def test_words_encode_as_whole_texts_do(path):
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = _texts(3000)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert got == want


def test_perfect_hash_is_minimal():
    for size in (0, 1, 2, 1000, 200_000):
        keys = np.random.default_rng(size).choice(1 << 40, size, replace=False) - (1 << 39)
        index = PerfectHash.build(name_of(keys))
        assert np.array_equal(np.sort(index.slots(name_of(keys))), np.arange(size))


def test_round_trip_by_key_through_many_files(spark, path, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_RANGE", 60)
    texts = [None, "", " ", *_texts(400), "long " * 50_000]
    rows = [(7 * n - 500, text) for n, text in enumerate(texts)] + [(None, "no key"), (None, None)] + [(-500, "same")] * 3
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("x"), "ids": F.lit(1)})
    with open(path, encoding="utf-8") as file:
        write_token_files(table, scratch, file.read(), ids_per_file=700)
    asked = table.select("doc_id").union(spark.createDataFrame([(-499,), (10**12,), (-(10**12),)], "doc_id long"))
    got = [(r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, scratch, asked).collect()]
    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted((str(key), found) for key, _, found in got) == sorted((str(key), ids(text)) for key, text in rows)
    got.sort(key=lambda row: row[1])
    assert [row[1] for row in got] == np.cumsum([0, *(len(row[2]) for row in got)])[:-1].tolist()
    keys = [row[0] for row in got]
    assert keys[:2] == [None, None] and keys[2:] == sorted(keys[2:])
    assert len([name for name in os.listdir(scratch) if name.endswith(".ids")]) > 10


def test_empty_table(spark, path, scratch):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        write_token_files(nothing, scratch, file.read())
    assert read_token_files(spark, scratch, spark.createDataFrame([(1,), (None,)], "doc_id long")).count() == 0
