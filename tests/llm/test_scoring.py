"""The byte model against a plain version of prediction by partial matching, on small rows made up here."""

import math
import random
from collections import Counter, defaultdict

import pytest

from commute_rewards.llm import scoring

END = 256


def _bytes(text):
    return [*b" ".join((text or "").encode().lower().split()), END]


def _counted(texts):
    after = defaultdict(Counter)
    for text in texts:
        told = [END] * scoring.ORDER + _bytes(text)
        for i in range(scoring.ORDER, len(told)):
            for k in range(scoring.ORDER + 1):
                after[tuple(told[i - k : i])][told[i]] += 1
    return after


def _chances(after, context):
    """The chance of each of 255 byte values that UTF-8 can have, and of the end."""
    if context and context not in after:
        return _chances(after, context[1:])
    lower = _chances(after, context[1:]) if context else {s: 1 / 256 for s in [*range(255), END]}
    seen = after[context]
    rest = sum(p for s, p in lower.items() if s not in seen)
    escape = len(seen) / (seen.total() + len(seen)) if seen else 1
    return {s: seen[s] / (seen.total() + len(seen)) if s in seen else escape * p / rest for s, p in lower.items()}


def _score(after, text):
    told = [END] * scoring.ORDER + _bytes(text)
    return sum(math.log10(_chances(after, tuple(told[i - scoring.ORDER : i]))[told[i]])
               for i in range(scoring.ORDER, len(told)))


@pytest.mark.parametrize("contexts", [1 << 17, 60])
def test_scores_equal_a_plain_version(spark, monkeypatch, contexts):
    monkeypatch.setattr(scoring, "CONTEXTS", contexts)
    draw = random.Random(9)
    known = ["the", "then", "été", "a\x00b", "\x00", "x", "Other"]
    texts = [" ".join(draw.choices(known, k=draw.randrange(1, 12))) for _ in range(40)]
    texts += [None, "", "abc", "abc", "\x00", "zebra \U0001F600", "the the"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    after = _counted(texts[:30])
    got = {r.doc_id: r.score for r in scoring.score_texts(documents, documents.where("doc_id < 30")).collect()}
    assert got == pytest.approx({i: _score(after, text) for i, text in enumerate(texts)}, rel=1e-4, abs=1e-4)


def test_without_training_texts(spark):
    documents = spark.createDataFrame([(1, "abc"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_texts(documents, documents.limit(0)).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for i, r in got.items()} == {
        1: (2, 0, 0, 0.0), 2: (1, 0, 0, 0.0), 3: (1, 0, 0, 0.0)}
    assert got[1].score == pytest.approx(4 * math.log10(1 / 256)) and got[2].score == got[3].score
    assert scoring.score_texts(documents.limit(0), documents).count() == 0
