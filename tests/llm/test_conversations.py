"""The repair of conversations against a search over all edits, on small rows made up here."""

import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from commute_rewards.llm.conversations import repair_conversations

WHOLE = re.compile("(s?(ua)+)?")


def _cheapest(rows):
    """(cost, letters, result) of the least edits, by trying them all in order of cost and letters.

    rows: (role, text, fault). A state holds how many rows are done and the turns so far.
    """
    heap, seen = [(0, "", 0, ())], set()
    limit = len(rows) * 5 + 4
    while heap:
        cost, audit, done, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if done == len(rows) and WHOLE.fullmatch(initials):
            return cost, audit, out
        if (done, out, audit) in seen or cost > limit or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((done, out, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", done, (*out, (role, ""))))
        if done < len(rows):
            role, text, fault = rows[done]
            heapq.heappush(heap, (cost + 3, audit + "D", done + 1, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", done + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", done + 1, (*out, (new, text))))


def _fault(rows, i):
    role, text = rows[i]
    said = text.strip(" \t\n\v\f\r")
    return "blank" if not said else "duplicate" if rows[i] in rows[:i] else "truncated" if said[-1] not in ".!?" else ""


def _conversations(draw, how_many):
    texts = ["Yes.", "No", "Why?\n", " ", "", "Ah! ", "é…", "So"]
    for _ in range(how_many):
        roles = draw.choices(["user", "assistant", "system", "tool", ""], [5, 5, 2, 1, 0.5], k=draw.randrange(6))
        yield [(role, draw.choice(texts) if draw.random() < 0.5 else f"{n}.") for n, role in enumerate(roles)]


@pytest.fixture(scope="module")
def cases():
    draw = random.Random(5)
    pairs = [[(r, f"{n}.") for n, r in enumerate(roles)]
             for size in range(1, 5) for roles in itertools.product(["user", "assistant", "system"], repeat=size)]
    return [rows for rows in [*_conversations(draw, 250), *pairs] if rows]


def test_repair_is_cheapest_and_least(spark, cases):
    rows = [(c, 3 * n, role, text) for c, told in enumerate(cases) for n, (role, text) in enumerate(told)]
    random.Random(6).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert len(got) == len(cases)
    for c, told in enumerate(cases):
        faults = [_fault(told, i) for i in range(len(told))]
        cost, audit, out = _cheapest([(*row, fault) for row, fault in zip(told, faults)])
        r = got[c]
        assert (r.cost, r.audit, tuple(map(tuple, r.turns))) == (cost, audit, out), told
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in told]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == 2 * (len(told) - 1)


def test_nulls_ties_long_and_clashing_columns(spark):
    long = [(2, n, "user" if n % 2 == 0 else "assistant", f"{n}.") for n in range(3001)]
    rows = [(1, 5, None, None), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."),
            (None, 1, "user", "a."), (None, 9, "assistant", "b.")] + long
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    table = table.withColumns({"key": F.lit("x"), "cost": F.lit("y"), "rows": F.lit(1)})
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit, got[1].cost) == (0, 1, 1, "KDDK", 6)
    assert (got[None].gaps, got[None].audit) == (7, "KK")
    assert (got[2].cost, got[2].audit) == (2, "K" * 3001 + "I")
    assert [tuple(t) for t in got[2].turns[-2:]] == [("user", "3000."), ("assistant", "")]
    assert repair_conversations(table.limit(0)).count() == 0
