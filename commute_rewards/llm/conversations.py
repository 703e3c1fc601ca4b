"""Find faults in conversations and repair their order of roles with the cheapest edits.

A whole conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Rows can be
kept, given another role or deleted, and turns with an empty text can be inserted. Costs to the end of the conversation
come from a dynamic program over rows and grammar states. Of the equally cheap ways, the one whose letters are least in
ASCII order is found by prefix doubling: arcs on cheapest ways are ranked by one letter, then two, four and so on, while
each node's pointer doubles its reach. All conversations of a batch are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# Grammar states: nothing yet, after the system turn, after a user's, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the state after a turn of the role that is due
NONE = -1
KEEP = {"s": [SYSTEM, NONE, NONE, NONE], "u": [USER, USER, NONE, USER], "a": [NONE, NONE, ASSISTANT, NONE]}
KEPT = np.array([[NONE] * 4, *KEEP.values()])  # by 0 for other roles, then s, u, a
WHOLE = [EMPTY, ASSISTANT]

# Edits in ASCII order of their letters, with their costs. A truncated row that stays costs one more.
LETTERS = "DIKR"
DELETE, INSERT, KEEP_ROW, REROLE = range(4)
COSTS = {DELETE: 3, INSERT: 2, KEEP_ROW: 0, REROLE: 2}
TRUNCATED_COST = 1
NEVER = 1 << 30


@dataclass
class Rows:
    """The rows of many conversations, one after the other; conversation c has rows bounds[c] to bounds[c + 1]."""

    bounds: np.ndarray
    role: np.ndarray  # 0 for other roles, then s, u, a
    unusable: np.ndarray  # blank or repeated: has to go
    truncated: np.ndarray


def _row_costs(rows: Rows, at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Cost to the end by each edit and state at some rows, given the costs after them: rows x edits x states."""
    stays = rows.truncated[at, None] * TRUNCATED_COST + rows.unusable[at, None] * NEVER
    kept = KEPT[rows.role[at]]
    costs = np.full((len(at), 4, 4), NEVER, np.int64)
    costs[:, DELETE] = after + COSTS[DELETE]
    costs[:, KEEP_ROW] = np.where(kept == NONE, NEVER, np.take_along_axis(after, np.maximum(kept, 0), 1) + stays)
    costs[:, REROLE] = after[:, NEXT] + COSTS[REROLE] + stays
    return costs


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    """Lower each state's cost to that of inserting turns first; more than two in a row never pay."""
    for _ in range(2):
        costs = np.minimum(costs, costs[:, NEXT] + COSTS[INSERT])
    return costs


def cheapest_edits(rows: Rows) -> tuple[np.ndarray, list[str]]:
    """The least cost of each conversation, and the letters of its edits, least in ASCII order."""
    sizes = np.diff(rows.bounds)
    # Conversation c has sizes[c] + 1 places: before each row, and at the end.
    first = rows.bounds[:-1] + np.arange(len(sizes))
    left = np.full((len(rows.role) + len(sizes), 4), NEVER, np.int64)
    left[(first + sizes)[:, None], WHOLE] = 0
    left[first + sizes] = _with_inserts(left[first + sizes])
    by_edit = np.full((len(left), 4, 4), NEVER, np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):  # all rows that are `back` from their end
        some = longest_first[: np.searchsorted(-sizes[longest_first], -back, side="right")]
        at, place = rows.bounds[some + 1] - back, first[some] + sizes[some] - back
        by_edit[place] = _row_costs(rows, at, left[place + 1])
        left[place] = _with_inserts(by_edit[place].min(axis=1))
    by_edit[:, INSERT] = left[:, NEXT] + COSTS[INSERT]

    # Nodes are place * 4 + state; an arc is on a cheapest way if its cost is the node's.
    place, state = np.divmod(np.arange(left.size), 4)
    of_row = np.searchsorted(first, place, side="right") - 1
    row = np.minimum(place - of_row, max(len(rows.role) - 1, 0))
    kept = KEPT[rows.role[row], state] if len(rows.role) else state
    target = np.stack([(place + 1) * 4 + state, place * 4 + NEXT[state], (place + 1) * 4 + kept,
                       (place + 1) * 4 + NEXT[state]], axis=1)
    cheapest = (by_edit.transpose(0, 2, 1).reshape(-1, 4) == left.reshape(-1, 1)) & (left.reshape(-1, 1) < NEVER)
    target = np.where(cheapest, target, np.arange(left.size)[:, None])
    best = least_arcs(cheapest, target)

    way, length = _ways(best, target, first * 4 + EMPTY)
    letters = np.frombuffer(LETTERS.encode(), np.uint8)[best[way]].tobytes().decode()
    ends = np.cumsum(length).tolist()
    return left[first, EMPTY], [letters[a:b] for a, b in zip([0, *ends], ends)]


def least_arcs(cheapest: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each node the arc that starts its least string of letters; 4 where the string is empty.

    cheapest: nodes x letters, whether there is such an arc. target: the node that it leads to. The rank of a node is
    the place of its string of the length so far among those of all nodes. Following the pointer and ranking pairs of
    ranks doubles that length, until no pointer moves.
    """
    nodes = np.arange(len(target))
    best = np.where(cheapest.any(axis=1), cheapest.argmax(axis=1), 4)
    pointer = np.where(best < 4, target[nodes, np.minimum(best, 3)], nodes)
    rank = np.where(best < 4, best + 1, 0)
    while True:
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[pointer], return_inverse=True)[1]
        further = pointer[pointer]
        if (further == pointer).all():
            break
        pointer = further
    by_rank = np.where(cheapest, np.arange(1, 5) * (len(nodes) + 1) + rank[target], 5 * (len(nodes) + 1))
    return np.where(best < 4, by_rank.argmin(axis=1), 4)


def _ways(best: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that the ways from some starts leave by an arc, in order, and their number for each start."""
    nodes = np.arange(len(best))
    pointer = np.where(best < 4, target[nodes, np.minimum(best, 3)], nodes)
    way, left = starts, (best < 4).astype(np.int64)
    while True:  # each time the ways known and the arcs counted reach twice as far
        way = np.union1d(way, pointer[way])
        left = left + left[pointer]
        further = pointer[pointer]
        if (further == pointer).all():
            break
        pointer = further
    way = way[best[way] < 4]
    return way[np.lexsort((-left[way], np.searchsorted(starts, way, side="right")))], left[starts]


FAULTS = ["blank", "duplicate", "truncated"]
RESULT = ("key {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role:string,text:string>>")
CONVERSATIONS_AT_ONCE = 2000


def repair_conversations(
    conversations: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Count each conversation's faults and repair it; one row per key.

    Rows go by turn, nulls first, then by role and text. Returns the key and

    - gaps: turn numbers missing between the least and the greatest;
    - blank, duplicate, truncated: rows with no text but white space, with role and text seen earlier, or that don't end
      in `.`, `!` or `?`; the first fault of a row counts;
    - illegal: neighbouring rows whose roles don't follow each other as system, user, assistant, user and so on;
    - cost and audit: of the cheapest edits, and their letters: Keep, Rerole, Delete, Insert;
    - turns: the repaired conversation.

    Blank and repeated rows are always deleted. A null role or text counts as empty, and rows with a null key are one
    conversation. A conversation is returned as one value, so it has to fit into one task, as a document does.
    """
    row = F.struct(F.col(turn).cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    whole = conversations.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    result = RESULT.format(whole.schema["key"].dataType.simpleString())
    return whole.mapInArrow(_repair, result).withColumnRenamed("key", key)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CONVERSATIONS_AT_ONCE):
            part = batch.slice(start, CONVERSATIONS_AT_ONCE)
            found = part["rows"].to_pylist()
            counts, rows = _examine(found)
            cost, audits = cheapest_edits(rows)
            turns = [_edited(c, audit) for c, audit in zip(found, audits, strict=True)]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_pydict({"key": part["key"]} | counts | {
                "cost": cost, "audit": audits, "turns": pa.array(turns, kind)})


def _examine(conversations: list[list[dict]]) -> tuple[dict[str, list[int]], Rows]:
    """Count the faults of each conversation, and describe all rows for the repair."""
    counts: dict[str, list[int]] = {name: [] for name in ("gaps", *FAULTS, "illegal")}
    roles, faults = [], []
    for rows in conversations:
        seen, here = set(), []
        for r in rows:
            said, told = r["text"].rstrip(BLANKS), (r["role"], r["text"])
            here.append("blank" if not said else "duplicate" if told in seen else
                        "truncated" if said[-1] not in SENTENCE_ENDS else "")
            seen.add(told)
        initials = [r["role"][:1] for r in rows]
        numbers = {r["turn"] for r in rows} - {None}
        counts["gaps"].append(max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        counts["illegal"].append(sum(pair not in LEGAL_PAIRS for pair in zip(initials, initials[1:])))
        for name in FAULTS:
            counts[name].append(here.count(name))
        roles += ["sua".find(i) + 1 if i else 0 for i in initials]
        faults += here
    bounds = np.cumsum([0, *map(len, conversations)])
    fault = np.array(faults, dtype="U9")
    return counts, Rows(bounds, np.array(roles, np.int64), np.isin(fault, ["blank", "duplicate"]), fault == "truncated")


def _edited(rows: list[dict], audit: str) -> list[dict[str, str]]:
    """Carry out the edits; a turn that is inserted or gets a new role takes the one that is due."""
    out, left = [], iter(rows)
    for letter in audit:
        due = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if letter == "I":
            out.append({"role": due, "text": ""})
            continue
        r = next(left)
        if letter != "D":
            out.append({"role": r["role"] if letter == "K" else due, "text": r["text"]})
    return out
