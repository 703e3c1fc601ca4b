"""Score texts by a byte model learned from the corpus, beside a word model as a yardstick.

Both models learn from counts over all training texts. Their frequent part has a bounded size and goes to every task;
the counts of rarer words, and of what follows rarer contexts, meet the documents that use them in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from commute_rewards.llm import ppm
from commute_rewards.llm.packing import add_up, pack, part_of, unpack
from commute_rewards.llm.storage import stored
from commute_rewards.llm.text import sliced, utf8, word_hashes

ORDER = 5
#: So many of the most frequent contexts go to every task.
CONTEXTS = 1 << 17
#: Words with at least this share of all tokens are frequent: 2 ** 20 of them at most.
WORD_SHARE = 2.0**-20
END_WORD = np.uint64(1)
HELD = 2_000_000
CLOSING = bytes([ppm.END])
Batches = Iterator[pa.RecordBatch]


def canonical(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as the byte model reads them: A-Z in lower case, single spaces between words and a closing END."""
    rows = [b" ".join((text or "").encode().lower().split()) + CLOSING for text in texts.to_pylist()]
    return np.frombuffer(b"".join(rows), np.uint8), np.append(0, np.cumsum(list(map(len, rows)))).astype(np.int64)


def _count(parts: int) -> Callable[[Batches], Batches]:
    """Count the words of all texts, and their byte strings of ORDER + 1, in packed rows."""

    def count(batches: Batches) -> Batches:
        held = {"words": [], "strings": []}
        size = 0
        for batch in sliced(batches, "text"):
            words, bounds = word_hashes(*utf8(batch["text"]), fold=True)
            held["words"].append(add_up(np.append(words, END_WORD), np.append(
                np.ones(len(words), np.int64), len(bounds) - 1)))
            held["strings"].append(np.unique(_strings(*canonical(batch["text"])), return_counts=True))
            size += sum(len(held[kind][-1][0]) for kind in held)
            if size > HELD:
                held = {kind: [_joined(found)] for kind, found in held.items()}
                size = sum(len(found[0][0]) for found in held.values())
                if size > HELD:
                    yield from _packed(held, parts)
                    held, size = {"words": [], "strings": []}, 0
        yield from _packed(held, parts)

    return count


def _strings(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every byte with the ORDER before it in its text, as a number; before a text there are only ENDs."""
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    code = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        earlier = np.append(np.zeros(back, np.uint8), data[:-back])[: len(data)]
        code |= np.where(place >= back, earlier, ppm.END).astype(np.uint64) << np.uint64(8 * back)
    return code


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return add_up(np.concatenate([names for names, _ in found]), np.concatenate([counts for _, counts in found]))


def _packed(held: dict[str, list[tuple[np.ndarray, np.ndarray]]], parts: int) -> Batches:
    for kind, found in held.items():
        names, counts = _joined(found)
        batch = pack(part_of(names, parts), names=names, counts=counts)
        yield batch.append_column("kind", pa.array([kind] * len(batch), pa.string())).select(
            ["part", "kind", "names", "counts"])


def _summed(table: pa.Table) -> pa.Table:
    names, counts = add_up(unpack(table["names"], np.uint64), unpack(table["counts"], np.int64))
    return pa.table({"part": table["part"][:1], "kind": table["kind"][:1], "names": [names.tobytes()],
                     "counts": [counts.tobytes()], "distinct": [len(names)], "total": [int(counts.sum())]})


def _frequent(least: float, name: str) -> Callable[[Batches], Batches]:
    def choose(batches: Batches) -> Batches:
        for batch in batches:
            names, counts = unpack(batch["names"], np.uint64), unpack(batch["counts"], np.int64)
            kept = counts >= least
            yield pa.RecordBatch.from_pydict({name: pa.array(names[kept].view(np.int64)), "count": counts[kept]})

    return choose


def _shortened(batches: Batches) -> Batches:
    """Count the shorter strings that end the counted ones; each is marked by its length in the top byte."""
    for batch in batches:
        names, counts = unpack(batch["names"], np.uint64), unpack(batch["counts"], np.int64)
        for size in range(1, ORDER + 2):
            ends, sums = add_up(names & np.uint64((1 << 8 * size) - 1), counts)
            context = (ends >> np.uint64(8)) | np.uint64(size << 56)
            yield pa.RecordBatch.from_pydict({
                "context": pa.array(context.view(np.int64)),
                "following": pa.array((ends & np.uint64(255)).astype(np.int32)), "count": pa.array(sums)})


@dataclass
class Model:
    """What every task gets: bytes counted after frequent contexts, and the counts of frequent words.

    Only pairs that occur are kept. A Python worker makes the trie of them once; it has a place for each context and
    byte, so it is many times larger.
    """

    grams: list[tuple[np.ndarray, np.ndarray]]
    complete: bool
    words: np.ndarray
    counts: np.ndarray

    @cached_property
    def trie(self) -> ppm.ContextTrie:
        return ppm.build_trie(self.grams, self.complete)


def _frequent_strings(strings: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], bool]:
    """The counts after the most frequent contexts, CONTEXTS at most, by length; and whether these are all.

    Equally frequent contexts stay together.
    """
    counted = strings.mapInArrow(_shortened, "context long, following int, count long").groupBy(
        "context", "following").agg(F.sum("count").alias("count"))
    contexts = counted.groupBy("context").agg(
        F.sum("count").alias("total"), F.collect_list(F.struct("following", "count")).alias("seen"))  # 256 at most
    contexts = contexts.transform(stored)
    sizes = contexts.groupBy(F.length(F.bin("total")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    fitting = np.cumsum([r["count"] for r in sizes]) <= CONTEXTS
    least = 1 << (sizes[max(int(fitting.sum()), 1) - 1]["bits"] - 1) if sizes else 1
    kept = contexts.where(F.col("total") >= least).select("context", F.inline("seen")).toArrow()
    context = kept["context"].to_numpy().view(np.uint64)
    string = ((context & np.uint64((1 << 56) - 1)) << np.uint64(8)) | kept["following"].to_numpy().astype(np.uint64)
    size = (context >> np.uint64(56)).astype(int)
    return [(string[size == k], kept["count"].to_numpy()[size == k]) for k in range(1, ORDER + 2)], bool(fitting.all())


def score_texts(
    documents: DataFrame, training: DataFrame, *, text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """Score every whole text by models learned from all whole texts of `training`.

    Tokens are words between ASCII white space, with A-Z in lower case, and one end for each text; a null text is
    empty. Returns key, n_tokens, n_known (tokens met in training), train_tokens, score, the log10 probability of the
    text by prediction by partial matching, and base_score, that of its tokens by their add-half frequencies. Repeated
    rows are scored one by one. Without training texts all bytes are equally likely, and base_score falls to
    log10(0.5 / 0.5) = 0 for each token.
    """
    parts = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        training.select(F.col(text).alias("text"))
        .mapInArrow(_count(parts), "part int, kind string, names binary, counts binary").groupBy("kind", "part")
        .applyInArrow(_summed, "part int, kind string, names binary, counts binary, distinct long, total long")
        .transform(stored)
    )
    words, strings = counts.where("kind = 'words'"), counts.where("kind = 'strings'")
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("distinct").alias("distinct"), F.sum("total").alias("total")).collect()}
    tokens, distinct = (sums["words"]["total"], sums["words"]["distinct"]) if sums else (0, 0)
    grams, complete = _frequent_strings(strings)
    frequent = words.mapInArrow(_frequent(max(tokens * WORD_SHARE, 1), "word"), "word long, count long").toArrow()
    names = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    model = documents.sparkSession.sparkContext.broadcast(
        Model(grams, complete, names[order], frequent["count"].to_numpy()[order].astype(np.int64)))

    kind = documents.schema[key].dataType
    fields = [T.StructField("row", T.LongType()), T.StructField("key", kind), T.StructField("n_tokens", T.LongType()),
              T.StructField("score", T.DoubleType()), T.StructField("known", T.LongType()),
              T.StructField("sum", T.DoubleType()), T.StructField("rare", T.BinaryType()),
              T.StructField("strings", T.BinaryType())]
    scored = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                              F.col(text).alias("text")).mapInArrow(_scorer(model), T.StructType(fields)).transform(stored)
    packed = "part int, names binary, rows binary, counts binary"
    asked = scored.select("row", F.col("rare").alias("names")).mapInArrow(_ask(parts, part_of), packed)
    known = words.select("part", "names", F.lit(None).cast("binary").alias("rows"), "counts")
    answered = "part int, rows binary, known binary, sums binary, scores binary"
    answers = asked.union(known).groupBy("part").applyInArrow(_answer(parts), answered)
    if not complete:
        asked = scored.select("row", F.col("strings").alias("names")).mapInArrow(_ask(parts, _context_part), packed)
        answers = answers.union(asked.union(strings.mapInArrow(_rarer_strings(model, parts), packed)).groupBy(
            "part").applyInArrow(_predict(model, parts), answered))
    rare = answers.groupBy("part").applyInArrow(
        _collected, "row long, rare_known long, rare_sum double, rare_score double")
    level = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return scored.drop("rare", "strings").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * level).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def _scorer(model: object) -> Callable[[Batches], Batches]:
    """Score by the byte model and the frequent words; pack what else a text holds with its counts."""

    def score(batches: Batches) -> Batches:
        trie, frequent, counts = model.value.trie, model.value.words, model.value.counts
        logs = np.log10(counts + 0.5)
        for batch in sliced(batches, "text"):
            words, bounds = word_hashes(*utf8(batch["text"]), fold=True)
            owner = np.append(np.repeat(np.arange(len(batch)), np.diff(bounds)), np.arange(len(batch)))
            words = np.append(words, np.full(len(batch), END_WORD))
            at = np.searchsorted(frequent, words)
            at[at == len(frequent)] = 0
            known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            sums = np.bincount(owner[known], logs[at[known]], len(batch))
            rare, texts = words[~known], owner[~known]
            order = np.argsort(texts, kind="stable")
            ends = np.cumsum(np.bincount(texts, minlength=len(batch))).tolist()
            rare = rare[order]
            data, limits = canonical(batch["text"])
            scores, places, depths = trie.code_lengths(data, limits)
            order = np.argsort(places)
            places, depths = places[order], depths[order]
            strings = _marked(data, limits, places, depths) if len(places) else np.zeros(0, np.uint64)
            cuts = np.searchsorted(places, limits).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["key"], pa.array(np.diff(bounds) + 1),
                 pa.array(scores.astype(float)),
                 pa.array(np.bincount(owner[known], minlength=len(batch))), pa.array(sums.astype(float)),
                 pa.array([rare[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary()),
                 pa.array([strings[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["row", "key", "n_tokens", "score", "known", "sum", "rare", "strings"])

    return score


def _marked(data: np.ndarray, bounds: np.ndarray, places: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The strings that end at these places; the two top bytes say how long their contexts are, in the trie and in all."""
    within = places - bounds[np.searchsorted(bounds, places, side="right") - 1]
    full = np.minimum(within + 1, ORDER).astype(np.uint64)
    return _strings(data, bounds)[places] | depths.astype(np.uint64) << np.uint64(48) | full << np.uint64(56)


def _unmarked(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    marks = (names >> np.uint64(48)).astype(np.int64)
    return names & np.uint64((1 << 48) - 1), marks & 255, marks >> 8


def _context_part(names: np.ndarray, parts: int) -> np.ndarray:
    """Strings go by the shortest end of their context that the trie lacks, so all that is longer is there too.

    As the trie has the frequent ones, none of these ends draws many strings.
    """
    strings, depths, _ = _unmarked(names)
    size = (depths + 1).astype(np.uint64)
    ends = (strings >> np.uint64(8)) & ((np.uint64(1) << np.uint64(8) * size) - np.uint64(1))
    return part_of(ends | size << np.uint64(56), parts)


def _rarer_strings(model: object, parts: int) -> Callable[[Batches], Batches]:
    """Send the counted strings whose context the trie lacks to the parts that predict by them."""

    def choose(batches: Batches) -> Batches:
        trie = model.value.trie
        for batch in batches:
            names, counts = unpack(batch["names"], np.uint64), unpack(batch["counts"], np.int64)
            depths = trie.depths(names >> np.uint64(8))
            rare = depths < ORDER
            names = names[rare] | depths[rare].astype(np.uint64) << np.uint64(48)
            packed = pack(_context_part(names, parts), names=names, counts=counts[rare])
            yield packed.append_column("rows", pa.nulls(len(packed), pa.binary())).select(
                ["part", "names", "rows", "counts"])

    return choose


def _predict(model: object, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the log10 probabilities of the strings that each text asks for."""

    def predict(table: pa.Table) -> pa.Table:
        holds = pa.array(table["counts"].is_valid().to_numpy())
        own, asked = table.filter(holds), table.filter(pa.compute.invert(holds))
        held, depths, _ = _unmarked(unpack(own["names"], np.uint64))
        names, name = np.unique(unpack(asked["names"], np.uint64), return_inverse=True)
        strings, known, full = _unmarked(names)
        chances = model.value.trie.rarer(held, unpack(own["counts"], np.int64), depths, strings, known, full)
        each, which = np.unique(unpack(asked["rows"], np.int64), return_inverse=True)
        nothing = np.zeros(len(each), np.int64)
        return pa.Table.from_batches([pack(part_of(each, parts), rows=each, known=nothing, sums=nothing.astype(float),
                                           scores=np.bincount(which, chances[name], len(each)))])

    return predict


def _ask(parts: int, place: Callable[[np.ndarray, int], np.ndarray]) -> Callable[[Batches], Batches]:
    """Send what texts ask for to the parts that know the counts."""

    def ask(batches: Batches) -> Batches:
        for batch in batches:
            names = unpack(batch["names"], np.uint64)
            sizes = np.array([len(row or b"") // 8 for row in batch["names"].to_pylist()], np.int64)
            rows = np.repeat(batch["row"].to_numpy(), sizes)
            packed = pack(place(names, parts), names=names, rows=rows)
            yield packed.append_column("counts", pa.nulls(len(packed), pa.binary()))

    return ask


def _answer(parts: int) -> Callable[[pa.Table], pa.Table]:
    def answer(table: pa.Table) -> pa.Table:
        holds = pa.array(table["counts"].is_valid().to_numpy())
        own, asked = table.filter(holds), table.filter(pa.compute.invert(holds))
        names, counts = unpack(own["names"], np.uint64), unpack(own["counts"], np.int64)
        order = np.argsort(names)
        names, counts = np.append(names[order], np.uint64(0)), np.append(counts[order], 0)
        words, rows = unpack(asked["names"], np.uint64), unpack(asked["rows"], np.int64)
        at = np.searchsorted(names[:-1], words)
        found = np.where(names[at] == words, counts[at], 0)
        each, which = np.unique(rows, return_inverse=True)
        known = np.bincount(which, found > 0, len(each)).astype(np.int64)
        sums = np.bincount(which, np.log10(found + 0.5), len(each))
        return pa.Table.from_batches([pack(part_of(each, parts), rows=each, known=known, sums=sums,
                                           scores=np.zeros(len(each)))])

    return answer


def _collected(table: pa.Table) -> pa.Table:
    rows, which = np.unique(unpack(table["rows"], np.int64), return_inverse=True)
    known, sums = unpack(table["known"], np.int64), unpack(table["sums"], np.float64)
    return pa.table({"row": rows, "rare_known": np.bincount(which, known, len(rows)).astype(np.int64),
                     "rare_sum": np.bincount(which, sums, len(rows)),
                     "rare_score": np.bincount(which, unpack(table["scores"], np.float64), len(rows))})
