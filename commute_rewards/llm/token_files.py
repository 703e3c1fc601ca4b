"""Token IDs of documents in binary files, in the order of their keys, with an index for access by key.

A folder holds raw payloads (`NAME.ids`: little-endian IDs, two bytes each if the vocabulary allows it, one document
after the other), an index beside each (`NAME.npz`), and `files`, a small Parquet table that lists the files in order.
An index holds a minimal perfect hash over the file's keys. The slot of a key leads to a fingerprint, which tells
whether the file has the key at all, and to the place of its document. Only listed files count, so what a lost
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import gc
import io
import json
import os
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from commute_rewards.llm.perfect_hash import PerfectHash, fingerprint, name_of
from commute_rewards.llm.text import sliced

IDS_PER_FILE = 1 << 25
DOCUMENTS_PER_FILE = 1 << 21
REMEMBERED_BYTES = 192 << 20
OVERHEAD = 180  # bytes that Python takes to remember a word, beside its content
DOCUMENTS_PER_RANGE = 16_384
MOST_RANGES = 10_000
IDS_AT_ONCE = 1 << 20
FILES = "part long, number long, name string, width long, first_key long, last_key long, documents long, ids long"


class WordEncoder:
    """Encodes texts as a tokenizer does that never joins tokens across white space, each distinct word once."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(description)
        model, steps = described["model"], described["normalizer"] or {}
        self.folds = {"type": "Lowercase"} in [steps, *steps.get("normalizers", [])]
        self.marks = {t["content"][:1].encode() for t in described["added_tokens"]}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)  # IDs that end a run of letters
        if suffix := model.get("end_of_word_suffix"):
            self.closes[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The IDs of each text as bytes; a null text has none."""
        words = [(text or b"").split() for text in texts]
        distinct = set(chain.from_iterable(words))
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        new = {word: self._parts(word) for word in distinct.difference(self.known)}
        self._learn(list(set(chain.from_iterable(new.values())).difference(self.known)))
        known = self.known
        for word, parts in new.items():
            if word not in known:
                known[word] = b"".join(map(known.__getitem__, parts))
                self.size += len(word) + len(known[word]) + OVERHEAD
        return [b"".join(map(known.__getitem__, text)) for text in words]

    def _parts(self, word: bytes) -> tuple[bytes, ...]:
        """A word as what differs less: in lower case, if case is ignored, and cut between a letter and closing marks."""
        if self.folds and word.isascii() and not any(mark in word for mark in self.marks):
            word = word.lower()
        core = word.rstrip(b",.;:!?")
        return (core, word[len(core) :]) if len(core) < len(word) and core[-1:].isalpha() else (word,)

    def _learn(self, parts: list[bytes]) -> None:
        """Encode parts of words. Those of letters only go in one text, where a closing ID ends each."""
        letters = [part for part in parts if _only_letters(part)]
        found = self.tokenizer.encode_batch_fast(
            [b"\n".join(letters[i : i + 1000]).decode() for i in range(0, len(letters), 1000)], add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in found)), np.int64)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == len(letters):
            raw, ends = ids.astype(f"<u{self.width}").tobytes(), (ends * self.width).tolist()
            self.known |= {part: raw[a:b] for part, a, b in zip(letters, [0, *ends], ends)}
        else:  # a vocabulary that marks no ends
            letters = []
        others = list(set(parts).difference(letters))
        for part, e in zip(others, self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)):
            self.known[part] = np.array(e.ids, f"<u{self.width}").tobytes()
        self.size += sum(len(part) + len(self.known[part]) + OVERHEAD for part in parts)


def _only_letters(part: bytes) -> bool:
    return part.isalpha() if part.isascii() else unicodedata.normalize("NFC", part.decode()).lower().isalpha()


@lru_cache(1)
def _encoder(description: str) -> WordEncoder:
    """One for each Python worker, which runs many tasks."""
    return WordEncoder(description)


def write_token_files(
    documents: DataFrame, folder: str, description: str, *, key: str = "doc_id", text: str = "text", end_id: int = 1,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Encode whole texts, append `end_id` to each, and write them in ascending order of an integer key.

    description: the tokenizer in JSON; it has to drop white space, so that words can be encoded one by one. Null and
    empty texts have the end ID only. Null keys come first; documents that share a key lie side by side, in the order of
    their IDs. Texts are encoded once and only their IDs are shuffled, into ranges of keys of about equal numbers of
    documents. A file ends at `ids_per_file` IDs, with its document complete.
    """
    width = _encoder(description).width
    end = np.array([end_id], f"<u{width}").tobytes()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ranges = min(MOST_RANGES, rows.count() // DOCUMENTS_PER_RANGE + 1)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.array(rows.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0] if shares else [], np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(description)
        gc.disable()  # the many words hold no cycles, and looking through them again and again takes a tenth of the time
        for batch in sliced(batches, "text"):
            ids = [found + end for found in encoder.encode(batch["text"].cast(pa.binary()).to_pylist())]
            part = np.searchsorted(bounds, batch["key"].fill_null(np.iinfo(np.int64).min).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([pa.array(part), batch["key"], pa.array(ids, pa.binary())],
                                             ["part", "key", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = number = file = None
        for batch in batches:
            for next_part, key_, ids in zip(*(batch[c].to_pylist() for c in ("part", "key", "ids")), strict=True):
                if file and (next_part != part or file.size >= ids_per_file * width
                             or len(file.keys) >= DOCUMENTS_PER_FILE):
                    yield file.close(part, number)
                    file = None
                if next_part != part:
                    part, number = next_part, 0
                if not file:
                    file, number = _File(folder, width), number + 1
                file.add(key_, ids)
        if file:
            yield file.close(part, number)

    encoded = rows.mapInArrow(encode, "part long, key long, ids binary")
    ordered = encoded.repartition("part").sortWithinPartitions("part", "key", "ids")
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")


class _File:
    """One payload being written, with what its index needs."""

    def __init__(self, folder: str, width: int):
        self.files, base = fs.FileSystem.from_uri(folder)
        self.files.create_dir(base, recursive=True)
        self.name, self.width = uuid.uuid4().hex, width
        self.path = f"{base}/{self.name}"
        self.out = self.files.open_output_stream(f"{self.path}.ids")
        self.keys: list[int | None] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.size += len(ids)
        self.keys.append(key)
        self.ends.append(self.size // self.width)

    def close(self, part: int, number: int) -> pa.RecordBatch:
        self.out.close()
        keyless = self.keys.count(None)
        keys = np.array(self.keys[keyless:], np.int64)
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        names = name_of(keys[firsts])
        index = PerfectHash.build(names)
        order = np.argsort(index.slots(names))
        copies = np.diff(np.append(firsts, len(keys)))
        buffer = io.BytesIO()
        np.savez(buffer, bits=index.bits, sizes=index.sizes, ends=np.array(self.ends), keyless=keyless,
                 fingerprints=fingerprint(names)[order], places=(firsts + keyless)[order], copies=copies[order])
        with self.files.open_output_stream(f"{self.path}.npz") as out:
            out.write(buffer.getbuffer())
        ends = [int(keys[0]), int(keys[-1])] if len(keys) else [None, None]
        row = [part, number, self.name, self.width, *ends, len(self.keys), self.ends[-1]]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if v == self.name else pa.int64()) for v in row],
                                          FILES.replace(",", "").split()[::2])


class _Index:
    """The documents of one file, by key."""

    def __init__(self, folder: str, name: str, width: int):
        files, base = fs.FileSystem.from_uri(folder)
        self.payload, self.width = files.open_input_file(f"{base}/{name}.ids"), width
        with files.open_input_file(f"{base}/{name}.npz") as file:
            parts = np.load(io.BytesIO(file.read()))
            self.hash = PerfectHash(parts["bits"], parts["sizes"])
            self.ends, self.keyless = np.append(0, parts["ends"]), int(parts["keyless"])
            self.fingerprints, self.places, self.copies = parts["fingerprints"], parts["places"], parts["copies"]

    def find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are in the file, and where: positions in `keys` and of documents, one for each document."""
        missing = keys.is_null().to_numpy(zero_copy_only=False)
        names = name_of(keys.fill_null(0).to_numpy())
        slots = self.hash.slots(names)
        known = ~missing & (slots >= 0)
        known[known] = self.fingerprints[slots[known]] == fingerprint(names[known])
        first, count = np.zeros(len(keys), np.int64), np.where(missing, self.keyless, 0)
        first[known], count[known] = self.places[slots[known]], self.copies[slots[known]]
        asked = np.repeat(np.arange(len(keys)), count)
        return asked, first[asked] + np.arange(len(asked)) - np.repeat(np.cumsum(count) - count, count)

    def read(self, places: np.ndarray) -> list[bytes]:
        """The IDs of documents, four bytes each; neighbouring documents are read together."""
        out: list[bytes] = []
        for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1) if len(places) else []:
            start, stop = int(self.ends[run[0]]), int(self.ends[run[-1] + 1])
            ids = np.frombuffer(self.payload.read_at((stop - start) * self.width, start * self.width), f"<u{self.width}")
            ids = ids.astype("<u4")
            out += [ids[self.ends[p] - start : self.ends[p + 1] - start].tobytes() for p in run.tolist()]
        return out


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents with the given keys, read through the indexes: key, start (IDs of all documents before), ids.

    keys: one column of integers; repeats count once, keys without a document give no row, and a null finds the
    documents without a key. ids holds little-endian unsigned 32-bit integers. The list of files, one row for some
    ten million IDs, goes to every task; keys are sorted by file, so each index is loaded once.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/files").orderBy("part", "number").toPandas()
    names, widths = files["name"].tolist(), files["width"].tolist()
    starts = (files["ids"].cumsum() - files["ids"]).tolist()
    keyed = np.flatnonzero(files["last_key"].notna())
    first, last = (files[c].iloc[keyed].astype("int64").to_numpy() for c in ("first_key", "last_key"))
    keyless = np.arange(len(files) if not len(keyed) else keyed[0] + 1)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(0)
            missing = asked.is_null().to_numpy(zero_copy_only=False)
            values = asked.fill_null(0).to_numpy()
            low = np.searchsorted(last, values)
            count = np.where(missing, len(keyless), np.maximum(np.searchsorted(first, values, side="right") - low, 0))
            rows = np.repeat(np.arange(len(values)), count)
            nth = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
            place = np.append(keyed, 0)[np.where(missing[rows], 0, low[rows] + nth)]
            file = np.where(missing[rows], nth, place)
            yield pa.RecordBatch.from_arrays([pa.array(file.astype(np.int32)), asked.take(pa.array(rows))], ["file", "key"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index = None
        for batch in batches:
            file = batch["file"].to_numpy()
            for begin, stop in _runs(file):
                if file[begin] != number:
                    number = int(file[begin])
                    index = _Index(folder, names[number], widths[number])
                keys_ = batch["key"].slice(begin, stop - begin)
                asked, places = index.find(keys_)
                size = index.ends[places + 1] - index.ends[places]
                for a, b in _runs(np.cumsum(size) // IDS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays(
                        [keys_.take(pa.array(asked[a:b])), pa.array(index.ends[places[a:b]] + starts[number]),
                         pa.array(index.read(places[a:b]), pa.binary())], ["key", "start", "ids"])

    distinct = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).distinct()
    located = distinct.mapInArrow(locate, "file int, key long")
    by_file = located.repartition("file").sortWithinPartitions("file", "key")
    return by_file.mapInArrow(fetch, "key long, start long, ids binary")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True)) if len(values) else []
