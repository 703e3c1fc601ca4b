"""Byte-pair encoding that guesses greedily, checks the guesses and merges exactly only where they fail.

Greedy longest match proposes the tokens of each word. Such a proposal is what merging by rank would give exactly
when every two neighbouring tokens, taken alone, would also stay apart; that test runs over all pairs at once in
numpy. Words with a failing pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from commute_rewards.llm.text import sliced

#: How byte-level vocabularies split a text into words.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 200_000
NEVER = 1 << 40


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merge ranks of a byte-level BPE vocabulary, with what the pair test needs."""

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int, int]], special: dict[str, int]):
        """merges: left, right and merged token ID, by rank. special: strings that are tokens of their own."""
        self.digest = hashlib.sha256(repr((sorted(tokens.items()), merges, special)).encode()).hexdigest()
        self.tokens = tokens | {i: text.encode() for text, i in special.items()}
        self.special = special
        self.ids = {content: i for i, content in tokens.items()}
        self.reach: dict[bytes, int] = {}  # by its first two bytes, the length of the longest token
        for content in self.ids:
            self.reach[content[:2]] = max(len(content), self.reach.get(content[:2], 1))
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)])
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        size = self.size = max(self.tokens) + 1
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, (left, right, merged) in enumerate(merges):
            if self.rank[merged] < 0:
                self.rank[merged], self.left[merged], self.right[merged] = rank, left, right
        keys = np.array([left * size + right for left, right, _ in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, 0)
        merged = self.merge(list(tokens.values()))
        self.unreachable = [i for i, parts in zip(tokens, merged, strict=True) if parts != [i]]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a tokenizer file in JSON that describes a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte = _byte_of_character()
        vocab = described["model"]["vocab"]
        tokens = {i: bytes(byte[c] for c in text) for text, i in vocab.items() if text not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        return cls(tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; NEVER where no merge joins them."""
        keys = first * self.size + second
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Merge words exactly: in each, always the pair of lowest rank, from the left.

        All words advance together, by one rank at a time.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(tokens), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.ranks(tokens[inside], tokens[inside + 1])
        out: list[list[int]] = [[]] * len(words)
        while len(tokens):
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, firsts)
            lengths = np.diff(np.append(firsts, len(tokens)))
            done = lowest == NEVER
            for start, length in zip(firsts[done].tolist(), lengths[done].tolist()):
                out[owner[start]] = tokens[start : start + length].tolist()
            going = np.repeat(~done, lengths)
            tokens, owner, ranks = tokens[going], owner[going], ranks[going]
            at = np.flatnonzero(ranks == np.repeat(lowest[~done], lengths[~done]))
            if not len(at):
                break
            runs = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % 2 == 0]
            tokens[at] = self.merged[ranks[at]]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            tokens, owner, ranks = tokens[stays], owner[stays], ranks[stays]
            touched = np.unique(np.concatenate([at, at[at > 0] - 1]))
            ranks[touched] = NEVER
            touched = touched[touched < len(tokens) - 1]
            touched = touched[owner[touched] == owner[touched + 1]]
            ranks[touched] = self.ranks(tokens[touched], tokens[touched + 1])
        return out

    def guess(self, word: bytes) -> list[int]:
        """Take the longest token again and again."""
        out, start, ids, reach = [], 0, self.ids, self.reach
        while start < len(word):
            end = min(len(word), start + reach.get(word[start : start + 2], 1))
            while (token := ids.get(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end
        return out

    def apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of neighbouring tokens as it is.

        Merges are undone from the latest to the earliest. At each step the two parts that touch must not merge
        before the time at which one of them was absorbed. Times are twice the rank, plus one on the right, as
        of equal merges the leftmost comes first.
        """
        out = np.ones(len(first), bool)
        open_, limit = np.arange(len(first)), np.full(len(first), 2 * NEVER)
        while len(open_):
            joined = 2 * self.ranks(first, second) < limit
            out[open_[joined]] = False
            made_first, made_second = 2 * self.rank[first], 2 * self.rank[second] + 1
            undo_second = made_second > made_first
            limit = np.maximum(made_first, made_second)
            first, second = (np.where(undo_second, first, self.right[first]),
                             np.where(undo_second, self.left[second], second))
            going = ~joined & (limit >= 0)
            open_, limit, first, second = open_[going], limit[going], first[going], second[going]
        return out

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        guesses = [self.guess(word) for word in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        wrong = inside[~self.apart(pairs // self.size, pairs % self.size)[which]]
        if self.unreachable:
            wrong = np.append(wrong, np.flatnonzero(np.isin(flat, self.unreachable)))
        failing = np.unique(owner[wrong]).tolist()
        for i, tokens in zip(failing, self.merge([words[i] for i in failing]), strict=True):
            guesses[i] = tokens
        return guesses


class Encoder:
    """Encodes texts word by word and remembers the words it has met, CACHED_WORDS at most."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({special})").split if special else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts, self.sizes, self.pool = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, words: set[str]) -> None:
        fresh = [word for word in words if word not in self.index]
        if not fresh:
            return
        plain = [word for word in fresh if word not in self.vocabulary.special]
        encoded = self.vocabulary.encode_words([word.encode() for word in plain])
        marks = [word for word in fresh if word in self.vocabulary.special]
        encoded += [[self.vocabulary.special[word]] for word in marks]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.index.update(zip([*plain, *marks], range(len(self.index), len(self.index) + len(fresh))))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token IDs in a row, and the n + 1 offsets of the texts."""
        if len(self.index) > CACHED_WORDS:
            self._forget()
        words, counts = [], []
        for text in texts:
            before = len(words)
            for i, part in enumerate(self.cut(text)):
                words.extend([part] if i % 2 else self.split(part))
            counts.append(len(words) - before)
        self._learn(set(words))
        which = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[which]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.pool[np.repeat(self.starts[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(counts)).astype(np.int64)]


_encoders: dict[str, Encoder] = {}


def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder that this process keeps, so that its later tasks know the words of the earlier ones."""
    if vocabulary.digest not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.digest] = Encoder(vocabulary)
    return _encoders[vocabulary.digest]


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text", *, decode: bool = False,
) -> DataFrame:
    """Add token_ids, the whole text in tokens; a null or empty text has none.

    Strings of special tokens in a text become those tokens. With decode, decoded is added too, as `decode_tokens`
    gives it, without a second pass through Python. Input columns named token_ids or decoded are replaced.
    """
    kept = documents.drop("token_ids", "decoded")
    added = [_list("token_ids"), *([T.StructField("decoded", T.StringType())] if decode else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in sliced(batches, text):
            ids, offsets = encoder.encode([t or "" for t in batch[text].to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            columns = [lists, *([_decoded(lists, vocabulary)] if decode else [])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             [*batch.schema.names, *[field.name for field in added]])

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added]))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add decoded, the text that token IDs stand for, special tokens included; a null list is an empty text.

    Bytes that are no valid UTF-8 become U+FFFD. An input column named decoded is replaced.
    """
    kept = encoded.drop("decoded")
    return kept.mapInArrow(_decoder(vocabulary, ids), T.StructType([*kept.schema.fields,
                                                                   T.StructField("decoded", T.StringType())]))


def _decoder(vocabulary: Vocabulary, ids: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch[ids], vocabulary)],
                                             [*batch.schema.names, "decoded"])

    return decode


def _decoded(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    content = vocabulary.tokens.__getitem__
    return pa.array([b"".join(map(content, row.tolist())).decode("utf-8", "replace") for row in _rows(lists)],
                    pa.string())


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    return (flat[end - size : end] for end, size in zip(ends, sizes, strict=True))


def _list(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.IntegerType()))


def digests(decoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 of the IDs, joined by commas, and of the decoded text."""
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
