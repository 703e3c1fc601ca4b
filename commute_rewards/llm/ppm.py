"""Prediction by partial matching: a trie of byte contexts that predicts the next byte.

A context gives each byte seen after it its share, and keeps one share for every distinct one as the chance of an
escape. An escape goes to the context without its first byte, where what the longer context had seen is excluded.

The trie can be limited to frequent contexts. The predictions of all others follow from their own counts and the trie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 4096  # contexts whose predictions are computed at once
END = 0xFF  # closes a text; no byte of UTF-8 has this value


@dataclass
class ContextTrie:
    """For each context (row) and byte class: the log10 probability and the longest known context afterwards.

    contexts[k] has the known contexts of k bytes in order; their rows start at first[k].
    """

    classes: np.ndarray
    log10: np.ndarray
    following: np.ndarray
    contexts: list[np.ndarray]
    first: np.ndarray
    complete: bool

    @property
    def order(self) -> int:
        return len(self.contexts) - 1

    def code_lengths(
        self, data: np.ndarray, bounds: np.ndarray, stretch: int = 240,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text of an array (with n + 1 offsets), from a context of one END on.

        Bytes whose whole context the trie lacks are left out, unless it is complete. Their places in the array follow,
        with the length of the longest context known there.

        Texts are cut into stretches that advance side by side; each first reads the bytes before it that its first
        context can hold.
        """
        sizes = np.diff(bounds)
        counts = -(-sizes // stretch)
        owner = np.repeat(np.arange(len(sizes)), counts)
        starts = bounds[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * stretch
        ends = np.minimum(starts + stretch, bounds[1:][owner])
        order = np.argsort(starts - ends, kind="stable")
        starts, ends, owner = starts[order], ends[order], owner[order]
        symbols = self.classes[np.append(np.full(self.order, END, np.uint8), data)]
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts))
        width = self.log10.shape[1]
        log10, following = self.log10.ravel(), self.following.ravel()
        depth = np.repeat(np.arange(self.order + 1, dtype=np.int8), np.diff(self.first))
        opening = starts == bounds[:-1][owner]
        left, depths = [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
        for step in range(-self.order, stretch):
            if step >= 0:
                live = int(np.searchsorted(starts - ends, -step, side="left"))
                if not live:
                    break
                at = state[:live] * width + symbols[starts[:live] + (step + self.order)]
                gain = log10[at]
                if not self.complete:
                    known = depth[state[:live]]
                    full = np.where(opening[:live], min(step + 1, self.order), self.order)
                    open_ = np.flatnonzero(known < full)
                    gain[open_] = 0
                    left.append(starts[open_] + step)
                    depths.append(known[open_])
                total[:live] += gain
                state[:live] = following[at]
            else:
                state = following[state * width + symbols[starts + (step + self.order)]]
        return np.bincount(owner, total, len(sizes)), np.concatenate(left), np.concatenate(depths)

    def depths(self, contexts: np.ndarray) -> np.ndarray:
        """The length of the longest known end of each context of `order` bytes."""
        out = np.zeros(len(contexts), np.int64)
        for k in range(1, self.order + 1):
            out[np.isin(_end(contexts, k), self.contexts[k])] = k
        return out

    def rarer(
        self, strings: np.ndarray, counts: np.ndarray, depths: np.ndarray,
        asked: np.ndarray, known: np.ndarray, full: np.ndarray,
    ) -> np.ndarray:
        """log10 probability of the last byte of each asked string after up to `full` bytes before it.

        strings and counts are all that was counted after the contexts that the trie lacks and that the asked strings
        end in; depths and known say how much of the contexts of each the trie has.
        """
        out = np.zeros(len(asked))
        for k in range(self.order + 1):
            some = np.flatnonzero(known == k)
            out[some] = self._chances(k, _end(asked[some] >> np.uint64(8), k))[np.arange(len(some)), self._last(asked[some])]
        above, chances = np.zeros(0, np.uint64), np.zeros((0, self.log10.shape[1]))
        for k in range(1, self.order + 1):
            some = depths < k
            contexts, at, node = np.unique(
                _end(strings[some] >> np.uint64(8), k), return_index=True, return_inverse=True)
            seen = np.zeros((len(contexts), self.log10.shape[1]))
            np.add.at(seen, (node, self._last(strings[some])), counts[some])
            lower = np.empty(seen.shape)
            ends, borders = _end(contexts, k - 1), depths[some][at] == k - 1
            lower[borders] = self._chances(k - 1, ends[borders])
            lower[~borders] = chances[np.searchsorted(above, ends[~borders])]
            above, chances = contexts, predicted(seen, lower)
            some = np.flatnonzero((known < k) & (k <= full))
            wanted = _end(asked[some] >> np.uint64(8), k)
            some, wanted = some[np.isin(wanted, above)], wanted[np.isin(wanted, above)]
            out[some] = chances[np.searchsorted(above, wanted), self._last(asked[some])]
        unseen = self._last(asked) == self.log10.shape[1] - 1
        return np.log10(np.maximum(out, 1e-12)) - unseen * np.log10(self._unseen())

    def _last(self, strings: np.ndarray) -> np.ndarray:
        return self.classes[(strings & np.uint64(255)).astype(np.int64)]

    def _unseen(self) -> int:
        return max(256 - (self.log10.shape[1] - 1), 1)

    def _chances(self, size: int, contexts: np.ndarray) -> np.ndarray:
        """What known contexts of one size predict for each class of bytes."""
        out = 10.0 ** self.log10[self.first[size] + np.searchsorted(self.contexts[size], contexts)].astype(float)
        out[:, -1] *= self._unseen()
        return out


def _end(contexts: np.ndarray, size: int) -> np.ndarray:
    return contexts & np.uint64((1 << 8 * size) - 1)


def predicted(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The chances of all classes of bytes by their counts after each context and the chances after its end."""
    distinct = (seen > 0).sum(1, keepdims=True)
    escaped = np.where(seen > 0, 0, lower)
    escaped /= np.maximum(escaped.sum(1, keepdims=True), 1e-300)
    distinct = np.maximum(distinct, 1)  # where nothing was seen, all of it is an escape
    return (seen + distinct * escaped) / (seen.sum(1, keepdims=True) + distinct)


def build_trie(grams: list[tuple[np.ndarray, np.ndarray]], complete: bool = True) -> ContextTrie:
    """Build the trie from counts: grams[k] has the distinct strings of k + 1 bytes, as numbers, and their counts.

    Each string is a context of k bytes and what followed. Bytes never seen share one escape from the empty context.
    complete says that no context is missing.
    """
    used = np.unique(np.append(grams[0][0], END)).astype(np.int64)
    classes = np.full(256, len(used), np.int32)
    classes[used] = np.arange(len(used))
    width = len(used) + 1
    contexts = [np.zeros(1, np.uint64)]
    for strings, _ in grams[1:]:
        known = np.unique(strings >> np.uint64(8))
        above = known & np.uint64((1 << 8 * (len(contexts) - 1)) - 1)
        contexts.append(known[np.isin(above, contexts[-1])])
    first = np.append(0, np.cumsum([len(c) for c in contexts]))
    uniform = np.append(np.full(len(used), 1.0), 256 - len(used))[None] / 256
    chances = np.zeros((first[-1], width))
    following = np.zeros((first[-1], width), np.int32)
    for k, ((strings, counts), known) in enumerate(zip(grams, contexts, strict=True)):
        rows = slice(first[k], first[k + 1])
        before = strings >> np.uint64(8)
        kept = np.isin(before, known)
        node = np.searchsorted(known, before[kept])
        chances[first[k] + node, classes[(strings[kept] & np.uint64(255)).astype(np.int64)]] = counts[kept]
        if k:
            shorter = first[k - 1] + np.searchsorted(contexts[k - 1], known & np.uint64((1 << 8 * (k - 1)) - 1))
            following[rows] = following[shorter]
        for start in range(0, len(known), BLOCK):
            some = slice(first[k] + start, min(first[k] + start + BLOCK, first[k + 1]))
            lower = chances[shorter[start : start + BLOCK]] if k else uniform
            chances[some] = predicted(chances[some], lower)
        if k + 1 < len(contexts):
            longer = contexts[k + 1]
            parent = np.searchsorted(known, longer >> np.uint64(8))
            fits = known[np.minimum(parent, len(known) - 1)] == longer >> np.uint64(8)
            symbol = classes[(longer & np.uint64(255)).astype(np.int64)]
            following[first[k] + parent[fits], symbol[fits]] = first[k + 1] + np.flatnonzero(fits)
    np.maximum(chances, 1e-12, out=chances)
    log10 = np.log10(chances, out=chances)
    log10[:, -1] -= np.log10(max(256 - len(used), 1))
    return ContextTrie(classes, log10.astype(np.float32), following, contexts, first, complete)
