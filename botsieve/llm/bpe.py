"""Byte-level byte-pair encoding that proposes tokens greedily and merges only where the proposal is wrong.

A word's encoding is the only token sequence in which every token encodes alone as itself and
every adjacent pair encodes as that pair. So a greedy longest match can be checked pair by pair
with array operations, and only words with a failing pair need the merge procedure.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken

#: How the byte-level pre-tokenizer splits text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words remembered by each Python worker; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 600_000
NEVER = np.int64(1) << 40


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


class BytePairs:
    """One vocabulary file of the tokenizers library, with a byte-level pre-tokenizer and merge rules."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.text = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.text[i] = as_bytes(token)
        for token, i in self.special.items():
            self.text[i] = token.encode()
        self.byte_ids = [vocab[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        ranks: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = vocab[a + b]
            ranks[(vocab[a] << 32) | vocab[b]] = rank
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        keys = np.array(list(ranks), np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array(list(ranks.values()), np.int64)[order]
        self.alone = self._encode_alone()
        self.ids = {self.text[i]: i for i in np.flatnonzero(self.alone).tolist()}
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 1), len(token))
        self.known = {w: i.to_bytes(4, "little") for w, i in self.special.items()}
        self.whole = {t.decode(): 1 for t in self.ids if _is_text(t)} | dict.fromkeys(self.special, 1)
        self.counts = dict(self.whole)
        special_ids = set(self.special.values())
        merger = tiktoken.Encoding("merges", pat_str=WORDS.pattern, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(self.text) if i not in special_ids})
        #: The exact merge procedure for one word: the earliest rule first, from the left.
        self.merge = merger.encode_ordinary

    def _conflicts(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """True where merging the bytes of a and b would join something across their border before `limit`.

        Merges are undone from the latest to the earliest; at each step the two tokens that touch
        the border must not have a rule that applies before the next merge does.
        """
        bad = np.zeros(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            key = (a << 32) | b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            hit = rank < limit
            bad[live[hit]] = True
            ra, rb = self.rank[a], self.rank[b]
            keep = ~hit & ((ra >= 0) | (rb >= 0))
            from_left = ra > rb
            limit = np.where(from_left, ra, rb + 1)[keep]
            a, b = np.where(from_left, self.right[a], a)[keep], np.where(from_left, b, self.left[b])[keep]
            live = live[keep]
        return bad

    def _encode_alone(self) -> np.ndarray:
        """Which vocabulary strings encode alone as one token: their halves do, and nothing crosses the halves' border earlier."""
        merged = np.flatnonzero(self.rank >= 0)
        alone = np.zeros(len(self.rank), bool)
        alone[self.byte_ids] = True
        fine = ~self._conflicts(self.left[merged], self.right[merged], self.rank[merged])
        for token, ok in sorted(zip(merged.tolist(), fine.tolist(), strict=True), key=lambda x: self.rank[x[0]]):
            alone[token] = ok and alone[self.left[token]] and alone[self.right[token]]
        return alone

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match over tokens that encode alone as themselves."""
        out, at, n, ids, reach = [], 0, len(word), self.ids, self.reach
        while at < n:
            end = min(n, at + reach.get(word[at:at + 2], 1))
            while word[at:end] not in ids:
                end -= 1
            out.append(ids[word[at:end]])
            at = end
        return out

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of these words at least: propose, check all adjacent pairs at once, merge the failing."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {w: i.to_bytes(4, "little") for w, i in self.special.items()}, list(words.difference(self.special))
        if not new:
            return self.known
        proposed = [self.propose(w.encode()) for w in new]
        flat = np.fromiter(chain.from_iterable(proposed), np.int64)
        ends = np.cumsum(np.fromiter(map(len, proposed), np.int64, len(proposed)))
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False
        first = np.flatnonzero(inner)
        bad = self._conflicts(flat[first], flat[first + 1], np.full(len(first), NEVER))
        packed = flat.astype("<u4").tobytes()
        cuts = [0, *(ends * 4).tolist()]
        self.known.update(zip(new, (packed[a:b] for a, b in zip(cuts, cuts[1:])), strict=False))
        for k in set(np.searchsorted(ends, first[bad], side="right").tolist()):
            ids = self.merge(new[k])
            self.known[new[k]] = struct.pack(f"<{len(ids)}I", *ids)
        return self.known

    def split(self, text: str) -> list[str]:
        """Words of a text in order; special strings stand alone."""
        words, at = [], 0
        for found in self.special_pattern.finditer(text):
            words += [*WORDS.findall(text[at:found.start()]), found.group()]
            at = found.end()
        return words + WORDS.findall(text[at:]) if at else WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, each as little-endian unsigned 32-bit integers."""
        words = [self.split(text) for text in texts]
        known = self.learn(set().union(*words))
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts. Words that are one token count directly; only the rest are merged."""
        words = [self.split(text) for text in texts]
        counts = self.counts
        rest = set().union(*words).difference(counts)
        if len(counts) + len(rest) > REMEMBERED_WORDS + len(self.whole):
            counts = self.counts = dict(self.whole)
            rest = set().union(*words).difference(counts)
        counts.update({w: len(self.merge(w)) for w in rest})
        return [sum(map(counts.__getitem__, w)) for w in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The vocabulary of a file, read once in each Python process."""
    return BytePairs(path)
