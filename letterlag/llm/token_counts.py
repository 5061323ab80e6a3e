"""Counts the word pieces of texts without building them.

Words are cut greedily into the longest pieces of a vocabulary, which has
separate pieces for the end of a word and for the places before.  A trie of the
pieces becomes an automaton: where a word leaves the trie, a failure link leads
to the state of what is still open, and a precomputed count says how many
pieces were closed on the way.  Every byte is read once, for many words at a time.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.llm.words import code_points, groups

SPACE, LETTER, NUMBER, OTHER = range(4)
WORD_END = "</w>"


def byte_signs() -> dict[int, str]:
    """The sign for each byte in byte-level vocabularies.

    Visible Latin-1 bytes stand for themselves, the others, in order, are the
    characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in plain)}


def read_pieces(path: str) -> tuple[set[bytes], set[bytes]]:
    """The pieces of a byte-level vocabulary file as bytes: those before a word's end, and those that end one."""
    byte = {sign: b for b, sign in byte_signs().items()}
    inside, last = set(), set()
    for name in json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]:
        signs = name.removesuffix(WORD_END)
        if signs and all(c in byte for c in signs):
            (inside if signs == name else last).add(bytes(byte[c] for c in signs))
    return inside, last


class PieceCounter:
    """The automaton of the pieces before a word's end and those that end one; single bytes always count as both."""

    def __init__(self, inside: set[bytes], last: set[bytes]):
        single = {bytes([b]) for b in range(256)}
        inside, last = inside | single, last | single
        children: list[dict[int, int]] = [{}]
        goes_on, ends = [False], [False]
        above = [(0, 0)]
        for piece in sorted(inside | last, key=lambda p: (len(p), p)):
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    goes_on.append(False)
                    ends.append(False)
                    above.append((state, byte))
                state = children[state][byte]
            goes_on[state], ends[state] = piece in inside, piece in last
        link, closed, rest = ([0] * len(children) for _ in range(3))
        level = list(children[0].values())
        while level:  # shorter strings first: links lead to them
            for state in level:
                parent, byte = above[state]
                # Where the string leads if it is not a piece itself, and the pieces that this closes.
                at, n = link[parent], closed[parent]
                while byte not in children[at]:
                    at, n = link[at], n + closed[at]
                at = children[at][byte]
                link[state], closed[state] = (0, 1) if goes_on[state] else (at, n)
                rest[state] = 1 if ends[state] else n + rest[at]
            level = [child for state in level for child in children[state].values()]
        #: By state: where a failure leads, the pieces it closes, and those a word closes if it ends here.
        self.link, self.closed, self.rest = (np.array(x, np.int32) for x in (link, closed, rest))
        keys = np.array([(s << 8) | b for s, c in enumerate(children) for b in c], np.int64)
        targets = np.array([t for c in children for t in c.values()], np.int32)
        self._hash(keys, targets)

    def _hash(self, keys: np.ndarray, targets: np.ndarray) -> None:
        """Steps by state and byte in an open hash table."""
        self.bits = max(10, int(len(keys) * 4).bit_length())
        self.keys, self.targets = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.targets[slots[first]] = keys[first], targets[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, targets, slots = keys[left], targets[left], (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _step(self, states: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """The next states, -1 where the trie has none."""
        keys = (states.astype(np.int64) << 8) | bytes_
        slots = self._slot(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.targets[slots], -1)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.targets[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: words still open stay in front
        starts, sizes = starts[order], (ends - starts)[order]
        states, counts = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        still = len(order) - np.cumsum(np.bincount(sizes)) if len(order) else []
        for t, n in enumerate(still[:-1]):
            byte = data[starts[:n] + t]
            now = self._step(states[:n], byte)
            stuck = np.flatnonzero(now < 0)
            while len(stuck):
                counts[stuck] += self.closed[states[stuck]]
                states[stuck] = self.link[states[stuck]]
                now[stuck] = self._step(states[stuck], byte[stuck])
                stuck = stuck[now[stuck] < 0]
            states[:n] = now
        out = np.empty(len(order), np.int64)
        out[order] = counts + self.rest[states]
        return out


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """By code point: white space, letter, number or other."""
    return np.fromiter((SPACE if c.isspace() else LETTER if c.isalpha() else NUMBER if c.isnumeric() else OTHER
                        for c in map(chr, range(0x110000))), np.uint8, 0x110000)


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, start and end of each word in them, and the bounds of each text's words.

    A word is a run of letters, one number sign, or a run of other visible signs.
    """
    points, bounds = code_points(texts)
    kind = _kinds()[points]
    begins = np.ones(len(points), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    begins[bounds[:-1][bounds[:-1] < len(points)]] = True
    first = np.flatnonzero(begins)
    width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    at = np.concatenate([[0], np.cumsum(width)])
    visible = kind[first] != SPACE
    last = np.append(first[1:], len(points))
    data = np.frombuffer("".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
    return data, at[first[visible]], at[last[visible]], np.searchsorted(first[visible], bounds)


def count_tokens(docs: DataFrame, pieces: set[bytes], last: set[bytes] | None = None) -> DataFrame:
    """Words and word pieces of every row of ``docs`` (doc_id long, text string).

    ``last`` are the pieces that end a word, where ``pieces`` then don't count;
    without it, ``pieces`` stand anywhere.
    Returns ``doc_id``, ``n_words`` and ``n_tokens``.  Texts are composed (NFC)
    and put in lower case first.  Null and empty texts have none of either.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces, pieces if last is None else last))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [unicodedata.normalize("NFC", t).lower() for t in batch["text"].fillna("")]
            words, tokens = np.zeros((2, len(texts)), np.int64)
            for part in groups(texts):
                data, starts, ends, bounds = split_words(texts[part])
                total = np.concatenate([[0], np.cumsum(counter.value.count(data, starts, ends))])
                words[part], tokens[part] = np.diff(bounds), np.diff(total[bounds])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")
