"""Finds passages of benchmark items in texts.

Every window of a text that is as many words long as an item gets a 64-bit
SimHash of its five-word shingles.  Fingerprints are cut into four blocks of 16
bits: if two differ in at most 23 bits, one of their blocks differs in at most
five, so four table lookups keep every window within that radius of an item.
Candidates are verified by the weighted Jaccard similarity of their shingle
counts.  Windows that share no shingle with an item of their length have
similarity zero and get no fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from letterlag.llm.words import groups, shingles, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RADIUS, BLOCKS, BLOCK_BITS = 23, 4, 16
WINDOWS_AT_ONCE = 50_000
ITEM_BYTES_AT_ONCE = 4_000_000
LEAK = "array<struct<item_id:long,first_word:int,words:int,similarity:double>>"


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger count of every shingle."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[:len(a)], place[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the hashes before each place, and before the end, have each bit set."""
    counts = np.zeros((len(values) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int32, out=counts[1:])
    return counts


def fingerprints(counts: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The SimHash of each range of hashes: the bits that more than half of them have."""
    out = [np.zeros(0, np.uint64)]
    for k in range(0, len(first), WINDOWS_AT_ONCE):
        a, b = first[k:k + WINDOWS_AT_ONCE], last[k:k + WINDOWS_AT_ONCE]
        out.append(np.packbits(2 * (counts[b] - counts[a]) > (b - a)[:, None], axis=1).view(np.uint64).ravel())
    return np.concatenate(out)


class Items:
    """Benchmark items of equal length, found by the blocks of their fingerprints."""

    def __init__(self, ids: list[int], bags: list[np.ndarray]):
        self.ids, self.bags = ids, bags
        self.shingles = np.unique(np.concatenate(bags))
        ends = np.cumsum([0, *map(len, bags)])
        self.prints = fingerprints(bit_counts(np.concatenate(bags)), ends[:-1], ends[1:])
        near = np.zeros((BLOCKS, 1 << BLOCK_BITS), bool)
        near[np.arange(BLOCKS), self.prints.view(np.uint16).reshape(-1, BLOCKS)] = True
        for _ in range(RADIUS // BLOCKS):
            flipped = [near.reshape(BLOCKS, -1, 2, 1 << bit)[:, :, ::-1].reshape(near.shape) for bit in range(BLOCK_BITS)]
            near = np.logical_or.reduce([near, *flipped])
        self.near = np.packbits(near, axis=1)

    def candidates(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each item, the places of all fingerprints within the radius, if there are any."""
        blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
        close = np.flatnonzero((self.near[np.arange(BLOCKS), blocks >> 3] << (blocks & 7).astype(np.uint8) & 128).any(axis=1))
        for k, own in enumerate(self.prints) if len(close) else ():
            within = close[np.bitwise_count(prints[close] ^ own) <= RADIUS]
            if len(within):
                yield k, within


class ItemIndex:
    """Benchmark items by their number of words.

    Items shorter than a shingle are single shingles of all their words.  Those
    of fewer than ``inside_from`` words are found only if they are the whole text.
    """

    def __init__(self, items: list[tuple[int, str]], inside_from: int = 1):
        self.inside_from = inside_from
        words, bounds = word_hashes([text for _, text in items])
        lengths = np.diff(bounds)
        self.by_size: dict[int, dict[int, Items]] = {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            size, own = min(n, SHINGLE_WORDS), np.flatnonzero(lengths == n)
            values, ends = shingles(words, bounds, size)
            self.by_size.setdefault(size, {})[n] = Items(
                [items[k][0] for k in own], [values[ends[k]:ends[k + 1]] for k in own])
        self.known = {size: np.unique(np.concatenate([own.shingles for own in lengths.values()]))
                      for size, lengths in self.by_size.items()}

    def leaks(self, texts: list[str], threshold: float) -> Iterator[list[dict]]:
        for part in groups(texts):
            words, bounds = word_hashes(texts[part])
            found: list[dict] = [{} for _ in texts[part]]
            for size, lengths in self.by_size.items():
                values, ends = shingles(words, bounds, size)
                known = self.known[size]
                hit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
                # Most texts share nothing with any item; only the others go on.
                some = np.unique(np.searchsorted(ends, np.flatnonzero(hit), "right") - 1)
                if not len(some):
                    continue
                sizes = np.diff(ends)
                kept = np.repeat(np.isin(np.arange(len(sizes)), some), sizes)
                values, hits, ends = values[kept], np.flatnonzero(hit[kept]), np.cumsum([0, *sizes[some]])
                counts, n_words = bit_counts(values), np.diff(bounds)[some]
                for n, items in lengths.items():
                    own = hits[np.isin(values[hits], items.shingles)]
                    if n < self.inside_from:
                        own = own[n_words[np.searchsorted(ends, own, "right") - 1] == n]
                    if len(own):
                        self._windows(n, items, values, ends, own, counts, threshold, [found[t] for t in some])
            for text in found:
                yield [{"item_id": k} | v for k, v in sorted(text.items())]

    @staticmethod
    def _windows(n: int, items: Items, values: np.ndarray, ends: np.ndarray, hits: np.ndarray, counts: np.ndarray,
                 threshold: float, found: list[dict]) -> None:
        """Adds the best window of ``n`` words for each text and item; ``hits`` are the places of the items' shingles."""
        length = max(1, n - SHINGLE_WORDS + 1)
        starts = np.unique(hits[:, None] - np.arange(length))
        text = np.searchsorted(ends, hits, "right") - 1
        first = np.unique(np.concatenate([starts, ends[text]]))  # a text shorter than the window is one itself
        first = first[first >= 0]
        text = np.searchsorted(ends, first, "right") - 1
        last = np.minimum(first + length, ends[text + 1])
        whole = (last - first == length) | (first == ends[text])
        first, last, text = first[whole], last[whole], text[whole]
        for k, close in items.candidates(fingerprints(counts, first, last)):
            bag = items.bags[k]
            # Similarity is shared / (both sizes - shared): with fewer shared shingles there is no need to count each.
            own = hits[np.isin(values[hits], bag)]
            shared = np.searchsorted(own, last[close]) - np.searchsorted(own, first[close])
            need = threshold / (1 + threshold) * (last[close] - first[close] + length) - 1e-6
            for w in close[shared >= need]:
                alike = weighted_jaccard(values[first[w]:last[w]], bag)
                best = found[text[w]].get(items.ids[k])
                if alike >= threshold and (best is None or alike > best["similarity"]):
                    found[text[w]][items.ids[k]] = {
                        "first_word": int(first[w] - ends[text[w]]), "words": n, "similarity": alike}


def _finder(index: Broadcast, threshold: float) -> Callable[[Column], Column]:
    @pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.leaks(texts.fillna("").tolist(), threshold)), texts.index, object)

    return leaks


def leak_columns(items: DataFrame, threshold: float = THRESHOLD, inside_from: int = 1) -> list[Callable[[Column], Column]]:
    """Functions from a text column to its leaks, each for a bounded part of ``items``.

    A benchmark of any size is covered: it is dealt into parts of about
    ``ITEM_BYTES_AT_ONCE``.  Items with a null id, null text or no words are
    left out.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES_AT_ONCE)
    found = []
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        found.append(_finder(items.sparkSession.sparkContext.broadcast(
            ItemIndex([tuple(r) for r in part.collect()], inside_from)), threshold))
    return found


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document row and benchmark item of which it holds a passage.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``words`` and
    ``similarity`` of the best window, the earliest if several are equal.
    Null and empty texts hold nothing; repeated rows are reported each time.
    An item of fewer than five words is found where all its words follow each other.
    """
    out = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, first_word int, words int, similarity double")
    for leaks in leak_columns(items, threshold):
        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), F.explode(leaks("text")).alias("leak"))
                              .select("doc_id", "leak.*"))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                      inside_from: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a passage of a benchmark item; all columns stay.

    Items of fewer than ``inside_from`` words are common phrases: only texts that consist of just them go.
    """
    for leaks in leak_columns(items, threshold, inside_from):
        docs = docs.where(F.size(leaks("text")) == 0)
    return docs
