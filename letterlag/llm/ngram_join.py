"""Near-duplicate join on word n-grams with Bayesian pruning of candidates.

Texts are compared by the Jaccard similarity of their five-word shingle sets.

1. Texts with equal shingle sets form one node, counted once.
2. Every node gets MinHash values; nodes that agree on a whole band of them
   share a bucket.  Buckets with the same members are kept once.
3. Within a bucket, pairs compare their MinHash values step by step.  After
   each step the posterior probability that the pair reaches the threshold is
   a binomial tail of the matches so far; below the tolerance the pair is
   dropped.  The rest is verified on the exact shingle sets.
4. Large buckets are dealt out as pairs of bounded blocks.  Each block returns
   link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.llm.graph import components
from letterlag.llm.words import groups, mixed, shingles, word_hashes
from letterlag.session import materialize, run_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
TOLERANCE = 1e-6
BLOCK = 1000
PAIRS_AT_ONCE = 100_000
DEALT_BYTES = 16 << 20


def _seeds(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def _sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct 32-bit shingle hashes of each text."""
    for part in groups(texts):
        values, bounds = shingles(*word_hashes(texts[part]), SHINGLE_WORDS)
        values = (values >> np.uint64(32)).astype(np.uint32)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(values[a:b])


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    out = np.empty((len(sets), VALUES), np.uint32)
    flip, factor = _seeds(VALUES).astype(np.uint32), (_seeds(2 * VALUES)[VALUES:] | np.uint64(1)).astype(np.uint32)
    first, sizes = 0, np.array([len(s) for s in sets])
    while first < len(sets):  # groups that stay in the processor's cache
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), 100_000)))
        flat = np.concatenate(sets[first:last])
        starts = np.concatenate([[0], np.cumsum(sizes[first:last])[:-1]])
        for k in range(VALUES):
            out[first:last, k] = np.minimum.reduceat((flat ^ flip[k]) * factor[k], starts)
        first = last
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band; its lowest five bits hold the band's number."""
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for k in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(31) + signatures[:, k::BAND_VALUES].astype(np.uint64) + np.uint64(1))
    return ((keys & ~np.uint64(31)) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def matches_needed(threshold: float, tolerance: float) -> np.ndarray:
    """By number of compared values: the fewest matches that keep a pair.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m matches in n values is P(Binomial(n + 1, t) <= m).
    """
    need = np.zeros(VALUES + 1, np.int64)
    for n in range(1, VALUES + 1):
        tail = 0.0
        for m in range(n + 1):
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                need[n] = m
                break
    return need


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        sets = list(_sets(texts))
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(min_hashes(full)) if full else [])
        yield pd.DataFrame({
            "row_key": batch["row_key"], "doc_id": batch["doc_id"],
            "set_id": [hashlib.blake2b(s.tobytes() if len(s) else b"text" + t.encode("utf-8", "surrogatepass"),
                                       digest_size=16).digest() for s, t in zip(sets, texts)],
            "bands": [next(keys) if len(s) else np.zeros(0, np.int64) for s in sets]})


def _block_pairs(node: int, key: int, members: int) -> list[tuple[int, int, int]]:
    """Where a member of a bucket goes: each pair of blocks that holds its own block."""
    blocks = -(-members // BLOCK)
    own = (node >> 5) % blocks
    return [(min(own, k), max(own, k), own) for k in range(blocks)]


def _deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per candidate, bucket and block pair, with what a comparison needs.

    A member of a large group gives many rows, so they leave in pieces of bounded size.
    """
    columns = ["bucket", "low", "high", "own", "node", "copies", "buckets", "signature", "shingles"]
    for batch in batches:
        for part in groups(batch["text"].tolist()):
            some = batch.iloc[part]
            sets = list(_sets(some["text"].tolist()))
            rows, size = [], 0
            for s, signature, r in zip(sets, min_hashes(sets), some.itertuples()):
                aligned = np.zeros(BANDS, np.int64)
                for b in r.buckets:
                    aligned[b["bucket"] & 31] = b["bucket"]
                compared = aligned.tobytes(), signature.tobytes(), s.tobytes()
                for b in r.buckets:
                    for low, high, own in _block_pairs(r.row_key, b["bucket"], b["members"]):
                        rows.append((b["bucket"], low, high, own, r.row_key, r.copies, *compared))
                        size += sum(map(len, compared))
                        if size > DEALT_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)


def _survivors(i: np.ndarray, j: np.ndarray, band: int, buckets: np.ndarray, signatures: np.ndarray,
               need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that no earlier bucket compares and that the posterior doesn't rule out."""
    for k in range(band):
        new = (buckets[i, k] != buckets[j, k]) | (buckets[i, k] == 0)
        i, j = i[new], j[new]
    matches = np.zeros(len(i), np.int64)
    for k in range(0, VALUES, BANDS):
        matches += (signatures[i, k:k + BANDS] == signatures[j, k:k + BANDS]).sum(1)
        left = matches >= need[k + BANDS]
        i, j, matches = i[left], j[left], matches[left]
    return i, j


def _links(rows: pd.DataFrame, need: np.ndarray, threshold: float) -> pd.DataFrame | None:
    """Link counts and a spanning forest of one pair of blocks."""
    rows = rows.drop_duplicates("node").sort_values("own", kind="stable")
    n, r = len(rows), rows.iloc[0]
    cut = int((rows["own"] == r.low).sum()) if r.low != r.high else 0
    if n < 2 or (r.low != r.high and cut in (0, n)):
        return None
    buckets = np.frombuffer(b"".join(rows["buckets"]), np.int64).reshape(n, -1)
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(n, -1)
    sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    copies = rows["copies"].to_numpy()
    links, root = np.zeros(n, np.int64), np.arange(n)
    marked = np.zeros(len(values), bool)
    step = max(1, PAIRS_AT_ONCE // n)
    pairs = []
    for first in range(0, cut or n, step):
        i = np.arange(first, min(first + step, cut or n))
        i, j = (x.ravel() for x in np.meshgrid(i, np.arange(cut, n), indexing="ij"))
        i, j = _survivors(i[i < j], j[i < j], int(r.bucket) & 31, buckets, signatures, need)
        for a in np.unique(i):
            others = j[i == a]
            own = place[ends[a] - sizes[a]:ends[a]]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[place[ends[b] - sizes[b]:ends[b]]]) for b in others])
            marked[own] = False
            near = others[common >= threshold * (sizes[a] + sizes[others] - common) - 1e-9]
            if len(near):
                links[a] += copies[near].sum()
                links[near] += copies[a]
                pairs.append((np.full(len(near), a), near))
    if not pairs:
        return None
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    node = rows["node"].to_numpy()
    found = links > 0
    return pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})


def _comparer(threshold: float):
    need = matches_needed(threshold, TOLERANCE)
    keys = ["bucket", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            rest = rows[last]
            found = [x for _, g in rows[~last].groupby(keys, sort=False) if (x := _links(g, need, threshold)) is not None]
            if found:
                yield pd.concat(found)
        if rest is not None and (x := _links(rest, need, threshold)) is not None:
            yield x

    return compare


def _row_key() -> Column:
    """Hash of id and text, the same for every type of id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` (doc_id long, text string) with its near-duplicate class.

    Returns ``row_key`` (hash of id and text), ``doc_id``, ``class_id`` (the
    smallest ``doc_id`` connected by links), ``n_links`` (other rows whose
    similarity is at least ``threshold``), ``class_key`` (the row key of the
    class's representative).  Equal texts always link.  Texts without words
    link to equal texts only; null texts to nothing.  Texts under five words
    count as one shingle.  Repeated rows count as copies.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    rows = docs.select(_row_key(), F.col("doc_id").cast("long"), "text")
    signed = materialize(rows.where("text IS NOT NULL").mapInPandas(
        _sign, "row_key long, doc_id long, set_id binary, bands array<long>"), f"{folder}/signed")
    nodes = materialize(signed.groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "bands")).alias("first"),
        F.count("*").alias("copies")).select(
        "set_id", "copies", "first.doc_id", F.col("first.row_key").alias("node"), "first.bands"), f"{folder}/nodes")

    banded = nodes.select("node", "copies", F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket")
              .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who")).where("members > 1")
              .groupBy("members", "who").agg(F.min("bucket").alias("bucket")).drop("who"))
    candidates = (banded.join(shared, "bucket").groupBy(F.col("node").alias("row_key"))
                  .agg(F.first("copies").alias("copies"), F.collect_list(F.struct("bucket", "members")).alias("buckets")))
    dealt = rows.select("row_key", "text").join(candidates, "row_key").mapInPandas(
        _deal, "bucket long, low int, high int, own int, node long, copies long, "
               "buckets binary, signature binary, shingles binary")
    found = materialize(
        dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInPandas(_comparer(threshold), "node long, links long, root long"), f"{folder}/links")

    roots = components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (nodes.select("set_id", "copies", "doc_id", "node").join(links, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    first = linked.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("class"))
    classes = linked.join(first, "root").select(
        "set_id", F.col("class.doc_id").alias("class_id"), F.col("class.node").alias("class_key"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    known = signed.select("row_key", "doc_id", "set_id").join(classes, "set_id")
    columns = ("row_key", "doc_id", "class_id", "n_links", "class_key")
    alone = rows.where("text IS NULL").select(
        "row_key", "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("row_key").alias("class_key"))
    return known.select(*columns).unionByName(alone)


def keep_representatives(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest id.

    All columns stay as they are.  Rows with null text are kept, once if repeated.
    """
    kept = near_duplicates(docs, threshold).where("row_key = class_key").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
