"""Ranks documents for query texts by the words they share, scoring equal bags of words once.

1. Each document is cut down to the words that occur in queries: its bag.
2. Documents with the same bag and the same length measure form a class.  Only
   the ``k`` smallest ids of a class can be among the best ``k``, so a class of
   any size passes on no more.
3. Classes are scored against all queries in blocks, as products of whole numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.llm.words import groups
from letterlag.session import materialize, run_folder

#: In UTF-8: ASCII letters and digits, and all bytes of other code points.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
QUERY_BYTES_AT_ONCE = 1_000_000
CELLS = 2_000_000
ENTRY = np.dtype([("term", "<i4"), ("count", "<i4")])


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters; only A to Z are lower-cased."""
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower())


def _bags(numbers: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each document's number of terms, and the known ones in the order of their numbers with their counts."""
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            sizes, bags = [], []
            for part in groups(texts):
                for text in texts[part]:
                    found = terms(text)
                    known = np.array([n for t in found if (n := numbers.get(t)) is not None], np.int32)
                    bag = np.zeros(len(own := np.unique(known)), ENTRY)
                    bag["term"], bag["count"] = own, np.bincount(np.searchsorted(own, known), minlength=len(own))
                    sizes.append(len(found))
                    bags.append(bag.tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "bag": bags})

    return cut


def _count_documents(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents of a partition that hold each term."""
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["bag"]), ENTRY)["term"], minlength=size)
        own = np.flatnonzero(held)
        yield pd.DataFrame({"term": own, "df": held[own]})

    return count


class QueryBlocks:
    """The queries' weighted term counts, in blocks that are small as full tables."""

    def __init__(self, queries: list[Counter], weights: np.ndarray):
        self.size, self.blocks = len(weights), []
        first = 0
        while first < len(queries):
            last, own = first, set()
            while last < len(queries) and (last == first or len(own | queries[last].keys()) * (last + 1 - first) <= CELLS):
                own |= queries[last].keys()
                last += 1
            used = np.array(sorted(own), np.int64)
            table = np.zeros((len(used), last - first), np.int64)
            for k, query in enumerate(queries[first:last]):
                table[np.searchsorted(used, list(query)), k] = [weights[t] * n for t, n in query.items()]
            # A factor stays below a million; up to 2 ** 53 floating-point sums of whole numbers are exact.
            exact = len(used) == 0 or table.sum(axis=0).max() < 2 ** 53 / 1_000_000
            self.blocks.append((first, used, table.astype(np.float64) if exact else table))
            first = last

    def scores(self, bags: np.ndarray, row: np.ndarray, rows: int, measure: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per block its first query and the scores of all bags (rows) for its queries (columns)."""
        count = bags["count"].astype(np.int64)
        factor = 1_000_000_000 * count // (1000 * count + 12 * measure[row])
        for first, used, table in self.blocks:
            place = np.full(self.size, -1)
            place[used] = np.arange(len(used))
            own = place[bags["term"]]
            full = np.zeros((rows, len(used)), table.dtype)
            full[row[own >= 0], own[own >= 0]] = factor[own >= 0]
            yield first, full @ table


def _scorer(queries: QueryBlocks, n: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Classes that may be among the best of a query: no ``k`` others seen in this partition score more."""
        least = np.ones(n)
        for batch in batches:
            sizes = batch["bag"].map(len).to_numpy() // ENTRY.itemsize
            group = np.minimum(np.cumsum(sizes) // CELLS, np.arange(len(batch)))
            for start in range(0, len(batch), 1000):
                for part in np.split(np.arange(start, min(start + 1000, len(batch))),
                                     np.flatnonzero(np.diff(group[start:start + 1000])) + 1):
                    some = batch.iloc[part]
                    bags = np.frombuffer(b"".join(some["bag"]), ENTRY)
                    row = np.repeat(np.arange(len(some)), sizes[part])
                    for first, scores in queries.scores(bags, row, len(some), some["m"].to_numpy()):
                        own = slice(first, first + scores.shape[1])
                        if len(some) >= k:
                            least[own] = np.maximum(least[own], np.partition(scores, -k, axis=0)[-k])
                        i, q = np.nonzero(scores >= least[own])
                        yield pd.DataFrame({"query": q + first, "score": scores[i, q].astype(np.int64),
                                            "members": some["members"].to_numpy()[i]})

    return score


def _rank_some(queries: list[tuple[int, str]], docs: DataFrame, k: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    counted = [Counter(terms(text)) for _, text in queries]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    bags = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _bags(numbers), "doc_id long, n long, bag binary"), f"{folder}/bags")
    total = bags.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(numbers), np.int64)
    for row in (bags.select("bag").mapInPandas(_count_documents(len(numbers)), "term int, df long")
                .groupBy("term").agg(F.sum("df").alias("df")).collect()):
        held[row.term] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    measure = F.expr(f"75 + (25 * n * {total.docs}L) div {max(1, total.terms)}L")
    classes = ["class", "m", "bag"]
    smallest = F.row_number().over(Window.partitionBy(*classes).orderBy("doc_id"))
    scored = (bags.where("doc_id IS NOT NULL AND length(bag) > 0").withColumn("m", measure)
              .select("doc_id", "m", "bag", F.xxhash64("m", "bag").alias("class"))
              .withColumn("place", smallest).where(F.col("place") <= k)
              .groupBy(*classes).agg(F.collect_list("doc_id").alias("members")).select("m", "bag", "members")
              .mapInPandas(_scorer(QueryBlocks([Counter({numbers[t]: n for t, n in c.items()}) for c in counted], weights),
                                   len(queries), k), "query int, score long, members array<long>"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return (scored.select("query", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", best).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``docs`` (doc_id long, text string) that score highest for each of ``items`` (item_id long, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``, and only scores above 0 are returned.  A score is
    the sum, over the item's terms with repeats, of the term's weight (higher if
    fewer documents hold it) times a factor that grows with its count in the
    document and falls with the document's length.

    Null and empty texts have no terms: as documents they count for nothing, as
    items they find nothing.  Documents with a null id count in the weights but
    can't be returned; repeated rows count and rank each.  Items with a null id
    are left out, items repeated exactly answered once.

    Items are the query set.  They are taken in parts of ``QUERY_BYTES_AT_ONCE``
    bytes, each with a pass over the documents, so that what tasks hold is bounded.
    """
    folder = run_folder(docs.sparkSession, "lexical-search")
    items = items.select(F.col("item_id").cast("long"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES_AT_ONCE)
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        if some:
            ranked = _rank_some([tuple(r) for r in some], docs, k, f"{folder}/{part}")
            out = out.unionByName(materialize(ranked, f"{folder}/{part}/ranked") if parts > 1 else ranked)
    return out
