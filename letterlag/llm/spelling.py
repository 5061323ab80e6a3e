"""Groups the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter.
The words form two tries, one read forwards and one backwards, whose nodes are
numbered.  A word without the letter at some place is then a pair of numbers:
the node before the gap and the node after it.  Words that lack a letter at the
same place share such a pair, and a word one letter shorter has it as a plain
cut between two letters.  Pairs are exact, so what shares one is near, and at
most one word per letter of the alphabet and one shorter word share a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.session import materialize, run_folder

MIN_LETTERS = 7
MIN_COUNT = 2
TIMES = 10
#: Nodes this near to the root are numbered by their letters, the others by task.
SHARED = 7
CUT, GAP, FIRST_GAP = 0, 1, 2


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts of ``docs`` with their number of occurrences ``n``.

    A word is a longest run of the letters A to Z, a to z and U+00C0 to U+00FF,
    of which only A to Z are lower-cased.  Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00C0-\u00FF]{{{min_letters},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


class TrieNodes:
    """Numbers the nodes of a trie whose words come sorted.

    All words that share their first letters must come to the same task, so a
    node is new exactly where a word parts from the one before.
    """

    def __init__(self):
        self.next = (1 << 62) + (TaskContext.get().partitionId() << 40)
        self.last, self.path = b"", [1]

    def to(self, word: str) -> list[int]:
        """The nodes from the root to the word's end."""
        letters = word.encode("latin-1")
        path = self.path[:len(commonprefix([self.last, letters])) + 1]
        while len(path) <= min(SHARED, len(letters)):
            path.append(path[-1] << 8 | letters[len(path) - 1])
        new = len(letters) + 1 - len(path)
        path.extend(range(self.next, self.next + new))
        self.next, self.last, self.path = self.next + new, letters, path
        return path


def _with_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nodes = TrieNodes()
    for batch in batches:
        yield batch.assign(nodes=[nodes.to(word) for word in batch["word"]])


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word's gaps and cuts as pairs of nodes.

    Of equal letters in a row, any may be missing for the same shorter word;
    only the first gap stands for it.
    """
    nodes = TrieNodes()
    for batch in batches:
        rows = 2 * batch["word"].map(len).to_numpy() + 1
        ahead, behind, kind = [], [], []
        for word, forth in zip(batch["word"], batch["nodes"]):
            letters, back = np.frombuffer(word.encode("latin-1"), np.uint8), nodes.to(word[::-1])[::-1]
            ahead += [forth[:-1], forth]
            behind += [back[1:], back]
            kind += [np.where(np.diff(letters, prepend=0) != 0, FIRST_GAP, GAP), np.full(len(forth), CUT)]
        if ahead:
            yield pd.DataFrame({"word": np.repeat(batch["word"].to_numpy(), rows), "n": np.repeat(batch["n"].to_numpy(), rows),
                                "ahead": np.concatenate(ahead), "behind": np.concatenate(behind), "kind": np.concatenate(kind)})


def near_words(words: DataFrame) -> DataFrame:
    """By word of ``words`` (word, n; each once) that has near words: their number and the most frequent one.

    Returns ``word``, ``n_near``, ``near`` and ``near_n``; ties go to the first
    word in the order of code points.
    """
    numbered = (words.repartition(F.left("word", F.lit(SHARED))).sortWithinPartitions("word")
                .mapInPandas(_with_nodes, "word string, n long, nodes array<long>"))
    pairs = (numbered.repartition(F.right("word", F.lit(SHARED))).sortWithinPartitions(F.reverse("word"))
             .mapInPandas(_pairs, "word string, n long, ahead long, behind long, kind int"))
    # Most frequent first; a group has one word per letter and a shorter one at most.
    groups = pairs.groupBy("ahead", "behind").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "kind"))).alias("group")).where(F.size("group") > 1)
    met = groups.select("group", F.explode("group").alias("own")).select("own.word", F.filter("group", lambda other: F.when(
        F.col("own.kind") == CUT, other.kind == FIRST_GAP).when(
        other.kind == CUT, F.col("own.kind") == FIRST_GAP).otherwise(other.word != F.col("own.word"))).alias("others"))
    return (met.where(F.size("others") > 0)
            .groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(F.get("others", F.lit(0))).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n")))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word of ``words`` (word string, n long; each once, see :func:`count_words`) with its usual form.

    Returns ``word``, ``form`` (the most frequent near word, if it is ``times``
    as frequent; else null), ``root`` (where forms lead to in the end; the word
    itself if it has no form), ``n``, ``n_near`` (number of near words) and
    ``form_n``.  Ties go to the first word in the order of code points.
    """
    folder = run_folder(words.sparkSession, "spelling")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    found = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= times * F.col("n")
    known = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    # A form is ``times`` as frequent as its word, which bounds the way to a root; each pass halves it.
    range_n = known.agg(F.max("n") / F.min("n")).first()[0] or 1
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for k in range(math.ceil(math.log2(max(1.0, math.log(range_n, times) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{k}")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
