"""Scores the quality of texts from the quality of their lines.

A conditional random field labels every line good or bad from the line, its
neighbours and their labels.  A text's score rises with the mean probability
of a good line, each line weighted by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.llm.line_field import LineField
from letterlag.llm.words import code_points, groups, word_hashes

SPACE, LOWER, UPPER, DIGIT, COMMA, OTHER = range(6)
KINDS = 6


def _kinds() -> np.ndarray:
    """By code point: white space, small or other letter, capital, digit, sentence sign or other sign."""
    def kind(c: str) -> int:
        if c.isspace():
            return SPACE
        if c.isalpha():
            return UPPER if c.isupper() else LOWER
        return DIGIT if c.isdigit() else COMMA if c in ".,;:'\"()-?" else OTHER

    return np.fromiter(map(kind, map(chr, range(0x110000))), np.uint8, 0x110000)


_KINDS: list[np.ndarray] = []


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, each text's first line and number of lines.

    An empty text has one empty line.  A line's features are its shares of each
    kind of sign and of words said twice running, the length of its words and
    itself, and those of both neighbours.
    """
    if not _KINDS:
        _KINDS.append(_kinds())
    points, bounds = code_points([t + "\n" for t in texts])
    kind = _KINDS[0][points]
    ends = np.flatnonzero(points == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # A line's end counts as white space, so that no line is empty here.
    shares = np.stack([np.add.reduceat((kind == k).astype(np.int32), starts) for k in range(KINDS)], axis=1)
    length = ends - starts
    signs = np.maximum(1, length - shares[:, SPACE] + 1)
    words, of_line = word_hashes([line for t in texts for line in t.split("\n")])
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    count = np.diff(of_line)
    repeated = np.where(count > 1, again[np.maximum(of_line[1:] - 1, 0)] - again[np.minimum(of_line[:-1], len(again) - 1)], 0)
    own = np.column_stack([repeated / np.maximum(1, count - 1), shares[:, 1:] / signs[:, None], np.minimum(signs / shares[:, SPACE], 30) / 10,
                           np.log1p(length) / 5])
    first = np.searchsorted(starts, bounds[:-1])
    sizes = np.diff([*first, len(starts)])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + sizes - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), length, first, sizes


def _odds(field: LineField, texts: list[str]) -> np.ndarray:
    """Log odds of the length-weighted mean probability of a good line."""
    lines, length, first, sizes = line_features(texts)
    good, weight = field.marginals(lines, first, sizes), length + 1e-6
    mean = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
    return np.log(mean + 1e-4) - np.log(1 - mean + 1e-4)


class QualityModel:
    """A line field, and the slope and offset that turn its log odds into a text's score."""

    def __init__(self, texts: list[str], labels: np.ndarray, share_good: float, rounds: int = 3):
        """``share_good``: the part of all texts that is good, which the score allows for.

        Every line starts with its text's label.

        Texts of low quality also hold ordinary lines; after each round, lines
        of such texts that look good are relearned as good.
        """
        lines, _, first, sizes = line_features(texts)
        whole = np.repeat(labels, sizes)
        good = whole.astype(float)
        self.field = LineField(lines.shape[1])
        for _ in range(rounds):
            self.field.train(lines, good, first, sizes)
            good = np.where(whole == 1, 1.0, (self.field.marginals(lines, first, sizes) > 0.7).astype(float))
        odds = _odds(self.field, texts)
        weight = np.where(labels == 1, share_good / labels.mean(), (1 - share_good) / (1 - labels.mean()))
        self.slope, self.offset = 1.0, 0.0
        for _ in range(2000):
            error = weight * (labels - self._score(odds))
            self.slope += 0.1 * float(np.mean(error * odds)) - 1e-4 * self.slope
            self.offset += 0.1 * float(np.mean(error))

    def _score(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * odds + self.offset)))

    def score(self, texts: list[str]) -> np.ndarray:
        return self._score(_odds(self.field, texts))


def _sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int) -> tuple[list[str], np.ndarray, float]:
    """At most ``per_label`` texts of either label, in the order of a hash of their ids, and the share of good labels."""
    rated = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).withColumn("pick", F.xxhash64("doc_id"))
    some = [rated.where(F.col("quality") == q).orderBy("pick", "doc_id").limit(per_label) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(some[0].union(some[1])), "doc_id").orderBy("pick", "text").select("text", "quality").collect())
    share = rated.agg(F.avg("quality")).first()[0]
    return [r.text for r in rows], np.array([r.quality for r in rows]), share


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column,
                  per_label: int = 1500, longest: int = 20_000) -> DataFrame:
    """Every row of ``docs`` (doc_id long, text string) with its quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The model learns
    from those for which ``learn_from`` (on ``doc_id``) holds: at most
    ``per_label`` texts of each label, of at most ``longest`` characters.

    Returns ``doc_id``, ``held_out`` (``learn_from`` doesn't hold), ``score``
    from 0 to 1 and ``predicted``, 1 from a score of 0.5.  Null and empty texts
    score as one empty line.  If only one label, or none, is there to learn
    from, every text gets it, or 0.5.  Of several labels of a document the
    lowest counts.
    """
    learned = F.coalesce(learn_from, F.lit(False))
    texts, quality, share = _sample(docs, labels.where(learned), per_label, longest)
    model = QualityModel(texts, quality, share) if len(set(quality)) == 2 else None
    constant = float(quality[0]) if len(quality) else 0.5

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].fillna("").tolist()
            scores = np.full(len(rows), constant)
            for part in groups(rows) if model else ():
                scores[part] = model.score(rows[part])
            yield batch.drop(columns="text").assign(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return docs.select(F.col("doc_id").cast("long"), (~learned).alias("held_out"), "text").mapInPandas(
        score, "doc_id long, held_out boolean, score double, predicted int")
