"""Finds toxic passages and scores each text by how unlikely they are in a clean one.

Every word has a score: its log odds of standing in toxic rather than clean
texts, under a Dirichlet prior, less a fixed cost.  A passage is a run of words
with a maximal sum; one linear scan finds all of them.  In clean texts the
largest sum follows an extreme-value distribution whose parameters come from
the scores themselves, so sums from short and long texts compare fairly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlag.llm.words import groups, word_hashes

PRIOR = 0.5
DOUBT = 1.5  # standard errors by which a word's log odds are moved towards zero
COST = 0.5
SIGNIFICANT = 0.01
RESULT = ("doc_id long, held_out boolean, score double, predicted int, "
          "passages array<struct<first_word:int,words:int,chance:double>>")


def maximal_passages(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """First and last position and sum of every run that can't grow or shrink to a larger sum.

    ``before`` and ``after`` hold the sum of all scores up to each word with a
    positive score, without and with it; positions count these words.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before and after, first, last, nearest run that began lower
    for last, (low, high) in enumerate(zip(before, after)):
        first, k = last, len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, first, last, k))
                break
            low, _, first, _, lower = found[k]
            del found[k:]
            k = lower
    return [(first, last, high - low) for low, high, first, last, _ in found]


class WordOdds:
    """Word scores and the distribution of the largest passage in clean texts."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        parts = [word_hashes(texts[part]) for part in groups(texts)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in parts)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(bounds) for _, bounds in parts)])
        text = np.repeat(np.arange(len(texts)), sizes)
        order = np.lexsort((words, text))
        by_text, text = words[order], text[order]
        first = np.ones(len(order), bool)  # a word counts once per text, however often it is repeated
        first[1:] = (by_text[1:] != by_text[:-1]) | (text[1:] != text[:-1])
        self.words, place = np.unique(by_text[first], return_inverse=True)
        label = toxic[text[first]].astype(float)
        odds, error = 0.0, 0.0
        for side, sign in ((label, 1), (1 - label, -1)):
            count = np.bincount(place, side, len(self.words)) + PRIOR
            odds = odds + sign * np.log(count / (count.sum() - count + PRIOR))
            error = error + 1 / count
        self.scores = np.sign(odds) * np.maximum(np.abs(odds) - DOUBT * np.sqrt(error), 0) - COST

        clean = self._score(words)[~np.repeat(toxic, sizes)]
        low, high = 0.05, 20.0
        while high - low > 1e-6:  # the rate at which a clean text's chance of a larger sum falls
            self.rate = (low + high) / 2
            low, high = (low, self.rate) if len(clean) and np.exp(self.rate * clean).mean() > 1 else (self.rate, high)
        self.scale = 1.0
        own = [(n, max((s for _, _, s in found), default=0.0))
               for (n, found), t in zip(self.passages(texts), toxic) if n and not t]
        if own:
            self.scale = len(own) / sum(n * math.exp(-self.rate * s) for n, s in own)

    def _score(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        return np.where(self.words[at] == words, self.scores[at], -COST) if len(self.words) else np.full(len(words), -COST)

    def passages(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Each text's number of words and its passages as first word, number of words and sum."""
        for part in groups(texts):
            words, bounds = word_hashes(texts[part])
            scores = self._score(words)
            total = np.cumsum(scores)
            places = np.flatnonzero(scores > 0)
            ends = np.searchsorted(places, bounds)
            for a, b, start, end in zip(ends[:-1], ends[1:], bounds[:-1], bounds[1:]):
                own = places[a:b]
                found = maximal_passages((total[own] - scores[own]).tolist(), total[own].tolist()) if len(own) else []
                yield int(end - start), [(int(own[i] - start), int(own[j] - own[i] + 1), s) for i, j, s in found]

    def chance(self, n: int, passage: float) -> float:
        """The probability that a clean text of ``n`` words has a passage with this sum or more."""
        return -math.expm1(-self.scale * n * math.exp(-self.rate * passage))

    def evidence(self, n: int, sums: list[float]) -> float:
        """How unlikely the best passages of a text are together, as a negative logarithm.

        For the ``r`` largest sums the chance is about e^-t t^(r-1) / (r! (r-1)!),
        where t is the rate times their sum less r times the logarithm of what is expected.
        """
        best, t = 0.0, 0.0
        for r, s in enumerate(sorted(sums, reverse=True), 1):
            t += self.rate * s - math.log(self.scale * n)
            if t > r:
                best = max(best, t - (r - 1) * math.log(t) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2))
        return best


class ToxicityModel:
    """Word odds, and the slope and offset that turn a text's evidence into a score."""

    def __init__(self, texts: list[str], toxic: np.ndarray, share: float):
        """``share``: the part of all texts that is toxic, which the score allows for."""
        self.odds = WordOdds(texts, toxic)
        # Evidence for the calibration comes from words learned from the other half.
        evidence = np.zeros(len(texts))
        for k in (0, 1):
            other = WordOdds(texts[1 - k::2], toxic[1 - k::2])
            evidence[k::2] = [self._evidence(other, *p) for p in other.passages(texts[k::2])]
        x = np.column_stack([evidence, np.ones(len(texts))])
        weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
        self.line = np.zeros(2)
        for _ in range(30):  # Newton's method, held back by a weak pull to zero
            p = self._logistic(x @ self.line)
            slope = x.T @ (weight * (toxic - p)) - 1e-2 * self.line
            self.line += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)

    @staticmethod
    def _logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    @staticmethod
    def _evidence(odds: WordOdds, n: int, found: list[tuple[int, int, float]]) -> float:
        return math.log1p(odds.evidence(n, [s for _, _, s in found])) if found else 0.0

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score from 0 to 1 and its significant passages."""
        evidence, significant = [], []
        for n, found in self.odds.passages(texts):
            evidence.append(self._evidence(self.odds, n, found))
            rows = [{"first_word": a, "words": k, "chance": self.odds.chance(n, s)} for a, k, s in found]
            significant.append([r for r in rows if r["chance"] <= SIGNIFICANT])
        return self._logistic(np.array(evidence) * self.line[0] + self.line[1]), significant


def _sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int) -> tuple[list[str], np.ndarray, float]:
    """At most ``per_label`` different texts of either label, in the order of a hash, and the share of toxic labels."""
    rated = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = rated.agg(F.avg("toxic")).first()[0]
    picked = [rated.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for t in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("text"), "text").collect())
    return [r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool), share


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column,
                   per_label: int = 3000, longest: int = 20_000) -> DataFrame:
    """Every row of ``docs`` (doc_id long, text string) with its toxicity.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean).  The model learns
    from those for which ``learn_from`` (on ``doc_id``) holds: at most
    ``per_label`` texts of each label, of at most ``longest`` characters.  Every
    text is scored whole.

    Returns ``doc_id``, ``held_out`` (``learn_from`` doesn't hold), ``score`` from
    0 to 1, ``predicted``, 1 from a score of 0.5, and ``passages``: each passage
    that a clean text of this length has with a ``chance`` of at most 0.01, by
    its first word (from 0) and number of words.  Null, empty and wordless texts
    score as texts without toxic words.  Rows repeated count each, equal texts
    score equally.  If only one label, or none, is there to learn from, every
    text gets it, or 0.5, without passages.  Of several labels of a document the
    highest counts.
    """
    learned = F.coalesce(learn_from, F.lit(False))
    texts, toxic, share = _sample(docs, labels.where(learned), per_label, longest)
    model = ToxicityModel(texts, toxic, share) if 0 < toxic.sum() < len(toxic) else None
    constant = float(toxic[0]) if len(toxic) else 0.5

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, passages = np.full(len(batch), constant), [[]] * len(batch)
            if model:
                scores, passages = model.score(batch["text"].fillna("").tolist())
            yield batch.drop(columns="text").assign(
                score=scores, predicted=(scores >= 0.5).astype(np.int32), passages=passages)

    return docs.select(F.col("doc_id").cast("long"), (~learned).alias("held_out"), "text").mapInPandas(score, RESULT)
