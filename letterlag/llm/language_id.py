"""Names the language of texts with a recurrent network over their bytes.

The network labels every byte from its neighbours on both sides; a text's
language is the one with the largest mean probability over all its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.llm.recurrent import ByteTagger
from letterlag.llm.words import groups

WINDOW = 64
WINDOWS_AT_ONCE = 4096
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of non-empty texts in windows (rows), which positions count, and each text's first window.

    The last window of a text ends with it and counts only what is new.  Texts
    shorter than a window are filled up with spaces that don't count.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(p) for p in parts])
    filled = np.maximum(sizes, WINDOW)
    data = np.frombuffer(b"".join(p.ljust(WINDOW) for p in parts), np.uint8)
    counts = -(-filled // WINDOW)
    first = np.cumsum(counts) - counts
    at = (np.arange(counts.sum()) - np.repeat(first, counts)) * WINDOW
    start = np.minimum(at, np.repeat(filled, counts) - WINDOW)
    place = start[:, None] + np.arange(WINDOW)
    counted = (place >= at[:, None]) & (place < np.repeat(sizes, counts)[:, None])
    return data[np.repeat(np.cumsum(filled) - filled, counts)[:, None] + place], counted, first


def _sample(docs: DataFrame, per_language: int = 200, excerpt: int = 1000) -> list[tuple[str, str]]:
    """(language, excerpt) of at most ``per_language`` documents of each language, from anywhere in their text."""
    order = Window.partitionBy("lang").orderBy("pick", "doc_id")
    ids = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("pick")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("lang", "doc_id").distinct()
    at = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.length("text") - excerpt, F.lit(1))).cast("int") + 1
    some = docs.select("lang", "doc_id", F.substring("text", at, F.lit(excerpt)).alias("text"))
    rows = some.join(F.broadcast(ids), ["lang", "doc_id"]).orderBy("lang", "doc_id", "text").collect()
    return [(r.lang, r.text) for r in rows if r.text and r.text.strip()]


def train(docs: DataFrame, per_language: int = 200, excerpt: int = 1000, steps: int = 240) -> tuple[list[str], ByteTagger]:
    """The languages and the network learned from the ``lang`` and ``text`` of ``docs``.

    It learns from a bounded sample: excerpts of ``excerpt`` characters from at
    most ``per_language`` documents of each language.
    """
    return _learn(_sample(docs, per_language, excerpt), steps)


def _learn(sample: list[tuple[str, str]], steps: int = 240) -> tuple[list[str], ByteTagger]:
    names = sorted({lang for lang, _ in sample})
    tagger = ByteTagger(max(1, len(names)))
    if len(names) > 1:
        data, counted, first = windows([text for _, text in sample])
        classes = np.repeat([names.index(lang) for lang, _ in sample], np.diff([*first, len(data)]))
        full = counted.sum(axis=1) > WINDOW // 2
        share = np.flatnonzero(full) if full.any() else np.arange(len(data))
        tagger.train(data[share], classes[share], steps, batch=192, rate=0.03)
    return names, tagger


def _predictor(names: list[str], tagger: ByteTagger) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def means(texts: list[str]) -> np.ndarray:
        data, counted, first = windows(texts)
        sums = np.empty((len(data), len(names)))
        for k in range(0, len(data), WINDOWS_AT_ONCE):
            some = slice(k, k + WINDOWS_AT_ONCE)
            p = tagger.probabilities(np.ascontiguousarray(data[some].T))
            sums[some] = np.einsum("tcb,bt->bc", p, counted[some].astype(np.float32))
        return np.add.reduceat(sums, first) / np.add.reduceat(counted.sum(axis=1), first)[:, None]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for part in groups(texts):
                known = [k for k in range(part.start, part.stop) if any(map(str.isalpha, texts[k]))] if names else []
                if known:
                    p = means([texts[k] for k in known])
                    language[known], score[known] = np.array(names, object)[p.argmax(1)], p.max(1).clip(0, 1)
            yield batch.drop(columns="text").assign(lang_pred=language, score=score)

    return predict


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Every row of ``docs`` (doc_id long, text, lang string) with its language.

    Returns ``doc_id``, ``held_out`` (not learned from), ``lang_pred`` and
    ``score``, the mean probability.  The network learns from rows for which
    ``learn_from`` holds and that have a language; predictions use the text
    alone.  Null texts, texts without letters and, if nothing could be learned,
    all others get ``und`` with score 0.
    """
    learned = F.coalesce(learn_from, F.lit(False))
    model = train(docs.where(learned))
    return docs.select(F.col("doc_id").cast("long"), (~learned).alias("held_out"), "text").mapInPandas(
        _predictor(*model), "doc_id long, held_out boolean, lang_pred string, score double")


def _triples(text: str) -> np.ndarray:
    """Every three successive bytes of the words in lower case, as numbers below 2 ** 24."""
    words = " ".join(["", *NO_LETTERS.split(text.lower()), ""])
    data = np.frombuffer(words.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:]


def _seen(texts: list[str]) -> np.ndarray:
    """By number of a triple: whether some text holds it."""
    seen = np.zeros(1 << 24, bool)
    for text in texts:
        seen[_triples(text)] = True
    return seen


def drop_unidentified(docs: DataFrame, least: float = 0.3, familiar: float = 0.9) -> DataFrame:
    """``docs`` without rows whose text has no letters or is in none of the languages that ``lang`` names.

    The network must choose between the languages it knows, and is often sure
    of one for a text in another.  So a text also needs a share of ``familiar``
    byte triples that occur in the texts learned from, or less if those have
    less in common with each other.  The mean probability must be ``least``.
    Where no row has a ``lang``, all texts with letters stay.  All columns stay.
    """
    sample = _sample(docs)
    names, tagger = _learn(sample)
    predict = _predictor(names, tagger)
    texts = [text for _, text in sample]
    halves = texts[::2], texts[1::2]
    shares = [seen[_triples(t)].mean() for half, seen in zip(halves, map(_seen, halves[::-1])) for t in half]
    enough = min(familiar, np.quantile(shares, 0.01)) if shares else 0
    known = docs.sparkSession.sparkContext.broadcast(_seen(texts))

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        if not names:
            return texts.map(lambda t: any(map(str.isalpha, t))).astype(bool)
        score = next(predict(iter([pd.DataFrame({"text": texts})])))["score"]
        return (score >= least) & (texts.map(lambda t: known.value[_triples(t)].mean()) >= enough)

    return docs.where(identified("text"))
