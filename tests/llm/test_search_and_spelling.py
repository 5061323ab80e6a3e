"""Ranked search, spelling variants and toxic passages against plain versions."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from letterlag.llm import lexical_search, spelling, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k):
    bags = [(d, Counter(t.translate(CAPITALS) for t in TERM.findall(text or ""))) for d, text in docs]
    n = sum(1 for _, b in bags if b)
    total = sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // max(1, total)
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                                for t in (t.translate(CAPITALS) for t in TERM.findall(text or ""))), doc_id))
        for rank, (score, doc_id) in enumerate(sorted((s, d) for s, d in scored if s < 0 and d is not None)[:k], 1):
            yield item_id, rank, doc_id, -score


def test_ranking_matches_a_plain_version(documents, spark, monkeypatch):
    random_ = random.Random(1)
    words = ["the", "The", "naïve", "ÉTÉ", "x1", "你好"] + [f"w{k}" for k in range(30)]
    docs = [(k, " ".join(random_.choices(words, k=random_.choice([1, 3, 8, 40])))) for k in range(150)]
    copies = [(1000 - k, "copied x1 text, w3!") for k in range(60)]
    odd = [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 50_000), (None, "w2 w3"), (5, "w5 w5")]
    items = [(k, " ".join(random_.choices(words, k=6))) for k in range(12)] + [(20, "copied text"), (21, None), (22, "unknown"), (23, "w1-w1 W1")]
    rows = docs + copies + odd
    queries = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    expected = sorted(plain_ranking(rows, items, 20))
    assert sorted(map(tuple, lexical_search.rank_documents(documents(*rows), queries).collect())) == expected
    # The same from small blocks of queries, classes and items.
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES_AT_ONCE", 150)
    assert sorted(map(tuple, lexical_search.rank_documents(documents(*rows), queries).collect())) == expected


def test_ranking_of_empty_tables(documents, spark):
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    docs = documents((1, "some text"))
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_near_words_and_roots_match_brute_force(spark):
    random_ = random.Random(2)
    made = {"".join(random_.choices("abé", k=random_.randrange(7, 11))) for _ in range(250)} | {"a" * 3000, "a" * 3001, "ÿ" * 8}
    counts = {w: random_.choice([2, 3, 20, 30, 400, 5000]) for w in sorted(made)} | {"stepped": 5000}
    counts |= {"steppedx": 300, "steppedxy": 30, "steppedxyz": 2}
    made = counts.keys()
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = defaultdict(list)
    for a, b in itertools.combinations(made, 2):
        if one_letter_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in near}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert any(form.get(f) for f in form.values())
    assert {tuple(r) for r in found} == {
        (w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in made}


def test_words_of_odd_texts(documents):
    docs = documents((1, "Example, ÉXAMPLE exam­ple example_ tooshrt"), (2, None), (3, ""), (4, "example " * 30_000 + "你example"), (4, "seventy"))
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("example", 30_003)}
    assert spelling.count_words(docs, min_count=1).count() == 4
    assert spelling.spelling_variants(spelling.count_words(docs.where("false"))).count() == 0


def test_every_maximal_passage_is_found():
    random_ = random.Random(3)
    for _ in range(200):
        scores = [random_.choice([-3, -2, -1, 1, 2, 3]) for _ in range(random_.randrange(1, 25))]

        def maximal(first, last):
            """The best run of a range, then those on either side of it."""
            runs = [(sum(scores[a:b]), a - b, -a) for a in range(first, last) for b in range(a + 1, last + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            # Of equal sums, a longest one that no run at its ends leaves at zero.
            best = max(r[0] for r in runs)
            total, size, start = max((r for r in runs if r[0] == best), key=lambda r: (r[1], r[2]))
            return [*maximal(first, -start), (-start, -start - size, total), *maximal(-start - size, last)]

        total = np.cumsum(scores)
        places = [k for k, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_passages([int(total[k]) - scores[k] for k in places], [int(total[k]) for k in places])
        assert [(places[a], places[b] + 1, s) for a, b, s in found] == maximal(0, len(scores))


def test_toxicity_of_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.score_toxicity(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.94
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.02


def test_toxic_passages_of_odd_rows(documents, spark):
    # Made-up insults stand for toxic words.
    random_ = random.Random(4)
    words = [f"w{k}" for k in range(200)]

    def text(n, *insults):
        return " ".join([*random_.choices(words, k=n), *insults, *random_.choices(words, k=n)])

    rows = [(k, text(20, "vile", "fool") if k % 4 == 0 else text(20)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = documents(*rows, (900, text(30, "vile", "fool")), (901, text(40_000, "Vile", "fool!", "vile", "fool")), (902, text(40_000)),
                     (903, None), (904, ""), (905, "..."), (None, "fool"), (900, text(30)))
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") < 900).where("doc_id >= 900 OR doc_id IS NULL").collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in found) == [
        (0, 1), (900, 0), (900, 1), (901, 1), (902, 0), (903, 0), (904, 0), (905, 0)]
    assert [(p.first_word, p.words) for r in found if r.doc_id == 901 for p in r.passages] == [(40_000, 4)]
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("false"), F.lit(True)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.where("false"), labels, F.lit(True)).count() == 0
