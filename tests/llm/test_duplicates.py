"""Near-duplicate classes and repeated lines against brute-force versions."""

import random

from letterlag.llm import line_dedup, ngram_join
from letterlag.llm.words import shingles, word_hashes

WORDS = [f"w{k}" for k in range(400)]


def edited(words, random_, n):
    words = list(words)
    for _ in range(n):
        words[random_.randrange(len(words))] = random_.choice(WORDS)
    return words


def shingle_set(text):
    return set(shingles(*word_hashes([text]), 5)[0].tolist())


def brute_classes(rows, threshold=0.8):
    sets = [None if text is None else shingle_set(text) for _, text in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] is None or sets[j] is None:
                continue
            same = rows[i][1] == rows[j][1]
            if same or (sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    ids = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in set(root)}
    return sorted((rows[k][0], ids[root[k]], links[k]) for k in range(len(rows)))


def test_classes_match_brute_force(documents):
    random_ = random.Random(1)
    rows = []
    for group in range(12):
        base = random_.choices(WORDS, k=random_.choice([6, 60, 200]))
        rows += [" ".join(edited(base, random_, random_.randrange(4))) for _ in range(random_.choice([1, 2, 9]))]
    rows += ["", "", "!!!", None, None, "two words", "Two  words.", "long " * 30_000]
    rows = list(enumerate(rows))
    found = ngram_join.near_duplicates(documents(*rows)).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, found)) == brute_classes(rows)


def test_large_buckets_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    random_ = random.Random(2)
    base = random_.choices(WORDS, k=150)
    rows = list(enumerate(" ".join(edited(base, random_, 2)) for _ in range(40)))
    found = ngram_join.near_duplicates(documents(*rows)).select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, found)) == brute_classes(rows)


def test_one_row_of_each_class_stays_with_its_columns(documents):
    text = " ".join(WORDS[:50])
    docs = documents((3, text), (1, text), (1, text), (None, None), (5, "other"), (None, text))
    kept = ngram_join.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.tokens) for r in kept.collect()) == [(0, 7), (1, 7), (5, 7)]
    assert ngram_join.keep_representatives(docs.where("false")).count() == 0


def test_one_row_of_each_class_stays_for_ids_of_other_types(documents):
    docs = documents((3, "some text"), (1, "some text"), (5, "other"), (None, "third"))
    for kind in ("int", "string"):
        kept = ngram_join.keep_representatives(docs.withColumn("doc_id", docs.doc_id.cast(kind)))
        assert sorted(int(r.doc_id or 0) for r in kept.collect()) == [0, 1, 5]


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    p = 0
    while p < len(b) and a[p] == b[p]:
        p += 1
    return a == b or a[p + 1:] == (b[p + 1:] if len(a) == len(b) else b[p:])


def brute_lines(rows, fuzzy_words):
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            again = any(words == s or (len(words) >= fuzzy_words and one_edit(words, s)) for s in seen)
            seen += [words] * bool(words)
            kept += [line] * (not again or not words)
        out[doc_id] = "\n".join(kept)
    return out


def test_repeated_lines_match_brute_force(documents):
    random_ = random.Random(3)
    bases = [random_.choices(WORDS[:30], k=k) for k in (1, 3, 7, 8, 9, 20, 21)]
    rows = []
    for doc_id in range(40):
        lines = []
        for _ in range(random_.randrange(5)):
            line = edited(random_.choice(bases), random_, random_.randrange(3))
            if random_.random() < 0.3:
                line.insert(random_.randrange(len(line) + 1), "new")
            lines.append(" ".join(line))
        rows.append((doc_id, "\n".join(lines)))
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(*rows)).collect()}
    assert got == brute_lines(rows, line_dedup.FUZZY_WORDS)


def test_a_line_repeats_a_shorter_one_but_for_a_word(documents):
    seven = "a b c d e f g".split()
    longer = [" ".join([*seven[:k], "new", *seven[k:]]) for k in range(8)]
    docs = documents((1, " ".join(seven)), *((k + 2, line) for k, line in enumerate(longer)), (20, "a b c d e f other"))
    got = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: 0, 20: 0} | {k + 2: 1 for k in range(8)}


def test_the_texts_sought_pass_the_bitmap_even_when_it_is_full(documents, monkeypatch):
    keyed = line_dedup._keyed(documents(*((k, WORDS[k]) for k in range(60)), (None, None)))
    wanted = keyed.where("doc_id % 3 = 0 OR doc_id IS NULL")
    sought = {r.row_key for r in wanted.collect()}
    assert {r.row_key for r in line_dedup._likely_among(keyed, wanted).collect()} == sought
    assert line_dedup._likely_among(keyed, wanted.where("false")).count() == 0
    monkeypatch.setattr(line_dedup, "MARKS", 4)
    assert line_dedup._likely_among(keyed, wanted).count() == 61


def test_lines_of_odd_rows(documents):
    docs = documents((2, "a b\n\na b"), (1, None), (3, ""), (None, "x"), (4, "x"))
    got = {(r.doc_id, r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {(2, "a b\n", 3, 1), (1, None, 0, 0), (3, "", 1, 0), (4, "x", 1, 0), (None, "", 1, 1)}
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0
