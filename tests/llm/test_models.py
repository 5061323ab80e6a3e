"""The trained models: exact gradients, exact marginals and held-out accuracy."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from letterlag.llm import language_id, line_quality
from letterlag.llm.line_field import LineField
from letterlag.llm.recurrent import ByteTagger


def test_gradients_through_time():
    random = np.random.default_rng(0)
    tagger = ByteTagger(3, units=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    data, classes = random.integers(0, 256, (7, 5)), random.integers(0, 3, 5)
    _, grads = tagger.gradients(data, classes)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            losses.append(tagger.gradients(data, classes)[0])
        weights[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-4


def test_marginals_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(1)
    field = LineField(2)
    field.weights, field.pair = random.standard_normal(2), random.standard_normal((2, 2))
    lines, first, sizes = random.standard_normal((6, 2)), np.array([0, 1, 5]), np.array([1, 4, 1])
    own, expected = lines @ field.weights, np.zeros(6)
    for start, n in zip(first, sizes):
        total = 0.0
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(sum(own[start + k] * y for k, y in enumerate(labels))
                            + sum(field.pair[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            expected[start:start + n] += weight * np.array(labels)
        expected[start:start + n] /= total
    assert np.allclose(field.marginals(lines, first, sizes), expected)


def test_language_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language_id.identify(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(documents):
    docs = documents((1, None, "en"), (2, "12 !", "en"), (3, "the cat " * 99, "en"), (4, "el gato y " * 99, "es"), (5, "", None), (None, "a", None))
    rows = {r.doc_id: r for r in language_id.identify(docs, F.lit(True)).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3, 4, 5)] == ["und", "und", "en", "es", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns and {3, 4} <= {r.doc_id for r in kept.collect()} <= {3, 4, None}


def test_quality_of_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    found = line_quality.score_quality(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93


def test_quality_without_labels(documents, spark):
    docs = documents((1, None), (2, ""), (3, "a\n\nb"))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in line_quality.score_quality(docs, labels.where("false"), F.lit(True)).collect()} == {0.5}


def test_texts_in_languages_that_were_not_learned_go(documents):
    random_ = random.Random(7)
    words = {"en": "the house of this man was very old and his children were playing in garden when rain began".split(),
             "es": "la casa de este hombre era muy vieja y sus hijos jugaban en el jardín cuando empezó a llover".split()}
    rows = [(k, " ".join(random_.choices(words[lang], k=40)), lang) for k, lang in enumerate(["en", "es"] * 30)]
    clean = [(100 + k, " ".join(random_.choices(words[lang], k=40)), None) for k, lang in enumerate(["en", "es"] * 5)]
    other = [(200, "Это совершенно обычный текст на русском языке", None), (201, "这是一个完全普通的中文文本", None),
             (202, "Tämä on aivan tavallinen suomenkielinen teksti", None), (203, "12 + 30", None), (204, None, None)]
    docs = documents(*rows, *clean, *other)
    assert {r.doc_id for r in language_id.drop_unidentified(docs).collect()} == {r[0] for r in rows + clean}
    unnamed = language_id.drop_unidentified(documents(*clean, *other))
    assert {r.doc_id for r in unnamed.collect()} == {r[0] for r in clean} | {200, 201, 202}
