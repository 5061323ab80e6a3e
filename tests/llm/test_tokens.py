"""Token files, word-piece counts and nearest vectors against plain versions."""

import json
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from letterlag.llm import neighbours, token_counts, token_files

TEXTS = ["", None, "  a  b \n c\t d   e", "x's 's '' s don't", "\n\n  hi  there \x1c z  ", "a <|endoftext|> b", "x<|endoftext|>y <|endoftext|> <|endoftext|>", "one. two, 3.4,", " 　x y",
         "é ü 你好, ok.\r\n q", " ", "word " * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_hold_what_the_tokenizer_gives(documents, spark, vocabulary, tmp_path):
    plain = Tokenizer.from_file(vocabulary)
    rows = list(enumerate(TEXTS))
    random.Random(0).shuffle(rows)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(*rows, (3, "again"), (None, "no id")), path, vocabulary)
    read = token_files.read_tokens(spark, path).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for r in read:
        assert r.start == start and r.n_tokens == len(r.ids)
        start += r.n_tokens
        if r.doc_id not in (None, 3):
            assert r.ids == [*plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
            assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())


def encoded(documents, spark, texts, vocabulary, path):
    token_files.write_tokens(documents(*enumerate(texts)), path, vocabulary)
    return {r.doc_id: list(r.ids) for r in token_files.read_tokens(spark, path).collect()}


def test_token_files_of_mixed_signs(documents, spark, vocabulary, tmp_path):
    plain, random_ = Tokenizer.from_file(vocabulary), random.Random(8)
    # Made-up texts, in which every kind of sign stands beside every other.
    signs = ["a", "Ab", "é", "É", "×", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", ".", ",", "!", "'", "'s", "n't", "12", "٣", "你好", "\u00a0",
             "\u3000", "\u0085", "\u0301", "ß", "ж", "Ω", "ʰ", "😀", "<|endoftext|>", "<|", "_", "\x1c", "ª", "\u200b"]
    texts = ["".join(random_.choices(signs, k=random_.randrange(25))) for _ in range(20_000)]
    found = encoded(documents, spark, texts, vocabulary, str(tmp_path / "tokens"))
    assert found == {k: [*plain.encode(text, add_special_tokens=False).ids, 0] for k, text in enumerate(texts)}


def test_token_files_of_a_vocabulary_with_tokens_across_words(documents, spark, tmp_path):
    signs = [*token_counts.byte_signs().values(), "aĠ", "aĠb"]
    tokenizer = Tokenizer(models.BPE({sign: k for k, sign in enumerate(signs)}, [("a", "Ġ"), ("aĠ", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    texts = ["a b", "ca bc a b", "b a"]
    found = encoded(documents, spark, texts, str(tmp_path / "vocabulary.json"), str(tmp_path / "tokens"))
    assert found[0] == [signs.index("aĠb"), 0]
    assert found == {k: [*tokenizer.encode(text).ids, 0] for k, text in enumerate(texts)}


def test_token_files_can_be_read_in_parts(documents, spark, vocabulary, tmp_path):
    path = tmp_path / "tokens"
    token_files.write_tokens(documents(*((k, f"word {k} " * 50) for k in range(5000))).coalesce(1), str(path), vocabulary)
    for file in path.glob("*.parquet"):
        groups = pq.ParquetFile(file).metadata.row_group(0)
        columns = {groups.column(k).path_in_schema.split(".")[0]: groups.column(k) for k in range(groups.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_pieces_equal_greedy_longest_match(documents):
    random_ = random.Random(4)
    pieces = {"".join(random_.choices("abc", k=random_.randrange(1, 7))).encode() for _ in range(60)}
    texts = ["".join(random_.choices("abc  1?é", k=80)) for _ in range(30)] + ["", None, "ab" * 50_000]

    def greedy(word):
        n = 0
        while word:
            k = next((k for k in range(min(6, len(word)), 1, -1) if word[:k] in pieces), 1)
            word, n = word[k:], n + 1
        return n

    for r in token_counts.count_tokens(documents(*enumerate(texts)), pieces).collect():
        data, starts, ends, _ = token_counts.split_words([texts[r.doc_id] or ""])
        words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        assert (r.n_words, r.n_tokens) == (len(words), sum(map(greedy, words)))


def test_pieces_that_end_a_word_count_only_there(documents, tmp_path):
    random_ = random.Random(6)
    inside, last = ({"".join(random_.choices("abc", k=random_.randrange(1, 7))) for _ in range(60)} for _ in range(2))
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"vocab": {p: k for k, p in enumerate([*inside, *(f"{p}</w>" for p in last)])}}}))
    texts = ["".join(random_.choices("abc ", [4, 4, 4, 1], k=200)) for _ in range(30)]

    def greedy(word):
        n = 1
        while len(word) > 1 and word not in last:
            k = next((k for k in range(min(6, len(word) - 1), 1, -1) if word[:k] in inside), 1)
            word, n = word[k:], n + 1
        return n

    found = token_counts.count_tokens(documents(*enumerate(texts)), *token_counts.read_pieces(str(path))).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {k: sum(map(greedy, t.split())) for k, t in enumerate(texts)}


def test_nearest_vectors(spark, sf_mid):
    vectors = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    rows = vectors.toPandas().sort_values("vec_id")
    unit = np.stack(rows["embedding"]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = 0
    for q in range(0, len(unit), 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        own = [r for r in found if r.query_id == q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[r.vec_id] - r.score) < 1e-12 for r in own)
        right += len({r.vec_id for r in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert right >= 0.9 * len(found)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [1.0]), (7, [3.0, 0.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 7, 1.0)]
    assert neighbours.nearest(vectors.where("false"), F.lit(True)).count() == 0
