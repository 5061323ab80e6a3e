"""All pipeline stages together on made-up documents with odd rows."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

SCHEMA = ("doc_id long, text string, lang string, source string, domain string, _row long, _leaf string, "
          "_epochs int, _cut double, row_key string, doc string, tokens string")
WORDS = {"en": "the house and water with some people under this very old tree while they were talking".split(),
         "de": "das haus und wasser mit einigen leuten unter diesem sehr alten baum als sie sprachen".split()}


def write_tables(spark, folder, documents, items):
    own = ("kept", 1, "x", 2, 0.5, "k", "d", "t")  # columns that the stages name likewise
    spark.createDataFrame([(*d, *own) for d in documents], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    random_ = random.Random(3)

    def text(lang, n=60):
        return " ".join(random_.choices(WORDS[lang], k=n))

    docs = [(k, text(lang), lang, f"src{k % 7}") for k, lang in enumerate(["en", "de"] * 40)]
    copied, item = docs[10][1], text("en", 40)
    docs += [(100, copied, "en", "src0"), (101, copied + " tree", None, None), (102, f"{text('en', 20)} {item} {text('en', 20)}", "en", "src1"),
             (103, None, "en", "src1"), (104, "", "de", None), (105, "12 34 !", "en", "src2"), (None, text("de"), "de", "src3"),
             docs[20], (106, text("en", 20_000), "en", "src4")]
    write_tables(spark, tmp_path, docs, [(1, item), (2, None), (None, "the house")])

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == kept.columns
        assert {r.domain for r in after.select("domain").collect()} == {"kept"}
        kept = spark.createDataFrame(after.collect(), SCHEMA)
        ids.append([r.doc_id for r in kept.collect()])
    language, single, clean, mixed = map(set, ids)
    assert not language & {103, 104, 105} and {100, 101, 102, None} <= language
    assert language - single == {100, 101} and len(ids[1]) == len(single)
    assert single - clean == {102}
    assert mixed < clean and len(mixed) > len(clean) / 3

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts, start = {d[0]: d[1] for d in docs}, 0
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r.doc_id for r in rows} == mixed
    for r in rows:
        assert r.start == start and r.ids == [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        start += r.n_tokens


def test_no_documents_give_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
