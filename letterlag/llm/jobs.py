"""Corpus jobs over a folder of tables, one ``(spark, data_dir)`` function each.

``documents`` has doc_id, text, lang and source; ``labels`` has the quality of
some of them; ``benchmark`` the items of test sets; ``embeddings`` vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.llm import (decontaminate, language_id, lexical_search, line_dedup, line_quality, neighbours,
                           ngram_join, secrets, token_counts, token_files, toxicity)
from letterlag.llm.mixture import Mixture
from letterlag.session import run_folder

#: The corpus mixture: sources by domain, all others being "other", and the
#: weights of domains and languages among their siblings.
DOMAIN_SOURCES = {"web": ["src0"], "reference": ["src1", "src2", "src3", "src4", "src5"]}
MIXTURE_LEVELS = ("domain", "lang", "source")
MIXTURE_WEIGHTS = {"domain": {"web": 0.4, "reference": 0.35, "other": 0.25},
                   "lang": {"en": 4.0, "de": 1.5, "fr": 1.5, "es": 1.0}}
MIXTURE_EPOCHS = 4


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A document's fold, by which models hold out rows to be tested on."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def with_domain(docs: DataFrame) -> DataFrame:
    domain = F.lit("other")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; a source stands for an owner, its part in one language for a repository."""
    return secrets.scan_secrets(table(spark, data_dir, "documents"), F.struct("source", "lang"), F.col("source"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    return language_id.identify(table(spark, data_dir, "documents"), _fold(5) != 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, to be kept out of training."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of near duplicates."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    return line_quality.score_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), _fold(3) != 1)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document, to plan a training budget."""
    return token_counts.count_tokens(
        table(spark, data_dir, "documents"), *token_counts.read_pieces(tokenizer_file("word_bpe_49k.json")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and returns each one's place and checksum, read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, by epoch, that give domains, languages and sources their weights in half the corpus's tokens."""
    return Mixture(with_domain(table(spark, data_dir, "documents")), MIXTURE_LEVELS, MIXTURE_WEIGHTS,
                   share=0.5, max_epochs=MIXTURE_EPOCHS).selected()


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one, or itself, has already."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that are nearest to each benchmark item by their words."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document and its toxic passages, learned from four fifths of the labelled ones."""
    return toxicity.score_toxicity(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), _fold(5) != 0)
