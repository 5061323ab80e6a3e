"""From raw documents to token files, in stages that each write a Parquet table.

Every stage takes the session, the documents that the one before kept, and the
folder with the other tables.  All but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterlag.llm import decontaminate, language_id, ngram_join, token_files
from letterlag.llm.jobs import MIXTURE_LEVELS, MIXTURE_WEIGHTS, table, tokenizer_file, with_domain
from letterlag.llm.mixture import Mixture
from letterlag.session import materialize, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without letters, or in none of the corpus's languages, go."""
    return language_id.drop_unidentified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id stays."""
    return ngram_join.keep_representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Domains, languages and sources come nearer to their weights, within nine tenths of the tokens.

    No document is used twice, so that ids stay unique.
    """
    # Own columns stay together, so that one called "domain" keeps its values.
    rows = with_domain(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", "source"))
    mixture = Mixture(rows, MIXTURE_LEVELS, MIXTURE_WEIGHTS, share=0.9, max_epochs=1)
    return mixture.keep_selected(rows).select("doc.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and where they start in the corpus."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
