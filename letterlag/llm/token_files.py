"""Token ids of documents in Parquet files made for selective reads.

Each document is one row: its id, token ids as a list, their number and where
they start in the corpus.  Files follow the documents' order, so readers skip
row groups and pages by document id.  Token ids are dictionary encoded (few
distinct values, bit-packed); the rising numbers are delta encoded.  Row groups
and pages have bounded sizes, and page indexes let a reader fetch the pages of
a few documents, or the numbers without any token.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from letterlag.llm.token_counts import byte_signs

BYTES_AT_ONCE = 8_000_000
WORDS_AT_ONCE = 300
BLOCK = 1 << 18
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#start_in_file": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def _marked(characters: bytes) -> np.ndarray:
    """By byte: whether it is one of ``characters``."""
    marks = np.zeros(256, bool)
    marks[list(characters)] = True
    return marks


VISIBLE = _marked(bytes(range(0x21, 0x7F)))
LETTER = _marked(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
AFTER_WORD = _marked(b".,;:!?\n")
FIRST_OF_TWO = _marked(bytes(range(0xC3, 0xE0)))  # begins a character of two bytes, none of which is a space
#: A space and letters (Latin, Greek, Cyrillic), which pre-tokenizers never split.
SPACED_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ]+$"


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a byte-level pre-tokenizer surely begins a piece at each byte of UTF-8 ``data``.

    It does so at a space after a visible character, at a mark or line feed
    after a letter, and after a single line feed between visible characters.
    What stands between two such places encodes alone as it does within the text.
    """
    first = FIRST_OF_TWO[data]
    visible, letter = VISIBLE[data], LETTER[data]
    visible[1:] |= first[:-1]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # Latin letters with accents
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (visible[:-1] & (data[1:] == ord(" "))) | (letter[:-1] & AFTER_WORD[data[1:]])
    cuts[2:] |= visible[:-2] & (data[1:-1] == ord("\n")) & (visible | first)[2:]
    return cuts


def _lists(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> Callable[[pa.StringArray], pa.ListArray]:
    """A function from texts to their ids, each text's followed by ``end_id``, that encodes a repeated piece once.

    Different spaced words go to the tokenizer's model as one text, already
    written in its signs for bytes; each begins at a token that begins with a
    space.  Texts that hold an added token are encoded whole, and so are all if
    the tokenizer changes texts or splits them in a way of its own.  Nothing is
    kept between calls but the vocabulary.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary, space = tokenizer.get_vocab(), byte_signs()[ord(" ")]
    begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    begins[[n for token, n in vocabulary.items() if token.startswith(space)]] = True
    way = tokenizer.pre_tokenizer
    splits = (isinstance(way, pre_tokenizers.ByteLevel) and way.use_regex and not way.add_prefix_space
              and tokenizer.normalizer is None and space in vocabulary)
    del vocabulary
    added = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    signs = np.array([ord(sign) for _, sign in sorted(byte_signs().items())], "<u2")
    words_only = Tokenizer(tokenizer.model)
    words_only.pre_tokenizer = pre_tokenizers.Split(space, "merged_with_next")

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        data, bounds = _buffers(words)
        ids = [np.zeros(0, np.int32)]
        for k in range(0, len(words), WORDS_AT_ONCE):
            text = signs[data[bounds[k]:bounds[min(k + WORDS_AT_ONCE, len(words))]]].tobytes().decode("utf-16-le")
            ids.append(np.array(words_only.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32))
        ids = np.concatenate(ids)
        return pa.ListArray.from_arrays(np.append(np.flatnonzero(begins[ids]), len(ids)).astype(np.int32), ids)

    def encode(texts: pa.StringArray) -> pa.ListArray:
        data, bounds = _buffers(texts)
        cuts = np.zeros(len(data) + 1, bool)
        for k in range(0, len(data) if splits else 0, BLOCK):  # a cut depends on its byte and the three before
            cuts[k:min(k + BLOCK, len(data))] = _cuts(data[max(k - 3, 0):k + BLOCK])[min(k, 3):]
        if splits and added:
            for k in np.flatnonzero(pc.match_substring_regex(texts, added)):
                cuts[bounds[k]:bounds[k + 1]] = False
        cuts[bounds] = True
        starts = np.flatnonzero(cuts).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        spaced = pc.match_substring_regex(pieces.dictionary, SPACED_WORD) if splits else pa.array(
            np.zeros(len(pieces.dictionary), bool))
        others = pieces.dictionary.filter(pc.invert(spaced)).to_pylist()
        known = pa.concat_arrays([
            encode_words(pieces.dictionary.filter(spaced)),
            _lists([e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)]), _lists([[end_id]])])
        place = np.empty(len(pieces.dictionary), np.int32)
        place[np.argsort(~spaced.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(place))
        ends = np.searchsorted(starts, bounds[1:])
        ids = known.take(pa.array(np.insert(place[pieces.indices.to_numpy()], ends, len(place))))
        text_ends = np.append(0, ends + np.arange(1, len(ends) + 1))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(text_ends)), ids.values)

    return encode


def _buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (and the last ends)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _encode(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partitions come in the documents' order; each is one file."""
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            bounds, first = _buffers(texts)[1], 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BYTES_AT_ONCE, "right")) - 1)
                ids = _encoder(tokenizer, end_id)(texts[first:last])
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(np.full(len(ids), file_no, np.int32)), pa.array(ends - sizes),
                     pa.array(sizes), ids], ["doc_id", "file_no", "start_in_file", "n_tokens", "ids"])
                first, start = last, int(ends[-1])
                del ids
                pa.default_memory_pool().release_unused()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes the texts of ``docs`` (doc_id long, text string) into token files at ``path``.

    ``tokenizer`` is a byte-level tokenizer file that every executor can read.
    Each document ends with ``end_id``; null and empty texts consist of just it.
    Documents are ordered by id, null ids first; rows of equal id by a hash of
    their text.
    """
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(_encode(tokenizer, end_id),
                 "doc_id long, file_no int, start_in_file long, n_tokens long, ids array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files as ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    Selecting the numbers alone reads no token.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select(
        "file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return rows.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


@pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """The checksum of a document's ids as little-endian 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes())).astype("int64")
