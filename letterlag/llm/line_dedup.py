"""Removes lines that repeat an earlier line of the corpus, up to one changed word.

Lines are compared as word sequences.  Equal lines meet on a hash.  For longer
lines, every variant with one word deleted is hashed too: lines within one word
edit share a variant.  Only the earliest line of each variant is passed on,
never pairs, so a line that a third of all documents repeat costs no more than
its copies.  Lines of which neither half occurs in another line have no
neighbour and emit no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.session import materialize, run_folder, scratch_folder

FUZZY_WORDS = 8
MARKS = 1 << 26
ORDER = ("no_id", "doc_id", "row_key", "line_no")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")


def _split(keyed: DataFrame) -> DataFrame:
    """The lines of each text as a column, so that later steps look them up instead of splitting again."""
    return keyed.select("doc_id", "row_key", F.split("text", "\n").alias("lines"))


def _likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``row_key`` is in ``wanted``, and some others, found where they lie.

    Keys share ``MARKS`` bits, so the broadcast bitmaps never exceed 8 MB.  The
    more keys there are, the more other rows pass; a join has to follow.
    """
    mark = F.pmod("row_key", F.lit(MARKS)) + 1
    place = F.bitmap_bit_position(mark)
    marks = wanted.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("part"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def _words(line: Column) -> Column:
    """What stands between spaces."""
    return F.array_remove(F.split(line, " "), "")


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the halves of a line; one of them survives any single edit.

    The other line may be one word shorter, so its halves count too.
    """
    def head(k: Column) -> Column:
        return F.xxhash64(F.lit("head"), F.slice(words, F.lit(1), k))

    def tail(k: Column) -> Column:
        return F.xxhash64(F.lit("tail"), F.slice(words, n - k + 1, k))

    half, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return F.array_distinct(F.array(head(half), head(less), tail(n - half), tail(n - 1 - less)))


def _without(words: Column, place: Column) -> Column:
    """The words but for the one at ``place`` (from 1; 0: none)."""
    return F.when(place == 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), place - 1), F.slice(words, place + 1, F.size(words))))


def _neighbours(lines: DataFrame, fuzzy_words: int, folder: str) -> DataFrame:
    """Lines (``line`` long in their order, ``words``) of ``fuzzy_words`` words that have an earlier one within one edit.

    A shorter line is only what a longer one becomes without a word, so it has no variants but itself.

    A variant's hash combines each remaining word with its new position, so one
    pass over a line's words gives all its variants, however long it is.
    """
    whole = Window.partitionBy("line")
    up_to = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    long = F.size("words") >= fuzzy_words
    words = lines.select("line", long.alias("long"), F.posexplode("words").alias("at", "word")).select(
        "line", "long", (F.col("at") + 1).alias("place"),
        F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    # Combined by exclusive or: the words before at their place, those after moved by one.
    deleted = words.select("line", "long", "place", F.bit_xor("here").over(whole).alias("full"), F.bit_xor("here").over(
        up_to).bitwiseXOR(F.col("here")).bitwiseXOR(F.bit_xor("moved").over(whole)).bitwiseXOR(
        F.bit_xor("moved").over(up_to)).alias("variant"))
    own = F.struct("place", "variant")
    uncut = F.struct(F.lit(0).alias("place"), F.col("full").alias("variant"))
    variants = materialize(deleted.select("line", F.inline(
        F.when(~F.col("long"), F.when(F.col("place") == 1, F.array(uncut)))
        .when(F.col("place") == 1, F.array(own, uncut)).otherwise(F.array(own)))), f"{folder}/variants")

    # Lines meet with the word deleted at the same place, or one of them whole.
    earliest = variants.groupBy("variant", "place").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    by_variant = earliest.groupBy("variant").agg(
        F.min(F.when(F.col("place") == 0, F.struct("first", "place"))).alias("whole"),
        F.min(F.when(F.col("place") > 0, F.struct("first", "place"))).alias("cut"),
        F.min("first").alias("low"), F.max("last").alias("high")).where("low < high").drop("low", "high")
    same = earliest.where("place > 0 AND first < last").select(
        "variant", "place", F.struct("first", "place").alias("same"))
    partner = F.when(F.col("place") == 0, F.col("cut")).otherwise(F.least("whole", "same"))
    met = (variants.join(by_variant, "variant").join(same, ["variant", "place"], "left")
           .select("line", "place", partner.alias("other")).where("other.first < line"))
    texts = lines.select(F.col("line").alias("first"), F.col("words").alias("other_words"))
    return (met.select("line", "place", F.col("other.first").alias("first"), F.col("other.place").alias("other_place"))
            .join(lines.where(long), "line").join(texts, "first")
            .where(_without(F.col("words"), F.col("place")) == _without(F.col("other_words"), F.col("other_place")))
            .select("line").distinct())


def _repeated(docs: DataFrame, fuzzy_words: int, folder: str) -> DataFrame:
    """See :func:`repeated_lines`; what it reads lies in ``folder``."""
    keyed = _keyed(docs)
    # An inner explode would split every text twice more, to filter on its line count.
    split = _split(keyed).select("doc_id", "row_key", F.posexplode_outer("lines").alias("line_no", "line"))
    words = split.where(F.trim("line") != "").select("doc_id", "row_key", "line_no", _words(F.col("line")).alias("words"))
    n = F.size("words")
    lines = materialize(words.select(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "line_no", F.xxhash64("words").alias("key"),
        (n >= fuzzy_words).alias("long"),
        F.when(n >= fuzzy_words - 1, _halves(F.col("words"), n)).alias("halves")), f"{folder}/lines")
    firsts = materialize(lines.groupBy("key").agg(
        F.min(F.struct(*ORDER, "long", "halves")).alias("first"), F.count("*").alias("copies")), f"{folder}/firsts")
    place = F.struct(*ORDER)
    exact = (lines.select("key", *ORDER).join(firsts.where("copies > 1"), "key")
             .where(place > F.struct(*(F.col(f"first.{c}") for c in ORDER))).select("row_key", "line_no"))

    halves = firsts.select("key", "first.long", F.explode("first.halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n"), F.max("long").alias("long")).where("n > 1 AND long").select("half")
    near = halves.join(shared, "half").select("key").distinct()
    # Few texts hold such lines; only these are moved.
    wanted = materialize(firsts.join(near, "key").groupBy(F.col("first.row_key").alias("row_key"))
                         .agg(F.collect_list("first.line_no").alias("wanted")), f"{folder}/wanted")
    texts = (_split(_likely_among(keyed, wanted)).join(wanted, "row_key").select(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "lines", F.explode("wanted").alias("line_no"))
        .select(*ORDER, _words(F.get("lines", "line_no")).alias("words")).dropDuplicates(ORDER))
    # Numbered in their order: one number stands for the line in each of its variants.
    numbered = materialize(texts.orderBy(*ORDER).select(
        F.monotonically_increasing_id().alias("line"), "row_key", "line_no", "words"), f"{folder}/candidates")
    fuzzy = _neighbours(numbered.select("line", "words"), fuzzy_words, folder).join(numbered, "line").select("row_key", "line_no")
    return exact.union(fuzzy).distinct()


def repeated_lines(docs: DataFrame, fuzzy_words: int = FUZZY_WORDS) -> DataFrame:
    """The lines of ``docs`` (doc_id long, text string) that repeat an earlier one.

    Returns ``row_key`` (hash of id and text) and ``line_no`` (from 0).  Lines
    are ordered by document id, then by place.  A line of at least
    ``fuzzy_words`` words also repeats an earlier one that differs by one word
    inserted, deleted or replaced, even if that one is itself removed or shorter.  Blank
    lines never repeat.  Null texts have no lines; rows repeated exactly count
    as one document.
    """
    with scratch_folder(docs.sparkSession, "line-dedup") as folder:
        return materialize(_repeated(docs, fuzzy_words, folder), run_folder(docs.sparkSession, "repeated-lines"))


def drop_repeated_lines(docs: DataFrame, fuzzy_words: int = FUZZY_WORDS) -> DataFrame:
    """Every row of ``docs`` with its repeated lines removed.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed``; see
    :func:`repeated_lines`.  A text of which nothing is left becomes empty, a
    null text stays null with no lines.
    """
    removed = repeated_lines(docs, fuzzy_words).groupBy("row_key").agg(F.collect_list("line_no").alias("removed"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return _split(_keyed(docs)).join(removed, "row_key", "left").select(
        "doc_id",
        F.array_join(F.when(F.col("removed").isNull(), F.col("lines"))
                     .otherwise(F.transform(kept, lambda i: F.get("lines", i))), "\n").alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
