"""Readers for uploaded stay-number lists: plain text, CSV and workbooks.

Each reader takes a folder (or glob) of uploaded files and returns one row
per kept line: ``source_file``, 1-based ``line_no`` and ``stay_no``.

* Text: one number per line; lines are trimmed of white space including CR;
  blank lines and lines that are not all ASCII digits are skipped; 0 is kept.
* CSV and workbooks: the stay column is the first header equal, ignoring
  case, to one of the known stay headers; a file without one yields no rows
  and is reported by :func:`unusable_lists`.  Values are trimmed and kept
  when all digits; repeats are kept.

Text and CSV files are read by Spark's line reader, so a large file is split
across tasks; line numbers come from per-split line counts.  CSV files with
quoted line feeds and workbooks, which are zip archives, are decoded file by
file with the standard library; such a file must fit a task's memory.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.functions.identifiers import digits_id
from letterlag.operators.sizing import bounded_broadcast

# Upper bound on file splits for broadcasting their line counts.
MAX_SPLITS = 1_000_000

# Headers recognised as the stay-number column, compared ignoring case.
STAY_HEADERS = ("num_venue", "num_séjour", "numéro_séjour", "numéro de séjour", "numero_sejour",
                "numero sejour", "sejour", "séjour", "venue")

# A quoted CSV value that begins and ends on its line and holds no quote.
CLOSED_VALUE = r'(^|,)"[^"]*"(?=,|\r?$)'

# Rows of a file that are handed to Spark at once.
ROWS_AT_ONCE = 10_000


def _numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every file with their 1-based line number within the file.

    The line reader splits only on LF, so a CR stays in the value and is
    trimmed later.  A large file is read as several splits in parallel; each
    line's number is its position within its split plus the line count of
    the file's earlier splits, from a per-split count (one row per split),
    so no file is gathered into one task.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .withColumn("source_file", F.input_file_name())
             .withColumn("_block", F.input_file_block_start())
             .withColumn("_seq", F.monotonically_increasing_id()))
    # Ids are consecutive within a task, and a split is read by one task.
    splits = lines.groupBy("source_file", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file split; joining by broadcast keeps each split's lines
    # where they are instead of sending them all to one task under one key.
    splits = bounded_broadcast(splits, MAX_SPLITS)
    return (lines.join(splits, ["source_file", "_block"])
            .withColumn("line_no", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int"))
            .drop("_block", "_seq", "_first", "_n", "_before"))


def read_stay_ids_text(spark: SparkSession, path: str) -> DataFrame:
    lines = _numbered_lines(spark, path)
    return (lines.select("source_file", "line_no", digits_id("value").alias("stay_no"))
            .where(F.col("stay_no").isNotNull()))


def _decode_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for path, content in zip(batch["source_file"], batch["content"]):
            text = bytes(content).decode("utf-8-sig", "replace")
            # A carriage return on its own is a stray character, not the end of a line.
            rows = csv.reader(io.StringIO(re.sub(r"\r(?!\n)", " ", text), newline=""))
            for some in batched(enumerate(rows, start=1), ROWS_AT_ONCE):
                yield pd.DataFrame([(path, line_no, fields) for line_no, fields in some],
                                   columns=["source_file", "line_no", "fields"])


def _decode_csv_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines that are one record each."""
    csv.field_size_limit(1 << 30)
    for batch in batches:
        lines = [bytes(line).decode("utf-8-sig", "replace").removesuffix("\r").replace("\r", " ")
                 for line in batch["value"]]
        yield pd.DataFrame({"source_file": batch["source_file"], "line_no": batch["line_no"],
                            "fields": pd.Series(list(csv.reader(lines)), batch.index, object)})


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every CSV file as an array of text fields, numbered from 1.

    A first pass finds the files in which some quote is not closed on its line
    or stands within a value.  Those are read whole, all others line by line.
    """
    schema = "source_file string, line_no int, fields array<string>"
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select(
        "path", F.input_file_name().alias("source_file"))
    open_quotes = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(path).select(
        F.input_file_name().alias("source_file"), "value").where(
        F.regexp_replace("value", CLOSED_VALUE, "$1").contains('"')).select("source_file").distinct()
    # File names only, which Spark's driver lists for every scan anyway.
    names: dict[bool, list[str]] = {True: [], False: []}
    for file in listed.join(open_quotes.withColumn("whole", F.lit(True)), "source_file", "left").toLocalIterator():
        names[bool(file.whole)].append(re.sub(r"([\\{}\[\]*?])", r"\\\1", file.path))
    rows = spark.createDataFrame([], schema)
    if names[True]:
        rows = rows.unionByName(spark.read.format("binaryFile").load(names[True]).select(
            F.input_file_name().alias("source_file"), "content").mapInPandas(_decode_csv, schema))
    if names[False]:
        rows = rows.unionByName(_numbered_lines(spark, names[False]).select(
            "source_file", "line_no", F.col("value").cast("binary").alias("value")).mapInPandas(_decode_csv_lines, schema))
    return rows


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the first sheet of an .xlsx workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS)
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = None if v is None else v.text
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            # Without a reference, a cell or row follows the one before.
            cells[_column_index(c.get("r")) if c.get("r") else max(cells, default=-1) + 1] = text
        width = max(cells) + 1 if cells else 0
        number = int(row.get("r") or (rows[-1][0] + 1 if rows else 1))
        rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


def _decode_workbooks(batches):
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            for line_no, fields in workbook_rows(bytes(content)):
                out.append((path, line_no, fields))
        yield pd.DataFrame(out, columns=["source_file", "line_no", "fields"])


def read_xlsx_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the first sheet of every workbook, as arrays of cell texts."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("path", "content").mapInPandas(
        _decode_workbooks, "source_file string, line_no int, fields array<string>")


def _stay_column(rows: DataFrame, column: str | None = None, lone_column: bool = False) -> DataFrame:
    """Per file, the 1-based index of its stay column and how it was found,
    from its first line; both null if there is none."""
    known = [h.lower() for h in STAY_HEADERS]

    def first(matches: Callable[[Column], Column]) -> Column:
        places = F.transform("fields", lambda f, i: F.when(matches(f), i + 1))
        return F.try_element_at(F.filter(places, lambda i: i.isNotNull()), F.lit(1))

    found = [("name", first(lambda f: F.lower(f).isin(*known)))]
    if lone_column:
        found.append(("only", F.when(F.size("fields") == 1, 1)))
    if column is not None:
        found.append(("caller", first(lambda f: f == column)))
    return rows.where(F.col("line_no") == 1).select(
        "source_file", F.coalesce(*[place for _, place in found]).alias("stay_column"),
        F.coalesce(*[F.when(place.isNotNull(), how) for how, place in found]).alias("chosen_by"))


def stay_ids_from_rows(rows: DataFrame, column: str | None = None, lone_column: bool = False) -> DataFrame:
    """Stay numbers of each file's stay column, with ``chosen_by``.

    The column is the first with a known header (``name``); with
    ``lone_column``, else the file's only one (``only``); else the one headed
    exactly ``column`` (``caller``).  ``line_no`` counts data lines from 1,
    the header excluded.
    """
    columns = _stay_column(rows, column, lone_column).where(F.col("stay_column").isNotNull())
    data = rows.where(F.col("line_no") > 1).join(columns, "source_file")
    value = F.try_element_at(F.col("fields"), F.col("stay_column"))
    return (data.select("source_file", (F.col("line_no") - 1).alias("line_no"),
                        digits_id(value).alias("stay_no"), "chosen_by")
            .where(F.col("stay_no").isNotNull()))


def unusable_lists(rows: DataFrame, column: str | None = None, lone_column: bool = False) -> DataFrame:
    """Files in which :func:`stay_ids_from_rows` finds no stay column."""
    return _stay_column(rows, column, lone_column).where(F.col("stay_column").isNull()).select("source_file")


def import_stay_lists(spark: SparkSession, path: str, column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stay numbers of all text, CSV and workbook lists in a folder, and the
    lists without a usable column.  Text lists have ``chosen_by`` = ``text``."""
    rows = read_csv_rows(spark, path).unionByName(read_xlsx_rows(spark, path))
    text = read_stay_ids_text(spark, f"{path.rstrip('/')}/*.txt").withColumn("chosen_by", F.lit("text"))
    return (text.unionByName(stay_ids_from_rows(rows, column, lone_column=True)),
            unusable_lists(rows, column, lone_column=True))


def read_stay_ids_csv(spark: SparkSession, path: str) -> DataFrame:
    return stay_ids_from_rows(read_csv_rows(spark, path)).drop("chosen_by")


def read_stay_ids_xlsx(spark: SparkSession, path: str) -> DataFrame:
    return stay_ids_from_rows(read_xlsx_rows(spark, path)).drop("chosen_by")
