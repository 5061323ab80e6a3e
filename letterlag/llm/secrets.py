"""Finds credentials in texts and tells live-looking ones from copied examples.

Candidates are values of credential assignments, access keys, long hexadecimal
strings and long opaque words.  Their hashes are counted over the corpus by
distinct owners and repositories: an example key from a manual turns up with
many owners, a live credential with one.  Values of a single owner are marked
with spans of their own, beside those of the fixed patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.session import materialize, run_folder

#: Kinds in the order in which spans at the same place are listed, with the
#: pattern's leading part, its value and the value's least length.
KINDS = {
    "assign": (r"""(?i)(?=[apst])((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)""",
               r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": ("()", "(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("()", "(?<![0-9a-f])([0-9a-f]{24,})", 24),
    "opaque": ("()", "(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{24,})", 24),
}
BASE = ("assign", "access", "hex")
LIVE = "live"
MARK, VALUE, OTHER = "", "", ""


def _pieces(text: Column, kind: str) -> Column:
    """The text cut before and after each match: the length of every piece, and each match's value.

    Matches are marked with private characters; where a text has these itself,
    they are replaced one for one, which moves nothing.
    """
    lead, value, _ = KINDS[kind]
    marked = F.regexp_replace(text, lead + value, f"{MARK}$1{VALUE}$2{MARK}")
    cut = F.transform(F.split(marked, MARK), lambda piece, i: F.struct(
        F.length(piece).alias("size"), F.when(i % 2 == 1, F.substring_index(piece, VALUE, -1)).alias("value")))
    return F.when(F.contains(marked, F.lit(MARK)), cut)


def _candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per document row: ``row``, ``doc_id``, ``owner``, ``repository`` and the pieces by kind."""
    text = F.translate(F.coalesce("text", F.lit("")), MARK + VALUE, OTHER + OTHER)
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
        owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
        *(_pieces(text, kind).alias(kind) for kind in KINDS))


def _matches(rows: DataFrame) -> DataFrame:
    """One row per match long enough: ``row``, ``kind``, ``start``, ``end``, ``value_start`` and the value's hash."""
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.select("row", "owner", "repository", F.explode(F.array(*(
        F.struct(F.lit(k).alias("kind"), F.lit(KINDS[kind][2]).alias("least"), F.col(kind).alias("pieces"))
        for k, kind in enumerate(KINDS)))).alias("found")).select(
        "row", "owner", "repository", "found.kind", "found.least", F.posexplode("found.pieces").alias("at", "piece"))
    real = F.col("piece.size") - F.when(F.col("at") % 2 == 1, 1).otherwise(0)  # without the mark before the value
    opaque = F.col("piece.value").rlike("[0-9]") & F.col("piece.value").rlike("[a-z]") & F.col("piece.value").rlike("[A-Z]")
    return (pieces.withColumn("size", real)
            .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where((F.col("at") % 2 == 1) & (F.length("piece.value") >= F.col("least")))
            .where((F.col("kind") < len(BASE)) | opaque)
            .select("row", "owner", "repository", "kind", "start", (F.col("start") + F.col("size")).alias("end"),
                    (F.col("start") + F.col("size") - F.length("piece.value")).alias("value_start"),
                    F.sha2("piece.value", 256).alias("secret")))


def ownership(matches: DataFrame) -> DataFrame:
    """By ``secret``: in how many distinct ``repositories`` and with how many ``owners`` it occurs."""
    return (matches.select("secret", "owner", "repository").distinct()
            .groupBy("secret", "owner").agg(F.count("*").alias("n"))
            .groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, (*KINDS, LIVE)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, max_repositories: int = 3) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id long, text string).

    Returns ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``,
    the hash of these spans as text; ``spans``, them and the ``live`` ones;
    ``n_live``, values that only one owner has, in at most ``max_repositories``;
    ``n_copied``, the others.  Spans read kind:start:end in code points, by start.

    Null and empty texts have no spans.  Rows repeated exactly are reported
    each, and count once for ownership; a null owner or repository counts as one.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    rows = materialize(_candidates(docs, repository, owner), f"{folder}/rows")
    matches = materialize(_matches(rows.where(" OR ".join(f"{k} IS NOT NULL" for k in KINDS))), f"{folder}/matches")
    known = matches.join(ownership(matches), "secret").withColumn(
        "live", (F.col("owners") == 1) & (F.col("repositories") <= max_repositories))

    def span(start: str, kind: Column) -> Column:
        return F.struct(F.col(start).alias("start"), kind.alias("kind"), "end")

    base = F.col("kind") < len(BASE)
    by_row = known.groupBy("row").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{kind}") for k, kind in enumerate(BASE)),
        F.collect_list(F.when(base, span("start", F.col("kind")))).alias("base"),
        F.collect_set(F.when(F.col("live"), span("value_start", F.lit(len(KINDS))))).alias("live"),
        F.count(F.when(~F.col("live"), 1)).alias("n_copied"))
    none = F.lit(0).cast("long")
    return rows.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", none).alias(f"n_{kind}") for kind in BASE),
        F.sha2(F.coalesce(_joined(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.concat("base", "live")), F.lit("")).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"),
        F.coalesce("n_copied", none).alias("n_copied"))
