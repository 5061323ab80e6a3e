"""Selects documents so that domains, languages and sources get target shares of a token budget.

Weights describe a tree.  The budget is shared out from the root: each node
gets its weight's share, but no more than its documents can supply in the
allowed number of epochs.  What a node can't use goes to its siblings by
weight; only what all of them can't use goes back to the level above.  Every
leaf then supplies whole epochs and, from the next one, the first documents in
an order seeded by epoch until its tokens are reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from letterlag.session import materialize, run_folder

BIN_DOCS = 1000


def word_count(text: Column) -> Column:
    """Words between white space, the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Adds ``budget`` per node from its parent's ``given``, by weight up to ``capacity``.

    Siblings fill up in the order of capacity by weight.  A node is full if the
    budget lasts when all still open ones have grown to its level.
    """
    siblings = Window.partitionBy(*parents)
    earlier = siblings.orderBy("level", "node").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    nodes = nodes.withColumn("level", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
    filled = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("capacity"))).over(earlier), zero)
    still = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), zero)
    nodes = nodes.withColumn("full", F.coalesce(filled + F.col("level") * still <= F.col("given"), F.lit(False)))
    left = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), zero)
    open_weight = F.coalesce(F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings), zero)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.coalesce(F.col("weight") * F.greatest(left, zero) / F.nullif(open_weight, zero), zero))).drop("level", "full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: Column, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns and ``available`` tokens) with ``budget``, the tokens each supplies."""
    out = leaves.withColumn("capacity", F.col("available").cast("double") * max_epochs)
    given = out.agg(budget.cast("double").alias("given"))
    for depth, level in enumerate(levels):
        path, parents = list(levels[:depth + 1]), list(levels[:depth])
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        nodes = out.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumns({"weight": weight, "node": F.col(level)})
        nodes = nodes.join(given, parents) if parents else nodes.crossJoin(given)
        given = _share(nodes, parents).select(*path, F.col("budget").alias("given"))
    return out.join(given.withColumnRenamed("given", "budget"), list(levels)).drop("capacity")


class Mixture:
    """What each leaf supplies, fitted on ``docs`` (doc_id, text and the ``levels`` columns).

    ``weights`` has the weight of level values among their siblings (1 where
    none is given), ``share`` the budget as a part of all tokens.  A missing
    level value counts as the empty string.  Documents without tokens are never
    selected.  Rows repeated exactly are selected together.
    """

    def __init__(self, docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 share: float, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None):
        self.levels, self.seed = list(levels), seed
        self.tokens = word_count(F.col("text")) if tokens is None else tokens
        folder = run_folder(docs.sparkSession, "mixture")
        self.rows = materialize(docs.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("_row"), self._leaf().alias("_leaf"),
            *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in self.levels),
            self.tokens.alias("tokens")).where("tokens > 0"), f"{folder}/rows")
        leaves = self.rows.groupBy("_leaf", *self.levels).agg(
            F.sum("tokens").alias("available"), F.count("*").alias("docs"))
        plan = materialize(
            leaf_budgets(leaves, self.levels, weights, F.sum("available") * share, max_epochs)
            .withColumn("_epochs", F.floor(F.col("budget") / F.col("available")))
            .withColumn("rest", F.col("budget") - F.col("_epochs") * F.col("available")), f"{folder}/leaves")
        #: By leaf: whole epochs, and the last place used of the next one.
        self.plan = materialize(plan.select("_leaf", "_epochs").join(self._cuts(plan), "_leaf", "left"), f"{folder}/plan")

    def _leaf(self) -> Column:
        return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in self.levels))

    def _place(self) -> Column:
        """A document's place in the leaf's partly used epoch, from 0 to 1."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "_epochs", "_row"), 11) / F.lit(float(1 << 53))

    def _used(self) -> Column:
        """How often a document is used."""
        return (F.col("_epochs") + F.coalesce(self._place() <= F.col("_cut"), F.lit(False)).cast("int")).cast("int")

    def _cuts(self, plan: DataFrame) -> DataFrame:
        """By leaf: the last place that the rest of its budget reaches, with at least half of that document.

        Places are summed up in bins first; only the bin in which the budget
        ends is looked at document by document.
        """
        placed = self.rows.join(plan.select("_leaf", "_epochs", "rest", "docs").where("rest > 0"), "_leaf").select(
            "_leaf", "rest", "tokens", self._place().alias("place"),
            F.ceil(F.col("docs") / BIN_DOCS).alias("bins")).withColumn("bin", F.floor(F.col("place") * F.col("bins")))
        before = Window.partitionBy("_leaf").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        ends = (placed.groupBy("_leaf", "rest", "bin").agg(F.sum("tokens").alias("sum"))
                .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
                .where("before < rest AND rest <= before + sum").select("_leaf", "bin", "before"))
        within = Window.partitionBy("_leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return (placed.join(ends, ["_leaf", "bin"])
                .withColumn("up_to", F.col("before") + F.sum("tokens").over(within))
                .withColumn("fits", F.col("up_to") - F.col("tokens") / 2 <= F.col("rest"))
                .groupBy("_leaf").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))),
                                                F.max(F.col("bin") / F.col("bins"))).alias("_cut")))

    def selected(self) -> DataFrame:
        """One row per document and epoch in which it is used: ``doc_id``, the levels, ``tokens``, ``epoch``."""
        return (self.rows.join(self.plan, "_leaf").withColumn("used", self._used()).where("used > 0")
                .select("doc_id", *self.levels, "tokens",
                        F.explode(F.sequence(F.lit(0), F.col("used") - 1)).alias("epoch")))

    def keep_selected(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` used at least once, once each, with their own columns."""
        keyed = docs.select(F.struct("*").alias("doc"), self._leaf().alias("_leaf"),
                            F.xxhash64("doc_id", "text").alias("_row"), self.tokens.alias("tokens"))
        return keyed.join(self.plan, "_leaf").where((self._used() > 0) & (F.col("tokens") > 0)).select("doc.*")
