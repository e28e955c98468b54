"""Mixing sources to target weights by budgets that run down a tree, such as domain, language, source.

The budget of a node is shared among its children by weight. A child that has too little text gives what it cannot
use back to its siblings; only what all siblings together cannot use goes back to the level above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.subquery import attach_row
from churnforge.llm.staging import staged, work_dir
from churnforge.llm.text import WORD_CLASS

#: Slices of the hash order in which a leaf's tokens are summed; only the slice that holds the cut is looked at by row.
SLICE_BITS = 12


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``grant``: what each node gets of ``budget`` (one value per parent) by its ``weight``, at most its ``room``.

    Nodes fill up in order of room per weight, and each full one leaves its rest to those behind it. A node of weight 0
    gets nothing."""
    nodes = nodes.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)).withColumn(
        "fills_at", F.col("room") / F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0))
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy("fills_at", "node")
    left = F.col("budget") - F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = nodes.withColumn("level", F.try_divide(F.greatest(left, F.lit(0.0)), behind))
    full = F.coalesce(F.col("level") >= F.col("fills_at"), F.lit(True))
    first_open = F.min(F.when(~full, F.struct("fills_at", "node", "level"))).over(siblings)
    return levelled.withColumn("grant", F.when(full, F.col("room")).otherwise(first_open["level"] * F.col("weight")))


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float,
                 max_epochs: int) -> DataFrame:
    """Add ``budget`` to ``supply``, which has a row per leaf with its ``tokens``. ``weights`` maps a level and a value
    to the weight among its siblings (1 where it is not listed); ``share`` is the mix as a part of all tokens."""
    leaves = supply.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    granted = leaves.agg((F.sum("tokens") * share).alias("budget"))
    for depth, level in enumerate(levels):
        listed = [F.lit(x) for value, w in weights.get(level, {}).items() for x in (value, float(w))]
        weight = F.coalesce(F.create_map(*listed)[F.col(level)], F.lit(1.0)) if listed else F.lit(1.0)
        nodes = leaves.groupBy(*levels[:depth + 1]).agg(F.sum("room").alias("room")).withColumn("weight", weight).withColumn("node", F.col(level))
        nodes = nodes.join(granted, levels[:depth]) if depth else attach_row(nodes, granted)
        granted = share_budget(nodes, levels[:depth]).select(*levels[:depth + 1], F.col("grant").alias("budget"))
    return supply.join(granted, levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 0.5,
                max_epochs: int = 4, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose documents so that the tokens of every branch follow its weight.

    Returns the chosen rows of ``docs`` with ``mix_epoch`` (from 0), a row for each time a document is used; an input
    column of that name is replaced. ``levels`` names the tree from the root down and gives each level as a column;
    null values form the branch ``""``. Tokens are words between white space.

    Each leaf is read in a seeded random order, another one in each epoch, and takes the documents that start within
    its budget, so it exceeds the budget by less than one document. A leaf is used ``max_epochs`` times at most. Rows
    repeated with id and text share one place in the order and are chosen together. Documents without words use no
    budget; they are chosen where they stand before the end of it.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    pick = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    place = F.xxhash64("epoch", "pick")
    piece = F.shiftrightunsigned(place, 64 - SLICE_BITS)
    # Unsigned order of the slices, signed order inside one: both are fixed orders of the hash.
    folder = work_dir(docs.sparkSession, "mixing")
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_CLASS + "+")), F.lit(0)).cast("long")
    slim = staged(docs.select(*leaf, pick.alias("pick"), tokens.alias("tokens")), f"{folder}/tokens")

    supply = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    named = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    spent = F.col("budget") - F.col("epoch") * F.col("tokens")
    epochs = (leaf_budgets(supply, names, named, share, max_epochs)
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))).where(spent > 0)
              .select(*names, "epoch", spent.alias("budget"), (spent >= F.col("tokens")).alias("whole")))
    epochs = staged(epochs, f"{folder}/epochs")

    by_leaf = Window.partitionBy(*names, "epoch")
    partly = slim.join(epochs.where(~F.col("whole")), names).withColumn("place", place).withColumn("slice", piece)
    sums = partly.groupBy(*names, "epoch", "slice", "budget").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(by_leaf.orderBy("slice")) - F.col("tokens")
    cut_slice = sums.withColumn("before", before).where("before < budget").groupBy(*names, "epoch").agg(
        F.max(F.struct("slice", "before")).alias("cut")).select(*names, "epoch", "cut.*")
    ahead = F.sum("tokens").over(by_leaf.orderBy("place")) - F.sum("tokens").over(Window.partitionBy(*names, "epoch", "place"))
    last = partly.join(cut_slice, [*names, "epoch", "slice"]).withColumn("ahead", F.col("before") + ahead).where(
        "ahead < budget").groupBy(*names, "epoch", "slice").agg(F.max("place").alias("last_place"))
    cuts = staged(epochs.join(last, [*names, "epoch"], "left").where("whole OR slice IS NOT NULL").groupBy(*names).agg(
        F.collect_list(F.struct("epoch", "whole", "slice", "last_place")).alias("cuts")), f"{folder}/cuts")

    kept = [c for c in docs.columns if c.lower() != "mix_epoch"]
    rows = docs.select(F.struct(*kept).alias("row"), *leaf, pick.alias("pick"))
    used = rows.join(cuts, names).select("row", "pick", F.explode("cuts").alias("cut")).select("row", "pick", "cut.*")
    inside = F.col("whole") | (piece < F.col("slice")) | ((piece == F.col("slice")) & (place <= F.col("last_place")))
    return used.where(inside).select(*[F.col("row")[c].alias(c) for c in kept], F.col("epoch").alias("mix_epoch"))
