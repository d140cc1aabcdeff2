"""Mixing of sources to target weights over a tree such as domain, language, source.

A token budget runs down the tree. The children of a node share its budget
by weight; a child that holds too few tokens takes all it has, and its
siblings share the rest. Only when a whole branch is short does its parent's
level make up for it. Each leaf then gives the first documents of a seeded
order, whole epochs first where it must repeat itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.llm.text import saved

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 12  # the order of a leaf is first cut into 4,096 ranges, so that no task sorts a whole leaf


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: Column, max_epochs: int) -> DataFrame:
    """``leaves`` (level columns, tokens) with ``budget``, the tokens to take from each leaf.

    ``weights`` holds per level the weight of each value; values not listed weigh 1.
    """
    capacity = F.col("tokens") * F.lit(float(max_epochs))
    out = leaves.withColumn("budget", budget.cast("double"))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[:depth + 1])
        listed = weights.get(level, {})
        weight = F.lit(1.0)
        for value, size in listed.items():
            weight = F.when(F.col(level) == value, F.lit(float(size))).otherwise(weight)
        nodes = out.groupBy(*node).agg(F.sum(capacity).alias("held"), F.first("budget").alias("total")).withColumn(
            "weight", weight)
        siblings = Window.partitionBy(*parent)
        order = siblings.orderBy(F.col("held") / F.col("weight"), level)
        before = F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("held")
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", F.col("held") * rest <= F.col("weight") * (F.col("total") - before))
        taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("held"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("held")).otherwise(
            F.col("weight") * (F.col("total") - taken) / open_weight)
        nodes = nodes.select(*(F.col(n).alias(f"_{n}") for n in node), share.alias("_budget"))
        same = F.lit(True)
        for name in node:
            same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
        out = (out.join(nodes, same).withColumn("budget", F.col("_budget"))
               .drop("_budget", *(f"_{n}" for n in node)))
    return out


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                budget_share: float, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with columns ``epoch`` (from 0) and ``n_tokens``.

    ``levels`` names the levels of the tree, top first, each with its column
    expression. The budget is ``budget_share`` of all tokens (words). A row
    comes once for each epoch that takes it. Each leaf gives documents as
    long as they fit its budget whole. Null values form branches of their
    own; null and empty texts hold no tokens and are taken whenever their
    turn comes. Rows that repeat an id share their place in the order. Other
    columns are kept as they are, whatever their names; only columns that are
    called epoch or n_tokens give way to those of the result. An empty table
    gives an empty result. ``docs`` needs text, and doc_id for a stable order.
    """
    names = [f"_level_{name}" for name in levels]
    key = F.coalesce(F.xxhash64("doc_id", F.lit(seed)), F.lit(0)) if "doc_id" in docs.columns else F.xxhash64("text")
    # The row is packed up, so that its columns can't be taken for those of the steps below.
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("epoch", "n_tokens")))
    keyed = docs.select(kept.alias("_row"), *(level.alias(name) for name, level in zip(names, levels.values())),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_tokens"),
                        key.alias("_key"))
    small = saved(keyed.select(*names, F.col("_tokens").alias("tokens"), F.col("_key").alias("key")))
    totals = saved(small.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    held = F.greatest("tokens", F.lit(1))
    leaves = saved(leaf_budgets(totals, names, {f"_level_{k}": v for k, v in weights.items()},
                                F.lit(whole * budget_share), max_epochs)
                   .withColumn("full_epochs", F.floor(F.col("budget") / held + 1e-9).cast("int"))
                   .withColumn("left", F.greatest(F.lit(0.0), F.col("budget") - F.col("full_epochs") * F.col("tokens")))
                   .select(*(F.col(n).alias(f"of{n}") for n in names), "full_epochs", "left"))
    same = F.lit(True)
    for name in names:
        same &= F.col(name).eqNullSafe(F.col(f"of{name}"))
    leaf = [f"of{n}" for n in names]
    place = F.xxhash64("key", "full_epochs")  # each epoch has an order of its own
    placed = small.join(leaves, same).select(*leaf, "full_epochs", "left", "tokens", place.alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 64 - _BUCKET_BITS))
    running = Window.partitionBy(*leaf).orderBy("range")
    ranges = (placed.groupBy(*leaf, "range").agg(F.sum("tokens").alias("tokens"), F.first("left").alias("left"))
              .withColumn("upto", F.sum("tokens").over(running)).where("upto > left")
              .groupBy(*leaf).agg(F.min(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before"))).alias("cut"))
              .select(*(F.col(n).alias(f"c{n}") for n in leaf), "cut.range", "cut.before")
              .withColumnRenamed("range", "cut_range"))
    in_range = F.col("range") == F.col("cut_range")
    for name in leaf:
        in_range &= F.col(name).eqNullSafe(F.col(f"c{name}"))
    inside = Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(ranges, in_range)
            .withColumn("fits", F.col("before") + F.sum("tokens").over(inside) <= F.col("left"))
            .groupBy(*leaf).agg(
                F.max(F.when(F.col("fits"), F.col("place"))).alias("last_fit"),
                F.first(F.shiftleft(F.col("cut_range").cast("long"), 64 - _BUCKET_BITS)).alias("range_start"))
            .select(*(F.col(n).alias(f"c{n}") for n in leaf), "range_start", "last_fit"))
    at_leaf = F.lit(True)
    for name in leaf:
        at_leaf &= F.col(name).eqNullSafe(F.col(f"c{name}"))
    cuts = leaves.join(last, at_leaf, "left").select(*leaf, "full_epochs", "range_start", "last_fit")
    own_place = F.xxhash64("_key", "full_epochs")
    partial = (own_place < F.col("range_start")) | (own_place <= F.coalesce("last_fit", F.lit(-1 << 63)))
    times = F.col("full_epochs") + F.coalesce(partial, F.lit(False)).cast("int")
    return (keyed.join(saved(cuts), same).withColumn("_times", times).where("_times > 0")
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select("_row.*", F.col("_epoch").alias("epoch"), F.col("_tokens").alias("n_tokens")))
