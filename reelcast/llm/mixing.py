"""Mixing sources to target weights by hierarchical token budgets.

Sources are the leaves of a tree, by default domain, language and source.  A
token budget flows from the root to the leaves in proportion to the children's
weights.  Tokens that a branch can't supply go to its siblings first, and to
the siblings of its ancestors only when the whole branch runs short.  Each
leaf then gives the first documents of a seeded order, over several epochs if
its budget exceeds its tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.storage import stored
from reelcast.llm.token_counts import ranks_path, with_token_counts
from reelcast.sources.tables import read_table

LEVELS = ("domain", "lang", "source")

# Share of each branch among its siblings; branches that are not named weigh 1.
TARGET_WEIGHTS = {
    "domain": {"crawl": 2.0, "curated": 3.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                  budget_share: float, epochs: int) -> DataFrame:
    """Token budget of every leaf: the columns of ``leaves`` (levels, ``tokens``) and ``budget``.

    A leaf can give its tokens ``epochs`` times over.  Among siblings with
    weights w and supplies c, each gets min(c, t w) with one t for all, found
    by running sums over the siblings in order of c / w.
    """
    for depth, level in enumerate(levels):
        own = [*levels[: depth + 1]]
        leaves = leaves.withColumn(f"_supply{depth}", F.sum(F.col("tokens") * float(epochs)).over(Window.partitionBy(*own)))
    leaves = leaves.withColumn("budget", F.sum("tokens").over(Window.partitionBy()) * budget_share)
    for depth, level in enumerate(levels):
        parent, own = [*levels[:depth]], [*levels[: depth + 1]]
        given = weights.get(level, {})
        weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in given.items() for x in kv]), F.col(level)), F.lit(1.0)) if given else F.lit(1.0)
        nodes = leaves.groupBy(*own).agg(F.first(f"_supply{depth}").alias("supply"), F.first("budget").alias("whole")).withColumn("weight", weight)
        order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *own)
        full = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(0, Window.unboundedFollowing)
        level_of = (F.col("whole") - F.coalesce(F.sum("supply").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
        nodes = nodes.withColumn("t", level_of)
        # once a child isn't used up, neither are those after it, and they share one t
        short = F.col("supply") <= F.col("t") * F.col("weight")
        shared = F.min(F.when(~short, F.struct(F.col("supply") / F.col("weight"), *own, "t"))).over(Window.partitionBy(*parent))
        nodes = nodes.select(*own, F.when(short, F.col("supply")).otherwise(shared["t"] * F.col("weight")).alias("budget"))
        nodes = nodes.select(*[F.col(c).alias(f"_{c}") for c in own], "budget")
        leaves = leaves.drop("budget").join(nodes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in own]).drop(*[f"_{c}" for c in own])
    return leaves.drop(*[f"_supply{d}" for d in range(len(levels))])


def mix_sources(docs: DataFrame, tokens: Column, levels: Sequence[str] = LEVELS,
                weights: Mapping[str, Mapping[str, float]] = TARGET_WEIGHTS, budget_share: float = 0.8, epochs: int = 4,
                seed: int = 0, id_col: str = "doc_id", slices: int = 1024) -> DataFrame:
    """For every document, how often the mix takes it.

    Returns ``id_col``, the ``levels``, ``tokens`` and ``copies`` (0 for a
    document left out).  ``budget_share`` is the mix's size as a share of all
    tokens.  In each epoch a leaf's documents follow a new seeded order; the
    last epoch ends with the document that reaches the budget.  Null levels
    are branches of their own; documents without tokens are left out; ids must
    be unique.
    """
    rows = stored(docs.select(F.col(id_col).alias("_id"), *levels, F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")), "mix-tokens")
    leaves = share_budgets(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), levels, weights, budget_share, epochs)
    leaves = stored(leaves.select(
        *[F.col(c).alias(f"_{c}") for c in levels], F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        "budget", F.col("tokens").alias("supply")), "mix-budgets")
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]
    placed = rows.join(leaves, same).withColumn("at", F.xxhash64(F.lit(seed), "whole", "_id"))
    # the order of a leaf is cut into slices of the hash range, so that no task orders a large leaf alone
    placed = placed.withColumn("slice", F.pmod(F.shiftright("at", 40), F.lit(slices)))
    per_slice = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("held"))
    ahead = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(*[F.col(c).alias(f"__{c}") for c in levels], F.col("slice").alias("__slice"),
                                 F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy(*levels, "slice").orderBy("at", "_id").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(
        per_slice, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in levels] + [F.col("slice") == F.col("__slice")])
    taken = F.when((F.col("before") + F.col("inside") < F.floor("rest")) & (F.col("tokens") > 0), 1).otherwise(0)
    copies = F.when(F.col("tokens") > 0, F.col("whole") + taken).otherwise(0).cast("int")
    chosen = joined.select("_id", copies.alias("copies"))
    return rows.join(chosen, "_id", "left").select(F.col("_id").alias(id_col), *levels, "tokens", F.coalesce("copies", F.lit(0)).alias("copies"))


def domain_of(source: Column) -> Column:
    """The bulk crawl is one domain; all other sources are curated."""
    return F.when(source == "src0", "crawl").otherwise("curated")


def mix_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How often the training mix takes each document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang", "source")
    counted = with_token_counts(docs, ranks_path(tokenizer_dir)).withColumn("domain", domain_of(F.col("source")))
    return mix_sources(counted, F.col("tokens"))
