"""Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

Rows are the leaves of one binary tree per group, and the groups' roots are the
leaves of a last tree.  A tree is cut into superblocks of neighbouring nodes.
Each superblock is first reduced to its top node, and the few tops are reduced
the same way, layer by layer.  Then the leaves of every superblock meet the
nodes that they need from outside it in one cogrouped task, which rebuilds the
superblock, completes the proofs and folds them.  Only digests are shuffled,
and no task holds more than one superblock.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within
from reelcast.llm.storage import stored
from reelcast.session import ship_package


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row as lowercase hex: every value as its byte length, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: Sequence[str], size: int, most: int) -> list[list[str]]:
    """All levels of a superblock in a tree of ``size`` nodes, from its nodes to its top."""
    levels = [list(nodes)]
    for _ in range(min(most, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> Iterator[str]:
    """The other node of each pair on the way up, marked ``<`` if it stands left and ``>`` if right; empty if there is none."""
    for level in levels[:-1]:
        if at % 2:
            yield "<" + level[at - 1]
        else:
            yield ">" + level[at + 1] if at + 1 < len(level) else ""
        at //= 2


def fold(node: str, path: Sequence[str]) -> str:
    """The root that a node and its siblings lead to."""
    for step in path:
        node = _digest(step[1:] + node if step[:1] == "<" else node + step[1:])
    return node


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock of (tree, at, size, node), numbered in the next layer's order."""

    def to_top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, size = rows.sort_values("at"), int(rows["size"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": rows["at"].iloc[:1] // (1 << levels),
                             "size": -(-size >> levels), "node": _levels(rows["node"], size, levels)[-1]})

    blocks = nodes.select("tree", "at", "size", "node").groupBy("tree", F.shiftright("at", levels))
    return stored(blocks.applyInPandas(to_top, "tree string, at long, size long, node string"), "subtree-tops")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """The siblings (``path``) from every superblock of ``nodes`` up to its tree's ``top``: tree, at, path, top."""
    tops = _tops(nodes, levels)
    if not tops.where("size > 1").limit(1).count():
        return tops.select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))

    def extend(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, outer = own.sort_values("at"), list(above["path"].iloc[0])
        block = _levels(own["node"], int(own["size"].iloc[0]), levels)
        return pd.DataFrame({"tree": own["tree"], "at": own["at"], "path": [[*_siblings(block, k), *outer] for k in range(len(own))],
                             "top": above["top"].iloc[0]})

    return stored(_cogrouped(tops, _climb(tops, levels), levels).applyInPandas(extend, "tree string, at long, path array<string>, top string"), "outer-nodes")


def _cogrouped(nodes: DataFrame, above: DataFrame, levels: int):
    """Nodes and, from the layer above, the row of their superblock."""
    return nodes.groupBy("tree", F.shiftright("at", levels)).cogroup(above.groupBy("tree", "at"))


def prove_rows(docs: DataFrame, fields: Sequence[Column], claimed: Sequence[Column] | None = None,
               id_col: str = "doc_id", group_col: str = "lang", levels: int = 10) -> DataFrame:
    """Root digests, and for every row a proof checked against the values that are ``claimed`` for it.

    ``fields`` are the values that a row's digest covers; without ``claimed``
    values they are checked themselves.  Groups are ordered by their text, null first;
    rows within them by id, equal ids by digest, so repeated rows are leaves of
    their own.  Every two neighbouring nodes, and a last one without a
    neighbour, become one node of the next level until one is left.  A
    superblock spans ``levels`` levels, so 1024 rows by default.

    Returns ``id_col``, ``leaf``, ``subroot`` (of the group), ``root``,
    ``proof_sha256`` (digest of all siblings on the way up), ``folded_root``
    (what the claimed values lead to) and ``verified`` (it is the root).  An
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    same = reduce(Column.__and__, [a.eqNullSafe(b) for a, b in zip(fields, claimed or fields)])
    told = F.when(same, F.lit(None)).otherwise(row_digest(*(claimed or fields)))
    leaves = stored(docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_digest(*fields).alias("node"), told.alias("claimed")), "leaves")
    leaves = rank_within(leaves, ["tree"], ["id", "node"], "at", "size").withColumn("at", F.col("at") - 1)
    leaves = stored(leaves, "numbered-leaves")
    above = _climb(leaves, levels)

    roots = rank_within(above.select("tree", "top").distinct(), [], ["tree"], "at", "size")
    roots = stored(roots.select(F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), "size", F.col("top").alias("node"),
                                F.col("tree").alias("group")), "group-roots")

    def join_groups(own: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        own, outer = own.sort_values("at"), list(over["path"].iloc[0])
        block = _levels(own["node"], int(own["size"].iloc[0]), levels)
        return pd.DataFrame({"tree": own["group"], "rest": [[*_siblings(block, k), *outer] for k in range(len(own))], "root": over["top"].iloc[0]})

    last = _cogrouped(roots, _climb(roots, levels), levels).applyInPandas(join_groups, "tree string, rest array<string>, root string")
    above = above.join(stored(last, "last-tree"), "tree").select("tree", "at", F.concat("path", "rest").alias("path"), "top", "root")

    def finish(own: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        own, outer, root = own.sort_values("at"), list(over["path"].iloc[0]), over["root"].iloc[0]
        block = _levels(own["node"], int(own["size"].iloc[0]), levels)
        paths = [[*_siblings(block, k), *outer] for k in range(len(own))]
        folded = [fold(node, path) for node, path in zip(own["claimed"].fillna(own["node"]), paths)]
        return pd.DataFrame({
            "id": own["id"], "leaf": own["node"], "subroot": over["top"].iloc[0], "root": root,
            "proof_sha256": [_digest("".join(step[1:] for step in path)) for path in paths],
            "folded_root": folded, "verified": [f == root for f in folded]})

    kind = leaves.schema["id"].dataType.simpleString()
    proven = _cogrouped(leaves, above, levels).applyInPandas(
        finish, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proven.withColumnRenamed("id", id_col)
