"""Exact row numbering inside groups that stays balanced under skew.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task;
one user or one movie may hold a third of all rows, so that task would hold a
third of the data.  ``rank_within`` instead range-partitions on the group
*and* the order keys, so a hot group is spread over many partitions, numbers
rows inside each partition, and adds per-(partition, group) offsets taken
from a small aggregate.  The partitioned rows are written once to the
checkpoint folder: the aggregate and the numbered rows then read the same
partitions, whatever the optimizer does and whichever executors are lost.  Without group columns the aggregate has at most one
row per partition and is broadcast; with group columns it has about one row
per group, and the join is left to adaptive execution (broadcast when its
measured size is small, a shuffle join otherwise).

The order keys must be a total order within each group, so that numbering is
repeatable when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.session import scratch_path, shuffle_partitions

_ID = "_rk_id"
_PART = "_rk_part"
_FIRST = "_rk_first"
_N = "_rk_n"
_OFF = "_rk_off"
_TOT = "_rk_tot"
_BPART = "_rk_bpart"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                rank_col: str = "rank", count_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n by ``order_cols`` within each ``group_cols`` group.

    ``count_col``, when given, receives the group size n.  Null group keys
    form their own group.
    """
    group_cols = list(group_cols)
    parts = partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(c) for c in group_cols] + [_col(o) for o in order_cols]
    tagged = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_ID, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftrightunsigned(F.col(_ID), 33)))
    path = scratch_path(df.sparkSession, "ranked-partitions")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)

    renamed = [f"_rk_g{i}" for i in range(len(group_cols))]
    blocks = (tagged.groupBy(_PART, *[F.col(c).alias(r) for c, r in zip(group_cols, renamed)])
              .agg(F.min(_ID).alias(_FIRST), F.count(F.lit(1)).alias(_N)))
    by_group = Window.partitionBy(*renamed) if renamed else Window.partitionBy()
    before = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col(_PART).alias(_BPART), *renamed, _FIRST,
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF),
        F.sum(_N).over(by_group).alias(_TOT))

    cond = [tagged[_PART] == blocks[_BPART]] + [
        tagged[c].eqNullSafe(blocks[r]) for c, r in zip(group_cols, renamed)]
    # without groups the block table has one row per partition, so its size
    # is bounded by the partition count and it is broadcast
    right = blocks if group_cols else F.broadcast(blocks)
    joined = tagged.join(right, cond).drop(_BPART, *renamed)

    out = joined.withColumn(rank_col, (F.col(_OFF) + F.col(_ID) - F.col(_FIRST) + 1).cast("long"))
    if count_col:
        out = out.withColumn(count_col, F.col(_TOT).cast("long"))
    return out.drop(_ID, _PART, _FIRST, _OFF, _TOT)


def dense_index(df: DataFrame, col: str, index_col: str, start: int = 0) -> DataFrame:
    """Map each distinct value of ``col`` to ``start``.. in ascending value order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = rank_within(distinct, [], [col], rank_col=index_col)
    return ranked.withColumn(index_col, (F.col(index_col) - 1 + start).cast("int"))
