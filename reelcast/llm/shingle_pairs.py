"""Exact similarity of candidate pairs of documents, on their whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.storage import broadcast_if_small, stored
from reelcast.llm.text_arrays import shingle_sets, utf8


_PARTNERS = 64


def _computed_sets(ids: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    wanted = texts.join(broadcast_if_small(ids), "id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view("int64") for s in shingle_sets(*utf8(batch.column(1)), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "items"])

    return wanted.select("id", "text").mapInArrow(sets, "id long, items array<long>")


def sets_of(ids: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Sorted shingle hashes (``items``) of those texts (id, text) whose id is listed in ``ids``."""
    return stored(_computed_sets(ids, texts, size), "candidate-sets")


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose Jaccard similarity is ``percent`` % or more.

    Whole sets are large, so they go straight to where they are compared: that
    of ``b`` once for each of its pairs, that of ``a`` once for about
    ``_PARTNERS`` of them.  A text that many others are compared with should
    therefore be their ``a``.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("a")) / _PARTNERS)
    pairs = stored(pairs.distinct().withColumn("part", F.pmod(F.xxhash64("b"), parts)), "candidate-pairs")

    def sent(keys: DataFrame, items: str) -> DataFrame:
        found = _computed_sets(keys.select("id").distinct(), texts, size).withColumnRenamed("items", items)
        return found.join(broadcast_if_small(keys), "id")

    both = sent(pairs.select(F.col("a").alias("id"), "a", "part").distinct(), "x").drop("id").join(
        sent(pairs.select(F.col("b").alias("id"), "a", "part"), "y"), ["a", "part"])
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", F.col("id").alias("b"))
