"""Exact duplicates by an extendible-hash index kept on shared files.

Every distinct 64-bit key of a normalised text is one index entry.  A
directory of key prefixes starts as one bucket and doubles while a bucket
holds more entries than fit; entries are written bucket by bucket.  Only keys
met more than once can be copies: their documents are read again and compared
byte by byte, so texts that share a key by chance stay apart.
"""

from __future__ import annotations

from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.storage import broadcast_if_small, stored
from reelcast.sources.tables import read_table


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_directory(cells: dict[int, int], capacity: int, max_depth: int) -> dict[int, int]:
    """Bucket of every key prefix of ``max_depth`` bits, given the entries in each.

    All prefixes share one bucket at first; each bucket over ``capacity``
    splits by its next bit, down to single prefixes.
    """
    out, depth, open_cells = {}, 0, dict(cells)
    while open_cells:
        held = Counter()
        for cell, n in open_cells.items():
            held[cell >> (max_depth - depth)] += n
        for cell in list(open_cells):
            prefix = cell >> (max_depth - depth)
            if held[prefix] <= capacity or depth == max_depth:
                out[cell] = (1 << depth) | prefix  # the leading 1 tells prefixes of different lengths apart
                del open_cells[cell]
        depth += 1
    return out


def build_index(keys: DataFrame, capacity: int = 1_000_000, max_depth: int = 12) -> DataFrame:
    """Write the entries (key, copies) of a ``key`` column to shared files, one folder a bucket."""
    cell = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    entries = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("copies")), "index-entries")
    # at most 2 ** max_depth rows
    cells = {r["cell"]: r["count"] for r in entries.groupBy(cell.alias("cell")).count().collect()}
    directory = keys.sparkSession.createDataFrame(
        sorted(split_directory(cells, capacity, max_depth).items()), "cell int, bucket int")
    placed = entries.withColumn("cell", cell).join(F.broadcast(directory), "cell").drop("cell")
    return stored(placed.repartition("bucket").sortWithinPartitions("bucket", "key"), "index", partition_by="bucket")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000) -> DataFrame:
    """For every document, the copy that stays: the one of the largest id.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  Texts are equal when identical
    after lower-casing A-Z; null equals the empty text.  Other columns are
    ignored; ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
    keyed = stored(texts.select("id", F.xxhash64("norm").alias("key"), F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256")),
                   "text-keys")
    suspects = build_index(keyed.select("key"), capacity).where("copies > 1").select("key")
    copies = stored(texts.withColumn("key", F.xxhash64("norm")).join(broadcast_if_small(suspects), "key", "left_semi"), "suspected-copies")
    groups = copies.groupBy("key", "norm").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    decided = copies.join(groups.where("group_size > 1"), ["key", "norm"]).select("id", "keep_id", "group_size")
    out = keyed.join(decided, "id", "left")
    keep = F.coalesce("keep_id", "id")
    return out.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      (keep == F.col("id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The kept copy, group size and digest of every document."""
    return find_copies(read_table(spark, folder, "documents", "doc_id", "text"))


EXACT_COPIES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm FROM documents),
     g AS (SELECT norm, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY norm)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(norm) AS text_sha256 FROM t JOIN g USING (norm)"""
