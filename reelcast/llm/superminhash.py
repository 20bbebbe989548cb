"""Near-duplicate documents by SuperMinHash signatures.

Every shingle draws a random permutation of the signature's places and meets
them in that order; a place keeps the earliest rank at which any shingle of the
text meets it.  The ranks of one shingle differ, so a signature varies less
than with independent hashes, and a text needs no further ranks once every
place is met.

Documents that agree in a whole band of their signature are candidates.  Each
first meets one partner per band.  What is still apart within a band is then
compared in bounded blocks, on whole sets.  Tasks reduce the links they find to
a forest by union-find before the groups are put together across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.components import components
from reelcast.llm.shingle_pairs import sets_of, similar_pairs
from reelcast.llm.storage import stored
from reelcast.llm.text_arrays import mix, shingle_sets, utf8
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

PLACES = 128
BAND_PLACES = 4  # 32 bands: of pairs at a similarity of 0.85, one in 10**10 shares none
_FRACTION_BITS = 25  # below the rank, of 7 bits
_ITEMS = 1 << 17
_BLOCK_SHINGLES = 1 << 20


def _absorb(signatures: np.ndarray, items: np.ndarray, owner: np.ndarray) -> None:
    """Lower the signatures (one row per text) by the shingles ``items`` of the texts ``owner``."""
    left = np.tile(np.arange(PLACES, dtype=np.uint8), (len(items), 1))  # places that each shingle has yet to meet
    flat, open_ = signatures.reshape(-1), np.arange(len(items))
    for rank in range(PLACES):
        draw = mix(items[open_] + np.uint64((rank + 1) * 0xA0761D6478BD642F & (1 << 64) - 1))
        pick = rank + ((draw >> np.uint64(32)) * np.uint64(PLACES - rank) >> np.uint64(32)).astype(np.int64)
        place = left[open_, pick].astype(np.int64)
        left[open_, pick] = left[open_, rank]
        value = (draw & np.uint64((1 << _FRACTION_BITS) - 1)).astype(np.uint32) | np.uint32(rank << _FRACTION_BITS)
        np.minimum.at(flat, owner[open_] * PLACES + place, value)
        met = signatures.max(axis=1) < (rank + 1) << _FRACTION_BITS  # later ranks can't lower these
        open_ = open_[~met[owner[open_]]]
        if not len(open_):
            return


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of `PLACES` values for each set of shingle hashes; equal sets have equal rows."""
    out = np.full((len(sets), PLACES), np.iinfo(np.uint32).max, np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    row = 0
    with np.errstate(over="ignore"):
        while row < len(sets):
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + _ITEMS, "right")))
            items = np.concatenate(sets[row:stop])
            owner = np.repeat(np.arange(stop - row), [len(s) for s in sets[row:stop]])
            for k in range(0, len(items), _ITEMS):
                _absorb(out[row:stop], items[k : k + _ITEMS], owner[k : k + _ITEMS])
            row = stop
    return out


def _signed(texts: DataFrame, size: int) -> DataFrame:
    """Set size, digest and band keys of every document (id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(*utf8(batch.column(1)), size))
            with np.errstate(over="ignore"):
                digests = [s.sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).tobytes() for s in sets]
                rows = signatures(sets).reshape(-1, PLACES // BAND_PLACES, BAND_PLACES).astype(np.uint64)
                keys = np.arange(rows.shape[1], dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
                for k in range(BAND_PLACES):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), bands],
                names=["id", "n", "digest", "bands"])

    return texts.mapInArrow(sign, "id long, n long, digest binary, bands array<long>")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the same groups as the links between ``a`` and ``b``: each member and its root, by union-find."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        low, high = sorted((root(x), root(y)))
        parent[high] = low
    members = np.array([x for x in parent if root(x) != x], np.int64)
    return members, np.array([root(x) for x in members.tolist()], np.int64)


def _forest(links: DataFrame) -> DataFrame:
    """Links (a, b) reduced to a forest within each batch of a task."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = spanning_links(*(c.to_numpy() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links.select("a", "b").mapInArrow(reduce, "a long, b long")


def _common(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Number of shared members of every two sets, as a matrix product over the members that occur twice."""
    items, owner = np.concatenate([*left, *right]), np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    again = items[1:] == items[:-1]
    shared = np.append(again, False) | np.append(False, again)
    items, owner = items[shared], owner[shared]
    column = np.cumsum(np.append(True, items[1:] != items[:-1])[: len(items)]) - 1
    out = np.zeros((len(left), len(right)))
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (lo, lo + width))
        held = np.zeros((len(left) + len(right), width), np.float32)
        held[owner[a:b], column[a:b] - lo] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def _links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (band, id, n, group) of different groups within a band, block against block.

    Ids are dealt over as many blocks as the band's sets need, so a task holds
    two blocks of bounded size, and returns no more than a forest of links.
    """
    sizes = members.groupBy("band").agg(F.ceil((F.sum("n") + 512 * F.count(F.lit(1))) / _BLOCK_SHINGLES).alias("blocks"))
    rows = members.join(sizes, "band").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "group")

    def compare(table: pa.Table) -> pa.Table:
        ids, group, own = (table[c].to_numpy() for c in ("id", "group", "own"))
        left, right = np.flatnonzero(own == table["i"][0].as_py()), np.flatnonzero(own == table["j"][0].as_py())
        items = table["items"].combine_chunks()
        held = [items[int(k)].values.to_numpy() for k in range(len(items))]
        n = np.array([len(s) for s in held])
        common = _common([held[k] for k in left], [held[k] for k in right])
        linked = (100 + percent) * common >= percent * (n[left][:, None] + n[right])
        x, y = np.nonzero(linked & (group[left][:, None] != group[right]))
        a, b = spanning_links(ids[left[x]], ids[right[y]])
        return pa.table({"a": a, "b": b})

    return rows.join(sets, "id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (it is this one).  Words are runs of non-blank
    characters, A-Z lower-cased.  A text of fewer words has its whole word
    sequence as its only shingle; one without words, or null, is linked with
    nothing.  Rows with equal ids give a row each and share a group if their
    texts do.  Every link is confirmed on whole sets.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signs = stored(_signed(texts, size), "signatures")
    first = Window.partitionBy("digest").orderBy("id")
    sets = stored(signs.where("n > 0").withColumn("k", F.row_number().over(first)).where("k = 1").drop("k"), "distinct-sets")

    rows = stored(sets.select("id", "n", F.explode("bands").alias("band")), "bands")
    bands = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("id") % (1 << 40)).alias("members"),
        F.bit_xor(F.xxhash64(F.lit("again"), "id")).alias("members2"), F.min(F.struct("n", "id"))["id"].alias("partner")).where("size > 1")
    # bands often have the same documents; one of them speaks for all
    bands = bands.groupBy("size", "members", "members2").agg(F.min(F.struct("band", "partner")).alias("b")).select("b.band", "b.partner")
    shared = stored(rows.join(bands, "band"), "shared-bands")

    star = shared.where("id != partner").select(F.col("partner").alias("a"), F.col("id").alias("b"))
    links = stored(_forest(similar_pairs(star, texts, size, percent)), "links-to-partners")
    known = components(links)
    members = shared.join(known, shared["id"] == known["node"], "left").select(
        "band", "id", "n", F.coalesce("component", "id").alias("group"))
    apart = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    members = stored(members.join(apart.select("band"), "band", "left_semi"), "open-bands")
    more = _links_in_blocks(members, sets_of(members.select("id").distinct(), texts, size), percent)

    found = components(links.union(stored(more, "links-in-blocks")))
    named = sets.join(found, sets["id"] == found["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    out = signs.join(named, "digest", "left")
    group = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), group.alias("component_id"), (group == F.col("id")).alias("kept"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents: five-word shingles, similarity 0.85."""
    return link_near_copies(read_table(spark, folder, "documents", "doc_id", "text"), percent=85)
