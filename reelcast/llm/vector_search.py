"""Exact top-k inner-product search over a pivot-distance index.

Vectors get one more component that makes them equally long; the largest inner
product then belongs to the nearest vector.  The index keeps vectors in order
of their nearest pivot and the distance to it, cut into blocks (annuli) on
shared files.  A query reads blocks in order of the least distance that the
triangle inequality allows, and stops when no block can hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.storage import new_file, open_folder, stored
from reelcast.session import scratch_path, ship_package, shuffle_partitions
from reelcast.sources.tables import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 512


@dataclass(frozen=True)
class PivotIndex:
    """An index on shared files: ``placed`` has id, vector, pivot and distance of every row."""

    placed: DataFrame
    blocks_folder: str
    directory_folder: str
    pivots: np.ndarray
    length2: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, shorter vectors filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(x: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors with last component ``lift`` to all pivots."""
    full = np.hstack([x.astype(np.float64), lift[:, None]])
    square = (full**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def build_index(vectors: DataFrame, pivots: int = 48, sample_rows: int = 4096) -> PivotIndex:
    """Index a table of ``id`` and integer ``vector`` (array of long).

    Pivots are cluster centres of the ``sample_rows`` vectors of least id
    hash; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = stored(vectors.select("id", "vector"), "vectors")
    norm2 = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, length2 = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(norm2), F.lit(0.0))).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()["vector"].combine_chunks()
    x = _matrix(sample, width).astype(np.float64)
    x = np.hstack([x, np.sqrt(np.maximum(length2 - (x**2).sum(axis=1), 0))[:, None]])
    centres = np.unique(x, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:pivots]]
    for _ in range(8 if len(centres) else 0):
        nearest = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        centres = np.array([x[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            far = _distances(x, np.sqrt(np.maximum(length2 - (x.astype(np.float64) ** 2).sum(axis=1), 0)), centres)
            nearest = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(far[np.arange(len(x)), nearest])],
                names=["id", "vector", "pivot", "distance"])

    placed = stored(vectors.mapInArrow(place, "id long, vector array<long>, pivot int, distance double"), "placed-vectors")
    folder = scratch_path(spark, "annuli")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for batch in batches:
            if stream is None:
                stream, name = new_file(folder)
            pivot = batch.column(2).to_numpy()
            cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(batch), BLOCK_ROWS), [len(batch)]]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids, x = batch.column(0).to_numpy()[a:b], _matrix(batch.column(1)[a:b], width)
                order, far = np.argsort(ids), batch.column(3).to_numpy()[a:b]
                row = [name, stream.tell(), int(b - a), int(pivot[a]), float(far.min()), float(far.max())]
                stream.write(ids[order].tobytes() + x[order].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["file", "at", "rows", "pivot", "least", "most"])
        if stream is not None:
            stream.close()

    ordered = placed.repartitionByRange(shuffle_partitions(spark), "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    blocks = ordered.mapInArrow(write, "file string, at long, rows long, pivot long, least double, most double")
    directory = scratch_path(spark, "annuli-directory")
    blocks.write.parquet(directory)
    return PivotIndex(placed, folder, directory, centres, float(length2))


def _merge(best: tuple[np.ndarray, ...], bar: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray,
           own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Best ``k`` of each query after a block whose ``ids`` ascend.

    ``best`` holds query row, score and id; ``bar`` the least score that can
    still enter for each of the query ``rows``.
    """
    if scores.shape[1] > k + 1:  # one more than k, as the query itself may be among them
        bar = np.maximum(bar, np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype(np.int64))
    above, level = scores > bar[:, None], scores == bar[:, None]
    level &= np.cumsum(level, axis=1) <= k + 1
    q, c = np.nonzero(above | level)
    other = ids[c] != own[rows[q]]
    q, c = q[other], c[other]
    row, score, found = (np.concatenate(x) for x in zip(best, (rows[q], scores[q, c].astype(np.int64), ids[c])))
    order = np.lexsort((found, -score, row))
    row, score, found = row[order], score[order], found[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], score[first], found[first]


def search(index: PivotIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, other than the query itself.

    ``queries`` has rows of ``index.placed``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go to the smaller id.
    """
    blocks_folder, directory_folder, pivots, length2 = index.blocks_folder, index.directory_folder, index.pivots, index.length2
    width = max(pivots.shape[1] - 1, 0) if pivots.ndim == 2 else 0

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(blocks_folder)
        directory = None
        for batch in (b[a : a + QUERY_ROWS] for b in batches for a in range(0, len(b), QUERY_ROWS)):
            if directory is None:
                place, where = open_folder(directory_folder)
                directory = ds.dataset(where, filesystem=place, format="parquet").to_table().to_pandas()
            own, x = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            norm2 = (x.astype(np.float64) ** 2).sum(axis=1)
            far = _distances(x, np.zeros(len(x)), pivots)[:, directory["pivot"]]
            gap = np.maximum(np.maximum(far - directory["most"].to_numpy(), directory["least"].to_numpy() - far), 0)
            # the largest inner product that each block can hold, with room for rounding
            reach = (norm2[:, None] + length2 - gap**2) / 2 + 1e-6 * (1 + norm2[:, None] + length2)
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
            bar = np.full(len(x), np.iinfo(np.int64).min)
            order = np.argsort(-reach.max(axis=0), kind="stable")
            for b in order:
                rows = np.flatnonzero(reach[:, b] >= bar)
                if not len(rows):
                    continue
                block = directory.iloc[b]
                with system.open_input_file(f"{path}/{block['file']}") as stream:
                    raw = np.frombuffer(stream.read_at(int(block["rows"]) * 8 * (width + 1), int(block["at"])), np.int64)
                ids, vectors = raw[: block["rows"]], raw[block["rows"] :].reshape(-1, width)
                most = float(np.abs(x).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(width, 1)
                kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64  # sums stay exact
                best = _merge(best, bar[rows], x[rows].astype(kind) @ vectors.T.astype(kind), ids, rows, own, k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(x)) >= k)
                bar[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
            rank = np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[best[0]]), pa.array(rank.astype(np.int32)), pa.array(best[2]), pa.array(best[1])],
                names=["query_id", "rank", "vec_id", "score"])

    near = queries.select("id", "vector", "pivot", "distance").repartitionByRange(shuffle_partitions(queries.sparkSession), "pivot", "distance", "id")
    return near.mapInArrow(find, "query_id long, rank int, vec_id long, score long")


def similar_embeddings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most similar vectors to every twentieth one, by integer inner product of components scaled by 64.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    rows = read_table(spark, folder, "embeddings", "vec_id", "embedding").where("embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = rows.where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    index = build_index(vectors)
    return search(index, index.placed.where(F.col("id") % 20 == 0), k)
