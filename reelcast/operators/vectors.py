"""Vector retrieval as table jobs: unit vectors, exhaustive and inverted-file top-k search.

Similarity is the inner product of unit vectors (cosine).  Search never
emits all pairs as rows: queries and items are cut into blocks of bounded
size, each (query block, item block) pair is cogrouped into
one task that multiplies the two matrices with NumPy and keeps only its local
top k per query, and a last step keeps the best k of those per query.  The
work of an exhaustive search grows with the square of the catalogue by
definition; the inverted-file search restricts each query to the lists of
its ``nprobe`` nearest centroids, and splits crowded lists into blocks the
same way, so no list and no query set becomes one unbounded task.

Scores equal to 12 decimal places count as ties and are ordered by the
neighbour id, so results do not depend on the summation order of the
matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.session import ship_package

TIE_DECIMALS = 12
DEFAULT_BLOCK_ROWS = 2048
_SCORES = 1 << 22


def l2_normalize(df: DataFrame, col: str = "vector", out_type: str = "float") -> DataFrame:
    """Scale ``col`` to unit length; an all-zero vector stays unchanged and null stays null."""
    v = F.col(col)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x))
    scaled = F.transform(v, lambda x: (x.cast("double") / norm).cast(out_type))
    same = F.transform(v, lambda x: x.cast(out_type))
    return df.withColumn(col, F.when(v.isNull(), F.lit(None)).when(norm == 0, same).otherwise(scaled))


def unit_vectors(vectors: DataFrame, id_col: str = "movie_id", col: str = "vector") -> DataFrame:
    """Non-null, non-zero vectors scaled to unit length, as doubles."""
    v = F.col(col)
    nonzero = F.exists(v, lambda x: x != 0)
    kept = vectors.where(v.isNotNull() & nonzero).select(id_col, col)
    return l2_normalize(kept, col, "double")


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(x, dtype=np.float64) for x in series])


def _positions(gone: pd.DataFrame, qids: np.ndarray, iids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that doesn't count, by row: ``gone`` holds a query's ``seen`` items."""
    if len(gone) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = []
    for ids, wanted in ((qids, np.repeat(gone["qid"].to_numpy(), gone["seen"].map(len))), (iids, np.concatenate(gone["seen"].to_list()))):
        order = np.argsort(ids)
        at = np.minimum(np.searchsorted(ids[order], wanted), len(ids) - 1)
        places.append(np.where(ids[order[at]] == wanted, order[at], -1))
    found = (places[0] >= 0) & (places[1] >= 0)
    rows, columns = places[0][found], places[1][found]
    order = np.argsort(rows)
    return rows[order], columns[order]


def _local_top_k(k: int, exclude_self: bool):
    def run(q: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": pd.Series([], dtype="int64"), "iid": pd.Series([], dtype="int64"),
                              "score": pd.Series([], dtype="float64")})
        has_seen = q["seen"].notna() if "seen" in q else np.zeros(len(q), bool)  # such rows hold seen items, not a vector
        gone, q = q[has_seen], q[~has_seen]
        if len(q) == 0 or len(items) == 0:
            return empty
        qm, im = _matrix(q["vector"]), _matrix(items["vector"])
        qids = q["qid"].to_numpy(dtype=np.int64)
        iids = items["iid"].to_numpy(dtype=np.int64)
        gone_q, gone_i = _positions(gone, qids, iids)
        out_q, out_i, out_s = [], [], []
        step = max(1, _SCORES // len(iids))  # only so many scores are held at a time
        for start in range(0, len(qids), step):
            ids = qids[start:start + step]
            scores = qm[start:start + step] @ im.T
            if exclude_self:
                scores[ids[:, None] == iids[None, :]] = -np.inf
            here = slice(*np.searchsorted(gone_q, [start, start + step]))
            scores[gone_q[here] - start, gone_i[here]] = -np.inf
            scores[~np.isfinite(scores)] = -np.inf
            take = min(k, len(iids))
            cuts = np.partition(scores, -take, axis=1)[:, -take]
            for r, cut in enumerate(cuts):
                # rounding keeps the order, so only scores close to the cut or above it can be kept
                cand = np.flatnonzero((scores[r] >= cut - 2 * 10.0 ** -TIE_DECIMALS - abs(cut) * 1e-14)
                                      if np.isfinite(cut) else np.isfinite(scores[r]))
                keyed = np.round(scores[r, cand], TIE_DECIMALS)
                sel = cand[np.lexsort((iids[cand], -keyed))[:take]]
                out_q.append(np.full(len(sel), ids[r]))
                out_i.append(iids[sel])
                out_s.append(scores[r, sel])
        if not out_q:
            return empty
        return pd.DataFrame({"qid": np.concatenate(out_q), "iid": np.concatenate(out_i),
                             "score": np.concatenate(out_s)})
    return run


def block_top_k(queries: DataFrame, items: DataFrame, k: int = 10, group_col: str | None = None,
                exclude_self: bool = True, block_rows: int = DEFAULT_BLOCK_ROWS, seen: DataFrame | None = None) -> DataFrame:
    """For each query, the ``k`` items of its group with the largest inner product.

    ``queries`` has (qid, vector[, group]) and ``items`` (iid, vector[, group]);
    without ``group_col`` every query searches all items.  A query may appear
    in several groups (its probed lists).  Items that a query has in ``seen``
    (qid, iid) are left out.  Output: qid, rank 1..k, iid, score.

    Each side is copied once for every block of the other, so blocks grow with
    the group: an eighth of it, from ``block_rows`` to 16 times that for
    queries and 32 times that for items.
    """
    ship_package(queries.sparkSession)
    g = group_col or "_grp"
    if group_col is None:
        queries = queries.withColumn(g, F.lit(0))
        items = items.withColumn(g, F.lit(0))
    queries = queries.select("qid", g, F.col("vector").alias("_qv"))
    items = items.select("iid", g, F.col("vector").alias("_iv"))
    n_items = items.groupBy(g).agg(F.count(F.lit(1)).alias("_ni"))
    n_queries = queries.groupBy(g).agg(F.count(F.lit(1)).alias("_nq"))
    # one row per group: the number of item and query blocks of the group
    def count_of(rows: str, most: int) -> F.Column:
        size = F.least(F.greatest(F.lit(block_rows), F.ceil(F.col(rows) / 8)), F.lit(most * block_rows))
        return F.ceil(F.col(rows) / size).cast("int")

    blocks = n_items.join(n_queries, g).select(g, count_of("_ni", 32).alias("_ib"), count_of("_nq", 16).alias("_qb"))
    item_blocks = (items.join(blocks, g)
                   .withColumn("_i", F.pmod(F.xxhash64("iid"), F.col("_ib")).cast("int"))
                   .withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_qb") - 1)))
                   .select(g, "_i", "_q", "iid", F.col("_iv").alias("vector")))
    query_blocks = (queries.join(blocks, g)
                    .withColumn("_q", F.pmod(F.xxhash64("qid"), F.col("_qb")).cast("int"))
                    .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_ib") - 1)))
                    .select(g, "_i", "_q", "qid", F.col("_qv").alias("vector"), F.lit(None).cast("array<bigint>").alias("seen")))
    if seen is not None:  # each pair goes only to the block that compares it
        gone = (seen.crossJoin(F.broadcast(blocks)) if group_col is None else seen.join(queries.select("qid", g).distinct(), "qid").join(blocks, g))
        gone = (gone.select(g, F.pmod(F.xxhash64("iid"), F.col("_ib")).cast("int").alias("_i"),
                            F.pmod(F.xxhash64("qid"), F.col("_qb")).cast("int").alias("_q"), "qid", "iid")
                .groupBy(g, "_i", "_q", "qid").agg(F.collect_set("iid").alias("seen")))
        query_blocks = query_blocks.unionByName(gone, allowMissingColumns=True)
    local = (query_blocks.groupBy(g, "_i", "_q")
             .cogroup(item_blocks.groupBy(g, "_i", "_q"))
             .applyInPandas(lambda q, i: _local_top_k(k, exclude_self)(q, i),
                            "qid long, iid long, score double"))
    best = Window.partitionBy("qid").orderBy(F.round("score", TIE_DECIMALS).desc(), "iid")
    return (local.repartition("qid").dropDuplicates(["qid", "iid"])  # one shuffle serves both steps
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("qid", F.col("rank").cast("int").alias("rank"), "iid", "score"))


def nearest_lists(vectors: DataFrame, centroids: np.ndarray, n: int, id_col: str = "movie_id") -> DataFrame:
    """The ``n`` centroids of largest inner product per vector, ties by the lower list id.

    The centroid matrix (lists x dimensions) travels with the task closure;
    its size is fixed by the index, not by the data.
    """
    ship_package(vectors.sparkSession)
    cmat = np.asarray(centroids, dtype=np.float64)
    n = min(n, len(cmat))

    def probe(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            sims = _matrix(pdf["vector"]) @ cmat.T
            order = np.lexsort((np.broadcast_to(np.arange(len(cmat)), sims.shape), -sims), axis=1)[:, :n]
            rows = np.repeat(np.arange(len(pdf)), n)
            lists = order.reshape(-1)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy()[rows],
                                "probe": np.tile(np.arange(1, n + 1), len(pdf)).astype("int32"),
                                "list_id": lists.astype("int32"),
                                "sim": sims[rows, lists]})

    return vectors.select(id_col, "vector").mapInPandas(
        probe, f"{id_col} long, probe int, list_id int, sim double")


def fit_centroids(unit: DataFrame, nlist: int = 100, seed: int = 42, max_iter: int = 20) -> np.ndarray:
    """Spherical k-means centres of unit vectors, scaled to unit length (lists x dimensions).

    MLlib's k-means runs distributed; only the ``nlist`` centres come back.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n = unit.count()
    k = int(min(nlist, n))
    if k <= 1:
        first = unit.select("vector").first()
        return np.asarray([first["vector"]], dtype=np.float64) if first else np.zeros((0, 0))
    feats = unit.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine").fit(feats)
    centres = np.asarray(model.clusterCenters(), dtype=np.float64)
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return centres / np.where(norms == 0, 1.0, norms)


def top_k_unseen(queries: DataFrame, items: DataFrame, seen: DataFrame, k: int, root: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact top ``k`` items per query (one row each) among those not in ``seen`` (qid, iid), written under ``root``."""
    block_top_k(queries, items, k, exclude_self=False, block_rows=block_rows, seen=seen).write.mode("errorifexists").parquet(f"{root}/top")
    return queries.sparkSession.read.parquet(f"{root}/top")
