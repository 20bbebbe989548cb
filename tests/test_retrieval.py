"""Vector search: inverted-file search against the exhaustive search it approximates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from reelcast.operators import vectors as vec
from reelcast.plans import retrieval


@pytest.fixture(scope="module")
def index(spark):
    folder = data_folder("sf0.01")
    unit = retrieval._unit(spark, folder)
    root, centres = retrieval.ivf_index(spark, unit)
    return folder, unit, root, centres


def _pairs(df):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r.movie_id, []).append((r.rank, r.neighbor_id, r.score))
    return {k: sorted(v) for k, v in out.items()}


def test_lists_are_argmax_of_centroids(spark, index):
    _, unit, root, centres = index
    lists = spark.read.parquet(f"{root}/lists").toPandas()
    assert len(centres) == min(100, unit.count())
    mat = np.stack(lists["vector"].map(np.asarray))
    sims = mat @ centres.T
    assert (sims.argmax(axis=1) == lists["list_id"].to_numpy()).all()
    assert np.allclose(sims.max(axis=1), lists["sim"].to_numpy())


def test_ivf_quality_against_lloyd_kmeans(spark, index):
    _, _, root, centres = index
    lists = spark.read.parquet(f"{root}/lists").toPandas()
    mat = np.stack(lists["vector"].map(np.asarray))
    # twenty Lloyd rounds from centroids drawn with seed 42, assignment by inner product
    rng = np.random.default_rng(42)
    c = mat[rng.choice(len(mat), len(centres), replace=False)]
    for _ in range(20):
        a = (mat @ c.T).argmax(axis=1)
        for j in range(len(c)):
            if (a == j).any():
                c[j] = mat[a == j].mean(axis=0)
    baseline = (mat @ c.T).max(axis=1).mean()
    assert lists["sim"].mean() >= 0.97 * baseline


def test_ivf_search_close_to_exact(spark, index):
    folder, unit, root, centres = index
    exact = _pairs(retrieval.similar_movies_exact(spark, folder))
    queries = spark.read.parquet(f"{root}/lists").select("movie_id", "vector")
    approx_df = retrieval.ivf_search_with(spark, root, centres, queries, nprobe=10)
    approx = _pairs(approx_df)
    overlaps = [len({n for _, n, _ in approx.get(m, [])} & {n for _, n, _ in v}) / len(v) for m, v in exact.items()]
    assert np.mean(overlaps) >= 0.9
    probes = vec.nearest_lists(queries, centres, 10).select("movie_id", "list_id")
    lists = spark.read.parquet(f"{root}/lists").select(F.col("movie_id").alias("neighbor_id"),
                                                        F.col("list_id").alias("nlist"))
    outside = (approx_df.join(lists, "neighbor_id")
               .join(probes.withColumnRenamed("list_id", "nlist"), ["movie_id", "nlist"], "left_anti"))
    assert outside.count() == 0


def test_probing_every_list_is_exhaustive(spark, index):
    folder, unit, root, centres = index
    queries = spark.read.parquet(f"{root}/lists").select("movie_id", "vector")
    full = _pairs(retrieval.ivf_search_with(spark, root, centres, queries, nprobe=len(centres)))
    exact = _pairs(retrieval.similar_movies_exact(spark, folder))
    assert full.keys() == exact.keys()
    for m in exact:
        assert [n for _, n, _ in full[m]] == [n for _, n, _ in exact[m]]


def test_small_blocks_give_the_same_answer(spark):
    rows = [(i, [float(np.cos(i)), float(np.sin(i)), float(i % 3)]) for i in range(1, 40)]
    unit = vec.unit_vectors(spark.createDataFrame(rows, "movie_id long, vector array<double>"))
    q = unit.select(F.col("movie_id").alias("qid"), "vector")
    i = unit.select(F.col("movie_id").alias("iid"), "vector")
    big = sorted(vec.block_top_k(q, i, 5, block_rows=1000).collect())
    small = sorted(vec.block_top_k(q, i, 5, block_rows=7).collect())
    assert [(r.qid, r.rank, r.iid) for r in big] == [(r.qid, r.rank, r.iid) for r in small]
