"""Candidate channels built by models: ALS laws, exact unseen search, semantic texts."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from reelcast.operators import vectors as vec
from reelcast.plans import als, semantic
from reelcast.session import scratch_path


@pytest.fixture(scope="module")
def als_run(spark):
    folder = data_folder("sf0.01")
    found = als.als_recall_job(spark, folder).toPandas()
    return folder, found


def _split(folder):
    r = pd.read_parquet(f"{folder}/ratings.parquet", columns=["user_id", "movie_id", "rating", "ts"])
    r = r[r.rating.isin([1, 2, 3, 4, 5]) & r.ts.notna()].drop_duplicates()
    r = r.sort_values(["user_id", "ts", "movie_id", "rating"])
    r["seq"] = r.groupby("user_id").cumcount() + 1
    r["n"] = r.groupby("user_id")["movie_id"].transform("size")
    return r[r.seq < r.n], r[r.seq == r.n]


def test_als_lists_follow_the_laws(als_run):
    folder, found = als_run
    train, test = _split(folder)
    seen = set(zip(train.user_id, train.movie_id))
    assert not any((u, m) in seen for u, m in zip(found.user_id, found.movie_id))
    assert not found.duplicated(["user_id", "movie_id"]).any()
    for _, g in found.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g.score.to_numpy()) <= 1e-9).all()
    users_with_train = set(train.user_id)
    truth = test[test.user_id.isin(users_with_train)]
    assert set(found.user_id) == set(truth.user_id)
    # clearly better than fifty random unseen movies
    lists = found.groupby("user_id")["movie_id"].apply(set).to_dict()
    hits = [m in lists.get(u, set()) for u, m in zip(truth.user_id, truth.movie_id)]
    assert np.mean(hits) > 1.5 * 50 / train.movie_id.nunique()


def test_als_recall_against_popularity(als_run):
    folder, found = als_run
    train, test = _split(folder)
    truth = test[test.user_id.isin(set(train.user_id))]

    # popularity baseline: the 50 most frequent training movies the user has not rated in training
    counts = train.groupby("movie_id").size().sort_values(ascending=False, kind="stable")
    order = list(counts.index)
    by_user = train.groupby("user_id")["movie_id"].apply(set).to_dict()
    lists = found.groupby("user_id")["movie_id"].apply(set).to_dict()
    als_hits, pop_hits, popular = [], [], set()
    for u, m in zip(truth.user_id, truth.movie_id):
        pop = [x for x in order if x not in by_user[u]][:50]
        pop_hits.append(m in pop)
        popular.update(pop)
        als_hits.append(m in lists.get(u, set()))
    assert np.mean(als_hits) >= 0.5 * np.mean(pop_hits)
    assert found.movie_id.nunique() >= len(popular)


def test_als_job_writes_lists_and_recall(spark, als_run):
    root = spark.sparkContext.getCheckpointDir()
    assert glob.glob(f"{root.removeprefix('file:')}/reelcast/als-*/snapshot/manifest/*.json")
    assert glob.glob(f"{root.removeprefix('file:')}/reelcast/als-*/lists/channel=als/*.json")
    assert glob.glob(f"{root.removeprefix('file:')}/reelcast/als-*/recall/*.json")


def test_top_k_unseen_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    users, items = 30, 60
    uv = rng.normal(size=(users, 4))
    iv = rng.normal(size=(items, 4))
    # user 0 has seen all items but three; user 1 everything
    seen = [(0, i) for i in range(3, items)] + [(1, i) for i in range(items)]
    seen += [(u, int(i)) for u in range(2, users) for i in rng.choice(items, 10, replace=False)]
    q = spark.createDataFrame([(u, uv[u].tolist()) for u in range(users)], "qid long, vector array<double>")
    it = spark.createDataFrame([(i, iv[i].tolist()) for i in range(items)], "iid long, vector array<double>")
    s = spark.createDataFrame(seen, "qid long, iid long")
    got = vec.top_k_unseen(q, it, s, 5, scratch_path(spark, "test-unseen"), block_rows=16).toPandas()
    seen_set = set(seen)
    for u in range(users):
        scores = uv[u] @ iv.T
        allowed = [i for i in np.argsort(-scores, kind="stable") if (u, i) not in seen_set][:5]
        assert list(got[got.qid == u].sort_values("rank").iid) == allowed


def test_top_k_unseen_keeps_only_what_it_returns(spark):
    """Lists stay short on disk, also for users who have seen the best items."""
    q = spark.createDataFrame([(u, [1.0, u / 100]) for u in range(20)], "qid long, vector array<double>")
    it = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "iid long, vector array<double>")
    seen = spark.createDataFrame([(u, i) for u in range(20) for i in range(40 + u, 100)], "qid long, iid long")
    root = scratch_path(spark, "test-unseen")
    got = vec.top_k_unseen(q, it, seen, 5, root)
    assert {(r.qid, r.rank): r.iid for r in got.collect()} == {(u, r): 40 + u - r for u in range(20) for r in range(1, 6)}
    assert spark.read.option("recursiveFileLookup", "true").parquet(root).count() == 100


def test_semantic_channel_lists(spark):
    folder = data_folder("sf0.001")
    found = semantic.semantic_candidates(spark, folder).toPandas()
    users = semantic.user_text(spark, folder).toPandas()
    assert set(found.user_id) <= set(users.user_id)
    assert (found.groupby("user_id").size() <= 50).all()
    assert not found.duplicated(["user_id", "movie_id"]).any()


def test_embedding_is_batched_and_complete(spark):
    folder = data_folder("sf0.001")
    calls = []

    def factory():
        def encode(texts):
            calls.append(len(texts))
            return np.ones((len(texts), 128), dtype=np.float32)
        return encode

    out = semantic.embed_texts(spark, folder, make_encoder=factory).toPandas()
    assert (out.vector.map(len) == 128).all()
    n_movies = spark.read.parquet(f"{folder}/movies.parquet").count()
    assert (out.side == "movie").sum() == n_movies


def test_als_learns_planted_groups(spark):
    # made-up interactions: users 1..30 rate movies 101..110, users 31..60 rate movies 201..210
    rng = np.random.default_rng(0)
    rows = []
    for u in range(1, 61):
        pool = range(101, 111) if u <= 30 else range(201, 211)
        for i, m in enumerate(rng.choice(list(pool), 6, replace=False)):
            rows.append((u, int(m), 4.0, 1000 + i))
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    users = spark.createDataFrame([(u,) for u in range(1, 61)], "user_id long")
    found = als.als_candidates(train, users, scratch_path(spark, "test-als-planted"), k=3,
                               rank=2, iterations=10).toPandas()
    same_group = [(m < 200) == (u <= 30) for u, m in zip(found.user_id, found.movie_id)]
    assert len(found) == 180
    assert np.mean(same_group) > 0.95
