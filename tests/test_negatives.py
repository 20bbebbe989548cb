"""Negative sampling: exact, distinct, unseen, and movie 0 once a pool runs out."""

from __future__ import annotations

from collections import Counter

from reelcast.operators.sequences import sample_negatives

CATALOGUE = list(range(1, 13))  # twelve movies


def _interactions(spark):
    seen = {
        1: CATALOGUE[:11],   # one unseen movie left
        2: CATALOGUE[:2],    # large pool: rejection rounds
        3: CATALOGUE[:7],    # five unseen: drawn from the explicit pool
        4: CATALOGUE,        # nothing left
    }
    rows = [(u, m, 4.0, 1000 + i) for u, ms in seen.items() for i, m in enumerate(ms)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long"), seen


def test_negatives_are_unseen_distinct_and_padded(spark):
    inter, seen = _interactions(spark)
    positives = spark.createDataFrame(
        [(u, t, 5000 + t) for u in seen for t in range(1, 200)],
        "user_id long, target_movie_id long, ts long")
    out = sample_negatives(positives, inter, n_neg=4, seed=7).collect()
    by_sample: dict = {}
    for r in out:
        by_sample.setdefault((r.user_id, r.target_movie_id, r.ts), []).append(r)
    assert len(by_sample) == positives.count()
    pool_use = Counter()
    for (user, _, _), rows in by_sample.items():
        pos = [r for r in rows if r.label == 1]
        neg = [r.movie_id for r in rows if r.label == 0]
        assert len(pos) == 1 and len(neg) == 4
        real = [m for m in neg if m != 0]
        unseen = set(CATALOGUE) - set(seen[user])
        assert set(real) <= unseen
        assert len(real) == len(set(real)) == min(4, len(unseen))
        if user == 3:
            pool_use.update(real)
    # five unseen movies, four drawn each time: each appears in about 4/5 of the samples
    assert set(pool_use) == {8, 9, 10, 11, 12}
    assert all(120 < c < 195 for c in pool_use.values())


def test_negatives_repeat_exactly(spark):
    inter, _ = _interactions(spark)
    positives = spark.createDataFrame([(2, 1, 10), (3, 2, 11)], "user_id long, target_movie_id long, ts long")
    first = sorted(sample_negatives(positives, inter, seed=3).collect())
    again = sorted(sample_negatives(positives, inter, seed=3).collect())
    assert first == again


def test_only_the_movie_numbers_are_written(spark):
    inter, _ = _interactions(spark)
    positives = spark.createDataFrame([(2, 1, 10), (3, 2, 11)], "user_id long, target_movie_id long, ts long")
    files = sample_negatives(positives, inter).inputFiles()
    assert files and all("/movie-numbers-" in f for f in files)
