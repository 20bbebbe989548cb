"""The item-based channel on very active users, and the laws of the nightly lists."""

from __future__ import annotations

import pytest

from reelcast.operators import candidates as cand


def test_popular_unseen_looks_as_deep_as_needed(spark):
    """User 2 has seen the first 90 of 100 movies, user 3 all, user 4 none."""
    seen = [(1, 5)] + [(2, m) for m in range(90)] + [(3, m) for m in range(100)]
    ranked = spark.createDataFrame([(m, m + 1) for m in range(100)], "movie_id long, place long")
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    found = cand.popular_unseen(users, spark.createDataFrame(seen, "user_id long, movie_id long"), 4, ranked).collect()
    got = {u: sorted(r["movie_id"] for r in found if r["user_id"] == u) for u in range(1, 5)}
    assert got == {1: [0, 1, 2, 3], 2: [90, 91, 92, 93], 3: [], 4: [0, 1, 2, 3]}
