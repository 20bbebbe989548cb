"""Tables that outlive a run: updates, repeats and half-written versions."""

from __future__ import annotations

import time

from reelcast.operators import interactions


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merge_keeps_up_with_a_pair_of_very_many_ratings(spark, tmp_path):
    """80,000 made-up ratings of one movie by one user, merged in three overlapping batches."""
    rows = spark.range(80_000).selectExpr("1L AS user_id", "2L AS movie_id", "CAST(id % 5 + 1 AS FLOAT) AS rating", "id AS ts",
                                          "timestamp_seconds(id) AS received_at")
    state, began = None, time.monotonic()
    for k, part in enumerate(("ts % 2 = 0", "ts % 2 = 1", "ts >= 70000")):
        interactions.merge_latest_ratings(state, rows.where(part)).write.parquet(str(tmp_path / str(k)))
        state = spark.read.parquet(str(tmp_path / str(k)))
    assert _rows(interactions.present_latest_ratings(state)) == [(1, 2, 5.0, 79_999, 0, 80_000)]
    assert time.monotonic() - began < 30  # comparing all events with each other takes minutes
