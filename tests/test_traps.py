"""Hand-worked cases of the semantic traps the jobs decide on."""

from __future__ import annotations

import pytest

from reelcast.operators import candidates as cand
from reelcast.operators import rerank
from reelcast.operators.splits import split_ratio


def test_ratio_cut_is_computed_in_doubles(spark):
    # 90 rows at ratio 0.3: 90 * 0.7 is 62.99999999999999 in doubles, so 62 rows train, not 63
    rows = [(1, m, 4.0, m) for m in range(1, 91)]
    inter = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    out = split_ratio(inter, 0.3)
    assert out.where("split = 'train'").count() == 62


def test_scatter_on_empty_and_single_category_lists(spark):
    schema = "list_id long, rank int, movie_id long, category string, parent_category string, score double"
    empty = spark.createDataFrame([], schema)
    assert rerank.scatter_categories(empty).count() == 0
    one = spark.createDataFrame([(1, r, 100 + r, "Drama", None, 1.0 / r) for r in range(1, 6)], schema)
    got = [(r.rank, r.source_rank) for r in rerank.scatter_categories(one).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2)]  # the head category keeps two rows


def test_recall_skips_users_without_a_list(spark):
    lists = spark.createDataFrame([("als", 1, [5, 6]), ("als", 2, [7])], "channel string, user_id long, items array<long>")
    truth = spark.createDataFrame([(1, 5), (2, 8), (3, 9)], "user_id long, movie_id long")
    row = cand.recall_at_k(lists, truth, 50).first()
    assert row.recall == pytest.approx(0.5) and row.n_users == 2


def test_gini_ignores_movies_never_recommended(spark):
    lists = spark.createDataFrame([("pop", 1, [1, 2]), ("pop", 2, [1]), ("pop", 3, [1])],
                                  "channel string, user_id long, items array<long>")
    row = cand.exposure_gini(lists).first()
    # exposures 3 and 1 over the two recommended movies only: 2*(1*1 + 2*3)/(2*4) - 3/2
    assert row.gini == pytest.approx(0.25) and row.n_items == 2
