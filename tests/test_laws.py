"""Jobs without a SQL statement, checked by their laws or against plain Python versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import data_folder
from reelcast.plans import  reranking


def _keyed(df):
    return {(r.user_id, r.target_movie_id, r.ts): r for r in df.itertuples(index=False)}


def _scatter(rows, k=10, cap=2):
    """The fallback rerank written out directly."""
    rows = sorted(rows)
    head = rows[0][1]
    pool, seen_head = [], 0
    for r in rows:
        if r[1] == head:
            seen_head += 1
            if seen_head > cap:
                continue
        pool.append(r)
    out = [pool.pop(0)]
    while pool and len(out) < k:
        other = [r for r in pool if r[1] != out[-1][1]]
        pick = other[0] if other else pool[0]
        pool.remove(pick)
        out.append(pick)
    return out


def _norm(c):
    c = (c or "").strip().lower()
    return c or "unknown"


def test_scatter_matches_direct_version(spark):
    folder = data_folder("sf0.01")
    lists = pd.read_parquet(f"{folder}/ranked_lists.parquet").drop_duplicates(["list_id", "rank"])
    got = reranking.scatter_categories(spark, folder).toPandas()
    for list_id, g in lists.groupby("list_id"):
        want = _scatter([(r.rank, _norm(r.category), r.movie_id) for r in g.itertuples()])
        mine = got[got.list_id == list_id].sort_values("rank")
        assert list(mine.source_rank) == [w[0] for w in want]
        assert list(mine.movie_id) == [w[2] for w in want]


def _ild(cats, parents):
    n = len(cats)
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    if not pairs:
        return 0.0
    d = [0.0 if cats[i] == cats[j] else 0.5 if parents[i] == parents[j] else 1.0 for i, j in pairs]
    return sum(d) / len(d)


def test_diversity_report_matches_pairs(spark):
    folder = data_folder("sf0.01")
    lists = pd.read_parquet(f"{folder}/ranked_lists.parquet").drop_duplicates(["list_id", "rank"])
    rep = reranking.diversity_report(spark, folder).toPandas().set_index("list_id")
    for list_id, g in lists.groupby("list_id"):
        g = g.sort_values("rank")
        cats = [_norm(c) for c in g.category]
        parents = [_norm(p) if p is not None else c for p, c in zip(g.parent_category, cats)]
        top_c, top_p = cats[:10], parents[:10]
        assert rep.loc[list_id, "div_before"] == pytest.approx(len(set(top_c)) / 10)
        assert rep.loc[list_id, "ild_before"] == pytest.approx(_ild(top_c, top_p))
        after = _scatter([(r, c, 0) for r, c in zip(g["rank"], cats)])
        a_c = [c for _, c, _ in after]
        a_p = [parents[list(g["rank"]).index(r)] for r, _, _ in after]
        assert rep.loc[list_id, "div_after"] == pytest.approx(len(set(a_c)) / 10)
        assert rep.loc[list_id, "ild_after"] == pytest.approx(_ild(a_c, a_p))


def test_prompts_number_every_candidate(spark):
    folder = data_folder("sf0.01")
    prompts = reranking.build_rerank_prompts(spark, folder).toPandas().set_index("list_id")
    lists = pd.read_parquet(f"{folder}/ranked_lists.parquet").drop_duplicates(["list_id", "rank"])
    for list_id, g in lists.groupby("list_id"):
        text = prompts.loc[list_id, "prompt"]
        assert prompts.loc[list_id, "n_candidates"] == len(g)
        at = -1
        for row in g.sort_values("rank").itertuples():
            pos = text.find(f"{row.rank}.", at + 1)
            assert pos > at and str(row.movie_id) in text[pos:pos + 200]
            at = pos
