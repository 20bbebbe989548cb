"""The lasting vector index: deliveries replace, add and withdraw vectors; repeats change nothing."""

from __future__ import annotations

import numpy as np

from reelcast.plans import vector_index

SCHEMA = "movie_id long, vector array<double>"


def _state(spark, path):
    return {r.movie_id: r.vector for r in vector_index._lists(spark, path, vector_index._state(spark, path)).collect()}


def test_deliveries_update_the_index(spark, tmp_path):
    path = str(tmp_path / "index")
    rng = np.random.default_rng(5)
    held = {m: rng.normal(size=4).tolist() for m in range(1, 61)}
    assert vector_index.neighbours(spark, path).count() == 0
    vector_index.refresh(spark.createDataFrame(list(held.items()), SCHEMA), path)
    first = vector_index._state(spark, path)

    # made-up second delivery: odd vectors withdraw their movies, a repeated movie keeps its largest vector
    changes = [(1, None), (2, [0.0] * 4), (3, [float("nan"), 1.0, 0.0, 0.0]), (4, [-x for x in held[4]]), (99, [1.0, 0.0, 0.0, 0.0]),
               (5, held[5]), (98, [0.0, 1.0, 0.0, 0.0]), (98, [0.0, 2.0, 0.0, 1.0]), (97, None)]
    second = spark.createDataFrame(changes, SCHEMA)
    vector_index.refresh(second, path)
    state = vector_index._state(spark, path)
    assert state["centres"] == first["centres"] and len(state["updates"]) == 2 and state["changed"] == 6
    for m in (1, 2, 3):
        del held[m]
    held |= {4: changes[3][1], 99: changes[4][1], 98: changes[7][1]}
    unit = {m: np.array(v) / np.linalg.norm(v) for m, v in held.items()}
    now = _state(spark, path)
    assert now.keys() == unit.keys() and all(np.allclose(now[m], unit[m]) for m in unit)

    vector_index.refresh(second, path)
    assert vector_index._state(spark, path) == state
    asked = spark.createDataFrame([(4,), (99,), (1,)], "movie_id long")
    got = vector_index.neighbours(spark, path, asked, k=5, probes=3).collect()
    for m in (4, 99):
        best = sorted((x for x in unit if x != m), key=lambda x: -unit[m] @ unit[x])[:5]
        assert [r.neighbor_id for r in sorted(got, key=lambda r: r.rank) if r.movie_id == m] == best
    assert {r.movie_id for r in got} == {4, 99}
