"""Python memory of block search and attention follows fixed parts, not the size of a block or batch."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from reelcast.operators.vectors import _local_top_k


def _peak_mb(run) -> float:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_search_holds_few_scores_at_a_time():
    rng = np.random.default_rng(1)
    queries = pd.DataFrame({"qid": np.arange(4096), "vector": list(rng.normal(size=(4096, 4)))})
    items = pd.DataFrame({"iid": np.arange(8192), "vector": list(rng.normal(size=(8192, 4)))})
    assert _peak_mb(lambda: _local_top_k(5, False)(queries, items)) < 200  # all scores take 268 MB
