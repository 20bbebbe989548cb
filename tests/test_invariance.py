"""Reply parsing on hand-made replies, and results that do not depend on the partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from reelcast.operators.rerank import parse_positions
from reelcast.plans import channels, profiling

# made-up model replies for the test
REPLIES = [
    ("[1,2,3] then [2,1,3]", [2, 1, 3]),
    ("Sure! The order is [ 3 , 1,2 ].", [3, 1, 2]),
    ("［1］ is not ASCII but [１，２] has a full-width comma", None),
    ("[１, ２, ３]", [1, 2, 3]),
    ("[3,　1]", [3, 1]),
    ("[]", None),
    ("[-1, 2]", None),
    ("[-1, 2] or rather [2, 1]", [2, 1]),
    ("no list here", None),
    ("", None),
    (None, None),
]


def test_parse_hand_made_replies(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(REPLIES)], "i int, reply string")
    got = {r.i: r.p for r in df.select("i", parse_positions(F.col("reply")).alias("p")).collect()}
    for i, (_, want) in enumerate(REPLIES):
        assert got[i] == want, REPLIES[i][0]


@pytest.mark.parametrize("job", [ profiling.popularity_curve,
                                 channels.merge_candidates])
def test_same_rows_for_any_partition_count(spark, job):
    folder = data_folder("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = job(spark, folder)
            results.append(sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
