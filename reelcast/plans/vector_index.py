"""A similarity index of movie vectors that lasts: deliveries update it, searches read only the lists they probe.

The index is a folder that the caller names.  The first delivery fits the
centres of its lists; later ones reuse them and write only what changed: new
vectors to their lists, and a mark in the old list of a vector that moved or
was withdrawn.  The newest row of a movie in a list counts.  After
``MAX_UPDATES`` such updates the lists are written afresh as one version, and
once more vectors were changed than the centres were fitted on, the centres are
fitted again.  Every run ends with one line in the manifest, so a run that fails
half way leaves the index as it was.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import vectors as vec
from reelcast.session import scratch_path
from reelcast.sources import versions

LISTS = 100
MIN_PER_LIST = 20
MAX_UPDATES = 8
FACTS = "centres string, updates array<string>, run int, fitted bigint, changed bigint"
LIST_SCHEMA = "movie_id bigint, vector array<double>, code bigint, run int, list_id int"


def _delivered(vectors: DataFrame) -> DataFrame:
    """One row per movie with its unit ``vector``; null where the movie is withdrawn.

    A vector that is null, all zero or holds a missing or infinite element
    withdraws; of several vectors of one movie the largest counts.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.when(finite & F.exists("vector", lambda x: x != 0), F.col("vector"))
    return vec.l2_normalize(vectors.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.max(usable).alias("vector")), "vector", "double")


def _centres(spark: SparkSession, path: str, state: Row) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/{state['centres']}/centres").orderBy("list_id").collect()  # one row per list
    return np.array([r["centre"] for r in rows])


def _state(spark: SparkSession, path: str) -> Row | None:
    found = versions.newest(spark, path, FACTS)
    return found.first() if found is not None else None


def _lists(spark: SparkSession, path: str, state: Row, probed: list[int] | None = None) -> DataFrame:
    """The indexed vectors with their list, as of ``state``; ``probed`` limits the scan to some lists."""
    rows = reduce(DataFrame.unionByName, [spark.read.schema(LIST_SCHEMA).parquet(f"{path}/{v}/lists") for v in state["updates"]])
    if probed is not None:
        rows = rows.where(F.col("list_id").isin(probed))
    if len(state["updates"]) > 1:
        rows = rows.groupBy("list_id", "movie_id").agg(F.max_by(F.struct("vector", "code"), "run").alias("_last")).select("list_id", "movie_id", "_last.*")
    return rows.where("code IS NOT NULL").select("movie_id", "list_id", "vector", "code")


def _assigned(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    return (vec.nearest_lists(vectors, centres, 1).select("movie_id", "list_id").join(vectors, "movie_id")
            .withColumn("code", F.xxhash64("vector")))


def _rebuild(spark: SparkSession, path: str, vectors: DataFrame, run: int, state: Row | None = None) -> None:
    """Write all ``vectors`` as one version, with the centres of ``state`` or new ones."""
    version = versions.new_version()
    if state:
        held, centres, fitted, changed = state["centres"], _centres(spark, path, state), state["fitted"], state["changed"]
    else:
        held, fitted, changed = version, vectors.count(), 0
        centres = vec.fit_centroids(vectors, max(1, min(LISTS, fitted // MIN_PER_LIST)))
        spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "list_id int, centre array<double>").write.parquet(f"{path}/{version}/centres")
    _write(_assigned(vectors, centres).withColumn("run", F.lit(run)), f"{path}/{version}/lists")
    _publish(spark, path, version, (held, [version], run, fitted, changed))


def _write(rows: DataFrame, path: str) -> None:
    rows.select("movie_id", "vector", "code", "run", "list_id").hint("rebalance", "list_id").write.partitionBy("list_id").parquet(path)


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _publish(spark: SparkSession, path: str, version: str, facts: tuple) -> None:
    versions.publish(version, path, spark.createDataFrame([facts], FACTS))


def refresh(vectors: DataFrame, path: str) -> None:
    """Bring the index under ``path`` up to date with delivered (movie_id, vector) rows.

    A delivered vector replaces the movie's old one or withdraws it (see
    `_delivered`); other movies stay.  A delivery that changes nothing writes nothing.
    """
    spark = vectors.sparkSession
    new, state = _delivered(vectors), _state(spark, path)
    if state is None:
        if not (usable := new.where("vector IS NOT NULL")).isEmpty():
            _rebuild(spark, path, usable, 1)
        return
    run, version, centres = state["run"] + 1, versions.new_version(), _centres(spark, path, state)
    old = _lists(spark, path, state).select("movie_id", F.col("list_id").alias("old_list"), F.col("code").alias("old_code"))
    differs = (new.withColumn("code", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).join(old, "movie_id", "left")
               .where(~F.col("code").eqNullSafe(F.col("old_code"))))
    differs = _written(differs, "vector-changes")
    changed = differs.count()
    if not changed:
        return
    added = _assigned(differs.where("vector IS NOT NULL").select("movie_id", "vector"), centres)
    left = (differs.where("old_list IS NOT NULL").join(added.select("movie_id", "list_id"), "movie_id", "left")
            .where(~F.col("old_list").eqNullSafe(F.col("list_id")))
            .select("movie_id", F.lit(None).cast("array<double>").alias("vector"), F.lit(None).cast("long").alias("code"), F.col("old_list").alias("list_id")))
    _write(added.select("movie_id", "vector", "code", "list_id").union(left).withColumn("run", F.lit(run)), f"{path}/{version}/lists")
    _publish(spark, path, version, (state["centres"], [*state["updates"], version], run, state["fitted"], state["changed"] + changed))

    state = _state(spark, path)
    if state["changed"] > state["fitted"]:
        _rebuild(spark, path, _lists(spark, path, state).select("movie_id", "vector"), run)
    elif len(state["updates"]) > MAX_UPDATES:
        _rebuild(spark, path, _lists(spark, path, state).select("movie_id", "vector"), run, state)


def neighbours(spark: SparkSession, path: str, movies: DataFrame | None = None, k: int = 10, probes: int = 10) -> DataFrame:
    """(movie_id, rank, neighbor_id, score): the ``k`` most similar other movies of each indexed movie, or of those in ``movies``.

    Each movie searches its ``probes`` nearest lists; one that finds fewer than
    ``k`` there searches all of them.
    """
    state = _state(spark, path)
    if state is None:
        return spark.createDataFrame([], "movie_id long, rank int, neighbor_id long, score double")
    everything, centres = _lists(spark, path, state), _centres(spark, path, state)
    asking = everything.select("movie_id", "vector")
    probed = None
    if movies is not None:
        asking = asking.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    nearest = vec.nearest_lists(asking, centres, probes).select("movie_id", "list_id")
    if movies is not None:
        probed = [r["list_id"] for r in nearest.select("list_id").distinct().collect()]  # at most one row per list
    queries = asking.select(F.col("movie_id").alias("qid"), "vector")
    items = lambda rows: rows.select(F.col("movie_id").alias("iid"), "list_id", "vector")
    searching = nearest.withColumnRenamed("movie_id", "qid").join(queries, "qid")
    found = _written(vec.block_top_k(searching, items(_lists(spark, path, state, probed)), k, group_col="list_id"), "neighbours")
    whole = found.where(F.col("rank") == k).select("qid")
    short = queries.join(whole, "qid", "left_anti")
    rest = vec.block_top_k(short, items(everything), k)
    return (found.join(whole, "qid", "left_semi").union(rest)
            .select(F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("neighbor_id"), "score"))
