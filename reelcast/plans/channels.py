"""Jobs over the retrieval channels' candidate lists: exchange, evaluation and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import candidates as cand
from reelcast.operators.splits import truth_of_last
from reelcast.plans.common import NUMBERED_CTE, load_interactions
from reelcast.plans.splitting import seen_pairs
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table


def _recall_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recall_lists", "channel", "user_id", "items", "generated_at")


def _clean(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return cand.clean_lists(_recall_lists(spark, folder), k)


def _movies(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "movies", *(cols or ("movie_id", "title")))


def read_candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    return cand.long_form(_recall_lists(spark, folder))


def write_candidate_lists(lists: DataFrame, path: str) -> None:
    """Write one JSON object ``{user_id, items}`` per line, in a folder per channel."""
    lists.select("channel", "user_id", "items").write.partitionBy("channel").mode("errorifexists").json(path)


def read_exported_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines candidate lists back; position in ``items`` is the rank."""
    return (spark.read.schema("user_id bigint, items array<bigint>, channel string").json(path)
            .select("channel", "user_id", "items"))


def export_candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "candidate-lists")
    write_candidate_lists(_clean(spark, folder), path)
    return (read_exported_lists(spark, path)
            .withColumn("items", F.coalesce("items", F.array().cast("array<bigint>")))
            .withColumn("n_items", F.size("items").cast("int")))


USERS_A_FILE = 10_000


def write_list_objects(lists: DataFrame, path: str) -> None:
    """Write each channel's lists as JSON objects ``{user_id: items}``, a file for every 10,000 user ids."""
    block = F.floor(F.col("user_id") / USERS_A_FILE)
    entry = F.struct(F.col("user_id").cast("string"), "items")
    (lists.groupBy("channel", block.alias("block"))
     .agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("value"))
     .write.partitionBy("channel", "block").mode("errorifexists").text(path))


def read_list_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read channel files that hold one JSON object each, user id to list, in folders ``channel=<name>``."""
    whole = spark.read.schema("value string, channel string, block bigint").text(path, wholetext=True)
    lists = whole.select("channel", F.explode(F.from_json("value", "map<string,array<bigint>>")).alias("user", "items"))
    return lists.select("channel", F.col("user").cast("long").alias("user_id"), "items")


def fusion_gain(spark: SparkSession, folder: str) -> DataFrame:
    """What fusing the channels gains over each of them, from their exchanged list files."""
    path = scratch_path(spark, "list-objects")
    write_list_objects(_clean(spark, folder), path)
    return cand.fusion_gain(read_list_objects(spark, path), truth_of_last(load_interactions(spark, folder)))


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    truth = truth_of_last(load_interactions(spark, folder))
    return cand.recall_at_k(_clean(spark, folder), truth, 50)


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG at fifty of every channel against each user's held-out movie: recall weighted by position."""
    truth = truth_of_last(load_interactions(spark, folder))
    return cand.ndcg_at_k(_clean(spark, folder), truth, 50)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cand.coverage(_clean(spark, folder), _movies(spark, folder, "movie_id"))


def exposure_gini(spark: SparkSession, folder: str) -> DataFrame:
    return cand.exposure_gini(_clean(spark, folder))


def compare_channels(spark: SparkSession, folder: str) -> DataFrame:
    return cand.compare_channels(_clean(spark, folder), _movies(spark, folder, "movie_id"))


def user_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return cand.user_alignment(_recall_lists(spark, folder))


def item_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return cand.item_overlap(_clean(spark, folder))


def exclusive_items(spark: SparkSession, folder: str) -> DataFrame:
    return cand.exclusive_items(_clean(spark, folder), _movies(spark, folder), 15)


def exposure_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cand.exposure_curve(_clean(spark, folder))


def merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return cand.merge_candidates(_recall_lists(spark, folder), 100)


def exclude_seen(spark: SparkSession, folder: str) -> DataFrame:
    als = cand.latest_runs(_recall_lists(spark, folder).where(F.col("channel") == "als"))
    lists = als.select("user_id", cand.clean_items("items", None).alias("items"))
    seen = seen_pairs(read_table(spark, folder, "ratings", "user_id", "movie_id", "rating", "ts"))
    return cand.exclude_seen(lists, seen, 50)


# The results of the jobs stated in SQL over the raw tables.
LISTS_CTE = """latest AS (
  SELECT channel, user_id, items FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY channel, user_id
      ORDER BY generated_at DESC, len(items) DESC, items ASC) AS r FROM recall_lists) WHERE r = 1),
elems AS (
  SELECT channel, user_id, UNNEST(items) AS movie_id, generate_subscripts(items, 1) AS pos FROM latest),
firsts AS (
  SELECT channel, user_id, movie_id, MIN(pos) AS pos FROM elems WHERE movie_id IS NOT NULL GROUP BY ALL),
clean AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY channel, user_id ORDER BY pos) AS k FROM firsts)
  WHERE k <= 50)"""

READ_CANDIDATE_LISTS_SQL = f"""WITH {LISTS_CTE}
SELECT channel, user_id, pos::INTEGER AS rank, movie_id FROM elems WHERE movie_id IS NOT NULL"""

EXPORT_CANDIDATE_LISTS_SQL = f"""WITH {LISTS_CTE}
SELECT l.channel, l.user_id, COALESCE(list(c.movie_id ORDER BY c.k) FILTER (WHERE c.movie_id IS NOT NULL), []) AS items,
  COUNT(c.movie_id)::INTEGER AS n_items
FROM latest l LEFT JOIN clean c USING (channel, user_id) GROUP BY l.channel, l.user_id"""

RECALL_AT_K_SQL = f"""WITH {NUMBERED_CTE}, {LISTS_CTE},
truth AS (SELECT DISTINCT user_id, movie_id FROM split WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM split WHERE split = 'train')),
tsize AS (SELECT user_id, COUNT(*) AS n FROM truth GROUP BY user_id),
per_user AS (
  SELECT l.channel, l.user_id,
    (SELECT COUNT(*) FROM clean c JOIN truth t ON t.user_id = c.user_id AND t.movie_id = c.movie_id
     WHERE c.channel = l.channel AND c.user_id = l.user_id) / ts.n::DOUBLE AS recall
  FROM latest l JOIN tsize ts USING (user_id)),
chans AS (SELECT DISTINCT channel FROM recall_lists)
SELECT channel, COALESCE(AVG(recall), 0.0) AS recall, COUNT(recall)::BIGINT AS n_users
FROM chans LEFT JOIN per_user USING (channel) GROUP BY channel"""

NDCG_AT_K_SQL = f"""WITH {NUMBERED_CTE}, {LISTS_CTE},
truth AS (SELECT DISTINCT user_id, movie_id FROM split WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM split WHERE split = 'train')),
tsize AS (SELECT user_id, COUNT(*) AS n FROM truth GROUP BY user_id),
per_user AS (
  SELECT l.channel, l.user_id,
    COALESCE((SELECT SUM(1.0 / log2(c.k + 1)) FROM clean c JOIN truth t ON t.user_id = c.user_id AND t.movie_id = c.movie_id
     WHERE c.channel = l.channel AND c.user_id = l.user_id), 0.0)
    / (SELECT SUM(1.0 / log2(i + 1)) FROM range(1, LEAST(ts.n, 50) + 1) r(i)) AS ndcg
  FROM latest l JOIN tsize ts USING (user_id)),
chans AS (SELECT DISTINCT channel FROM recall_lists)
SELECT channel, COALESCE(AVG(ndcg), 0.0) AS ndcg, COUNT(ndcg)::BIGINT AS n_users
FROM chans LEFT JOIN per_user USING (channel) GROUP BY channel"""

COVERAGE_SQL = f"""WITH {LISTS_CTE},
cov AS (SELECT channel, COUNT(DISTINCT movie_id) AS n FROM clean WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY channel),
chans AS (SELECT DISTINCT channel FROM recall_lists)
SELECT channel, COALESCE(n, 0)::BIGINT AS n_recommended, COALESCE(n, 0) / (SELECT COUNT(*) FROM movies)::DOUBLE AS coverage,
  1 - COALESCE(n, 0) / (SELECT COUNT(*) FROM movies)::DOUBLE AS zero_exposure FROM chans LEFT JOIN cov USING (channel)"""

_GINI_CTE = f"""{LISTS_CTE},
exp AS (SELECT channel, movie_id, COUNT(*) AS y FROM clean GROUP BY ALL),
ordered AS (SELECT channel, y, ROW_NUMBER() OVER (PARTITION BY channel ORDER BY y) AS i FROM exp),
g AS (SELECT channel, 2 * SUM(i * y) / (COUNT(*) * SUM(y))::DOUBLE - (COUNT(*) + 1) / COUNT(*)::DOUBLE AS gini,
  COUNT(*) AS n FROM ordered GROUP BY channel),
chans AS (SELECT DISTINCT channel FROM recall_lists)"""

EXPOSURE_GINI_SQL = f"""WITH {_GINI_CTE}
SELECT channel, COALESCE(gini, 0.0) AS gini, COALESCE(n, 0)::BIGINT AS n_items FROM chans LEFT JOIN g USING (channel)"""

COMPARE_CHANNELS_SQL = f"""WITH {_GINI_CTE},
cov AS (SELECT channel, COUNT(DISTINCT movie_id) AS n FROM clean WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY channel),
v AS (SELECT channel, COALESCE(cov.n, 0) / (SELECT COUNT(*) FROM movies)::DOUBLE AS coverage, COALESCE(g.gini, 0.0) AS gini
  FROM chans LEFT JOIN cov USING (channel) LEFT JOIN g USING (channel)),
b AS (SELECT coverage AS bc, gini AS bg FROM v WHERE channel = 'popular')
SELECT channel, coverage, gini, 100 * (coverage - bc) AS coverage_delta_pts, 100 * (gini - bg) AS gini_delta_pts
FROM v LEFT JOIN b ON TRUE"""

USER_ALIGNMENT_SQL = """WITH a AS (SELECT DISTINCT user_id FROM recall_lists WHERE channel = 'als'),
s AS (SELECT DISTINCT user_id FROM recall_lists WHERE channel = 'semantic'),
c AS (SELECT (SELECT COUNT(*) FROM a WHERE user_id IN (SELECT user_id FROM s)) AS "both",
  (SELECT COUNT(*) FROM a WHERE user_id NOT IN (SELECT user_id FROM s)) AS only_als,
  (SELECT COUNT(*) FROM s WHERE user_id NOT IN (SELECT user_id FROM a)) AS only_semantic)
SELECT "both", only_als, only_semantic, only_als = 0 AND only_semantic = 0 AS aligned FROM c"""

ITEM_OVERLAP_SQL = f"""WITH {LISTS_CTE},
a AS (SELECT DISTINCT movie_id FROM clean WHERE channel = 'als'),
s AS (SELECT DISTINCT movie_id FROM clean WHERE channel = 'semantic'),
c AS (SELECT (SELECT COUNT(*) FROM a WHERE movie_id IN (SELECT movie_id FROM s)) AS shared,
  (SELECT COUNT(*) FROM a WHERE movie_id NOT IN (SELECT movie_id FROM s)) AS only_als,
  (SELECT COUNT(*) FROM s WHERE movie_id NOT IN (SELECT movie_id FROM a)) AS only_semantic)
SELECT shared, only_als, only_semantic,
  CASE WHEN shared + only_als + only_semantic > 0 THEN shared / (shared + only_als + only_semantic)::DOUBLE ELSE 0.0 END AS jaccard
FROM c"""

EXCLUSIVE_ITEMS_SQL = f"""WITH {LISTS_CTE},
x AS (SELECT DISTINCT movie_id FROM clean WHERE channel = 'als'
  AND movie_id NOT IN (SELECT movie_id FROM clean WHERE channel = 'semantic') ORDER BY movie_id LIMIT 15)
SELECT ROW_NUMBER() OVER (ORDER BY x.movie_id)::INTEGER AS rank, x.movie_id,
  COALESCE(m.title, 'Unknown (' || x.movie_id || ')') AS title FROM x LEFT JOIN movies m USING (movie_id)"""

EXPOSURE_CURVE_SQL = f"""WITH {LISTS_CTE},
exp AS (SELECT channel, movie_id, COUNT(*) AS exposure FROM clean GROUP BY ALL)
SELECT channel, movie_id, exposure, ROW_NUMBER() OVER (PARTITION BY channel ORDER BY exposure DESC, movie_id) AS rank FROM exp"""

MERGE_CANDIDATES_SQL = f"""WITH {LISTS_CTE},
e AS (SELECT channel, user_id, movie_id, MIN(pos) AS pos,
  CASE channel WHEN 'als' THEN 1 WHEN 'semantic' THEN 2 WHEN 'popular' THEN 3 ELSE 4 END AS prio
  FROM elems WHERE movie_id IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY pos, prio, channel) AS r FROM e) WHERE r = 1),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY pos, prio, movie_id) AS rank FROM b)
SELECT user_id, rank::INTEGER AS rank, movie_id, channel, pos::INTEGER AS channel_rank FROM o WHERE rank <= 100"""

EXCLUDE_SEEN_SQL = f"""WITH {LISTS_CTE},
seen AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IN (1, 2, 3, 4, 5) AND ts IS NOT NULL),
kept AS (SELECT f.user_id, f.movie_id, f.pos FROM firsts f WHERE f.channel = 'als'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = f.user_id AND s.movie_id = f.movie_id)),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY pos) AS rank FROM kept)
SELECT user_id, rank::INTEGER AS rank, movie_id FROM o WHERE rank <= 50"""

FUSION_GAIN_SQL = f"""WITH {NUMBERED_CTE}, {LISTS_CTE},
truth AS (SELECT user_id, movie_id FROM numbered WHERE seq = n AND n >= 2 AND user_id IN (SELECT user_id FROM latest)),
hit AS (SELECT channel, user_id, COUNT(*) OVER (PARTITION BY user_id) AS found FROM clean JOIN truth USING (user_id, movie_id)),
total AS (SELECT (SELECT COUNT(*) FROM truth) AS n_users, (SELECT COUNT(DISTINCT user_id) FROM hit) AS fused_hits)
SELECT c.channel, n_users, COUNT(hit.user_id) AS hits, COUNT(*) FILTER (WHERE found = 1) AS only_hits, fused_hits,
  COALESCE(COUNT(hit.user_id) / NULLIF(n_users, 0), 0) AS recall, COALESCE(fused_hits / NULLIF(n_users, 0), 0) AS fused_recall
FROM (SELECT DISTINCT channel FROM latest) c LEFT JOIN hit USING (channel), total GROUP BY c.channel, n_users, fused_hits"""
