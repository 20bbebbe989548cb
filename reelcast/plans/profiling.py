"""Profiling jobs over the ratings table: size, activity and the long tail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import profile
from reelcast.operators.splits import split_leave_last, split_summary
from reelcast.plans.common import INTERACTIONS_CTE, NUMBERED_CTE, load_interactions
from reelcast.sources.tables import read_table


def interaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.interaction_stats(load_interactions(spark, folder))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.activity_summary(load_interactions(spark, folder))


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.activity_histogram(load_interactions(spark, folder))


def activity_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.activity_density(load_interactions(spark, folder))


def popularity_curve(spark: SparkSession, folder: str) -> DataFrame:
    movies = read_table(spark, folder, "movies", "movie_id", "title")
    return profile.popularity_curve(load_interactions(spark, folder), movies)


def head_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.head_share(load_interactions(spark, folder))


def popular_items(spark: SparkSession, folder: str) -> DataFrame:
    movies = read_table(spark, folder, "movies", "movie_id", "title")
    return profile.popular_items(load_interactions(spark, folder), movies)


def leave_last_split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return split_summary(split_leave_last(load_interactions(spark, folder)))


INTERACTION_STATS_SQL = f"""WITH {INTERACTIONS_CTE},
agg AS (SELECT COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies,
  MIN(rating) AS min_rating, MAX(rating) AS max_rating, MIN(ts) AS min_ts, MAX(ts) AS max_ts FROM inter)
SELECT n_rows, n_users, n_movies, n_rows / (n_users::DOUBLE * n_movies) AS density,
  1 - n_rows / (n_users::DOUBLE * n_movies) AS sparsity, n_rows / n_users::DOUBLE AS rows_per_user,
  n_rows / n_movies::DOUBLE AS rows_per_movie, min_rating, max_rating, min_ts, max_ts FROM agg"""

ACTIVITY_SUMMARY_SQL = f"""WITH {INTERACTIONS_CTE},
act AS (SELECT user_id, COUNT(*) AS a FROM inter GROUP BY user_id)
SELECT AVG(a) AS mean_activity, MEDIAN(a) AS median_activity,
  AVG(CASE WHEN a < 20 THEN 1.0 ELSE 0.0 END) AS share_below_20,
  AVG(CASE WHEN a < 50 THEN 1.0 ELSE 0.0 END) AS share_below_50 FROM act"""

ACTIVITY_HISTOGRAM_SQL = f"""WITH {INTERACTIONS_CTE},
act AS (SELECT user_id, COUNT(*) AS a FROM inter GROUP BY user_id),
rng AS (SELECT MIN(a) AS lo, MAX(a) AS hi FROM act),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(80, FLOOR((a - lo) * 80 / (hi - lo)) + 1) END AS bin
  FROM act, rng),
counts AS (SELECT bin, COUNT(*) AS users FROM binned GROUP BY bin)
SELECT b.bin::INTEGER AS bin, lo + (b.bin - 1) * ((hi - lo) / 80.0) AS lower, lo + b.bin * ((hi - lo) / 80.0) AS upper,
  COALESCE(users, 0)::BIGINT AS users
FROM rng, range(1, 81) AS b(bin) LEFT JOIN counts c ON c.bin = b.bin"""

ACTIVITY_DENSITY_SQL = f"""WITH {INTERACTIONS_CTE},
act AS (SELECT user_id, COUNT(*)::DOUBLE AS a FROM inter GROUP BY user_id),
st AS (SELECT COUNT(*) AS n, MIN(a) AS lo, MAX(a) AS hi, STDDEV_SAMP(a) * POW(COUNT(*), -0.2) AS h FROM act),
grid AS (SELECT p.point, lo + p.point * (hi - lo) / 199.0 AS x FROM st, range(0, 200) AS p(point))
SELECT g.point::INTEGER AS point, g.x,
  CASE WHEN st.h > 0 THEN SUM(EXP(-0.5 * POW((g.x - act.a) / st.h, 2))) / (st.n * st.h * SQRT(2 * PI())) END AS density
FROM grid g, act, st GROUP BY g.point, g.x, st.h, st.n"""

POPULARITY_CURVE_SQL = f"""WITH {INTERACTIONS_CTE},
c AS (SELECT movie_id, COUNT(*) AS n FROM inter GROUP BY movie_id),
r AS (SELECT movie_id, n, ROW_NUMBER() OVER (ORDER BY n DESC, movie_id) AS rank,
  SUM(n) OVER (ORDER BY n DESC, movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  SUM(n) OVER () AS total FROM c)
SELECT r.movie_id, r.n, r.rank, cum / total::DOUBLE AS cum_share, m.title FROM r LEFT JOIN movies m USING (movie_id)"""

HEAD_SHARE_SQL = f"""WITH {INTERACTIONS_CTE},
c AS (SELECT movie_id, COUNT(*) AS n FROM inter GROUP BY movie_id),
r AS (SELECT n, ROW_NUMBER() OVER (ORDER BY n DESC, movie_id) AS rank, COUNT(*) OVER () AS cnt,
  SUM(n) OVER () AS total FROM c),
f AS (SELECT * FROM (VALUES (0.1::DOUBLE), (0.2::DOUBLE), (0.3::DOUBLE)) t(fraction))
SELECT fraction, FLOOR(ANY_VALUE(cnt) * fraction)::BIGINT AS head_items,
  SUM(CASE WHEN rank <= FLOOR(cnt * fraction) THEN n ELSE 0 END) / ANY_VALUE(total)::DOUBLE AS head_share,
  (ANY_VALUE(cnt) - FLOOR(ANY_VALUE(cnt) * fraction))::BIGINT AS tail_items,
  1 - SUM(CASE WHEN rank <= FLOOR(cnt * fraction) THEN n ELSE 0 END) / ANY_VALUE(total)::DOUBLE AS tail_share
FROM r, f GROUP BY fraction"""

POPULAR_ITEMS_SQL = f"""WITH {INTERACTIONS_CTE},
c AS (SELECT movie_id, COUNT(*) AS n FROM inter GROUP BY movie_id),
r AS (SELECT 'most' AS direction, ROW_NUMBER() OVER (ORDER BY n DESC, movie_id) AS rank, movie_id, n FROM c
  UNION ALL SELECT 'least', ROW_NUMBER() OVER (ORDER BY n, movie_id), movie_id, n FROM c)
SELECT direction, rank::INTEGER AS rank, movie_id, n, m.title FROM r LEFT JOIN movies m USING (movie_id) WHERE rank <= 5"""

SPLIT_SUMMARY_SQL = f"""WITH {NUMBERED_CTE}
SELECT split, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM split)::DOUBLE AS share,
  COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT movie_id) AS movies FROM split GROUP BY split"""
