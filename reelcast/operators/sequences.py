"""Behaviour sequences: histories before each interaction and their augmentation.

Histories are arrays of at most ``length`` ids.  The sliding window runs over
blocks of ``block_rows`` consecutive interactions of one user; the last
``length`` rows of each block are copied into the next block as read-only
context, so a very active user is cut into bounded tasks and every row still
sees its full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.hashing import uniform
from reelcast.functions.ranking import dense_index, rank_within
from reelcast.operators.splits import number_interactions
from reelcast.session import scratch_path

DEFAULT_BLOCK_ROWS = 1_000_000
_PACK_ROWS = 1024


def history_before(df: DataFrame, group: Sequence[str], seq_col: str, value_col: str,
                   out_col: str = "history", length: int = 50,
                   block_rows: int = DEFAULT_BLOCK_ROWS, beside_col: str | None = None) -> DataFrame:
    """Add ``out_col``: values of the up to ``length`` rows just before each row, oldest first.

    ``seq_col`` numbers the rows of a group 1..n without gaps.  With
    ``beside_col`` a position may have further rows, whose value is null and
    whose ``beside_col`` isn't: they are gathered into an array of that name on
    the position's own row and then dropped.
    """
    if block_rows <= length:
        raise ValueError("block_rows must exceed the history length")
    group = list(group)
    pos = F.col(seq_col) - 1
    block = F.floor(pos / F.lit(block_rows))
    own = df.withColumn("_blk", block).withColumn("_ctx", F.lit(False))
    context = (df.where(pos % F.lit(block_rows) >= F.lit(block_rows - length))
               .withColumn("_blk", block + 1).withColumn("_ctx", F.lit(True)))
    order = Window.partitionBy(*group, "_blk").orderBy(seq_col)
    rows = own.unionByName(context)
    if beside_col is None:
        out = rows.withColumn(out_col, F.collect_list(value_col).over(order.rowsBetween(-length, -1)))
    else:
        out = (rows.withColumns({out_col: F.collect_list(value_col).over(order.rangeBetween(-length, -1)),
                                 beside_col: F.collect_list(beside_col).over(order.rangeBetween(0, 0))})
               .where(F.col(value_col).isNotNull()))
    return out.where(~F.col("_ctx")).drop("_blk", "_ctx")


def left_pad(col: str | F.Column, length: int, pad=0) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.array_repeat(F.lit(pad).cast("long"), F.lit(length) - F.size(c)), c)


def build_sequences(inter: DataFrame, length: int = 50,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One sample per interaction but the user's first.

    ``history``: the movie ids of the up to ``length`` earlier interactions,
    oldest first, left-padded with 0; ``history_len`` the real entries.  The
    numbering columns ``seq`` and ``n`` are kept for later splits.
    """
    numbered = number_interactions(inter)
    with_hist = history_before(numbered, ["user_id"], "seq", "movie_id", length=length,
                               block_rows=block_rows)
    return (with_hist.where(F.col("seq") >= 2)
            .select("user_id", "ts", F.col("movie_id").alias("target_movie_id"), "rating",
                    left_pad("history", length).alias("history"),
                    F.size("history").cast("int").alias("history_len"),
                    "seq", "n"))


def recent_history(inter: DataFrame, length: int = 50) -> DataFrame:
    """Each user's last ``length`` movie ids, oldest first."""
    numbered = number_interactions(inter)
    tail = numbered.where(F.col("seq") > F.col("n") - length)
    return (tail.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "movie_id"))).alias("h"))
            .select("user_id", F.col("h.movie_id").alias("items")))


def crop_history(samples: DataFrame, prob: float = 0.2, seed: int = 42,
                 keys: Sequence[str] = ("user_id", "target_movie_id", "ts"),
                 cols: Sequence[str] = ("history",), only: F.Column | None = None) -> DataFrame:
    """Randomly drop the oldest part of a history.

    With probability ``prob`` (drawn from the row's keys) and if the history
    has L > 1 real items, the oldest c items go, c uniform in
    1..max(1, L // 2); the survivors shift left and zeros fill the right end.
    Parallel arrays in ``cols`` (items first, then their genres) are cut
    alike.  ``cropped`` flags changed rows and ``n_cropped`` holds c.  Rows
    outside ``only`` (when given) stay as they are.
    """
    h = F.col(cols[0])
    real = F.size(F.filter(h, lambda x: x != 0))
    start = F.size(h) - real  # zeros before the first real item
    span = F.greatest(F.lit(1), F.floor(real / 2))
    c = (F.floor(uniform(seed, "crop-count", *keys) * span) + 1).cast("int")
    do = (uniform(seed, "crop", *keys) < F.lit(float(prob))) & (real > 1)
    if only is not None:
        do = do & F.coalesce(only, F.lit(False))
    out = samples.withColumn("_c", c).withColumn("_do", do).withColumn("_start", start).withColumn("_real", real)
    for col in cols:
        x = F.col(col)
        cut = F.concat(F.slice(x, F.lit(1), F.col("_start")),
                       F.slice(x, F.col("_start") + F.col("_c") + 1, F.col("_real") - F.col("_c")),
                       F.array_repeat(F.lit(0).cast("long"), F.col("_c")))
        out = out.withColumn(col, F.when(F.col("_do"), cut).otherwise(x))
    return (out.withColumn("cropped", F.col("_do"))
            .withColumn("n_cropped", F.when(F.col("_do"), F.col("_c")).otherwise(F.lit(0)))
            .drop("_c", "_do", "_start", "_real"))


def mask_history(samples: DataFrame, ratio: float = 0.15, seed: int = 42,
                 keys: Sequence[str] = ("user_id", "target_movie_id", "ts"),
                 cols: Sequence[str] = ("history",), only: F.Column | None = None) -> DataFrame:
    """Zero each real position independently with probability ``ratio``.

    The draw depends on the row's keys and the position only, so parallel
    arrays (``cols``: items and their genres) are masked together.
    ``n_masked`` counts zeroed positions of the first array.  Rows outside
    ``only`` (when given) stay as they are.
    """
    first = cols[0]
    key_cols = [F.col(k) for k in keys]

    def masked_at(i):
        return uniform(seed, "mask", *key_cols, i) < F.lit(float(ratio))

    mask = F.transform(F.col(first), lambda x, i: (x != 0) & masked_at(i))
    if only is not None:
        mask = F.when(F.coalesce(only, F.lit(False)), mask).otherwise(
            F.transform(F.col(first), lambda x: F.lit(False)))
    out = samples.withColumn("_mask", mask)
    for c in cols:
        out = out.withColumn(c, F.zip_with(F.col(c), F.col("_mask"),
                                           lambda x, m: F.when(m, F.lit(0).cast("long")).otherwise(x)))
    return (out.withColumn("n_masked", F.size(F.filter(F.col("_mask"), lambda m: m)).cast("int"))
            .drop("_mask"))


def sample_negatives(positives: DataFrame, inter: DataFrame, n_neg: int = 4, seed: int = 42,
                     keys: Sequence[str] = ("user_id", "target_movie_id", "ts"),
                     rounds: int = 4) -> DataFrame:
    """Draw ``n_neg`` distinct unseen movies per positive sample, uniformly and exactly.

    Output: the positive row (label 1) and its negatives (label 0), each
    carrying every input column, with ``movie_id`` the row's movie.  Once the
    user's unseen movies run out, the pick is movie 0.  See
    :func:`draw_negatives`, which takes the rows of a sample only once.
    """
    universe = movie_numbers(inter)
    picked = draw_negatives(positives, inter, universe, n_neg, seed, keys, rounds)
    rows = picked.select("*", F.explode(F.concat(F.array(F.lit(None).cast("int")), "picks")).alias("midx")).drop("picks")
    is_positive = F.col("midx").isNull()
    return (rows.join(universe.withColumnRenamed("movie_id", "_drawn"), "midx", "left")
            .withColumn("movie_id", F.when(is_positive, F.col(keys[1])).otherwise(F.coalesce("_drawn", F.lit(0).cast("long"))))
            .withColumn("label", F.when(is_positive, 1).otherwise(0))
            .drop("midx", "_drawn"))


def movie_numbers(inter: DataFrame) -> DataFrame:
    """The movies of ``inter`` numbered from 0 (``midx``) by id, written once."""
    path = scratch_path(inter.sparkSession, "movie-numbers")
    dense_index(inter, "movie_id", "midx").write.mode("errorifexists").parquet(path)
    return inter.sparkSession.read.parquet(path)


def draw_negatives(positives: DataFrame, inter: DataFrame, universe: DataFrame, n_neg: int = 4, seed: int = 42,
                   keys: Sequence[str] = ("user_id", "target_movie_id", "ts"), rounds: int = 4) -> DataFrame:
    """Add ``picks`` to each sample: numbers (``universe``) of ``n_neg`` distinct movies its user has not rated.

    A user's rated movies are one sorted array, which meets the user's samples
    in packs of ``_PACK_ROWS``.  Users who have rated at most half the
    catalogue draw by rejection, each draw being looked up in that array.
    Others, and the rare samples still short after ``rounds`` rounds, draw
    ranks among the unseen movies; the array tells which movie has a rank.
    Slots beyond the unseen movies get -1.  Draws depend on ``seed`` and
    ``keys`` only.
    """
    n_items = universe.count()
    seen = (inter.select("user_id", "movie_id").distinct().join(universe, "movie_id")
            .groupBy("user_id").agg(F.sort_array(F.collect_list("midx")).alias("_seen")))
    packs = (positives.select("user_id", F.struct(*positives.columns).alias("_row"))
             .repartition("user_id").sortWithinPartitions("user_id")
             .withColumn("_pack", F.floor(F.monotonically_increasing_id() / _PACK_ROWS))
             .groupBy("user_id", "_pack").agg(F.collect_list("_row").alias("_rows")))
    nothing = F.array().cast("array<int>")
    known = F.coalesce("_seen", nothing)
    # halving steps of a binary search in the array, largest first
    steps = F.expr("transform(sequence(cast(log2(size(_seen) + 1) as int), 0, -1), b -> shiftleft(1, b))")

    def below(holds) -> Column:
        """How many leading movies of the sorted array satisfy ``holds(movie, position)``."""
        return F.aggregate("_steps", F.lit(0), lambda at, step: F.when(
            holds(F.get("_seen", at + step - 1), at + step - 1), at + step).otherwise(at))

    def draw(row: Column) -> Column:
        key_cols = [row[k] for k in keys]

        def take(found: Column, r: int, a: Column) -> Column:
            x = F.floor(uniform(seed, "negative", *key_cols, F.lit(r), a) * F.lit(n_items)).cast("int")
            # bound once by the inner transform, so that a draw is hashed once
            fresh = F.filter(F.transform(F.array(x), lambda m: F.when(
                F.array_contains(found, m) | (F.coalesce(F.get("_seen", below(lambda s, _: s <= m) - 1), F.lit(-1)) == m),
                F.lit(None).cast("int")).otherwise(m)), lambda m: m.isNotNull())
            return F.concat(found, fresh)

        def attempt(found: Column, r: int) -> Column:
            if r == rounds:
                return exact()
            return F.aggregate(F.sequence(F.lit(0), F.lit((2 * n_neg << r) - 1)), found,
                               lambda acc, a: F.when(F.size(acc) >= n_neg, acc).otherwise(take(acc, r, a)),
                               lambda acc: F.when(F.size(acc) >= n_neg, acc).otherwise(attempt(acc, r + 1)))

        def exact() -> Column:
            def step(acc, k):
                left = F.col("_pool") - k
                rank = F.floor(uniform(seed, "negative-exact", *key_cols, k) * left).cast("int")
                pick = F.aggregate(F.array_sort(acc), rank, lambda p, q: F.when(q <= p, p + 1).otherwise(p))
                return F.concat(acc, F.array(F.when(left > 0, pick).otherwise(F.lit(-1))))

            ranks = F.aggregate(F.sequence(F.lit(0), F.lit(n_neg - 1)), nothing, step)
            return F.transform(ranks, lambda p: F.when(p < 0, p).otherwise(p + below(lambda s, at: s - at <= p)))

        return F.when(F.col("_roomy"), attempt(nothing, 0)).otherwise(exact())

    drawn = (packs.join(seen, "user_id", "left").withColumn("_seen", known)
             .withColumn("_pool", (F.lit(n_items) - F.size("_seen")).cast("long")).withColumn("_steps", steps)
             .withColumn("_roomy", (F.col("_pool") * 2 >= F.lit(n_items)) & (F.col("_pool") >= F.lit(2 * n_neg)))
             .select(F.explode(F.transform("_rows", lambda row: F.struct(row.alias("row"), draw(row).alias("picks")))).alias("_one")))
    return drawn.select("_one.row.*", "_one.picks")


def history_length_stats(samples: DataFrame, len_col: str = "history_len", full: int = 50) -> DataFrame:
    """Mean, median, min, max of history lengths and shares under 5 and full.

    Lengths take at most ``full + 1`` values, so they are counted first and
    the median is a weighted percentile over the counts.
    """
    counts = samples.groupBy(F.col(len_col).alias("len")).agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c")
    return counts.agg(
        (F.sum(F.col("len") * F.col("c")) / total).alias("mean_len"),
        F.expr("percentile(len, 0.5, c)").alias("median_len"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        (F.sum(F.when(F.col("len") < 5, F.col("c")).otherwise(0)) / total).alias("share_under_5"),
        (F.sum(F.when(F.col("len") >= full, F.col("c")).otherwise(0)) / total).alias("share_full"))


def number_samples(samples: DataFrame) -> DataFrame:
    """Number a user's samples 1..n in time order (seq 2.. of interactions)."""
    return rank_within(samples, ["user_id"], ["ts", "target_movie_id", "rating"],
                       rank_col="sample_seq", count_col="n_samples")
