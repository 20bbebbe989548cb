"""List reranking: prompts, model replies, category diversity and their metrics.

A ranked list is the rows of one ``list_id`` with ranks 1..n; lists are short
(a serving response), so work per list uses bounded windows or array
functions over the list, never pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.text import norm_category, norm_parent

FULL_WIDTH_DIGITS = "０１２３４５６７８９"  # U+FF10..U+FF19, read as 0-9
IDEOGRAPHIC_SPACE = "　"
BRACKET_LIST = r"\[\s*+\d++(?:\s*+,\s*+\d++)*+\s*+\]"  # possessive, so that a long list needs no stack


def with_categories(lists: DataFrame) -> DataFrame:
    return (lists.withColumn("cat", norm_category("category"))
            .withColumn("parent", norm_parent("parent_category", "category")))


def top(lists: DataFrame, k: int = 10) -> DataFrame:
    return lists.where(F.col("rank").between(1, k))


def category_profile(lists: DataFrame, k: int = 10) -> DataFrame:
    """Per list and normalised category in the top k: count and 0-based positions."""
    rows = with_categories(top(lists, k))
    return (rows.groupBy("list_id", F.col("cat").alias("category"))
            .agg(F.count(F.lit(1)).cast("int").alias("count"),
                 F.sort_array(F.collect_list((F.col("rank") - 1).cast("int"))).alias("positions")))


def score_summary(lists: DataFrame, k: int = 5) -> DataFrame:
    """Best score, mean of the top k, lowest score, population deviation, scored rows."""
    scored = lists.where(F.col("score").isNotNull())
    w = Window.partitionBy("list_id").orderBy(F.desc("score"))
    top_k = scored.withColumn("_r", F.row_number().over(w))
    agg = top_k.groupBy("list_id").agg(
        F.max("score").alias("max_score"),
        F.avg(F.when(F.col("_r") <= k, F.col("score"))).alias("top5_mean"),
        F.min("score").alias("min_score"), F.stddev_pop("score").alias("std_score"),
        F.count(F.lit(1)).alias("n_scored"))
    ids = lists.select("list_id").distinct()
    return (ids.join(agg, "list_id", "left")
            .withColumn("n_scored", F.coalesce("n_scored", F.lit(0)).cast("long")))


def build_prompts(lists: DataFrame) -> DataFrame:
    """One list-wise prompt per list: task, numbered candidates, answer format."""
    line = F.format_string(
        "%d. movie_id=%d | category=%s | score=%s", F.col("rank"), F.col("movie_id"),
        F.coalesce(F.col("category"), F.lit("unknown")),
        F.when(F.col("score").isNull(), F.lit("n/a")).otherwise(F.format_string("%.4f", F.col("score"))))
    per_list = (lists.groupBy("list_id")
                .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("rows"))
                .withColumn("n_candidates", F.size("rows").cast("int")))
    header = F.lit("You rerank movie recommendations for one user. Order the candidates below "
                   "from most to least relevant, keeping the list varied in category.\nCandidates:\n")
    footer = F.format_string(
        "\nAnswer with one bracketed, comma-separated list of all %d positions, for example [2, 1, 3].",
        F.col("n_candidates"))
    prompt = F.concat(header, F.array_join(F.col("rows.line"), "\n"), footer)
    return per_list.select("list_id", "n_candidates", prompt.alias("prompt"))


def parse_positions(reply: F.Column) -> F.Column:
    """The integers of the last bracketed list of unsigned integers in a reply, or null."""
    text = F.translate(reply, FULL_WIDTH_DIGITS + IDEOGRAPHIC_SPACE, "0123456789 ")
    found = F.regexp_extract_all(text, F.lit(BRACKET_LIST), 0)
    last = F.try_element_at(found, F.lit(-1))
    numbers = F.regexp_extract_all(last, F.lit(r"\d+"), 0)
    return F.when(last.isNotNull(), F.transform(numbers, lambda s: s.try_cast("int")))


def parse_rankings(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", "list_id", parse_positions(F.col("reply")).alias("positions"))


def list_sizes(lists: DataFrame) -> DataFrame:
    return lists.groupBy("list_id").agg(F.count(F.lit(1)).cast("int").alias("n"))


def validate_rankings(parsed: DataFrame, lists: DataFrame) -> DataFrame:
    """valid: positions sorted equal 1..n with n >= 1; reason unparsed, length or values."""
    joined = (parsed.join(list_sizes(lists), "list_id", "left")
              .withColumn("n", F.coalesce("n", F.lit(0))))
    perm = (F.col("n") >= 1) & F.coalesce(
        F.array_sort("positions") == F.sequence(F.lit(1), F.greatest(F.col("n"), F.lit(1))), F.lit(False))
    valid = F.col("positions").isNotNull() & (F.size("positions") == F.col("n")) & perm
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col("positions").isNull(), "unparsed")
              .when(F.size("positions") != F.col("n"), "length")
              .otherwise("values"))
    return joined.select("reply_id", "list_id", "positions", "n", valid.alias("valid"), reason.alias("reason"))


def chosen_replies(replies: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list, the valid reply with the latest received_at (ties: larger reply_id)."""
    checked = validate_rankings(
        replies.select("reply_id", "list_id", "received_at", parse_positions(F.col("reply")).alias("positions")),
        lists).where(F.col("valid"))
    timed = replies.select("reply_id", "received_at")
    best = (checked.join(timed, "reply_id")
            .groupBy("list_id").agg(F.max(F.struct("received_at", "reply_id", "positions")).alias("b")))
    return best.select("list_id", F.col("b.positions").alias("positions"))


def apply_rankings(lists: DataFrame, replies: DataFrame) -> DataFrame:
    """Reorder lists by their chosen valid reply: output position j takes input rank positions[j]."""
    chosen = chosen_replies(replies, lists)
    order = chosen.select("list_id", F.posexplode("positions").alias("j", "source_rank"))
    return (order.join(lists.withColumnRenamed("rank", "source_rank"), ["list_id", "source_rank"])
            .select("list_id", (F.col("j") + 1).cast("int").alias("rank"), "movie_id", "category", "score",
                    F.col("source_rank").cast("int")))


def interleave_categories(lists: DataFrame) -> DataFrame:
    """Round-robin over categories, larger groups first, order kept within a group."""
    rows = with_categories(lists)
    grp = Window.partitionBy("list_id", "cat")
    rows = (rows.withColumn("_pos", F.row_number().over(grp.orderBy("rank")))
            .withColumn("_size", F.count(F.lit(1)).over(grp))
            .withColumn("_first", F.min("rank").over(grp)))
    w = Window.partitionBy("list_id").orderBy("_pos", F.desc("_size"), "_first")
    return rows.select("list_id", F.row_number().over(w).cast("int").alias("rank"), "movie_id",
                       F.col("cat").alias("category"), F.col("rank").cast("int").alias("source_rank"))


def _scatter_arrays(lists: DataFrame, k: int, head_cap: int) -> DataFrame:
    """(list_id, picks): the fallback order as an array of (rank, movie_id, cat, parent)."""
    rows = with_categories(lists)
    per_list = (rows.groupBy("list_id")
                .agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id", "cat", "parent"))).alias("rows")))
    head = F.col("rows")[0]["cat"]
    head_seen = F.transform(F.col("rows"), lambda r, i: F.size(F.filter(
        F.slice(F.col("rows"), 1, i + 1), lambda q: q["cat"] == head)))
    pool = F.transform(F.filter(F.arrays_zip(F.col("rows").alias("r"), head_seen.alias("h")),
                                lambda z: (z["r"]["cat"] != head) | (z["h"] <= head_cap)),
                       lambda z: z["r"])

    def step(acc, _):
        remaining = acc["pool"]
        last = F.element_at(acc["out"], -1)["cat"]
        other = F.filter(remaining, lambda x: x["cat"] != last)
        pick = F.when(F.size(other) > 0, other[0]).otherwise(remaining[0])
        grow = F.size(remaining) > 0
        return F.struct(
            F.when(grow, F.concat(acc["out"], F.array(pick))).otherwise(acc["out"]).alias("out"),
            F.when(grow, F.filter(remaining, lambda x: x["rank"] != pick["rank"])).otherwise(remaining).alias("pool"))

    init = F.struct(F.slice(F.col("_pool"), 1, 1).alias("out"),
                    F.slice(F.col("_pool"), 2, F.greatest(F.size("_pool") - 1, F.lit(0))).alias("pool"))
    return (per_list.withColumn("_pool", pool)
            .withColumn("picks", F.aggregate(F.sequence(F.lit(1), F.lit(max(k - 1, 1))), init, step)["out"])
            .select("list_id", F.slice("picks", 1, k).alias("picks")))


def scatter_categories(lists: DataFrame, k: int = 10, head_cap: int = 2) -> DataFrame:
    """Fallback rerank: at most ``head_cap`` rows of the top category, no two neighbours alike.

    Starts with rank 1, then repeatedly the best remaining row whose category
    differs from the previous pick, else the best remaining; stops at k.
    """
    picks = _scatter_arrays(lists, k, head_cap)
    return (picks.select("list_id", F.posexplode("picks").alias("j", "p"))
            .select("list_id", (F.col("j") + 1).cast("int").alias("rank"), F.col("p.movie_id").alias("movie_id"),
                    F.col("p.cat").alias("category"), F.col("p.rank").cast("int").alias("source_rank")))


def rerank(lists: DataFrame, replies: DataFrame, k: int = 10) -> DataFrame:
    """Model order where the list has a valid reply, else the scatter fallback; cut to k."""
    model = (apply_rankings(lists, replies).where(F.col("rank") <= k)
             .select("list_id", "rank", "movie_id", "source_rank", F.lit(True).alias("used_model")))
    fallback_lists = lists.join(model.select("list_id").distinct(), "list_id", "left_anti")
    fallback = (scatter_categories(fallback_lists, k)
                .select("list_id", "rank", "movie_id", "source_rank", F.lit(False).alias("used_model")))
    return model.unionByName(fallback)


def _diversity_of_arrays(per_list: DataFrame, col: str, k: int) -> DataFrame:
    """Per list, from an array of (cat, parent) of its top k: distinct categories / k and mean pair distance.

    A pair of equal category is 0 apart, of equal parent 0.5, otherwise 1.
    The array holds at most k entries, so the pairs are summed inside it.
    """
    r = F.col(col)
    n = F.size(r)

    def dist_after(i):
        return F.aggregate(F.slice(r, i + 2, F.greatest(n, F.lit(1))), F.lit(0.0),
                           lambda acc, y: acc + F.when(y["cat"] == r[i]["cat"], 0.0)
                           .when(y["parent"] == r[i]["parent"], 0.5).otherwise(1.0))

    dist = F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), dist_after), F.lit(0.0), lambda a, b: a + b)
    total = n * (n - 1) / 2
    n_categories = F.size(F.array_distinct(F.transform(r, lambda x: x["cat"])))
    return per_list.select("list_id", n_categories.cast("int").alias("n_categories"),
                           (n_categories / F.lit(float(k))).alias("diversity"),
                           F.when(total > 0, dist / total).otherwise(F.lit(0.0)).alias("ild"),
                           total.cast("int").alias("n_pairs"))


def _diversity_of(rows: DataFrame, k: int) -> DataFrame:
    """Diversity of each list's rows (already cut to the top k): one grouping per list."""
    per_list = rows.groupBy("list_id").agg(F.collect_list(F.struct("cat", "parent")).alias("_r"))
    return _diversity_of_arrays(per_list, "_r", k)


def category_diversity(lists: DataFrame, k: int = 10) -> DataFrame:
    return _diversity_of(with_categories(top(lists, k)), k).select("list_id", "n_categories", "diversity")


def intra_list_distance(lists: DataFrame, k: int = 10) -> DataFrame:
    return _diversity_of(with_categories(top(lists, k)), k).select("list_id", "ild", "n_pairs")


def diversity_report(lists: DataFrame, k: int = 10) -> DataFrame:
    """Diversity and intra-list distance of the top k before and after the scatter fallback."""
    before = _diversity_of(with_categories(top(lists, k)), k)
    after = _diversity_of_arrays(_scatter_arrays(lists, k, 2), "picks", k)
    b = before.select("list_id", F.col("diversity").alias("div_before"), F.col("ild").alias("ild_before"))
    a = after.select("list_id", F.col("diversity").alias("div_after"), F.col("ild").alias("ild_after"))
    return (b.join(a, "list_id")
            .select("list_id", "div_before", "div_after", (F.col("div_after") - F.col("div_before")).alias("div_delta"),
                    "ild_before", "ild_after", (F.col("ild_after") - F.col("ild_before")).alias("ild_delta"),
                    ((F.col("ild_after") - F.col("ild_before")) / (F.col("ild_before") + 1e-8)).alias("ild_gain")))
