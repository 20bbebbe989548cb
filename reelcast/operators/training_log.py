"""Training-log analytics: rolling smoothing, gradient stability and loss convergence.

A log has one row per (run, step, metric) write; a restarted run writes some
steps again, and the write with the latest ``logged_at`` counts.  Curves are
ordered by step within (run, metric).  Positions come from the skew-safe
:func:`rank_within`, so a run with a very long log is not held by one task:
rolling frames become an equi-join on neighbouring positions and percentiles
a lookup of the two ranks around the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within

CURVE_KEYS = ["run", "metric"]


def latest_steps(log: DataFrame) -> DataFrame:
    """One row per (run, metric, step): the value of its latest write."""
    return (log.groupBy("run", "metric", "step")
            .agg(F.max_by("value", "logged_at").alias("value")))


def _usable(col: str = "value") -> F.Column:
    return F.col(col).isNotNull() & ~F.isnan(col)


def smooth(log: DataFrame, window: int = 5) -> DataFrame:
    """Centred rolling mean and sample deviation of each curve.

    The frame of a row is the up to ``window`` rows around it (partial at the
    ends); null and NaN values are left out of the statistics.  A frame with
    one usable value has deviation 0; one with none has null statistics.
    """
    half = window // 2
    curve = rank_within(latest_steps(log), CURVE_KEYS, ["step"], rank_col="pos")
    neighbours = (curve.where(_usable())
                  .select(*CURVE_KEYS, F.col("value").alias("v"),
                          F.explode(F.sequence(F.col("pos") - half, F.col("pos") + half)).alias("pos")))
    stats = neighbours.groupBy(*CURVE_KEYS, "pos").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.count("v").alias("k"))
    return (curve.join(stats, CURVE_KEYS + ["pos"], "left")
            .select("run", "metric", F.col("step").cast("int").alias("step"), "value", "mean",
                    F.when(F.col("k") > 0, F.coalesce(F.col("std"), F.lit(0.0))).alias("std")))


def exact_percentile(values: DataFrame, group: list[str], col: str, q: float, out: str) -> DataFrame:
    """Per group, the ``q`` quantile of ``col`` with linear interpolation between ranks."""
    ranked = rank_within(values.select(*group, col), group, [col], rank_col="_r", count_col="_n")
    pos = F.lit(float(q)) * (F.col("_n") - 1)
    lo = F.floor(pos) + 1
    hi = F.ceil(pos) + 1
    near = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return (near.groupBy(*group).agg(
        F.max(F.when(F.col("_r") == lo, F.col(col))).alias("_lo"),
        F.max(F.when(F.col("_r") == hi, F.col(col))).alias("_hi"),
        F.first(pos - F.floor(pos)).alias("_frac"))
        .select(*group, (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(out)))


def stability(log: DataFrame, metric: str = "grad_norm", baseline: str = "din_full",
              q: float = 0.9, n_spikes: int = 5) -> DataFrame:
    """Per run: spread and peaks of one metric, and their ratios to the baseline run."""
    vals = latest_steps(log.where(F.col("metric") == metric)).where(_usable()).select("run", "step", "value")
    per_run = vals.groupBy("run").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    p = exact_percentile(vals, ["run"], "value", q, "p90")
    above = (vals.join(p, "run").where(F.col("value") > F.col("p90")).select("run", "step"))
    first = rank_within(above, ["run"], ["step"], rank_col="_k").where(F.col("_k") <= n_spikes)
    spikes = first.groupBy("run").agg(F.sort_array(F.collect_list(F.col("step").cast("int"))).alias("spike_steps"))
    # one row in any case, of nulls without the baseline run
    base = per_run.where(F.col("run") == baseline).agg(F.first("std").alias("_bstd"), F.first("max").alias("_bmax"))

    def ratio(value: str, to: str) -> F.Column:
        return F.when(F.col(to).isNotNull(), F.col(value) / F.greatest(F.col(to), F.lit(1e-8)))

    return (per_run.join(p, "run", "left").join(spikes, "run", "left")
            .crossJoin(F.broadcast(base))
            .select("run", "mean", "std", "min", "max", "p90",
                    F.coalesce(F.col("spike_steps"), F.array().cast("array<int>")).alias("spike_steps"),
                    ratio("std", "_bstd").alias("std_ratio"),
                    ratio("max", "_bmax").alias("peak_ratio")))


def convergence(log: DataFrame, run_a: str = "din_full", run_b: str = "din_sim",
                metric: str = "loss") -> DataFrame:
    """Steps to reach a shared loss threshold, speed-up and trapezoid areas of two runs."""
    vals = (latest_steps(log.where((F.col("metric") == metric) & F.col("run").isin(run_a, run_b)))
            .where(_usable()))
    curve = rank_within(vals, ["run"], ["step"], rank_col="pos", count_col="n")
    ends = curve.groupBy("run").agg(
        F.max(F.when(F.col("pos") == 1, F.col("value"))).alias("first"),
        F.max(F.when(F.col("pos") == F.col("n"), F.col("value"))).alias("last"),
        F.first("n").alias("n"), F.sum("value").alias("total"))
    threshold = ends.agg(((F.max("first") + F.min("last")) / 2).alias("threshold"))
    below = (curve.crossJoin(F.broadcast(threshold))  # one row
             .where(F.col("value") < F.col("threshold"))
             .groupBy("run").agg((F.min("pos") - 1).alias("hit")))
    per_run = (ends.join(below, "run", "left")
               .select("run", F.coalesce(F.col("hit"), F.col("n")).cast("int").alias("steps"),
                       (F.col("total") - (F.col("first") + F.col("last")) / 2).alias("area")))

    def pick(run: str, col: str) -> F.Column:
        return F.max(F.when(F.col("run") == run, F.col(col)))

    both = per_run.agg(pick(run_a, "steps").alias("steps_a"), pick(run_b, "steps").alias("steps_b"),
                       pick(run_a, "area").alias("area_a"), pick(run_b, "area").alias("area_b"))
    return (both.crossJoin(threshold)  # one row each
            .select("threshold", "steps_a", "steps_b",
                    F.when(F.col("steps_b").isNotNull(), F.col("steps_a") / F.greatest(F.col("steps_b"), F.lit(1))).cast("double").alias("speedup"),
                    "area_a", "area_b",
                    ((F.col("area_a") - F.col("area_b")) / F.col("area_a")).alias("area_gain")))
