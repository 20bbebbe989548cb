"""Building blocks of the ranking models as column expressions and grouped sums.

Factorization-machine pairwise terms are sums over rows, so they are grouped
aggregations over exploded factors rather than per-list Python.  Dice
normalises each dimension with statistics of the whole table, never of one
Arrow batch, so a score does not depend on how rows are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fm_pairwise(rows: DataFrame, group: str, factors: str, n_factors: int | None = None) -> DataFrame:
    """Per group: 0.5 * sum_d((sum_i v_id)^2 - sum_i v_id^2) over the rows' factor arrays.

    Equal to the sum of dot products over unordered pairs of rows.  Rows with
    a null factor array are left out; ``n_factored`` counts the rows used.
    Groups with no usable row give 0.
    """
    f = F.col(factors)
    if n_factors is not None:
        f = F.slice(f, 1, n_factors)
    usable = rows.select(group, f.alias("_f")).where(F.col("_f").isNotNull())
    cells = (usable.select(group, F.posexplode("_f").alias("_d", "_v"))
             .groupBy(group, "_d")
             .agg(F.sum(F.col("_v").cast("double")).alias("_s"),
                  F.sum(F.col("_v").cast("double") * F.col("_v")).alias("_q")))
    terms = cells.groupBy(group).agg((0.5 * F.sum(F.col("_s") * F.col("_s") - F.col("_q"))).alias("term"))
    counts = usable.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("n_factored"))
    groups = rows.select(group).distinct()
    return (groups.join(counts, group, "left").join(terms, group, "left")
            .select(group, F.coalesce("term", F.lit(0.0)).alias("term"),
                    F.coalesce("n_factored", F.lit(0)).cast("int").alias("n_factored")))


def dimension_stats(df: DataFrame, col: str) -> tuple[list[float], list[float]]:
    """Per-dimension mean and population variance of an array column over non-null rows.

    The result has one pair per dimension, so it is small whatever the row count.
    """
    stats = (df.where(F.col(col).isNotNull())
             .select(F.posexplode(col).alias("d", "x"))
             .groupBy("d").agg(F.avg(F.col("x").cast("double")).alias("m"),
                               F.var_pop(F.col("x").cast("double")).alias("v"))
             .orderBy("d").collect())
    return [r["m"] for r in stats], [r["v"] for r in stats]


def dice(df: DataFrame, col: str, means: list[float], variances: list[float], alpha: float = 0.0,
         eps: float = 1e-8, out_type: str = "float") -> DataFrame:
    """Dice activation per dimension: p = sigmoid((x - m) / sqrt(v + eps)), y = p x + (1 - p) alpha x."""
    m = F.array(*[F.lit(float(x)) for x in means])
    s = F.array(*[F.lit(float((v + eps) ** 0.5)) for v in variances])

    def act(x, i):
        xd = x.cast("double")
        p = 1.0 / (1.0 + F.exp(-(xd - F.get(m, i)) / F.get(s, i)))
        return (p * xd + (1.0 - p) * F.lit(float(alpha)) * xd).cast(out_type)

    return df.withColumn(col, F.when(F.col(col).isNotNull(), F.transform(col, act)))
