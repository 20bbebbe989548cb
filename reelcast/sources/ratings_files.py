"""Raw rating export lines to typed ratings, with a quarantine for unparsable lines.

``.dat`` files are headerless and ``::``-separated; ``.csv`` files have a
header line and use commas; any other suffix is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"
CSV_HEADER = "UserID,MovieID,Rating,Timestamp"  # the header line of .csv rating exports


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty, non-header line: status ok with typed values, or rejected with a reason.

    Reasons, first that applies: 'format' (unsupported suffix), 'fields' (not
    four fields), 'number' (a field not all ASCII digits), 'range' (ids below
    1 or rating outside 1..5).
    """
    text = F.regexp_replace(F.regexp_replace("line", f"^{BOM}", ""), r"[ \r]+$", "")
    is_dat = F.col("file").endswith(".dat")
    is_csv = F.col("file").endswith(".csv")
    fields = (F.when(is_dat, F.split(F.col("_t"), "::", -1))
              .when(is_csv, F.split(F.col("_t"), ",", -1)))
    digits = F.forall(F.col("_f"), lambda x: x.rlike("^[0-9]+$"))
    num = [F.col("_f")[i].try_cast("long") for i in range(4)]
    in_range = (num[0] >= 1) & (num[1] >= 1) & num[2].between(1, 5) & num[3].isNotNull()
    reason = (F.when(~(is_dat | is_csv), "format")
              .when(F.size("_f") != 4, "fields")
              .when(~digits, "number")
              .when(~F.coalesce(in_range, F.lit(False)), "range"))
    ok = F.col("reason").isNull()
    return (lines.withColumn("_t", text)
            .where((F.col("_t") != "") & ~(is_csv & (F.col("line_no") == 1)))
            .withColumn("_f", fields)
            .withColumn("reason", reason)
            .select("line_id", "file", "line_no",
                    F.when(ok, "ok").otherwise("rejected").alias("status"), "reason",
                    F.when(ok, num[0]).alias("user_id"), F.when(ok, num[1]).alias("movie_id"),
                    F.when(ok, num[2].cast("float")).alias("rating"), F.when(ok, num[3]).alias("ts")))


def read_rating_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed ratings from export files on storage: (file, user_id, movie_id, rating, ts).

    ``.dat`` files are headerless and ``::``-separated; ``.csv`` files use
    commas after their header line, which is recognised by its text; a path
    with any other suffix is an error.  Lines that do not parse are dropped
    here; :func:`parse_rating_lines` reports them with reasons when the lines
    are kept as a table.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    bad = [p for p in paths if not (p.endswith(".dat") or p.endswith(".csv"))]
    if bad:
        raise ValueError(f"unsupported rating file format: {bad}")
    raw = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    text = F.regexp_replace(F.regexp_replace("line", f"^{BOM}", ""), r"[ \r]+$", "")
    lines = (raw.withColumn("_t", text)
             .where(~(F.col("file").endswith(".csv") & (F.col("_t") == CSV_HEADER)))
             # a text scan has no line numbers; 0 marks them unknown (the header is already gone)
             .select("file", F.lit(0).cast("long").alias("line_id"), F.lit(0).cast("long").alias("line_no"),
                     F.col("line")))
    parsed = parse_rating_lines(lines)
    return parsed.where(F.col("status") == "ok").select("file", "user_id", "movie_id", "rating", "ts")
