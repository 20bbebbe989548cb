"""Texts for the semantic encoder and batch encoding of them.

Movies are rendered as an instruction followed by title and genres; users as
their recent training history.  Encoding is a caller-supplied callable that
maps a list of texts to a matrix, run over Arrow batches with
``mapInPandas`` so it is built once per task and fed many rows at a time.
The default encoder is a signed hashed bag of words that reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.operators.splits import number_interactions
from reelcast.session import ship_package

ITEM_INSTRUCTION = "Represent this movie for retrieval:"  # default encoder instruction for movies
DIMENSIONS = 128
BATCH_ROWS = 32

Encoder = Callable[[Sequence[str]], np.ndarray]


def _clean(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(""))


def item_text(movies: DataFrame, instruction: str = ITEM_INSTRUCTION) -> DataFrame:
    """``<instruction> title=<title> genre=<genres>`` per movie, with no id in the text."""
    text = F.concat(F.lit(instruction), F.lit(" title="), F.coalesce(F.trim("title"), F.lit("")),
                    F.lit(" genre="), _clean("genres"))
    return movies.select("movie_id", text.alias("text"))


def user_text(train: DataFrame, movies: DataFrame, n: int = 50, query: str = "") -> DataFrame:
    """Each user's last ``n`` training movies, oldest first, as ``title=... genre=...`` joined by `` | ``.

    The cut is taken before unknown movies are dropped; users left with no
    movie are dropped.  ``query`` is appended with no separator.
    """
    numbered = number_interactions(train)
    recent = numbered.where(F.col("seq") > F.col("n") - n).select("user_id", "seq", "movie_id")
    piece = F.concat(F.lit("title="), F.coalesce(F.trim("title"), F.lit("")), F.lit(" genre="), _clean("genres"))
    known = recent.join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", F.struct("seq", piece.alias("t")).alias("p"))
    grouped = known.groupBy("user_id").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    return grouped.select("user_id",
                          F.concat(F.array_join(F.col("ps.t"), " | "), F.lit(query)).alias("text"),
                          F.size("ps").cast("int").alias("n_items"))


_WORD = re.compile(r"\w+", re.UNICODE)


def hashed_bag_encoder(dimensions: int = DIMENSIONS) -> Encoder:
    """A signed hashed bag of lower-cased words: word w adds +-1 at a hashed position."""
    import xxhash

    def encode(texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), dimensions), dtype=np.float32)
        for r, text in enumerate(texts):
            for word in _WORD.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(word)
                out[r, h % dimensions] += 1.0 if (h >> 63) == 0 else -1.0
        return out

    return encode


def embed(texts: DataFrame, id_col: str, make_encoder: Callable[[], Encoder] | None = None,
          batch_rows: int = BATCH_ROWS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Encode the ``text`` column to ``vector`` (array<float>) in batches of ``batch_rows``.

    ``make_encoder`` builds the encoder once per task (for a model, that is
    where weights load); it defaults to :func:`hashed_bag_encoder`.
    """
    ship_package(texts.sparkSession)
    factory = make_encoder or (lambda: hashed_bag_encoder(dimensions))

    def run(batches):
        encoder = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                mat = np.asarray(encoder(part["text"].tolist()), dtype=np.float32)
                yield pd.DataFrame({id_col: part[id_col].to_numpy(), "vector": list(mat)})

    return texts.select(id_col, "text").mapInPandas(run, f"{id_col} long, vector array<float>")
