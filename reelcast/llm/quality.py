"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts become counts of hashed byte trigrams weighted by rarity, with marks for
length and for words repeated in a row, and are projected on the leading
singular directions of a bounded labelled sample.  Every
document is compared with all sample vectors by exact blocked cosine products;
its nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.llm.language_id import held_out
from reelcast.llm.storage import with_text_columns
from reelcast.llm.text_arrays import pieces, runs, utf8, word_hashes
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

BUCKETS = 1 << 11
_LENGTHS = 32
_REPEATS = 9
_PIECE = 1 << 20


@dataclass(frozen=True)
class Neighbours:
    """The labelled sample in latent space and the projection that leads there."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int


def _repeat_share(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's words that equal the word before them."""
    same, words, last = np.zeros(len(bounds) - 1), np.ones(len(bounds) - 1), (0, -1)
    for a, b in pieces(data, limit=_PIECE):
        with np.errstate(over="ignore"):
            starts, hashes = word_hashes(data[a:b], np.maximum(bounds - a, 0))
        row = np.searchsorted(bounds, starts + a, "right") - 1
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
        same += np.bincount(row[again], minlength=len(same))
        words += np.bincount(row, minlength=len(same))
        if len(row):
            same[row[0]] += last == (hashes[0], row[0])
            last = hashes[-1], row[-1]
    return same / words


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row a text: log counts of hashed byte trigrams, then marks for its length and its repeated words."""
    rows = len(bounds) - 1
    counts = np.zeros(rows * BUCKETS)
    for a in range(0, max(0, len(data) - 2), _PIECE):
        piece = data[a : a + _PIECE + 2].astype(np.uint32)
        code = piece[:-2] * np.uint32(0x9E3779B1) + piece[1:-1] * np.uint32(0x85EBCA77) + piece[2:] * np.uint32(0xC2B2AE3D)
        code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(21)
        at = np.arange(a, a + len(code))
        row = np.searchsorted(bounds, at, "right") - 1 if rows > 1 else np.zeros(len(at), np.int64)
        whole = at + 2 < bounds[row + 1]
        counts += np.bincount(row[whole] * BUCKETS + code[whole], minlength=len(counts))
    marks = np.zeros((rows, _LENGTHS + _REPEATS), np.float32)
    marks[np.arange(rows), np.minimum(np.log2(np.diff(bounds) + 1).astype(int), _LENGTHS - 1)] = 0.25
    marks[np.arange(rows), _LENGTHS + np.ceil(_repeat_share(data, bounds) * (_REPEATS - 1)).astype(int)] = 1
    return np.hstack([np.log1p(counts).reshape(rows, BUCKETS).astype(np.float32), marks])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weighted(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Trigram counts times their rarity; marks as heavy as all trigrams together."""
    grams = x[:, :BUCKETS] * weight
    return np.hstack([grams, x[:, BUCKETS:] * np.maximum(np.linalg.norm(grams, axis=1, keepdims=True), 1)])


def fit_neighbours(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
                   sample_rows: int = 4000, dimensions: int = 64, nearest: int = 15) -> Neighbours:
    """Fit the space on the ``sample_rows`` labelled rows of least id hash; rows without a label are not used."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where(F.col("label").isin(0, 1))
    chosen = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi in runs(offsets):
                found = text_features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[lo:hi].astype(np.int32)), pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())],
                    names=["label", "features"])

    # sample_rows bounds both the broadcast ids and the 4 kB a row that come to the driver
    found = (rows.join(F.broadcast(chosen), "id", "left_semi").select(F.col("label").cast("int").alias("label"), "text")
             .mapInArrow(features, "label int, features binary").collect())
    found.sort(key=lambda r: (r["features"], r["label"]))
    width = BUCKETS + _LENGTHS + _REPEATS
    x = np.array([np.frombuffer(r["features"], np.float16) for r in found], np.float32).reshape(-1, width)
    labels = np.array([r["label"] for r in found], np.float32)
    weight = (np.log((1 + len(x)) / (1 + (x[:, :BUCKETS] > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _unit(_weighted(x, weight))
    # leading right singular vectors by subspace iteration
    basis = np.random.default_rng(0).standard_normal((width, dimensions)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    return Neighbours(weight, basis, _unit(x @ basis).astype(np.float32), labels, nearest)


def vote(texts: pa.Array, model: Neighbours) -> np.ndarray:
    """Similarity-weighted share of label 1 among each text's nearest labelled neighbours."""
    data, offsets = utf8(texts)
    scores = np.full(len(texts), 0.5)
    near = min(model.nearest, len(model.labels))
    if not near:
        return scores
    for lo, hi in runs(offsets):
        found = text_features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        cosine = _unit(_weighted(found, model.weight) @ model.basis) @ model.vectors.T
        at = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosine, at, 1), 1e-6)
        scores[lo:hi] = (weight * model.labels[at]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(scores, 0, 1)


def score_quality(docs: DataFrame, model: Neighbours, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from score 0.5 on) to every document.

    Null and empty texts are scored like the shortest labelled texts; without
    any labelled row all scores are 0.5.  Existing columns of the two names
    are replaced.
    """
    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = vote(texts, model)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return with_text_columns(docs, text_col, fields, compute)


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labelled rows."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where("quality is not null")
    model = fit_neighbours(docs.join(labels.where(~held_out("doc_id", 3, 1)), "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
