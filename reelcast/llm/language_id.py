"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent byte n-grams (one to
four bytes of lower-cased letters, with word edges), most frequent first.  A
document's own list is compared with every profile: each n-gram adds the
distance between its two ranks, or the profile's length where the language
lacks it.  The language of least total distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.llm.storage import with_text_columns
from reelcast.llm.text_arrays import pieces, runs, utf8
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

UNDETERMINED = "und"
_EDGE = 1
_ORDERS = 4
_PIECE = 1 << 20

# Letters stay (A-Z lower-cased, bytes of non-ASCII characters as they are); all else is a word edge.
_FOLD = np.full(256, _EDGE, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Profiles:
    """Ranks of the n-grams of each language; ``length`` marks an n-gram that a language lacks."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    length: int


def _count_piece(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row << 32 | n-gram) keys of a run of texts, and their counts."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    letters = np.full(len(data) + len(bounds), _EDGE, np.uint8)
    rows = np.zeros(len(letters), np.int64)
    at = np.arange(len(data)) + row + 1
    letters[at] = _FOLD[data]
    rows[at] = row
    rows[at + 1] = row
    rows[bounds[:-1] + np.arange(len(bounds) - 1)] = np.arange(len(bounds) - 1)
    inner, wide = letters != _EDGE, letters.astype(np.int64)
    keys, code = [((rows << 32) | wide)[inner]], wide
    for n in range(2, _ORDERS + 1):
        code = (code[:-1] << 8) | wide[n - 1 :]
        valid = inner[1 : len(letters) - n + 2] | inner[:-1] if n == 2 else inner[1 : len(letters) - n + 2].copy()
        for k in range(2, n - 1):
            valid &= inner[k : len(letters) - n + 1 + k]
        keys.append(((rows[: len(code)] << 32) | code)[valid[: len(code)]])
    return np.unique(np.concatenate(keys), return_counts=True)


def ngram_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count of every distinct n-gram of every text, sorted by row and n-gram.

    A very long text is counted in pieces, so that memory stays bounded; they
    end between words, so no n-gram is cut.
    """
    if len(data) <= 2 * _PIECE:
        keys, counts = _count_piece(data, bounds)
    else:
        parts = [_count_piece(data[a:b], np.clip(bounds - a, 0, b - a)) for a, b in pieces(data, _FOLD == _EDGE, _PIECE)]
        every = np.concatenate([k for k, _ in parts])
        keys, back = np.unique(every, return_inverse=True)
        counts = np.bincount(back, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def predict(texts: pa.Array, profiles: Profiles) -> list[pa.Array]:
    """Language and score of every text of an Arrow column."""
    data, offsets = utf8(texts)
    names, scores = [], []
    for lo, hi in runs(offsets):
        part, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        row, code, count = ngram_counts(part, bounds)
        order = np.argsort((row << 32) | (0xFFFFFFFF - np.minimum(count, 0xFFFFFFFF)), kind="stable")
        row, code = row[order], code[order]
        rank = np.arange(len(row)) - np.searchsorted(row, np.arange(hi - lo))[row]
        row, code, rank = (x[rank < profiles.length] for x in (row, code, rank))
        size = np.bincount(row, minlength=hi - lo)
        best, least = np.full(hi - lo, -1), np.full(hi - lo, np.inf)
        if len(profiles.codes):
            at = np.minimum(np.searchsorted(profiles.codes, code), len(profiles.codes) - 1)
            known = profiles.codes[at] == code
            for k in range(len(profiles.languages)):
                theirs = np.where(known, profiles.ranks[k, at], profiles.length)
                out = np.where(theirs == profiles.length, profiles.length, np.abs(theirs - rank))
                total = np.bincount(row, weights=out, minlength=hi - lo)
                best, least = np.where(total < least, k, best), np.minimum(total, least)
        score = 1 - np.divide(least, size * profiles.length, out=np.ones(hi - lo), where=(size > 0) & np.isfinite(least))
        ascii_letters = np.concatenate([[0], np.cumsum((_FOLD[part] != _EDGE) & (part < 128))])[bounds]
        for k in range(hi - lo):
            lettered = ascii_letters[k + 1] > ascii_letters[k] or (
                size[k] > 0 and _has_letter(part[bounds[k] : bounds[k + 1]].tobytes()))
            names.append(profiles.languages[best[k]] if lettered and best[k] >= 0 else UNDETERMINED)
            scores.append(float(score[k]) if names[-1] != UNDETERMINED else 0.0)
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 rows_per_language: int = 1000, length: int = 400) -> Profiles:
    """Learn the profile of every language from up to ``rows_per_language`` rows of each.

    The rows are those of least id hash, so a rerun learns the same profiles;
    rows without text or language are not used.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "lang").withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= rows_per_language).select("id").distinct())
    # at most rows_per_language ids a language
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lo, hi in runs(offsets):
                row, code, n = ngram_counts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                for lang in set(langs[lo:hi]):
                    own = (langs[lo:hi] == lang)[row]
                    codes, back = np.unique(code[own], return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()),
                         pa.array(np.bincount(back, weights=n[own], minlength=len(codes)).astype(np.int64))],
                        names=["lang", "code", "n"])

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(ranked) - 1).where(F.col("rank") < length).collect())
    languages, codes = sorted({r["lang"] for r in top}), np.unique(np.array([r["code"] for r in top], np.int64))
    ranks = np.full((len(languages), len(codes)), length, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(codes, r["code"])] = r["rank"]
    return Profiles(languages, codes, ranks, length)


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score (0 to 1, higher for a closer profile) to every document.

    A null text, or one without any letter, gets ``und`` and score 0; so does
    every text if no language was learned.  Equal distances go to the
    language first in the alphabet.  Existing columns of the two ``names`` are
    replaced.
    """
    fields = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return with_text_columns(docs, text_col, fields, lambda texts: predict(texts, profiles))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled four fifths of the table."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    profiles = fit_profiles(docs.where(~held_out("doc_id", 5, 0)))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
