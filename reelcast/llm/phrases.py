"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Tasks count their texts' word sequences in transducers (`phrase_automata`), cut
them by ranges of phrases and send each range to the task that unites it.
Phrases met often enough go to one table.  Composing it with itself, by joins
on a phrase's parts, gives the counts that scores need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.functions.ranking import rank_within
from reelcast.llm.phrase_automata import DEPTH, CountTransducer, ranked_words
from reelcast.llm.storage import stored
from reelcast.llm.text_arrays import LOWER, RUN_BYTES, pieces, runs, utf8
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

_KIND = np.zeros(256, np.uint8)  # 1: blank between words, 2: end of a piece of text
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_SHARD_WORDS = 1 << 20
_RANGE_PATHS = 1 << 20
_SAMPLE = 64  # of texts, and of each one's words: enough to cut ranges of like size


class _Words:
    """Words read but not yet counted: their bytes, lengths, languages, and whether each starts a piece."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.count = 0
        self.ended = True

    def add(self, data: np.ndarray, lang: np.ndarray, bounds: np.ndarray) -> None:
        """Take the words of ``data``; ``bounds`` are the first bytes of the texts in it, ``lang`` their languages."""
        kind = _KIND[data]
        inside = kind == 0
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        breaks = np.flatnonzero(kind == 2)
        before = np.searchsorted(breaks, starts)
        if len(starts):
            new = np.append(self.ended or before[0] > 0, before[1:] != before[:-1])
            owner = np.searchsorted(bounds, starts, "right") - 1
            self.parts.append((LOWER[data[inside]], ends - starts, lang[owner], new))
            self.count += len(starts)
            self.ended = bool(len(breaks) > before[-1])
        else:
            self.ended |= bool(len(breaks))

    def shard(self, last: bool) -> Iterator[tuple[int, CountTransducer]]:
        """Count the sequences that start at the words read; all but the last few words, unless it is the ``last`` shard."""
        if not self.parts:
            return
        text, lengths, lang, new = (np.concatenate(x) for x in zip(*self.parts))
        ends = np.append(0, np.cumsum(lengths))
        column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        number, words = ranked_words(column)
        done = len(number) if last else max(0, len(number) - DEPTH + 1)
        paths = np.zeros((done, DEPTH), np.int64)
        paths[:, 0] = number[:done]
        going = np.ones(done, bool)
        for k in range(1, DEPTH):
            follows = min(done, len(number) - k)
            going[follows:] = False
            going[:follows] &= ~new[k : k + follows]
            paths[:follows, k] = np.where(going[:follows], number[k : k + follows], 0)
        words = words.cast(pa.binary())
        for code in np.unique(lang[:done]):
            own = paths[lang[:done] == code]
            yield int(code), CountTransducer.build(words, own, np.ones(len(own), np.int64))
        self.parts = [(text[ends[done] :], lengths[done:], lang[done:], new[done:])] if done < len(number) else []
        self.count = len(number) - done


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, CountTransducer]]:
    """Transducers of all word sequences of (lang, text) rows, one a language for about every ``size`` words."""
    read, codes = _Words(), {}

    def counted(last: bool) -> Iterator[tuple[str, CountTransducer]]:
        names = list(codes)
        for code, found in read.shard(last):
            yield names[code], found

    for batch in batches:
        lang = np.array([codes.setdefault(x, len(codes)) for x in batch.column(0).to_pylist()])
        data, offsets = utf8(batch.column(1))
        for lo, hi in runs(offsets):
            part = data[offsets[lo] : offsets[hi]]
            if len(part) <= RUN_BYTES:
                own = offsets[lo:hi] - offsets[lo]
                read.add(np.insert(part, own, 10), lang[lo:hi], own + np.arange(hi - lo))  # texts are pieces of their own
            else:
                read.ended = True
                for a, b in pieces(part, _KIND > 0):
                    read.add(part[a:b], lang[lo:hi], np.zeros(1, np.int64))
                    if read.count >= size:
                        yield from counted(False)
                read.ended = True
            if read.count >= size:
                yield from counted(False)
    yield from counted(True)


def _splits(texts: DataFrame, range_paths: int) -> dict[str, list[list[bytes]]]:
    """Where to cut each language's phrases into ranges of about ``range_paths``; one split of four words for each."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _shards(batches, _SHARD_WORDS):
            words = found.words.to_pylist()
            rows = [[words[k - 1] for k in path if k] for path in found.paths[:: _SAMPLE].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.binary()))], names=["lang", "path"])

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(_SAMPLE)) == 0).mapInArrow(some, "lang string, path array<binary>")
    ranked = rank_within(sample.distinct(), ["lang"], ["path"], "k")
    out: dict[str, list[list[bytes]]] = {}
    for r in ranked.where(F.col("k") % max(1, range_paths // _SAMPLE**2) == 0).orderBy("lang", "path").collect():
        out.setdefault(r["lang"], []).append([bytes(w) for w in r["path"]])
    return out


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                  shard_words: int = _SHARD_WORDS, range_paths: int = _RANGE_PATHS) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more: ``lang``, ``phrase``, ``length`` and ``count``.

    The row of length 0 counts all words of its language.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    splits = docs.sparkSession.sparkContext.broadcast(_splits(texts, range_paths))  # one row for each million phrases

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _shards(batches, shard_words):
            parts = found.cut(splits.value.get(lang, []))
            for k, part in parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.string()), pa.array([k], pa.int64()), pa.array([part.to_bytes()], pa.binary())], names=["lang", "range", "part"])

    def unite(table: pa.Table) -> pa.Table:
        whole = CountTransducer.union([CountTransducer.from_bytes(p.as_py()) for p in table["part"]])
        phrases, lengths, counts = whole.counts(least)
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * (len(counts) + 1), pa.string()),
            "phrase": pa.concat_arrays([pa.array([""]), phrases.cast(pa.string())]),
            "length": np.append(0, lengths), "count": np.append(whole.weights.sum(), counts)})

    parts = texts.mapInArrow(dealt, "lang string, range long, part binary")
    found = parts.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, length long, count long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, cover: int = 80,
                 most: int = 2000, **options) -> DataFrame:
    """The ``most`` best phrases of each language, by how much of their parts' occurrences they are.

    A phrase of count a is cut in two parts of counts l and r where the score,
    floor(2000000 a / (l + r)), is lowest (ties: after fewer words).  Phrases
    of which a longer one holds ``cover`` % or more are left to that one.

    Returns ``lang``, ``rank`` (by score, then count, then phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.  A-Z
    are lower-cased; words end at blanks and phrases don't cross ``.,;:!?`` or
    line ends.  A null language is ``und``; null and empty texts count nothing.
    """
    counts = stored(phrase_counts(docs, text_col, lang_col, least, **options), "phrase-counts")
    found = counts.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"))

    words = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    inner = found.where("length > 2").select("lang", "a", "phrase", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("k"))
    inner = inner.select("lang", "a", "phrase", "k", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("k") + 1)).alias("start"))
    inner = inner.select("lang", join(F.col("start"), F.col("k")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True)))

    cuts = found.select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.col("length")).alias("rest"))
    part = lambda name, column: counts.where("length > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(column))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    totals = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    return top.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand best collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents", "lang", "text"))
