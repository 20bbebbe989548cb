"""Removal of passages that repeat across documents, by runs of whole lines.

Every run of neighbouring lines that just reaches a passage's length has a
key, so a long enough passage is found wherever it stands and however its
lines are cut.  Shorter passages are found by content-defined chunks: a rolling
hash over the hashes of neighbouring lines decides where a chunk ends, and a
repeated chunk is extended line by line to both sides.  Of runs met more than
once, every occurrence but the first is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.storage import broadcast_if_small, stored
from reelcast.llm.text_arrays import RUN_BYTES, mix, pieces, range_hashes, runs, utf8, words
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

_LINE_END = 10
_BASE = np.uint64(0x9E3779B97F4A7C15)


def line_runs(data: np.ndarray, bounds: np.ndarray, passage_words: int = 50, window: int = 2,
              mean_lines: int = 3) -> tuple[np.ndarray, ...]:
    """Row, first byte, last byte + 1 and key of every run of lines that can count as a repeated passage.

    From each line on, and up to each line, that is the shortest run of
    ``passage_words`` words or more; together they cover any repeated passage
    of that length.  Of shorter runs it is the chunks of two lines or more, and
    those from such a chunk to each line near it.  Lines without words are
    only part of what surrounds them.  The final line end of a run belongs to
    no run.
    """
    starts = words(data, bounds)[0]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    rows = np.flatnonzero(np.diff(bounds))
    breaks = np.flatnonzero(data == _LINE_END)
    first = np.unique(np.concatenate([bounds[rows], breaks[breaks + 1 < len(data)] + 1]))
    last = np.unique(np.concatenate([bounds[rows + 1], breaks + 1]))
    held = np.diff(np.searchsorted(starts, np.append(first, len(data))))
    first, last, held = first[held > 0], last[held > 0], held[held > 0]
    stop = last - (data[last - 1] == _LINE_END)
    row = np.searchsorted(bounds, first, "right") - 1
    after = np.cumsum(held)
    before = after - held
    at = np.arange(len(first))

    line = range_hashes(data, first, stop)
    rolled = line.copy()
    with np.errstate(over="ignore"):
        for back in range(1, window):
            rolled[back:] = mix(rolled[back:] * _BASE + np.where(row[back:] == row[:-back], line[:-back], np.uint64(0)))
    long = held >= passage_words
    ends = (rolled % np.uint64(mean_lines) == 0) | long
    ends[:-1] |= long[1:] | (row[1:] != row[:-1])
    ends[-1] = True
    tail = np.flatnonzero(ends)
    head = np.concatenate([[0], tail[:-1] + 1])
    head, tail = head[tail > head], tail[tail > head]

    def within(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of line numbers that both exist and belong to one text."""
        pairs = np.stack([a, b])[:, (a >= 0) & (b < len(at))]
        return pairs[:, row[pairs[0]] == row[pairs[1]]]

    full = [within(at, np.searchsorted(after, before + passage_words)),
            within(np.searchsorted(before, after - passage_words, "right") - 1, at)]
    short = [np.stack([head, tail])]
    if len(head):
        short.append(within(np.append(head, -1)[np.searchsorted(tail, at) - 1], at))
        # what precedes a line decides whether a chunk starts right after it, so one chunk is not enough
        for k in range(window):
            following = np.searchsorted(head, at, "right") + k
            short.append(within(at, np.append(tail, len(at))[np.minimum(following, len(tail))]))
    short = np.concatenate(short, axis=1)
    short = short[:, after[short[1]] - before[short[0]] < passage_words]
    a, b = np.divmod(np.unique(np.concatenate([*(x[0] * len(at) + x[1] for x in full), short[0] * len(at) + short[1]])), len(at))
    return row[a], first[a], stop[b], range_hashes(data, first[a], stop[b])


def _long_line_runs(data: np.ndarray, passage_words: int = 50, **options) -> Iterator[tuple[np.ndarray, ...]]:
    """`line_runs` of one long text, piece by piece; each is read with enough lines around it to give the same runs."""
    is_end = np.arange(256) == _LINE_END
    parts = list(pieces(data, is_end))
    held = [min(len(words(data[a:b], np.zeros(0, np.int64))[0]), 4 * passage_words) for a, b in parts]
    for k, (a, b) in enumerate(parts):
        before, after = k, k + 1
        while before and sum(held[before:k]) < 4 * passage_words:
            before -= 1
        while after < len(parts) and sum(held[k + 1 : after]) < 4 * passage_words:
            after += 1
        lo, hi = parts[before][0], parts[after - 1][1]
        row, start, stop, key = line_runs(data[lo:hi], np.array([0, hi - lo]), passage_words, **options)
        own = (start + lo >= a) & (start + lo < b)
        yield row[own], start[own] + lo, stop[own] + lo, key[own]


def _run_rows(with_digest: bool, options: dict):
    """Arrow task of (id, text) rows to rows of `line_runs`."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for lo, hi in runs(offsets):
                part, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                found = [line_runs(part, bounds, **options)] if len(part) <= RUN_BYTES else _long_line_runs(part, **options)
                for row, start, stop, key in found:
                    own = bounds[row]
                    columns = [batch.column(0).take(pa.array(row + lo)), pa.array(start - own), pa.array(stop - own),
                               pa.array(key.view(np.int64))]
                    names = ["id", "start", "stop", "key"]
                    if with_digest:
                        columns = [columns[3], pa.array([sha256(part[a:b]).digest() for a, b in zip(start, stop)], pa.binary())]
                        names = ["key", "digest"]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return task


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Runs of lines to remove: ``id``, and the byte range ``start`` to ``stop`` of its text.

    The ranges of a text can overlap.  The first occurrence, by id and place,
    is not among them, nor is what a later one in the same text shares with it.
    Runs that share a key but differ in their SHA-256 are no repeats and stay.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    keyed = stored(texts.mapInArrow(_run_rows(False, options), "id long, start long, stop long, key long"), "line-runs")
    seen = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "start")).alias("first")).where("times > 1")
    seen = stored(seen, "repeated-runs")
    found = texts.mapInArrow(_run_rows(True, options), "key long, digest binary").join(broadcast_if_small(seen.select("key")), "key", "left_semi")
    # one row for each distinct text of a key; partial aggregation leaves one a task
    equal = found.groupBy("key", "digest").count().groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts = 1")
    first = seen.join(equal, "key").select("key", "first")
    later = keyed.join(first, "key").where(F.struct("id", "start") != F.col("first"))
    free = F.when(F.col("id") == F.col("first.id"), F.col("first.start") + F.col("stop") - F.col("start") + 1).otherwise(0)
    return later.select("id", F.greatest("start", free).alias("start"), "stop").where("start < stop")


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given byte ranges and the line end after each.

    Blanks that stand alone between two ranges, or between one and an end of
    the text, go too.
    """
    parts, at = [], 0
    for start, stop in sorted(spans):
        parts.append(text[at:start])
        at = max(at, stop + 1)
    out = b"".join(part for part in [*parts, text[at:]] if part.strip())
    # a cut at the very end leaves the line end before it
    return out[:-1] if at > len(text) and out.endswith(b"\n") else out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """All documents, with repeated passages cut from their texts.

    Null texts stay null; a text that only repeats others becomes empty.  Ids
    must be unique; all other columns pass through unchanged.  ``options``
    are those of `line_runs`.
    """
    spans = (repeated_runs(docs, id_col, text_col, **options)
             .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))  # a few for each line of a text
    joined = docs.join(spans, F.col(id_col).cast("long") == spans["id"], "left").drop(spans["id"])
    names, at = docs.columns, docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans_of = batch.column(len(names))
            if spans_of.null_count == len(batch):
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=names)
                continue
            texts = batch.column(at).to_pylist()
            for k in np.flatnonzero(spans_of.is_valid().to_numpy(zero_copy_only=False)):
                found = [(s["start"], s["stop"]) for s in spans_of[int(k)].as_py()]
                texts[k] = cut(texts[k].encode(), found).decode()
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(rewrite, docs.schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text free of passages that an earlier document has."""
    return remove_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
