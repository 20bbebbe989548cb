"""SentencePiece encoding and decoding of texts of any length, for BPE models.

A piece never runs over the start of a blank, so ordinary texts are encoded
word by word, each distinct word once.  Giant texts are split into chunks at
fixed places, which may fall inside a piece.  What can happen at such a border
is a short list of states: the pieces of the vocabulary that could cover it.
Each chunk yields a matrix that tells which state at its start leads to which
at its end (0, or minus infinity if it can't).  The max-plus product of these
matrices is associative; from both ends it leaves one state at every border,
and each chunk is then encoded by itself.

A sequence of pieces is the BPE encoding of its text exactly if every two
neighbours are the encoding of their own joint text; this decides the steps
inside a chunk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.llm.storage import stored
from reelcast.session import ship_package
from reelcast.sources.tables import read_table

_WORD = re.compile(r" +[^ ]*")
_MEMO_WORDS = 300_000
_SPACE = "▁"
CHUNK_CHARS = 1 << 15


class Codec:
    """A BPE model with the words it has met."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.vocab_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.pieces = {self.model.id_to_piece(i).replace(_SPACE, " "): i for i in plain}
        self.longest = max(map(len, self.pieces))
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode_words(self, text: str) -> np.ndarray:
        """Ids of a text that starts with a blank and ends before one, or at the end."""
        words = _WORD.findall(text)
        new = [w for w in set(words) if w not in self.words]
        if new:
            if len(self.words) > _MEMO_WORDS:
                self.words.clear()
                new = list(set(words))
            # the model itself puts a blank before each text
            for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
                self.words[word] = np.array(ids or [self.pieces[" "]], np.int32).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_words(prepared(text)) if text else np.zeros(0, np.int32)

    def bare(self, text: str) -> list[int]:
        """Ids of a text without a blank put before it; a line end, which merges with nothing, shields it."""
        shield = self.model.encode("\n")
        return self.model.encode("\n" + text)[len(shield) :]

    def follows(self, one: str, two: str) -> bool:
        """Whether piece ``two`` may follow ``one`` ("" at the start of a word)."""
        key = (one, two)
        if key not in self.pairs:
            if len(self.pairs) > _MEMO_WORDS:
                self.pairs.clear()
            self.pairs[key] = self.bare(one + two) == (self.bare(one) if one else []) + self.ids_of(two) and (not one or self.bare(one) == self.ids_of(one))
        return self.pairs[key]

    def ids_of(self, piece: str) -> list[int]:
        return [self.pieces[piece]] if piece in self.pieces else self.bare(piece)

    def steps(self, text: str, start: int, before: str, stop: int) -> dict[int, int]:
        """For every place that pieces lead to from ``start``, where the last piece begins."""
        begin = {start: start - len(before)}
        for end in range(start + 1, min(stop, len(text)) + 1):
            for at in range(max(start, end - self.longest), end):
                if at in begin and (end - at == 1 or text[at:end] in self.pieces) and self.follows(text[begin[at] : at], text[at:end]):
                    begin[end] = at
                    break
        return begin

    def states(self, text: str, border: int) -> list[tuple[int, int]]:
        """First and last place of every piece that could cover the character before ``border``."""
        near = range(max(0, border - self.longest), border)
        return [(s, e) for s in near for e in range(border, min(len(text), s + self.longest) + 1) if e - s == 1 or text[s:e] in self.pieces]


def prepared(text: str) -> str:
    """The text as the model sees it: a blank in front, and its blank mark read as a blank."""
    return " " + text.replace(_SPACE, " ")


class Chunk:
    """Part ``lo`` to ``hi`` of a text, with some characters of context on both sides."""

    def __init__(self, codec: Codec, text: str, lo: int, hi: int, last: bool) -> None:
        self.codec, self.text, self.hi = codec, text, hi
        self.entries = codec.states(text, lo) if lo else [(0, 0)]
        self.exits = [(hi, hi)] if last else codec.states(text, hi)
        self.end = hi if last else hi + codec.longest
        self.last = last
        cuts = [m.start() for m in re.finditer(r"(?<! ) ", text[lo - 1 if lo else 0 : hi])]
        cuts = [c + (lo - 1 if lo else 0) for c in cuts if not lo or c > 0]
        self.first_cut, self.last_cut = (cuts[0], cuts[-1]) if cuts else (None, None)

    def _from(self, entry: tuple[int, int]) -> dict[int, int]:
        stop = self.end if self.first_cut is None else self.first_cut
        return self.codec.steps(self.text, entry[1], self.text[slice(*entry)], stop)

    def _reached(self, begin: dict[int, int]) -> np.ndarray:
        return np.array([0.0 if (e in begin if self.last else begin.get(e) == s) else -np.inf for s, e in self.exits])

    def matrix(self) -> np.ndarray:
        """Which entry state leads to which exit state."""
        if self.first_cut is None:
            return np.array([self._reached(self._from(entry)) for entry in self.entries])
        ways_in = np.array([0.0 if self.first_cut in self._from(entry) else -np.inf for entry in self.entries])
        return ways_in[:, None] + self._reached(self.codec.steps(self.text, self.last_cut, "", self.end))

    def _ids(self, begin: dict[int, int], start: int, end: int) -> list[int]:
        parts = []
        while end > start:
            parts.append(self.codec.ids_of(self.text[begin[end] : end]))
            end = begin[end]
        return [i for part in reversed(parts) for i in part]

    def encode(self, entry: int, exit_: int) -> np.ndarray:
        """Ids of the pieces after the entry state's, up to the exit state's."""
        start, end = self.entries[entry][1], self.exits[exit_][1]
        begin = self._from(self.entries[entry])
        if self.first_cut is None:
            return np.array(self._ids(begin, start, end), np.int32)
        tail = self.codec.steps(self.text, self.last_cut, "", self.end)
        middle = self.text[self.first_cut : self.last_cut]
        return np.concatenate([np.array(self._ids(begin, start, self.first_cut), np.int32),
                               self.codec.encode_words(middle), np.array(self._ids(tail, self.last_cut, end), np.int32)])


def choose_states(matrices: list[np.ndarray]) -> list[int]:
    """State at every border of a text, from the max-plus products of its chunks' matrices from both ends."""
    ahead, behind = [np.zeros(1)], [np.zeros(1)]
    for m in matrices:
        ahead.append((ahead[-1][:, None] + m).max(axis=0))
    for m in reversed(matrices):
        behind.append((m + behind[-1]).max(axis=1))
    return [int(np.argmax(a + b)) for a, b in zip(ahead, reversed(behind))]


@cache
def load_codec(model_file: str) -> Codec:
    return Codec(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every whole text, as the model's own encoder gives them.

    Returns ``id_col`` and ``ids`` (array of int); null and empty texts have
    none.  Texts over ``chunk_chars`` characters are encoded chunk by chunk on
    different tasks.  Ids must be unique.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    giant = F.length("text") > chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            for part in (batch[a : a + 256] for a in range(0, len(batch), 256)):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([codec.encode(t) for t in part.column(1).to_pylist()], pa.list_(pa.int32()))], names=["id", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = load_codec(SparkFiles.get(name)).longest
        for batch in batches:
            for k, text in enumerate(batch.column(1)):
                text = prepared(text.as_py())
                borders = [*range(0, len(text) - margin, chunk_chars), len(text)]
                for c, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
                    lo = min(a, margin + 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[k : k + 1], pa.array([c]), pa.array([text[a - lo : b + margin]]), pa.array([lo]), pa.array([lo + b - a]),
                         pa.array([b == len(text)])], names=["id", "chunk", "text", "lo", "hi", "last"])

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            found = [Chunk(codec, r["text"], r["lo"], r["hi"], r["last"]).matrix() for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(m) for m in found], pa.int32()), pa.array([m.ravel() for m in found], pa.list_(pa.float64()))],
                names=["id", "chunk", "states", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        chosen = choose_states([np.array(m).reshape(n, -1) for n, m in zip(table["states"].to_pylist(), table["matrix"].to_pylist())])
        return pa.table({"id": table["id"], "chunk": table["chunk"], "entry": pa.array(chosen[:-1], pa.int32()), "exit": pa.array(chosen[1:], pa.int32())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            ids = [Chunk(codec, r["text"], r["lo"], r["hi"], r["last"]).encode(r["entry"], r["exit"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], names=["id", "chunk", "ids"])

    small = rows.where(~giant).mapInArrow(whole, f"id {kind}, ids array<int>")
    chunks = stored(rows.where(giant).mapInArrow(split, f"id {kind}, chunk long, text string, lo long, hi long, last boolean").repartition("id", "chunk"), "text-chunks")
    # one small matrix a chunk: a text of 2 GB has 65,000 of them
    states = (chunks.mapInArrow(matrices, f"id {kind}, chunk long, states int, matrix array<double>")
              .groupBy("id").applyInArrow(scan, f"id {kind}, chunk long, entry int, exit int"))
    pieces = chunks.join(states, ["id", "chunk"]).select("id", "chunk", "text", "lo", "hi", "last", "entry", "exit").mapInArrow(
        encode, f"id {kind}, chunk long, ids array<int>")
    joined = pieces.groupBy("id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
    return small.union(joined).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids; null for null.  An existing column of that name is replaced."""
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kept = encoded.drop("decoded")
    names = kept.columns
    at = names.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_codec(SparkFiles.get(name)).model
        for batch in batches:
            for part in (batch[a : a + 256] for a in range(0, len(batch), 256)):
                texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the digest of the text that they decode to."""
    model = model_path(tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents", "doc_id", "text"), model)
    return decode_ids(encoded, model).select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
