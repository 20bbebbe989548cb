"""Token counts of documents in flat, unindexed token files.

A token file is a plain run of 16-bit token ids in which a separator id ends
each document; nothing tells where documents start.  The scan cuts every file
into blocks, searches each for separators, and stitches the documents that
cross blocks with a prefix scan over one small row a block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.llm.storage import new_file, open_folder, stored, with_text_columns
from reelcast.session import scratch_path, ship_package
from reelcast.sources.tables import read_table

SEPARATOR = 50256
TOKEN = np.dtype("<u2")

# The public split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(ranks_file: str):
    """Tokenizer of a rank file (base64 token and rank on each line)."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def with_token_counts(docs: DataFrame, ranks_file: str, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null text has none."""
    docs.sparkSession.sparkContext.addFile(ranks_file)
    ranks = os.path.basename(ranks_file)

    def count(texts: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(SparkFiles.get(ranks))
        return [pa.array([len(encoding.encode_ordinary(text.as_py() or "")) for text in texts], pa.int64())]

    return with_text_columns(docs, text_col, [T.StructField(name, T.LongType())], count)


def write_token_files(docs: DataFrame, folder: str, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts into flat files, one a task, each document followed by `SEPARATOR`.

    Returns ``id_col``, ``file`` and ``document`` (its place in the file from
    0), from the files of successful task attempts only.  A null text has no
    tokens.  ``ranks_file`` must leave the separator's id free.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_file)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)  # a table without rows writes no file
    ranks = os.path.basename(ranks_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, stream, name, written = load_encoding(SparkFiles.get(ranks)), None, "", 0
        for batch in batches:
            if stream is None:
                stream, name = new_file(folder)
            for text in batch.column(1):
                # one text at a time: a token takes 2 bytes here, but 28 in a list
                ids = encoding.encode_ordinary(text.as_py() or "")
                stream.write(np.array([*ids, SEPARATOR], TOKEN).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * len(batch), pa.string()), pa.array(np.arange(written, written + len(batch)))],
                names=[id_col, "file", "document"])
            written += len(batch)
        if stream is not None:
            stream.close()

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
    return stored(rows.mapInArrow(write, f"`{id_col}` long, file string, document long"), "token-files")


def scan_token_files(spark: SparkSession, folder: str, separator: int = SEPARATOR, block_tokens: int = 1 << 22) -> DataFrame:
    """Documents of all token files in ``folder``: ``file``, ``document``, ``first_token`` and ``n_tokens``.

    Documents count from 0 in each file; their separators are not counted.
    Tokens after a file's last separator are a document of their own.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select(
        F.substring_index("path", "/", -1).alias("file"), F.col("length").alias("size"))
    size = block_tokens * TOKEN.itemsize
    blocks = files.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / size))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for file, whole, block in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{path}/{file}") as stream:
                    tokens = np.frombuffer(stream.read_at(min(size, whole - block * size), block * size), TOKEN)
                ends = np.flatnonzero(tokens == separator) + block * block_tokens
                if (block + 1) * size >= whole and (not len(tokens) or tokens[-1] != separator):
                    ends = np.append(ends, whole // TOKEN.itemsize)  # the file's end closes an open document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int64()), pa.array([ends.astype(np.int64)], pa.list_(pa.int64()))],
                    names=["file", "block", "ends"])

    found = stored(blocks.repartition(F.col("file"), F.col("block")).mapInArrow(search, "file string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    seams = found.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    ended = found.join(seams, ["file", "block"]).select(
        "file", "documents", F.posexplode(F.arrays_zip(
            F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("first"), F.col("ends").alias("end"))).alias("k", "at"))
    return ended.where("at.end is not null").select(
        "file", (F.col("documents") + F.col("k")).alias("document"), F.col("at.first").alias("first_token"),
        (F.col("at.end") - F.col("at.first")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, counted in the flat token files written from the table."""
    ranks = ranks_path(tokenizer_dir)
    files = scratch_path(spark, "tokens")
    written = write_token_files(read_table(spark, folder, "documents", "doc_id", "text"), files, ranks)
    return written.join(scan_token_files(spark, files), ["file", "document"]).select("doc_id", "n_tokens", "file", "document", "first_token")
