"""Tables and byte files that tasks and the driver share through the checkpoint folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.session import scratch_path, ship_package


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then start from files, so a lost executor costs no earlier
    step, and a table that is used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark a written table of plain keys for broadcast if it has up to ``most_rows`` rows.

    A larger one is left to a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= most_rows else keys


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file named by a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def new_file(folder: str) -> tuple[pa.NativeFile, str]:
    """Open a new file of a unique name in ``folder``; returns the stream and the name.

    A repeated task attempt writes another file, so readers must take names
    from the rows that the successful attempt returned.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    return system.open_output_stream(f"{path}/{name}"), name


def with_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add ``fields`` that ``compute`` derives from the whole texts of ``text_col``, batch by batch.

    All other columns pass through; a column that has the name of a new field is replaced.
    """
    ship_package(df.sparkSession)
    kept = df.drop(*[f.name for f in fields if f.name.lower() != text_col.lower()])
    names = kept.columns
    at = [n.lower() for n in names].index(text_col.lower())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *compute(batch.column(at))], names=[*names, *[f.name for f in fields]])

    return kept.mapInArrow(add, T.StructType([*kept.schema.fields, *fields]))
