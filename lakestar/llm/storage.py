"""Shared-folder storage for intermediate tables, and Arrow batch helpers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table again, and later uses don't recompute it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(table: DataFrame) -> DataFrame:
    """Each ``row`` of a Parquet table, as read, with a number of its own (``place``).

    The number follows from the file and the row's position there, so every
    reading gives the same one and no numbered copy is needed.
    """
    at = table.select(F.struct(*table.columns).alias("row"), F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.row_index").alias("position"))
    files = at.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("number"))
    return at.join(F.broadcast(files), "file").select(
        (F.shiftleft(F.col("number").cast("long"), 40) + F.col("position")).alias("place"), "row")


_held: dict = {}


def held(make: Callable, *args):
    """``make(*args)``, made once for each Python worker while it is in use.

    Workers serve one stage after another.  Only one such object is held, so the
    vocabularies and word tables of earlier stages don't pile up.
    """
    if (make, args) not in _held:
        _held.clear()
        _held[make, args] = make(*args)
    return _held[make, args]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of text.

    A single longer text makes a batch of its own; no text is cut.
    """
    for batch in batches:
        column, first, size = batch.column(text), 0, 0
        for row, length in enumerate(pc.binary_length(column).to_pylist()):
            if size and size + (length or 0) > most_bytes:
                yield batch.slice(first, row - first)
                first, size = row, 0
            size += length or 0
        if batch.num_rows > first:
            yield batch.slice(first)
