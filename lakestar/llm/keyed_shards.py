"""Token-id shards with constant-time access by document key.

A shard is one binary file: the raw ids of its documents, then an index.  The
index is a minimal perfect hash over the keys: level by level, each key sets a
bit at its hashed place, and keys that have a place of their own stay there
while the others go on to the next level.  The number of set bits before a
key's bit is its slot, and the slot holds a fingerprint of the key and the
number of its document.  Finding a document so takes a few bit tests whatever
the shard's size, and a key that isn't there fails the fingerprint.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.storage import documents, held, new_folder, slices, vocabulary
from lakestar.llm.token_units import UnitEncoder

MANIFEST_SCHEMA = "path string, first_key long, n_docs long, n_tokens long"
#: Bits of a level for each key that enters it.
SPREAD = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of integer keys (the splitmix64 finisher)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1; other keys map anywhere or to -1."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        ones = [int(level.sum()) for level in levels]
        self.before = [np.cumsum(level) - level + start
                       for level, start in zip(levels, np.cumsum([0, *ones[:-1]]))]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = SPREAD * len(keys) + 1
            place = mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for seed, (level, before) in enumerate(zip(self.levels, self.before)):
            place = (mixed(keys[open_rows], seed) % np.uint64(len(level))).astype(np.int64)
            hit = level[place]
            found[open_rows[hit]] = before[place[hit]]
            open_rows = open_rows[~hit]
        return found


class Shard:
    """An open shard file.  ``find`` gives document numbers, ``ids`` their ids."""

    def __init__(self, path: str) -> None:
        files, name = file_system(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        head = int.from_bytes(self.file.read_at(8, end - 8), "little")
        about = json.loads(self.file.read_at(head, end - 8 - head))
        self.dtype = np.dtype(about["ids"])
        part = lambda name, dtype: np.frombuffer(
            self.file.read_at(about[name][1], about[name][0]), dtype)
        self.offsets = part("offsets", "<i8")
        self.keys = part("keys", "<i8")
        self.has_key = np.unpackbits(part("has_key", "u1"), count=len(self.keys)).astype(bool)
        self.prints = part("prints", "<u4")
        self.numbers = part("numbers", "<i8")
        bits = np.unpackbits(part("levels", "u1")).astype(bool)
        cuts = np.cumsum([0, *about["level_bytes"]]) * 8
        self.hash = PerfectHash([bits[a:a + n] for a, n in zip(cuts, about["level_bits"])])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's document, -1 where the shard has none."""
        slots = self.hash.slots(keys)
        if not len(self.prints):
            return slots
        known = (slots >= 0) & (self.prints[slots] == mixed(keys, -1).astype(np.uint32))
        return np.where(known, self.numbers[slots], -1)

    def ids(self, number: int) -> np.ndarray:
        a, b = self.offsets[number:number + 2].tolist()
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((b - a) * size, a * size), self.dtype)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` (a URI or a plain path) and the name in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_index(out: pa.NativeFile, written: int, offsets: list[int], keys: list[int | None],
                dtype: str) -> None:
    """Append the index to a shard whose ids took ``written`` bytes."""
    has_key = np.array([k is not None for k in keys], bool)
    filled = np.array([k or 0 for k in keys], "<i8")
    numbers = np.flatnonzero(has_key)
    distinct, first = np.unique(filled[numbers], return_index=True)
    numbers = numbers[first]
    perfect = PerfectHash.build(distinct)
    order = np.argsort(perfect.slots(distinct))
    levels = [np.packbits(level) for level in perfect.levels]
    about: dict = {"ids": dtype, "level_bits": [len(x) for x in perfect.levels],
                   "level_bytes": [len(x) for x in levels]}
    parts = {"offsets": np.array(offsets, "<i8"), "keys": filled, "has_key": np.packbits(has_key),
             "prints": mixed(distinct[order], -1).astype("<u4"),
             "numbers": numbers[order].astype("<i8"),
             "levels": np.concatenate([np.empty(0, np.uint8), *levels])}
    for name, values in parts.items():
        data = values.tobytes()
        about[name] = [written, len(data)]
        out.write(data)
        written += len(data)
    head = json.dumps(about).encode()
    out.write(head + len(head).to_bytes(8, "little"))


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into shards in ascending key order.

    Returns the manifest, one row for each shard, which is also kept in
    ``folder``.  A null text has only the end id.  Rows with a null key come
    first and can only be read by number; of rows with the same key, the index
    finds one.  Ids take two bytes each where the vocabulary allows.  A task
    that runs again writes a new file; the manifest names the files of the
    attempts that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = held(UnitEncoder, tokenizer)
        most = max(end_id, units.tokenizer.get_vocab_size() - 1)
        dtype = "<u2" if most < 2**16 else "<u4"
        end = end_id.to_bytes(4, "little")
        offsets, keys, out = [0], [], None
        for batch in slices(batches):
            if out is None:
                context = TaskContext.get()
                path = f"{folder}/{context.partitionId():08d}-{context.taskAttemptId()}.ids"
                files, name = file_system(path)
                files.create_dir(name.rpartition("/")[0])
                out = files.open_output_stream(name)
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(units.encode(text) + end, "<u4")
                out.write(ids.astype(dtype).tobytes())
                offsets.append(offsets[-1] + len(ids))
                keys.append(key)
        if out is not None:
            write_index(out, offsets[-1] * np.dtype(dtype).itemsize, offsets, keys, dtype)
            out.close()
            first = next((k for k in keys if k is not None), None)
            yield pa.record_batch([pa.array([x], t) for x, t in (
                (path, pa.string()), (first, pa.int64()), (len(keys), pa.int64()),
                (offsets[-1], pa.int64()))], ["path", "first_key", "n_docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: key, start among all ids, count and checksum.

    Each document is looked up by its key through the shard's index.  Rows that
    the index can't name (null keys, further rows of a repeated key) are read
    by their number.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(path)
                count = len(shard.keys)
                numbers = np.arange(count)
                first = np.zeros(count, bool)
                keyed = np.flatnonzero(shard.has_key)
                first[keyed[np.unique(shard.keys[keyed], return_index=True)[1]]] = True
                numbers[first] = shard.find(shard.keys[first])
                sums = [zlib.crc32(shard.ids(n).astype("<u4").tobytes()) for n in numbers.tolist()]
                yield pa.record_batch(
                    [pa.array(shard.keys, mask=~shard.has_key),
                     pa.array(shard.offsets[numbers] + start),
                     pa.array(np.diff(shard.offsets)[numbers]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row a shard, so this window sees few rows whatever the input.
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "path").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    shards = max(1, manifest.count())
    return placed.repartition(shards, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def indexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to keyed shards and read back."""
    manifest = write_shards(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"),
                            end_id=0, folder=new_folder(spark, "token-shards"))
    return read_shards(manifest)
