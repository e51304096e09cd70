"""Packs tokenised documents into fixed-length training sequences.

Harmonic packing: a document whose length lies in (capacity/(k+1), capacity/k]
belongs to class k, and a bin of class k takes exactly k documents, so a bin
needs no search and each task fills its bins alone, without a shuffle.
Documents that fit a sequence stay whole, but for a few.  The room left in full
bins is filled with cuts of long documents, so hardly anything is padded.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.storage import documents, held, slices, vocabulary
from lakestar.llm.token_units import UnitEncoder

#: Bins of a task that may wait for cuts; beyond these, the next document of any length is cut.
MOST_WAITING = 256
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


class Bins:
    """Open bins of one task.  A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, first_sequence: int, keep_ids: bool) -> None:
        self.capacity = capacity
        self.sequence = first_sequence
        self.keep_ids = keep_ids
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.waiting: list[tuple[int, list[tuple]]] = []  # room left and pieces
        self.room = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0

        def cut(length: int) -> tuple:
            nonlocal start
            start += length
            return doc_id, start - length, ids[4 * (start - length):4 * start], total

        # A document over half a sequence would leave the most room, so it fills that of others if they have enough.
        if total > self.capacity or self.capacity < 2 * total <= 2 * self.room or len(self.waiting) >= MOST_WAITING:
            while self.waiting and start < total:
                room, pieces = self.waiting.pop()
                length = min(room, total - start)
                self.room -= room
                self._fill([*pieces, cut(length)], room - length)
        while total - start >= self.capacity:
            self._close([cut(self.capacity)])
        if start < total:
            count = self.capacity // (total - start)
            self.open[count].append(cut(total - start))
            if len(self.open[count]) == count:
                pieces = self.open.pop(count)
                self._fill(pieces, self.capacity - sum(len(piece[2]) // 4 for piece in pieces))

    def _fill(self, pieces: list[tuple], room: int) -> None:
        """Close a bin without room; one with room waits for cuts."""
        if room:
            self.waiting.append((room, pieces))
            self.room += room
        else:
            self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            row = (doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset)
            self.rows.append((*row, ids) if self.keep_ids else row)
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        """Join the pieces of open and waiting bins into full sequences, cutting where one ends.

        What is left at the end goes to sequences whose lengths are powers of
        two, which need no padding.
        """
        rest = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        rest += [piece for _, pieces in self.waiting for piece in pieces]
        self.open.clear()
        self.waiting, self.room = [], 0
        left = sum(len(piece[2]) // 4 for piece in rest)
        rest.reverse()
        while left:
            room = length = min(self.capacity, 1 << left.bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) // 4 > room:
                    rest.append((doc_id, start + room, ids[4 * room:], total))
                    ids = ids[:4 * room]
                taken.append((doc_id, start, ids, total))
                room -= len(ids) // 4
            self._close(taken)
            left -= length


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
         keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text's
    ids (none for a null or empty text) are followed by ``end_id``, and each id
    lies in exactly one piece.  ``keep_ids`` adds the piece's ids as
    little-endian unsigned 32-bit integers.  Repeated rows are packed as often
    as they occur; rows with a null ``doc_id`` keep it.  An empty table gives
    no rows.
    """
    schema = PIECE_SCHEMA + (", ids binary" if keep_ids else "")
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = held(UnitEncoder, tokenizer).encode
        bins = Bins(capacity, TaskContext.get().partitionId() << 40, keep_ids)
        names = [field.split()[0] for field in schema.split(", ")]
        types = [pa.int64()] * 7 + [pa.binary()] * keep_ids

        def taken() -> pa.RecordBatch:
            columns = list(zip(*bins.rows)) or [[]] * len(names)
            bins.rows = []
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in slices(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                bins.add(doc_id, encode(text) + end)
            yield taken()
        bins.finish()
        yield taken()

    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, as pieces with their checksums."""
    return pack(documents(spark, data_dir), vocabulary("word_bpe_49k.json"), end_id=1)
