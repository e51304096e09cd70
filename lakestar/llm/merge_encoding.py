"""Exact sentencepiece encoding of merge-type vocabularies by backtracking.

A merge-type encoder joins the best-scored pair of neighbours again and again.
Its result is the only row of pieces in which each two neighbours, merged again
on their own, stay as they are.  So a text can be read from left to right: take
the longest piece at each place, try shorter ones while it doesn't fit the
piece before, and step back when none fits.  A bit for each place remembers
that no encoding passes through it, which keeps the work linear.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.storage import documents, held, slices, vocabulary

SPACE = "▁"
#: No piece has this mark after another character, so no merge crosses such a place.
UNIT_START = re.compile(f"(?<!{SPACE})(?={SPACE})")


class MergeEncoder(dict):
    """Maps units of text to their ids as little-endian unsigned 32-bit integers.

    At ``limit`` units, or as many pairs of pieces, the stored ones are dropped.
    """

    def __init__(self, path: str, limit: int = 500_000) -> None:
        super().__init__()
        self.limit = limit
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.characters = {c for piece in self.ids for c in piece}
        self.joints = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.finder = ahocorasick.Automaton()
        # Pieces that merging never builds from their own characters can't be in a result.
        for piece in self.ids:
            if len(self.merged(piece)) == 1:
                self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1)
                                     if piece[:n] in self.finder), "") for piece in self.finder}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging: best score first, then leftmost."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(parts) and (score := self.scores.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-score, i, parts[i] + parts[j], j))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, whole, j = heapq.heappop(heap)
            if parts[i] and after[i] == j and parts[i] + parts[j] == whole:
                parts[i], parts[j], after[i] = whole, "", after[j]
                if after[i] < len(parts):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [part for part in parts if part]

    def fits(self, left: str, right: str) -> bool:
        pair = left, right
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) >= self.limit:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose characters all have one, by backtracking."""
        longest = [0] * len(text)
        for end, length in self.finder.iter(text):
            start = end - length + 1
            if length > longest[start]:
                longest[start] = length
        open_places = bytearray(b"\1") * (len(text) + 1)
        taken: list[str] = []
        place, piece = 0, text[:longest[0]]
        while place < len(text):
            if not piece:  # nothing fits here: close the place and shorten the piece before
                open_places[place] = 0
                piece = taken.pop()
                place -= len(piece)
            elif open_places[place + len(piece)] and (not taken or self.fits(taken[-1], piece)):
                taken.append(piece)
                place += len(piece)
                piece = text[place:place + longest[place]] if place < len(text) else ""
                continue
            piece = self.shorter[piece]
        return taken

    def _part(self, text: str) -> bytes:
        if text[0] not in self.characters:
            ids = [self.bytes[b] for b in text.encode()]
        elif SPACE * 2 in text:  # runs of spaces have equal scores, which only merging settles
            ids = [self.ids[piece] for piece in self.merged(text)]
        else:
            ids = [self.ids[piece] for piece in self.pieces(text)]
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        joints = self.joints
        cuts = [0, *(i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in joints), len(unit)]
        if len(cuts) == 2:
            ids = self._part(unit)
        else:
            ids = b"".join([self[unit[a:b]] for a, b in zip(cuts, cuts[1:])])
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids that the library gives for ``text``, with begin and end ids."""
        model, ids = self.library, b""
        if text:
            ids = b"".join(map(self.__getitem__, UNIT_START.split(SPACE + text.replace(" ", SPACE))[1:]))
        return np.concatenate([[model.bos_id()], np.frombuffer(ids, "<u4"), [model.eos_id()]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Ids of each text (``ids``, little-endian 32-bit) and the text they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has only the begin and end ids and decodes to an empty text.
    Each row is handled by itself, so repeated rows and an empty table need no
    care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = held(MergeEncoder, model)
        for batch in slices(batches):
            ids = [pieces.encode(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary()),
                 pa.array(map(pieces.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids and checksums of ids and decoded text for every document."""
    coded = encode_and_decode(documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))
    return coded.selectExpr("doc_id", "cast(length(ids) / 4 as long) as n_tokens",
                            "sha2(ids, 256) as ids_sha256", "sha2(cast(decoded as binary), 256) as decoded_sha256")
