"""Finds and removes passages that occur more than once in a collection.

Suffix order is built column by column: every text takes part with one symbol
a round, and the order of all texts by what precedes the current column, with
the common lengths of neighbours, is updated in one sequential pass.  Over
whole documents this would take a round for each byte of the longest one.  So
each document first gets anchors: in every passage of the wanted length the
32 bytes with the smallest hash.  Equal passages have equal anchors, hence only
the surroundings of anchors that occur twice need the columns, aligned at the
anchor, and a fixed number of rounds serves all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.storage import documents, slices, stored

LENGTH = 400
GRAM = 32
ANCHOR = np.dtype([("gram", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("at", "<i8"), ("size", "<i8")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place, by doubling."""
    found = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < GRAM:
        found = (found[:-width] ^ (found[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + found[width:]
        width *= 2
    return found ^ (found >> np.uint64(32))


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (and hashes) of the smallest gram of each passage that lies in one document.

    ``data`` holds documents one after another, ``ends`` where each stops.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(data)
    # Of equal hashes the first place counts.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    starts = np.arange(len(least))
    inside = starts + length <= ends[np.searchsorted(ends, starts, "right")]
    places = np.unique(least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, hashes[places]


def repeated_ends(columns: np.ndarray, first: np.ndarray, last: np.ndarray, group: np.ndarray,
                  length: int) -> np.ndarray:
    """Where a passage of ``length`` ends that another row of the same group has at the same place.

    ``columns[k]`` holds each row's symbol in column k; rows have symbols from
    column ``first`` up to ``last``.  Rows are kept in the order of what they
    have before the column, read backwards; ``since`` is the column from which
    a row agrees with the one before it in that order.
    """
    width, rows = columns.shape
    found = np.zeros((width - length + 1, rows), bool)
    order = np.argsort(group, kind="stable")
    since = np.zeros(rows, np.int32)
    never = width + 1
    since[np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])] = never
    for k in range(width):
        symbol = columns[k][order].astype(np.int64)
        symbol[(first[order] > k) | (last[order] <= k)] = 256  # no symbol: agrees with nothing
        key = group[order] * 257 + symbol
        if (key[1:] != key[:-1]).any():
            moved = np.argsort(key, kind="stable")
            start, stop = moved[:-1] + 1, moved[1:] + 1
            agreed = np.empty_like(since)
            agreed[0] = never
            agreed[1:] = since[moved[1:]]
            # What lay between two rows that are neighbours now also limits their agreement.
            far = np.flatnonzero((stop - start != 1) & (key[moved[1:]] == key[moved[:-1]]))
            if len(far):
                edges = np.stack([start[far], stop[far]], axis=1).ravel()
                agreed[far + 1] = np.maximum.reduceat(np.r_[since, 0], edges)[::2]
            key, order = key[moved], order[moved]
            since = agreed
        new = np.r_[True, key[1:] != key[:-1]] | (key % 257 == 256)
        since[new] = k + 1
        if k >= length - 1:
            same = k + 1 - since >= length
            same[:-1] |= same[1:]
            found[k - length + 1, order[same]] = True
    return found


def spans_of(hits: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by passages that start where ``hits`` is true, as (start, end)."""
    edges = np.flatnonzero(np.diff(np.r_[False, hits, False].astype(np.int8)))
    return [(a, b - 1 + length) for a, b in edges.reshape(-1, 2).tolist()]


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans (``start``, ``end``) that repeated passages cover in each document.

    ``docs`` has ``doc_id`` and ``text``.  Spans are keyed by ``doc_id`` (0 for
    null) and ``text_hash``, so rows with the same id but another text are
    apart, and repeated rows share their spans.  Spans may overlap.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before, after = length - GRAM, length
    rows = docs.where("length(text) > 0").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                                                 F.xxhash64("text").alias("text_hash"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            texts = [text.encode() for text in batch["text"].to_pylist()]
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            places, grams = anchors(np.frombuffer(data, np.uint8), ends, length)
            owner = np.searchsorted(ends, places, "right")
            start = np.r_[0, ends][owner]
            rows = np.zeros(len(places), ANCHOR)
            rows["gram"], rows["at"], rows["size"] = grams, places - start, (ends[owner] - start)
            rows["doc"] = batch["doc_id"].to_numpy()[owner]
            rows["text"] = batch["text_hash"].to_numpy()[owner]
            lows = np.maximum(places - before, start)
            seeds = np.minimum(places - start, before)
            rows["around"] = [xxhash.xxh3_64_intdigest(data[a:b], seed) for a, b, seed in zip(
                lows.tolist(), np.minimum(places + after, ends[owner]).tolist(), seeds.tolist())]
            block = (grams >> np.uint64(32)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array(
                [rows[order[cuts[b]:cuts[b + 1]]].tobytes() for b in some], pa.binary())], ["block", "anchors"])

    def compare(table: pa.Table) -> pa.Table:
        """Whole surroundings that occur twice are spans; differing ones must be looked at."""
        rows = np.frombuffer(b"".join(table["anchors"].to_pylist()), ANCHOR)
        rows = rows[np.lexsort((rows["around"], rows["gram"]))]
        new_gram = np.r_[True, rows["gram"][1:] != rows["gram"][:-1]]
        new_around = new_gram | np.r_[True, rows["around"][1:] != rows["around"][:-1]]
        gram, around = np.cumsum(new_gram) - 1, np.cumsum(new_around) - 1
        copied = np.bincount(around)[around] > 1
        kinds = np.bincount(gram[new_around])
        alone = np.bincount(gram, weights=~copied) > 0
        look = new_around & ((kinds > 1) & alone)[gram]
        low = np.maximum(rows["at"] - before, 0)
        high = np.minimum(rows["at"] + after, rows["size"])
        out = np.r_[np.flatnonzero(copied), np.flatnonzero(look)]
        grams = pa.array(rows["gram"][out].view("<i8"), mask=np.arange(len(out)) < copied.sum())
        return pa.table({"doc_id": rows["doc"][out], "text_hash": rows["text"][out], "start": low[out],
                         "end": high[out], "at": rows["at"][out], "gram": grams})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for doc, text_hash, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text", "wanted"))):
                data = text.encode()
                found += [(w["gram"] % blocks, w["gram"], doc, text_hash, w["start"], w["at"], data[w["start"]:w["end"]])
                          for w in wanted]
            columns = list(zip(*found)) or [[]] * 7
            kinds = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                                  ["block", "gram", "doc_id", "text_hash", "start", "at", "bytes"])

    def columns(table: pa.Table) -> pa.Table:
        group = np.unique(table["gram"].to_numpy(), return_inverse=True)[1]
        parts = table["bytes"].to_pylist()
        start, at = table["start"].to_numpy(), table["at"].to_numpy()
        first = before - (at - start)
        last = first + np.array([len(p) for p in parts])
        symbols = np.zeros((len(parts), before + after), np.uint8)
        for row, (a, b, part) in enumerate(zip(first, last, parts)):
            symbols[row, a:b] = np.frombuffer(part, np.uint8)
        hits = repeated_ends(np.ascontiguousarray(symbols.T), first, last, group, length).T
        found = [(row, a, b) for row in np.flatnonzero(hits.any(axis=1)) for a, b in spans_of(hits[row], length)]
        row, a, b = np.array(found, np.int64).reshape(-1, 3).T
        shift = start[row] - first[row]
        return pa.table({"doc_id": table["doc_id"].to_numpy()[row], "text_hash": table["text_hash"].to_numpy()[row],
                         "start": a + shift, "end": b + shift})

    span = "doc_id long, text_hash long, start long, end long"
    compared = stored(rows.mapInArrow(find, "block int, anchors binary").groupBy("block").applyInArrow(
        compare, f"{span}, at long, gram long"), "anchors")
    wanted = compared.where("gram is not null").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("gram", "start", "end", "at")).alias("wanted"))
    near = rows.dropDuplicates(["doc_id", "text_hash"]).join(wanted, ["doc_id", "text_hash"]).mapInArrow(
        cut, "block int, gram long, doc_id long, text_hash long, start long, at long, bytes binary")
    found = near.groupBy("block").applyInArrow(columns, span)
    return compared.where("gram is null").select(found.columns).unionByName(found)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``: the byte spans of its text to take out, merged and in order.

    A byte goes if a passage of ``length`` bytes that starts anywhere else too
    covers it.  Null, empty and shorter texts have no spans.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<start:long,end:long>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))""")
    keyed = spans.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"), merged.alias("removed"))
    row = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("_doc"),
                      F.xxhash64("text").alias("_text"))
    return row.join(keyed, ["_doc", "_text"], "left").select("row", "removed")


def cut_out(text: str | None, removed: list[dict] | None) -> bytes:
    data = (text or "").encode()
    edges = [0, *(edge for span in removed or [] for edge in (span["start"], span["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def deduplicated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages of ``length`` bytes or more taken out of ``text``.

    A character cut in two goes too.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            texts = [text if not removed else cut_out(text, removed).decode(errors="ignore")
                     for text, removed in zip(rows["text"].to_pylist(), batch["removed"].to_pylist())]
            yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return without_repeats(docs, length).mapInArrow(clean, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is taken out of every document, and a checksum of what is left."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, removed = pa.RecordBatch.from_struct_array(batch["row"]), batch["removed"].to_pylist()
            texts = rows["text"].to_pylist()
            kept = [cut_out(text, spans) for text, spans in zip(texts, removed)]
            sizes = [len((text or "").encode()) for text in texts]
            yield pa.record_batch(
                [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                 pa.array([len(spans or []) for spans in removed], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = documents(spark, data_dir).select("doc_id", "text")
    return without_repeats(docs).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
