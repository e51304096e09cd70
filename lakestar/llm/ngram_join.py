"""Joins documents whose sets of word n-grams are alike, and groups them.

The join is a sparse matrix product.  Documents are rows, n-grams are columns,
and the product of the matrix with its own transpose counts what two documents
share.  The matrix is cut into blocks of columns, one task each.  Work that
can't reach the needed likeness is dropped early by exact bounds:

* Two linked documents also share many of their n-grams with the smallest
  hashes.  So only about half of each document's n-grams are counted at first,
  and one of which too few occur elsewhere has no partner.
* Documents with equal sets are one row.
* In each column, overlaps are first counted only against the document that
  shares most of its own n-grams.  That links large groups of copies with a
  number of counts that grows with their rows, not with their pairs.
* Only pairs in different groups are then looked at one by one, if they have
  one of their rarest n-grams in common and what is left of both allows a link.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.components import components
from lakestar.llm.storage import documents, held, placed, slices, stored

WORDS = 5
PERCENT = 75
#: Entries of the incidence matrix in a block, once only documents with a likely partner are left.
BLOCK_ENTRIES = 1 << 21
BLOCK_SCHEMA = "block int, docs binary, counts binary, ngrams binary, facts binary"


class WordCodes(dict):
    """Maps words to 64-bit hashes, the same on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def ngram_set(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.

    Words are split at ASCII white space and A-Z count as a-z.  A text with
    fewer words is one n-gram; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # for bytes, only A-Z and ASCII white space count
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(held(WordCodes).__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = (found ^ codes[i:i + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return np.unique(found)


def leading(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's smallest n-grams to count, and how many a partner must share.

    A link needs an overlap of at least ``percent`` % of either set, so all but
    ``spare`` n-grams are common.  The first c common ones then lie among the
    first ``spare`` + c of each set.  A partner may be smaller, down to the
    overlap itself, and its c with it.
    """
    def third(n: int) -> int:
        return -(-percent * n // 300)

    overlap = -(-percent * size // 100)
    return size - overlap + third(size), third(overlap)


def blocks_of(docs: list[int], sets: list[np.ndarray], facts: np.ndarray, blocks: int,
              dtype: str) -> pa.RecordBatch:
    """The incidence of some documents, cut into blocks of columns by the n-grams' upper half."""
    ngrams = np.concatenate([np.empty(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    block = ((ngrams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    ids, rows = np.array(docs, np.int64), []
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            here = order[a:b]
            rows_in, counts = np.unique(owner[here], return_counts=True)
            rows.append((number, ids[rows_in].tobytes(), counts.astype("<u4").tobytes(),
                         ngrams[here].astype(dtype).tobytes(), facts[rows_in].tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    return pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                           ["block", "docs", "counts", "ngrams", "facts"])


def read_block(table: pa.Table, dtype: str) -> tuple[np.ndarray, ...]:
    """Documents, their facts, and the block's entries: n-gram and row, sorted by n-gram."""
    part = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    docs, ngrams = part("docs", "<i8"), part("ngrams", dtype)
    rows = np.repeat(np.arange(len(docs)), part("counts", "<u4"))
    order = np.argsort(ngrams, kind="stable")
    return docs, part("facts", "<i8").reshape(-1, 2)[:len(docs)], ngrams[order], rows[order]


def column_starts(ngrams: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])


def shared_counts(blocks: DataFrame, dtype: str) -> DataFrame:
    """How many n-grams of each document (``doc_id``) occur in another row."""
    def count(table: pa.Table) -> pa.Table:
        docs, _, ngrams, rows = read_block(table, dtype)
        starts = column_starts(ngrams)
        sizes = np.diff(np.r_[starts, len(ngrams)])
        shared = np.bincount(rows[np.repeat(sizes > 1, sizes)], minlength=len(docs))
        some = shared > 0
        return pa.table({"doc_id": docs[some], "shared": shared[some].astype(np.int64)})

    counted = blocks.groupBy("block").applyInArrow(count, "doc_id long, shared long")
    return counted.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def central_overlaps(blocks: DataFrame) -> DataFrame:
    """Overlaps of each document with the most central one of each column.

    A document is the more central, the larger the share of its n-grams that
    occur elsewhere.  The counts are lower bounds of the true overlaps.
    """
    def count(table: pa.Table) -> pa.Table:
        docs, facts, ngrams, rows = read_block(table, "<u8")
        docs, first, same = np.unique(docs, return_index=True, return_inverse=True)
        facts, rows = facts[first], same[rows]
        size, shared = facts.T
        order = np.lexsort((docs, -shared / np.maximum(size, 1)))
        rank = np.empty(len(docs), np.int64)
        rank[order] = np.arange(len(docs))
        starts = column_starts(ngrams)
        centre = order[np.repeat(np.minimum.reduceat(rank[rows], starts), np.diff(np.r_[starts, len(ngrams)]))]
        apart = rows != centre
        pairs, overlap = np.unique(rows[apart] * len(docs) + centre[apart], return_counts=True)
        a, b = np.divmod(pairs, len(docs))
        return pa.table({"a": docs[a], "b": docs[b], "size_a": size[a], "size_b": size[b],
                         "overlap": overlap.astype(np.int64)})

    counted = blocks.groupBy("block").applyInArrow(
        count, "a long, b long, size_a long, size_b long, overlap long")
    return counted.groupBy("a", "b", "size_a", "size_b").agg(F.sum("overlap").alias("overlap"))


def telling_ngrams(blocks: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which a document can be found from other groups.

    ``facts`` of the blocks are size and group.  Of each document only n-grams
    that other groups have too count, the rarest first.  Two documents of
    different groups that are linked share one of the n-grams given here, and
    at the first of these, both have enough of them ``left``, itself included.
    """
    kind = np.dtype([("count", "<i8"), ("ngram", "<u8")])

    def across(table: pa.Table) -> pa.Table:
        docs, facts, ngrams, rows = read_block(table, "<u8")
        starts = column_starts(ngrams)
        counts, groups = np.diff(np.r_[starts, len(ngrams)]), facts[rows, 1]
        mixed = np.repeat(np.minimum.reduceat(groups, starts) < np.maximum.reduceat(groups, starts), counts)
        found = np.empty(int(mixed.sum()), kind)
        found["count"], found["ngram"], rows = np.repeat(counts, counts)[mixed], ngrams[mixed], rows[mixed]
        order = np.argsort(rows, kind="stable")
        some, first = np.unique(rows[order], return_index=True)
        parts = [part.tobytes() for part in np.split(found[order], first[1:])] if len(some) else []
        return pa.table({"doc_id": docs[some], "size": facts[some, 0], "component": facts[some, 1],
                         "part": pa.array(parts, pa.binary())})

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, size, component, parts in zip(*(column.to_pylist() for column in batch.columns)):
                found = np.sort(np.frombuffer(b"".join(parts), kind), order=["count", "ngram"])
                n = len(found) - -(-percent * size // 100) + 1
                if n > 0:
                    yield pa.record_batch(
                        [np.full(n, doc), np.full(n, size), np.full(n, component), len(found) - np.arange(n),
                         found["ngram"][:n].view("<i8")], ["doc_id", "size", "component", "left", "ngram"])

    parts = blocks.groupBy("block").applyInArrow(across, "doc_id long, size long, component long, part binary")
    return parts.groupBy("doc_id", "size", "component").agg(F.collect_list("part").alias("parts")).mapInArrow(
        rarest, "doc_id long, size long, component long, left long, ngram long")


def pairs_across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different groups that meet at one of ``telling_ngrams`` and may be linked.

    In each column, the largest group is only compared with the others, never
    with itself, so one large group of copies costs no more than its rows.
    """
    largest = entries.groupBy("ngram", "component").count().groupBy("ngram").agg(
        F.max(F.struct("count", "component")).getField("component").alias("largest"), F.count("*").alias("groups"))
    entries = entries.join(largest.where("groups > 1").select("ngram", "largest"), "ngram")
    a, b = (entries.select("ngram", *(F.col(c).alias(f"{c}_{side}") for c in (
        "doc_id", "size", "component", "left", "largest"))) for side in "ab")
    possible = (f"(component_b = largest_b or component_a < component_b) and "
                f"{100 + percent} * least(left_a, left_b) >= {percent} * (size_a + size_b)")
    met = a.where("component_a <> largest_a").join(b, "ngram").where(possible)
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Two documents are linked when the
    n-grams they share are at least ``percent`` % of all n-grams of both;
    ``component_id`` is the smallest id that links lead to.  Documents without
    words have no n-gram and no link.  Rows with the same id count as one
    document.  Rows with a null id take the component of their copies, or null.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [ngram_set(text, width) for text in batch["text"].to_pylist()]
            sets = [found[:leading(len(found), percent)[0]] for found in sets]
            yield blocks_of([i or 0 for i in batch["doc_id"].to_pylist()], sets,
                            np.zeros((len(sets), 0), "<i8"), n_blocks, "<u4")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, shared in zip(batch["text"].to_pylist(), batch["shared"].to_pylist()):
                found = ngram_set(text, width)
                needed = leading(len(found), percent)[1]
                hopeful = len(found) and (shared or 0) >= needed
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest() if hopeful else None
                rows.append((len(found), needed, digest, found.view(np.int64) if hopeful else None))
            sizes, least, digests, sets = zip(*rows)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(least, pa.int64()),
                                   pa.array(digests, pa.string()), pa.array(sets, pa.list_(pa.int64()))],
                                  ["doc_id", "size", "needed", "digest", "ngrams"])

    n_row_blocks = 1

    def row_blocks(batches: Iterator[pa.RecordBatch], whole: bool = True) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.array(s, np.int64).view(np.uint64) for s in batch["ngrams"].to_pylist()]
            if not whole:
                sets = [found[:leading(len(found), percent)[0]] for found in sets]
            facts = np.stack([batch["size"].to_numpy(), batch["fact"].to_numpy()], axis=1).astype("<i8")
            yield blocks_of(batch["doc_id"].to_pylist(), sets, facts, n_row_blocks, "<u8")

    shared = shared_counts(docs.mapInArrow(to_blocks, BLOCK_SCHEMA), "<u4")
    sized = stored(docs.join(shared, "doc_id", "left").mapInArrow(
        to_sets, "doc_id long, size long, needed long, digest string, ngrams array<long>"), "ngram-sets")

    # One row for each different set, named by its smallest id.
    texts = sized.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    rows = sized.join(texts, ["digest", "doc_id"]).dropDuplicates(["digest"]).select("doc_id", "size", "needed", "ngrams")
    rows = stored(rows, "ngram-rows")
    n_row_blocks += (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_ENTRIES
    among = shared_counts(rows.withColumn("fact", F.lit(0).cast("long")).mapInArrow(
        functools.partial(row_blocks, whole=False), BLOCK_SCHEMA), "<u8")
    rows = stored(rows.join(among, "doc_id").where("shared >= needed"), "ngram-rows")

    linked = f"100 * overlap >= {percent} * (size_a + size_b - overlap)"
    central = stored(central_overlaps(rows.withColumnRenamed("shared", "fact").mapInArrow(row_blocks, BLOCK_SCHEMA)).where(linked).select("a", "b"), "links")
    groups = components(central)

    placed = rows.join(groups, rows.doc_id == groups.node, "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("fact"), "ngrams")
    pairs = pairs_across(stored(telling_ngrams(placed.mapInArrow(row_blocks, BLOCK_SCHEMA), percent), "telling"), percent)
    sets = rows.select("doc_id", "size", "ngrams")
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"size_{side}", f"ngrams_{side}"), side)
    further = pairs.withColumn("overlap", F.size(F.array_intersect("ngrams_a", "ngrams_b"))).where(linked)
    further = stored(further.select("a", "b"), "links")
    if not further.isEmpty():
        groups = components(central.unionByName(further))

    found = texts.join(groups, texts.doc_id == groups.node, "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"))
    return sized.join(found, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """``docs`` without near duplicates: one row of each group.

    Rows are told apart by their place in Parquet files, so texts that share an
    id are compared like any others, and rows with a null id are no exception.
    Texts without words all stay.  An empty table stays empty.  Set ``in_files``
    if ``docs`` is a Parquet table as read; otherwise a copy is written first.
    """
    rows = placed(docs if in_files else stored(docs, "documents"))
    groups = near_duplicates(rows.select(F.col("place").alias("doc_id"), "row.text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("place"))
    return rows.join(copies, "place", "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(documents(spark, data_dir))
