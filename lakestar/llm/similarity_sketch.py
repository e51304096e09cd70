"""Finds near duplicates by fast similarity sketches, banding and exact comparison.

A sketch has ``ROWS * BANDS`` places.  In each round, every n-gram of a text
falls into one place by a hash of its own for that round; a place keeps the
least value of the first round that reaches it.  Rounds go on until all places
are taken, which needs few of them for long texts; after as many rounds as there
are places, each further round serves one place, so short texts fill theirs too.
Two sketches agree in about as many places as the n-gram sets are alike, and the
estimate is concentrated as if the places were drawn independently.

Texts whose sketches agree in a whole band are compared by their full sets:

* Texts with equal sets are one node.
* First, the nodes of a bucket are only compared with its most central one.
  This joins groups of copies with few comparisons for each row.
* These comparisons also bound what two other nodes of the bucket can share.
  Nodes of different groups are compared where the bound allows a link, but
  never two nodes of the bucket's largest group.

At the default bands, about 3 in a million linked pairs share no bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.components import components
from lakestar.llm.ngram_join import ngram_set
from lakestar.llm.storage import documents, slices, stored

WORDS = 4
PERCENT = 80
ROWS = 5
BANDS = 32
_EMPTY = np.uint64(2 ** 64 - 1)
_LOW = np.uint64(2 ** 32 - 1)


def mixed(values: np.ndarray, number: int) -> np.ndarray:
    """A hash of ``values`` for each ``number``."""
    found = (values ^ np.uint64(number * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return found ^ (found >> np.uint64(29))


def sketches(sets: list[np.ndarray], places: int = ROWS * BANDS) -> np.ndarray:
    """One row of ``places`` values for each set; those of empty sets stay empty."""
    found = np.full((len(sets), places), _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate([np.empty(0, np.uint64), *sets])
    is_open = np.ones(len(sets), bool)
    for turn in range(2 * places):
        if not len(grams):
            break
        value = mixed(grams, turn)
        place = ((value >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64) if turn < places else turn - places
        np.minimum.at(found.reshape(-1), owner * places + place, (value & _LOW) | np.uint64(turn << 32))
        left = np.flatnonzero(is_open)
        is_open[left] = (found[left] == _EMPTY).any(axis=1)
        owner, grams = owner[is_open[owner]], grams[is_open[owner]]
    return found


def band_keys(found: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A key for each band of ``rows`` places; the same places in another band give another key."""
    bands = found.reshape(len(found), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for row in range(rows):
        keys = mixed(keys ^ bands[:, :, row], row + 1)
    return keys.view(np.int64)


def with_sketches(docs: DataFrame, width: int, rows: int, bands: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``size``, ``digest`` and ``bands`` of each text; the last two are null without words."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            sets = [ngram_set(text, width) for text in batch["text"].to_pylist()]
            keys = band_keys(sketches(sets, rows * bands), rows)
            yield pa.record_batch([
                batch["doc_id"], batch["text_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([k if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64()))],
                ["doc_id", "text_id", "size", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.md5("text").alias("text_id"), "text").mapInArrow(
        sketched, f"doc_id {kind}, text_id string, size long, digest binary, bands array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node``, ``size`` and ``ngrams`` of the texts that ``nodes`` (``node``, ``text_id``) names."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [ngram_set(text, width).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["node"], pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(sets, pa.list_(pa.int64()))], ["node", "size", "ngrams"])

    texts = docs.select(F.md5("text").alias("text_id"), "text").join(nodes, "text_id").dropDuplicates(["node"])
    return texts.select("node", "text").mapInArrow(read, "node long, size long, ngrams array<long>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with the sizes and n-grams of both and the ``overlap`` of their full sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("size", "ngrams")), F.col("node").alias(side)), side)
    return pairs.withColumn("overlap", F.size(F.array_intersect("ngrams_a", "ngrams_b")))


def alike(percent: int) -> str:
    return f"{100 + percent} * overlap >= {percent} * (size_a + size_b)"


def with_centres(entries: DataFrame) -> DataFrame:
    """``entries`` with the ``centre`` of their bucket: the node that meets most others in all its buckets."""
    met = entries.groupBy("node").agg(F.sum("nodes").alias("met"))
    centres = entries.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    return entries.join(centres, "band")


def pairs_across(entries: DataFrame, key: str, percent: int) -> DataFrame:
    """Pairs of nodes in different groups (``component``) that meet at a ``key`` and may be linked.

    Of a node, ``overlap`` is common with a centre of ``centre_size``, the same
    for all nodes of the key, and ``left`` more n-grams may be common with others.
    """
    groups = entries.groupBy(key, "component").agg(
        F.count("*").alias("n"), F.min("size").alias("least"), F.max("overlap").alias("most"))
    largest = groups.groupBy(key).agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                      F.min("least").alias("least"), F.max("most").alias("most"), F.count("*").alias("groups"))
    entries = entries.join(largest.where("groups > 1").drop("groups"), key).where(
        f"{100 + percent} * (overlap + most - centre_size + left) >= {percent} * (size + least)")
    columns = ("node", "size", "overlap", "left", "component", "largest")
    a, b = (entries.select(key, *(F.col(c).alias(f"{c}_{side}") for c in columns), *["centre_size"] * (side == "a")) for side in "ab")
    met = a.where("component_a <> largest_a").join(b, key).where(
        f"(component_b = largest_b or component_a < component_b) and "
        f"{100 + percent} * (overlap_a + overlap_b - centre_size + least(left_a, left_b)) >= {percent} * (size_a + size_b) and "
        f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def further_pairs(entries: DataFrame, near: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a bucket and may be linked.

    Both nodes have been compared with the bucket's centre (``near``).  If they
    differ from it at different n-grams, these comparisons tell what they share.
    Any more they share are common differences.  So a pair either is close
    enough to the centre already, or it meets at the rarest common difference,
    where both must have enough of theirs left, from rare to frequent.  Copies
    of one text with edits of their own do neither.
    """
    near = near.join(groups, near.a == groups.node, "left").select(
        F.col("a").alias("node"), F.col("b").alias("centre"), F.col("size_a").alias("size"), F.col("size_b").alias("centre_size"),
        F.col("overlap").cast("long").alias("overlap"), F.coalesce("component", "a").alias("component"))
    close = entries.select("band", "node", "centre").join(near, ["node", "centre"]).withColumn("left", F.lit(0).cast("long"))

    mixed = near.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    arrays = compared(near.join(mixed.select("centre"), "centre").withColumnsRenamed({"node": "a", "centre": "b"}).drop("size", "overlap"), sets)
    differences = F.array_union(F.array_except("ngrams_a", "ngrams_b"), F.array_except("ngrams_b", "ngrams_a"))
    apart = stored(arrays.select(
        F.col("a").alias("node"), F.col("size_a").alias("size"), F.col("overlap").cast("long").alias("overlap"), "centre_size", "component",
        F.col("b").alias("centre"), F.explode(differences).alias("ngram")).withColumn("place", F.xxhash64("centre", "ngram")), "differences")
    common = apart.groupBy("place").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    order = Window.partitionBy("node", "centre").orderBy(F.desc("n"), "place")
    apart = apart.join(common.where("low < high").select("place", "n"), "place").withColumn("left", F.row_number().over(order).cast("long"))
    return pairs_across(close, "band", percent).unionByName(pairs_across(apart, "place", percent)).distinct()


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT, rows: int = ROWS,
                    bands: int = BANDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Two texts are linked when the word
    n-grams they share are at least ``percent`` % of all n-grams of both.
    ``component_id`` is the smallest id that links lead to, and a row is ``kept``
    if that is its own.  Texts without words have no n-gram and no link.  Rows
    with equal ids are compared like any others; null ids are never the
    smallest, and such rows are not kept if a copy is.  An empty table gives no rows.
    """
    sized = stored(with_sketches(docs, width, rows, bands).withColumn("row", F.monotonically_increasing_id()), "sketches")
    texts = sized.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"))
    nodes = sized.join(texts.select("node"), sized.row == texts.node)

    entries = nodes.select("node", "size", F.explode("bands").alias("band"))
    crowded = entries.groupBy("band").agg(F.count("*").alias("nodes")).where("nodes > 1")
    entries = stored(with_centres(stored(entries.join(crowded, "band"), "buckets")), "buckets")
    partners = nodes.select("node", "text_id").join(entries.select("node").distinct(), "node")
    sets = stored(full_sets(docs, partners, width), "ngram-sets")

    central = entries.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    near = stored(compared(central, sets).drop("ngrams_a", "ngrams_b"), "near-centres")
    links = near.where(alike(percent)).select("a", "b")
    groups = components(links)
    pairs = further_pairs(entries, near, groups, sets, percent)
    further = stored(compared(pairs, sets).where(alike(percent)).select("a", "b"), "links")
    if not further.isEmpty():
        groups = components(links.unionByName(further))

    members = sized.select("doc_id", "size", "digest").join(
        texts.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component")), "digest", "left")
    members = stored(members, "members")
    first = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    component = F.coalesce("first", "doc_id")
    return members.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        (F.col("doc_id").eqNullSafe(component)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and the one that stays."""
    return near_duplicates(documents(spark, data_dir))
