"""A hash tree over the rows of a dataset, with a proof for each row.

The rows of each part (here: each language) are the leaves of a tree; the roots
of the parts are the leaves of one more tree, whose root stands for the whole
dataset.  Every node is labelled with the interval of leaf ranks it covers, so
relations between nodes are plain conditions on intervals:

* an ancestor of a node is one whose interval contains the node's.  At each
  level, intervals start at multiples of a power of ``FANOUT``; the quotient is
  the bucket by which nodes and the level above are joined;
* the siblings of a node are what remains of the parent's interval without the
  node's own.

Levels shrink by ``FANOUT``, and no task or array holds more than ``FANOUT``
nodes of a run.  A proof lists the siblings from the leaf up to the root; who
has a row, its proof and the root can check the row without the dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.storage import stored

FANOUT = 8
_ROW_BITS = 33  # monotonically_increasing_id: the partition is above these bits


def row_digest(columns: dict[str, Column]) -> Column:
    """Hex SHA-256 of some columns: each as its length in bytes, ``:`` and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Leaves as nodes: ``low`` = ``high`` = rank in their ``tree`` by ``place``, and the tree's ``size``.

    Ranks come from a sort over range partitions and the number of leaves in
    earlier partitions, so a tree with most of the rows is spread over all tasks.
    """
    order = ["tree", "place", "digest", "_row"]
    sorted_leaves = (leaves.withColumn("_row", F.monotonically_increasing_id())  # splits runs of equal rows
                     .repartitionByRange(int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
                     .sortWithinPartitions(*order).drop("_row").withColumn("_at", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright("_at", _ROW_BITS)))
    sorted_leaves = stored(sorted_leaves, "manifest-leaves")
    runs = sorted_leaves.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    starts = runs.select(
        "tree", "_part", F.sum("_n").over(tree).alias("size"),
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    low = F.col("_at") + F.col("_shift")
    return (sorted_leaves.join(starts, ["tree", "_part"]).withColumns({"low": low, "high": low})
            .drop("_at", "_part", "_shift"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first: ``tree``, ``size``, ``low``, ``high``, ``digest``.

    Nodes above the leaves hold their ``children``.  A tree ends at the level
    where one node is left.
    """
    found = [stored(ranked(leaves), "manifest-nodes")]
    largest = found[0].agg(F.max("size")).first()[0] or 0
    while largest > FANOUT ** (len(found) - 1):
        level = len(found)
        runs = (found[-1].where(F.col("size") > FANOUT ** (level - 1))
                .groupBy("tree", "size", F.expr(f"low div {FANOUT ** level}").alias("bucket"))
                .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")))
        found.append(stored(runs.select(
            "tree", "size", F.element_at("children", 1)["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "manifest-nodes"))
    return found


def with_proofs(trees: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The leaves of :func:`levels` with ``top``, the digest of their tree's root, and ``path``.

    ``path`` has for each level the digests ``before`` and ``after`` the node in
    its run, from the leaf upwards.  ``above`` has one row for each ``tree``,
    with a ``path`` that continues those of its leaves, and columns to add.
    """
    def digests(side) -> Column:
        """Digests of the nodes of the run on one side, joined."""
        return F.array_join(F.transform(F.filter("run", side), lambda node: node["digest"]), "")

    if above is None:
        above = trees[0].select("tree").distinct().withColumn(
            "path", F.array().cast("array<struct<before:string,after:string>>"))
    carried = [c for c in above.columns if c not in ("tree", "path")]
    found = parents = None
    for level in reversed(range(len(trees))):
        nodes, width = trees[level], FANOUT ** level
        found = nodes.where(F.col("size") <= width).join(above, "tree").withColumn("top", F.col("digest"))
        if parents is not None:
            inside = (nodes.where(F.col("size") > width)
                      .withColumn("bucket", F.expr(f"low div {width * FANOUT}")).join(parents, ["tree", "bucket"])
                      .where("parent_low <= low and high <= parent_high"))
            step = F.struct(digests(lambda node: node["high"] < F.col("low")).alias("before"),
                            digests(lambda node: node["low"] > F.col("high")).alias("after"))
            found = found.unionByName(
                inside.withColumn("path", F.concat(F.array(step), "path")).select(found.columns))
        if level:
            parents = found.select(
                "tree", F.expr(f"low div {width}").alias("bucket"), F.col("low").alias("parent_low"),
                F.col("high").alias("parent_high"), F.col("children").alias("run"), "path", "top", *carried)
    return found


def manifest(rows: DataFrame, part: str, order: str) -> DataFrame:
    """``row`` (the columns of ``rows``), ``subroot``, ``root`` and ``path`` for each of ``rows``.

    ``rows`` has their ``digest``.  Rows of one ``part`` form a tree in ascending
    ``order``, nulls first, ties by digest; repeated rows are leaves of their
    own.  Parts come in the byte order of their names, a null part first.  An
    empty table gives no rows.
    """
    trees = levels(rows.select(
        F.struct(*rows.columns).alias("row"), "digest", F.col(order).alias("place"),
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree")))
    roots = reduce(DataFrame.unionByName, (
        nodes.where(F.col("size") <= FANOUT ** level).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
        for level, nodes in enumerate(trees)))
    above = with_proofs(levels(roots)).select(F.col("place").alias("tree"), "path", F.col("top").alias("root"))
    return with_proofs(trees, above).select("row", F.col("top").alias("subroot"), "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(path, digest, lambda inner, step: F.sha2(F.concat(step["before"], inner, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: SHA-256 of its siblings from the leaf to the root."""
    siblings = F.flatten(F.transform(path, lambda step: F.array(step["before"], step["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def document_digest(text: Column | None = None) -> Column:
    """The leaf of a row of ``documents``, or what it would be with another ``text``."""
    columns = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    return row_digest(columns if text is None else columns | {"text": text})
