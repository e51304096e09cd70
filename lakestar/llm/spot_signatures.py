"""Document fingerprints from the words that follow common words.

Common words stand all over running text but hardly in menus and lists.  Each
run of them is an anchor, and the two content words after it form a chain.  The
set of a text's chains and words is its fingerprint, by one rule at every
length: it changes little when the text is edited a little, and the likeness of
two sets is their Jaccard index.

All of this is DataFrame code: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.storage import documents

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is it that for with as was on are be by this from at or an a "
    "der die das und nicht ein eine mit von auf für ist zu den sich des im dem "
    "le la les de et un une en dans pour que qui sur par est pas du au "
    "el los las del y una por con para su al se lo como más o").split()


def marks(text: Column) -> Column:
    """The fingerprint of a text as a sorted set of 32-bit hashes; empty without words.

    Case, digits and punctuation don't count.
    """
    words = F.concat(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "), F.lit(" "))
    anchored = F.regexp_replace(F.concat(F.lit(" "), F.ltrim(words)), f" (?:{'|'.join(ANCHORS)})(?= )", "#")
    chains = F.regexp_extract_all(anchored, F.lit("#(?=( [^ #]+#* [^ #]+))"), F.lit(1))
    return F.struct(chains.alias("chains"), words.alias("words"))


def hashed(found: Column) -> Column:
    """The set of hashes from what ``marks`` found."""
    single = F.filter(F.split(found.words, " +"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(F.concat(found.chains, single), lambda part: F.hash(part))))


def with_marks(df: DataFrame, text: str, name: str) -> DataFrame:
    return df.withColumn(name, marks(F.col(text))).withColumn(name, hashed(F.col(name)))


def written(found: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(found, lambda x: F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two fingerprints, 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def alike(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of different fingerprints with a likeness of at least ``least``.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id_a``, ``doc_id_b``
    and ``likeness``; each fingerprint stands for all its documents under their
    smallest id.  Sets are partitioned by length so that alike ones lie in the
    same or the next class.  Two alike sets also share one of their first
    hashes, and only such pairs are compared.  Texts without words are left out.
    """
    sets = with_marks(docs.select("doc_id", "text"), "text", "marks").where("size(marks) > 0").groupBy("marks").agg(
        F.min("doc_id").alias("doc_id")).withColumn("size", F.size("marks"))
    length = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1 / least)) + 1e-9)
    first = F.slice("marks", 1, (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int"))
    placed = sets.withColumn("class", length).withColumn("mark", F.explode(first))
    a = placed.select(*(F.col(c).alias(f"{c}_a") for c in ("doc_id", "marks", "size")), "mark", "class")
    b = placed.select(*(F.col(c).alias(f"{c}_b") for c in ("doc_id", "marks", "size")), "mark",
                      F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class"))
    longer = F.col("size_b") > F.col("size_a")
    near = (longer | (F.col("size_b") == F.col("size_a")) & (F.col("doc_id_a") < F.col("doc_id_b"))) & (
        F.col("size_a") >= least * F.col("size_b"))
    pairs = a.join(b, ["mark", "class"]).where(near).dropDuplicates(["doc_id_a", "doc_id_b"])
    return pairs.select("doc_id_a", "doc_id_b", likeness(F.col("marks_a"), F.col("marks_b")).alias("likeness")).where(
        F.col("likeness") >= least)


def with_lower_neighbour(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``lower_<column>`` from the row with the next smaller ``doc_id``.

    The row with the smallest id gets them from the one with the largest.  Ids
    are cut into ranges of about equal numbers, and each range gets a copy of
    the row before it, so that every range is ordered alone.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    cuts = sorted(set(cuts or [0]))
    bits = len(cuts).bit_length()
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    # Binary search: how many cuts lie below the id.
    below = F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(bits)))), F.lit(0), lambda done, step: F.when(
        (done + step <= len(cuts)) & (F.get(bounds, done + step - 1) < F.col("doc_id")), done + step).otherwise(done))
    ranged = docs.withColumn("_range", below)
    rows = F.col("_range")
    last = docs.select("doc_id", below.alias("_range")).groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    every = Window.orderBy("_range")  # one row a range
    target = last.select("doc_id", F.coalesce(F.lead("_range").over(every), F.min("_range").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_next"))
    copies = ranged.join(F.broadcast(target), "doc_id").withColumn("_range", F.col("_next")).drop("_next")
    both = ranged.withColumn("_own", F.lit(True)).unionByName(copies.withColumn("_own", F.lit(False)))
    order = Window.partitionBy(rows).orderBy("_own", "doc_id")
    return both.withColumns({f"lower_{c}": F.lag(c).over(order) for c in columns}).where("_own").drop("_own", "_range")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they and the next document are.

    The copy's last third is replaced by the start of the next document, in
    descending order of ids.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_lower_neighbour(with_marks(docs, "text", "marks"), ["text", "marks"])
    third = F.expr("cast(floor(n_chars / 3) as int)")
    edited = paired.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
        F.substring(F.coalesce("lower_text", "text"), F.lit(1), third)))
    marked = with_marks(edited, "edited", "edited_marks")
    own, new, lower = F.col("marks"), F.col("edited_marks"), F.coalesce("lower_marks", "marks")
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(own).alias("fingerprint"),
        written(new).alias("edited_fingerprint"), likeness(own, new).alias("near_edited"),
        likeness(own, lower).alias("near_next"))
