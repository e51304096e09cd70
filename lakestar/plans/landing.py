"""Landing increment files in bronze, each file name exactly once.

A file can be delivered more than once (a redelivery has a new ``file_id``, a
later ``landed_at`` and the same lines).  Only the earliest landing of a name is
applied: smallest ``landed_at``, then smallest ``file_id``.  Files apply in that
order, each file's accepted records forming one batch.

Landing writes all pending files in one job, partitioned by ``file_id`` below
``bronze/landed`` (dynamic partition overwrite, so redoing a file replaces only
its own folder), writes their malformed lines to the quarantine folder, and then
records each landed name in a ledger of marker files.  Bronze is the initial
extract, read in place, plus the landed files of the ledger: a rerun, a restart
or a redelivered copy adds nothing.  Files that were withdrawn from the star stay
in the ledger, so they never land again, but no read returns their lines.
"""

from __future__ import annotations

import hashlib
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.model import BRONZE_COLUMNS, BRONZE_DDL, BRONZE_NAMES
from lakestar.sources import fs
from lakestar.sources.files import spread
from lakestar.sources.increments import classify_lines, line_counts
from lakestar.plans.warehouse import Warehouse

REPAIRED_TABLE = "_repaired"


def landing_order(landed_files: DataFrame) -> DataFrame:
    """Every landing with ``redelivery``: true when its name landed before
    (smaller ``landed_at``, or equal with a smaller ``file_id``)."""
    by_name = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    ranked = landed_files.withColumn("_copy", F.row_number().over(by_name))
    return ranked.select(
        *landed_files.columns,
        (F.col("_copy") > 1).alias("redelivery"),
    )


def files_to_apply(landed_files: DataFrame) -> list[dict]:
    """First landings in application order, as small dicts (one per file)."""
    first = landing_order(landed_files).where(~F.col("redelivery"))
    rows = first.select("file_id", "file_name", "landed_at").orderBy("landed_at", "file_id").collect()
    return [{"batch_no": i, "file_id": int(r["file_id"]), "file_name": r["file_name"],
             "landed_at": r["landed_at"].isoformat(sep=" ")} for i, r in enumerate(rows, start=1)]


def manifest_check(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landing: data lines, accepted and refused lines, redelivery,
    and whether the declared row count equals the data lines."""
    counts = line_counts(spread(lines))
    zero = F.lit(0).cast("bigint")
    checked = landing_order(landed_files).join(counts, "file_id", "left")
    return checked.select(
        "file_id", "file_name", "landed_at", "declared_rows",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("accepted_rows", zero).alias("accepted_rows"),
        F.coalesce("quarantined_rows", zero).alias("quarantined_rows"),
        "redelivery",
        (F.col("declared_rows") == F.coalesce("data_lines", zero)).alias("count_matches"))


def _ledger_file(wh: Warehouse, file_name: str) -> str:
    digest = hashlib.sha1(file_name.encode("utf-8")).hexdigest()
    return f"{wh.bronze_ledger_path}/{digest}.json"


def _all_landed(wh: Warehouse) -> list[dict]:
    return sorted(wh.markers(wh.bronze_ledger_path), key=lambda e: e["batch_no"])


def ledger(wh: Warehouse) -> list[dict]:
    """Landed files in landing order, without those that were withdrawn."""
    withdrawn = wh.state().withdrawn()
    return [e for e in _all_landed(wh) if e["batch_no"] not in withdrawn]


def number_new(wh: Warehouse, files: list[dict]) -> list[dict]:
    """The ``files`` that never landed, numbered on from the last one that did."""
    landed = _all_landed(wh)
    last = landed[-1]["batch_no"] if landed else 0
    names = {e["file_name"] for e in landed}
    return [{**f, "batch_no": last + i} for i, f in
            enumerate((f for f in files if f["file_name"] not in names), start=1)]


def land_files(wh: Warehouse, lines: DataFrame, pending: list[dict]) -> None:
    """Land the given files (dicts with ``file_id``, ``file_name``, ``batch_no``)
    in one job: accepted records to bronze, malformed lines to quarantine, then
    one ledger marker per file.  Redoing a file rewrites only its own folders."""
    if not pending:
        return
    spark = wh.spark
    ids = spark.createDataFrame([(f["file_id"],) for f in pending], "file_id bigint")
    chosen = spread(lines.join(F.broadcast(ids), "file_id"))
    classified = classify_lines(chosen.select("file_id", "line_no", "line"))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (classified.where(F.col("status") == "ok")
         .select("line_no", *BRONZE_NAMES, "file_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id").parquet(wh.bronze_landed_path))
        (classified.where(F.col("status").isin("fields", "number"))
         .select("line_no", "line", F.col("status").alias("reason"), "file_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id").parquet(wh.quarantine_path))
    finally:
        classified.unpersist()
    for entry in pending:
        fs.create_exclusive(spark, _ledger_file(wh, entry["file_name"]), json.dumps(entry))


def land_increments(wh: Warehouse, landed_files: DataFrame, lines: DataFrame,
                    files: list[dict] | None = None) -> list[dict]:
    """Land every first landing not yet in the ledger; returns the whole ledger."""
    files = files_to_apply(landed_files) if files is None else files
    land_files(wh, lines, number_new(wh, files))
    return ledger(wh)


def landed_records(wh: Warehouse, file_ids: list[int] | None = None) -> DataFrame:
    """Accepted and repaired records of landed files in the ledger, with ``file_id``
    and ``line_no``; ``file_ids`` narrows the read to those partitions."""
    spark = wh.spark
    entries = ledger(wh)
    ids = [e["file_id"] for e in entries]
    if file_ids is not None:
        ids = [i for i in ids if i in set(file_ids)]
    schema = ("line_no int, " + ", ".join(f"{n} {t}" for n, t in BRONZE_COLUMNS)
              + ", file_id bigint")
    if not ids or not fs.exists(spark, wh.bronze_landed_path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(wh.bronze_landed_path)
    return df.unionByName(repaired_records(wh)).where(F.col("file_id").isin(ids)).select(
        "file_id", "line_no", *BRONZE_NAMES)


def repaired_records(wh: Warehouse) -> DataFrame:
    """Records from lines that were malformed and have been repaired."""
    schema = f"file_id bigint, line_no int, {BRONZE_DDL}"
    paths = wh.state().written(REPAIRED_TABLE)
    return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)


def numbered_files(wh: Warehouse) -> DataFrame:
    """``file_id``, ``file_name`` and ``batch_no`` of the landed files."""
    return wh.spark.createDataFrame([(e["file_id"], e["file_name"], e["batch_no"]) for e in ledger(wh)],
                                    "file_id bigint, file_name string, batch_no int")


def numbered_records(wh: Warehouse) -> DataFrame:
    """Records of landed files with the ``batch_no`` of their file."""
    return landed_records(wh).join(numbered_files(wh).drop("file_name"), "file_id")


def quarantined(wh: Warehouse) -> DataFrame:
    """Malformed lines of landed files that were not repaired."""
    spark = wh.spark
    ids = [e["file_id"] for e in ledger(wh)]
    schema = "line_no int, line string, reason string, file_id bigint"
    if not ids or not fs.exists(spark, wh.quarantine_path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(wh.quarantine_path)
            .where(F.col("file_id").isin(ids)).select("file_id", "line_no", "line", "reason")
            .join(repaired_records(wh).select("file_id", "line_no"), ["file_id", "line_no"], "left_anti"))


def bronze_with_increments(wh: Warehouse, bronze: DataFrame) -> DataFrame:
    """The initial extract plus every landed file, as the twelve bronze columns."""
    return bronze.select(*BRONZE_NAMES).unionByName(landed_records(wh).select(*BRONZE_NAMES))
