"""Keeping the star up to date from landed increment files.

``update_star`` is idempotent: it first loads bronze if the warehouse has no
first load, lands every file not yet in the bronze ledger, and applies all
landed files whose facts are not yet published, in one pass over their rows.
Running it again does nothing; running it after a stop resumes with the files
whose facts were not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.plans.landing import land_increments, ledger, numbered_records
from lakestar.plans.silver import build_silver
from lakestar.plans.star import first_load, load_batches
from lakestar.plans.warehouse import Commit, Warehouse


def ensure_first_load(wh: Warehouse, bronze: DataFrame, **options) -> None:
    if not any(b.get("batch_no") == 0 for b in wh.state().applied()):
        first_load(wh, bronze, **options)


def apply_landed(wh: Warehouse, **options) -> Commit:
    """Bring every landed file that the star lacks into it, as one batch each."""
    applied = wh.state().applied_files()
    pending = [{k: e[k] for k in ("batch_no", "file_name", "file_id")}
               for e in ledger(wh) if e["file_name"] not in applied]
    if not pending:
        return wh.state().current
    first, last = pending[0]["batch_no"], pending[-1]["batch_no"]
    records = numbered_records(wh).where(F.col("batch_no").isin([e["batch_no"] for e in pending]))
    silver = build_silver(wh.spark, records, wh.batch_silver_path(f"{first:06d}-{last:06d}"), "batch_no")
    return load_batches(wh, silver, pending, **options)


def update_star(wh: Warehouse, bronze: DataFrame, landed_files: DataFrame,
                lines: DataFrame, stop_after_dims: bool = False, **options) -> Commit:
    """First load if needed, land new files, apply unapplied files in order.

    ``stop_after_dims`` interrupts the load of the increments after their
    dimensions are written (for restart drills); see
    :class:`lakestar.plans.star.LoadStopped`.
    """
    ensure_first_load(wh, bronze, **options)
    land_increments(wh, landed_files, lines)
    return apply_landed(wh, stop_after_dims=stop_after_dims, **options)
