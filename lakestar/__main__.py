"""Run one job by name: ``python -m lakestar JOB DATA_DIR [--out PATH] [--show N]``.

``DATA_DIR`` holds ``bronze_sales.parquet``, ``landed_files.parquet`` and
``increment_lines.parquet``.  With ``--out`` the result is written there as
Parquet (replacing the folder); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from lakestar import jobs
from lakestar.session import build_session


def job_names() -> list[str]:
    """Public jobs of :mod:`lakestar.jobs`: functions of (spark, data_dir)."""
    helpers = {"read_table", "bronze", "silver_view", "warehouse", "first_loaded", "up_to_date"}
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in helpers:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakestar", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result to this Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"lakestar-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
