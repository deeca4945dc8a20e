"""Run one batch job and write its result as Parquet.

Usage: ``python -m tidemark <module>.<job> <tables folder> <output folder> [--master URL]``,
for example ``python -m tidemark stats.visitor_summary /data/shop /out/visitor_summary``.
Jobs are the functions of ``tidemark.plans.<module>`` taking ``(spark, base)``.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    ap.add_argument("job", help="plans module and function, e.g. wide.order_wide")
    ap.add_argument("tables", help="folder holding <name>.parquet input tables")
    ap.add_argument("output", help="folder to write the result to (Parquet)")
    ap.add_argument("--master", default=None, help="Spark master URL; the cluster default when omitted")
    args = ap.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module}"), name)
    spark = build_session(f"tidemark-{name}", args.master)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
