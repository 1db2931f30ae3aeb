"""Run one job from the command line.

    python -m pitchside form.form_squad /data/fpl/2026-01-15 --out /data/out/form_squad
    python -m pitchside expected.top_scorers /data/fpl/2026-01-15 --show 20

The job is named as ``<plans module>.<function>``; every such function takes
``(spark, folder)`` and returns a DataFrame, which is written as parquet
(``--out``) or printed (``--show``).
"""

from __future__ import annotations

import argparse
import importlib

from pitchside.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pitchside")
    parser.add_argument("job", help="<plans module>.<function>, e.g. form.form_squad")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as parquet (overwrite)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"pitchside.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    df = job(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
