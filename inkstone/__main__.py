"""Command line: ``python -m inkstone <job> --data DIR --out DIR [--master local[8]]``.

Writing jobs (``ingest_feed``, ``ingest_folder``, ...) write their tables under ``--out``; any other name runs
the job of that name from ``inkstone.plans`` and writes its result to ``--out`` as Parquet.
"""

from __future__ import annotations

import argparse

from inkstone.plans import checkpoints, evaluation, feed, glyphs, history, model, outputs, streams, workflow
from inkstone.session import build_session

MODULES = (evaluation, checkpoints, history, glyphs, feed, model, streams, workflow)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="inkstone")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the <table>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in outputs.WRITERS:
        outputs.WRITERS[args.job](spark, args.data, args.out)
    else:
        find_job(args.job)(spark, args.data).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
