"""Run one job from the command line and show or store its result.

    python -m threadlens gold_sentiment_by_domain /data/sources --checkpoint-dir /shared/ck
    python -m threadlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadlens.plans import queries
from threadlens.plans.lake import ROOT_SETTING


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder of <name>.parquet input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and stored layers, if the session "
                             "does not name one")
    parser.add_argument("--lake-root", default=None,
                        help="shared folder for tables and stream checkpoints that later runs "
                             "continue")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="also write the result here as Parquet")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    from threadlens.session import build_session, ensure_checkpoint_dir
    spark = build_session(args.master)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    if args.lake_root:
        spark.conf.set(ROOT_SETTING, args.lake_root)
    result = table[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
