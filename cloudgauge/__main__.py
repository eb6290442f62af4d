"""Command line: run a job over a dump folder.

    python -m cloudgauge list
    python -m cloudgauge run JOB DUMP_DIR [--out PATH] [--show N]
    python -m cloudgauge snapshot DUMP_DIR OUT_DIR [--as-of TS] [--prefix P]
    python -m cloudgauge export DUMP_DIR SAMPLES_DIR TEXT_DIR [--as-of TS]

``run`` writes the job's result as Parquet to ``--out`` (a new folder) or shows its
first rows. The session comes from the environment (``spark-submit`` settings or a
local session) with the settings of :mod:`cloudgauge.session`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import queries
from .session import build_session


def _jobs() -> dict[str, object]:
    return {name: fn for name, fn in vars(queries).items()
            if inspect.isfunction(fn) and fn.__module__ == queries.__name__
            and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="cloudgauge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("dump_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    snap = sub.add_parser("snapshot", help="write the samples table of every configured service")
    snap.add_argument("dump_dir")
    snap.add_argument("out_dir")
    snap.add_argument("--as-of", default=queries.DEFAULT_AS_OF)
    snap.add_argument("--prefix", default="openstack")
    export = sub.add_parser("export", help="write the snapshot as exposition text")
    export.add_argument("dump_dir")
    export.add_argument("samples_dir")
    export.add_argument("text_dir")
    export.add_argument("--as-of", default=queries.DEFAULT_AS_OF)
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    spark = build_session()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; see 'list'")
        df = jobs[args.job](spark, args.dump_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "snapshot":
        queries.metrics_snapshot(spark, args.dump_dir, out_dir=args.out_dir, as_of=args.as_of,
                                 prefix=args.prefix).groupBy("service").count().show()
    elif args.command == "export":
        lines = queries.samples_text_export(spark, args.dump_dir, out_dir=args.samples_dir,
                                            text_dir=args.text_dir, as_of=args.as_of)
        print(f"{lines.count()} lines written to {args.text_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
