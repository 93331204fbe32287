"""Run one job from the command line and write its result as Parquet.

    python -m marketlake <job> --tables <table folder> --out <folder> [--show N]
    python -m marketlake --list
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from marketlake.jobs import BATCH_JOBS

    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(BATCH_JOBS)))
        return 0
    if args.job not in BATCH_JOBS or not args.tables:
        parser.error("give a known job and --tables")

    from marketlake.session import build_session

    spark = build_session(f"marketlake-{args.job}")
    df = BATCH_JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
