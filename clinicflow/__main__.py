"""Run one clinicflow job: ``python -m clinicflow JOB BASE_DIR [--out PATH] [--show N]``.

``--list`` prints the job names. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from clinicflow.catalog import jobs, run
from clinicflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clinicflow")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(jobs()))
        return 0
    if not args.job or not args.base_dir:
        parser.error("JOB and BASE_DIR are required")
    spark = build_session(master=args.master)
    df = run(spark, args.job, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
