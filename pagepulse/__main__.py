"""Run one job by name and write its result as a Parquet table.

    python -m pagepulse top_pages --input <tables folder> --output <folder>
        [--rejects <folder>] [--partition-by window_start]

Streaming jobs process everything available, stop, and can be run again to
pick up new files; they keep their state under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pagepulse.catalog import JOBS, STREAMING_JOBS, WITH_REJECTS
from pagepulse.plans.users import pageview_rejects
from pagepulse.session import build_session
from pagepulse.streaming.jobs import INTERVAL_KEY


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagepulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the topic tables")
    parser.add_argument("--output", help="folder to write the result to (Parquet)")
    parser.add_argument("--rejects", help="folder for views with a missing field")
    parser.add_argument("--partition-by", nargs="*", default=[], help="output partition columns")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--every", metavar="INTERVAL",
                        help='keep a streaming job running, with a micro-batch each interval such as "1 minute"')
    args = parser.parse_args(argv)
    if args.rejects and args.job not in WITH_REJECTS:
        parser.error(f"{args.job} does not read page views")
    if args.every and args.job not in STREAMING_JOBS:
        parser.error(f"{args.job} is not a streaming job")

    spark = build_session(f"pagepulse-{args.job}", conf={INTERVAL_KEY: args.every} if args.every else None)
    result = JOBS[args.job](spark, args.input)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.output)
    if args.rejects:
        pageview_rejects(spark, args.input).write.mode("errorifexists").parquet(args.rejects)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
