"""Command line: ``python -m retailstar <command> ...``.

  build   --input DIR [--as-of DATE]             full build into the session catalog
  report  NAME --input DIR [--output PATH]       run one job and show or write its result
  refresh --input DIR --feeds DIR --state DIR    continuous refresh (one-minute trigger; --once to drain and stop)
"""

from __future__ import annotations

import argparse
import datetime as dt

from retailstar import jobs
from retailstar.schemas import FEED_NAMES
from retailstar.session import build_session
from retailstar.streaming import jobs as streaming_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailstar")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("--input", required=True)
    b.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--input", required=True)
    r.add_argument("--output")
    f = sub.add_parser("refresh")
    f.add_argument("--input", required=True)
    f.add_argument("--feeds", required=True, help="folder with one sub-folder per feed (feed_orders, ...)")
    f.add_argument("--state", required=True, help="shared folder for the change log, checkpoint and versions")
    f.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "build":
        jobs.run_full_build(spark, args.input, args.as_of).show(truncate=False)
    elif args.command == "report":
        df = getattr(jobs, args.name)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
    else:
        if not spark.catalog.tableExists("analytics.fact_sales"):
            jobs.run_full_build(spark, args.input, dt.date.today(), dt.datetime.now())
        paths = {t: f"{args.feeds.rstrip('/')}/{name}" for t, name in FEED_NAMES.items()}
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        streaming_jobs.run_continuous_refresh(spark, paths, args.state, trigger=trigger)


if __name__ == "__main__":
    main()
