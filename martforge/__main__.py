"""Command line: run the nightly batch, publish reports, run the order stream or one job.

    spark-submit --py-files martforge.zip -m martforge nightly --landing DIR --warehouse DIR
    python -m martforge job daily_global_sales --landing DIR --output DIR
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from martforge.plans import batch, jobs, stream_jobs
from martforge.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martforge")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly", "reports"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--landing", required=True)
        cmd.add_argument("--warehouse", required=True)
        cmd.add_argument("--as-of", type=datetime.fromisoformat)
    nightly = sub.choices["nightly"]
    nightly.add_argument("--report-only", action="store_true",
                         help="record a failing quality gate instead of stopping")
    stream = sub.add_parser("stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--stream-dir", required=True, help="keeps the stream's tables and its checkpoint")
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"martforge-{args.command}").getOrCreate())
    if args.command == "nightly":
        result = batch.run_nightly_batch(spark, args.landing, args.warehouse, args.as_of,
                                         enforce_gate=not args.report_only)
    elif args.command == "reports":
        result = batch.publish_reports(spark, args.landing, args.warehouse, args.as_of)
    elif args.command == "stream":
        layout = stream_jobs.run_order_stream(spark, args.landing, args.stream_dir)
        print(f"Streaming Silver orders: {layout.silver}")
        return
    else:
        fn = getattr(jobs, args.name, None) or getattr(stream_jobs, args.name)
        fn(spark, args.landing).write.mode("overwrite").parquet(args.output)
        return
    result.show(result.count(), truncate=False)


if __name__ == "__main__":
    main()
