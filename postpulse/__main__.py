"""Command line: run a job, a day of the flow, the queue drain or a stream.

    python -m postpulse job sentiment_enriched --root /data/tables --out /data/out/enriched
    python -m postpulse run-day --root /data/tables --date 2026-07-01
    python -m postpulse rebuild-master --root /data/tables
    python -m postpulse load-catalog --root /data/tables --file /data/in/searches.csv
    python -m postpulse load-archive --tables /data/tables --files /data/in/posts --work /shared/streams/archive
    python -m postpulse run-live --root /data/tables --tables /data/live --work /shared/streams/live
    python -m postpulse stream masterize --root /data/tables --work /shared/streams/masterize

Without ``--master`` the session comes from spark-submit or the local machine.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from .plans import jobs, runs
from .session import prepare
from .streaming import flows

STREAMS = {
    "ingest": flows.ingest_stream,
    "masterize": flows.masterize_stream,
    "distinct-raw": flows.distinct_raw_stream,
    "hourly-counts": flows.topic_hourly_counts_stream,
    "topic-averages": flows.topic_sentiment_averages_stream,
    "score-new": flows.score_new_master_stream,
    "engagement": flows.engagement_upsert_stream,
    "requests": flows.request_validation_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse")
    parser.add_argument("--master", help="Spark master URL (default: as submitted)")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one read-only job")
    job.add_argument("name")
    job.add_argument("--root", required=True)
    job.add_argument("--out", help="write the result as Parquet here instead of showing it")
    day = sub.add_parser("run-day", help="collect, master and score one budget")
    day.add_argument("--root", required=True)
    day.add_argument("--date", type=dt.date.fromisoformat, default=jobs.RUN_DATE)
    rebuild = sub.add_parser("rebuild-master", help="rebuild master from raw and swap it in")
    rebuild.add_argument("--root", required=True)
    stream = sub.add_parser("stream", help="run a stream until it has caught up")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--root", required=True)
    stream.add_argument("--work", required=True, help="shared folder for progress and output")
    archive = sub.add_parser("load-archive", help="load new JSON-lines files into post_archive")
    live = sub.add_parser("run-live", help="collect, master and score archive posts that arrived")
    for command in (archive, live):
        command.add_argument("--tables", required=True, help="folder whose tables receive the rows")
        command.add_argument("--work", required=True, help="shared folder for progress")
    archive.add_argument("--files", required=True)
    live.add_argument("--root", required=True)
    catalog = sub.add_parser("load-catalog", help="replace search_catalog by a CSV file")
    catalog.add_argument("--file", required=True)
    catalog.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"postpulse {args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = prepare(builder.getOrCreate())

    if args.command == "job":
        result = getattr(jobs, args.name)(spark, args.root)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.command == "run-day":
        print(json.dumps(runs.run_day(spark, args.root, args.date), default=str))
    elif args.command == "rebuild-master":
        print(json.dumps({"previous_master": runs.rebuild_master_table(spark, args.root)}))
    elif args.command == "load-archive":
        flows.load_archive_files(spark, args.files, args.tables, args.work).show(1000, truncate=False)
    elif args.command == "run-live":
        flows.collect_to_scores(spark, args.root, args.work, args.tables).show(20, truncate=False)
    elif args.command == "load-catalog":
        print(json.dumps({"previous_catalog": runs.load_catalog(spark, args.root, args.file)}))
    else:
        STREAMS[args.name](spark, args.root, args.work).show(20, truncate=False)


if __name__ == "__main__":
    main()
