"""Command line: run one job over a folder of tables.

    python -m moodflow list
    python -m moodflow run JOB TABLES_DIR [--output PATH] [--show N] [--master local[8]]
    python -m moodflow serve SERVICE TABLES_DIR --state DIR [--landing DIR] [--trigger "1 minute"] [--once]

``run`` writes the job's result as Parquet to ``--output``, or prints the
first ``--show`` rows.  State that jobs keep between runs (saved model,
stream checkpoints, archive, series table) goes to ``spark.checkpoint.dir``;
pass it with ``--conf spark.checkpoint.dir=...`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from moodflow.plans import feed, model, quality, scores, streams, topic, watchlist

JOB_MODULES = (feed, topic, scores, watchlist, model, streams, quality)


def jobs() -> dict:
    """Every job of the plans package by name: public functions of (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            job = getattr(module, name)
            if name.startswith("_") or not callable(job) or isinstance(job, type):
                continue
            if getattr(job, "__module__", None) != module.__name__:
                continue
            code = getattr(job, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "tables_dir"):
                continue
            found[name] = job
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--option", action="append", default=[], help="text option of the job, name=value")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    serve = sub.add_parser("serve", help="run a long-running streaming service")
    serve.add_argument("service", choices=["ingest", "analyze", "index"])
    serve.add_argument("tables_dir", help="folder with the watchlist and training tables")
    serve.add_argument("--state", required=True, help="shared folder for outputs and checkpoints")
    serve.add_argument("--landing", help="folder where feed lines land (ingest)")
    serve.add_argument("--track", action="append", metavar="WORD",
                       help="publish posts that name this word instead of the watchlist's (ingest; repeatable)")
    serve.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers of the topics below")
    serve.add_argument("--from-topic", help="read this Kafka topic (analyze, index)")
    serve.add_argument("--from-offsets", default="earliest", help="where a first start begins: earliest or latest")
    serve.add_argument("--to-topic", help="publish to this Kafka topic (ingest, analyze)")
    serve.add_argument("--trigger", default="1 minute", help="processing-time trigger")
    serve.add_argument("--files", type=int, default=1000, help="files that one batch reads at most")
    serve.add_argument("--once", action="store_true", help="process what is available, then stop")
    serve.add_argument("--master")
    serve.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    if args.command == "serve":
        return _serve(args, parser)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m moodflow list'")

    from moodflow.session import build_session

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"moodflow-{args.job}", master=args.master, extra=extra)
    options = dict(item.split("=", 1) for item in args.option)
    result = catalog[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


def _serve(args, parser) -> int:
    from moodflow.session import build_session
    from moodflow.streaming import services
    from moodflow.streaming.runner import DRAIN, drain

    if args.service == "ingest" and not args.landing:
        parser.error("ingest needs --landing")
    if (args.from_topic or args.to_topic) and not args.kafka:
        parser.error("Kafka topics need --kafka")

    def topic(name: str | None) -> dict | None:
        return {"bootstrap_servers": args.kafka, "topic": name, "starting_offsets": args.from_offsets} if name else None

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"moodflow-{args.service}", master=args.master, extra=extra)
    trigger = DRAIN if args.once else {"processingTime": args.trigger}
    source, target = topic(args.from_topic), topic(args.to_topic)
    if args.service == "ingest":
        queries = services.serve_ingest(spark, args.tables_dir, args.state, args.landing, trigger, target, args.track, args.files)
    elif args.service == "analyze":
        queries = services.serve_analyze(spark, args.tables_dir, args.state, trigger, source, target, args.files)
    else:
        queries = services.serve_index(spark, args.state, trigger, source, args.files)
    drain(*queries)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
