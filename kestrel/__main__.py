"""Command-line jobs: ``python -m kestrel <job> ...`` or
``spark-submit --py-files kestrel.zip kestrel/__main__.py <job> ...``.

Batch jobs write their result (parquet or a catalog table) and streaming jobs
run until stopped, resuming from their checkpoint.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kestrel")
    jobs = p.add_subparsers(dest="job", required=True)

    for name, helptext in (("item-cf", "item-based recommendations"), ("user-cf", "user-based recommendations")):
        j = jobs.add_parser(name, help=helptext)
        j.add_argument("--source", required=True, help="ratings catalog table")
        j.add_argument("--output", required=True, help="recommendations table (replaced)")
        j.add_argument("--k", type=int, default=10, help="neighbours per item or user")
        j.add_argument("--n", type=int, default=10, help="recommendations per user")
        if name == "user-cf":
            j.add_argument("--truncate-similarity", action="store_true")

    j = jobs.add_parser("model-selection", help="ALS grid search on rating text")
    j.add_argument("--text", required=True)
    j.add_argument("--output", required=True, help="parquet folder for the one-row result")
    j.add_argument("--rejects", help="parquet folder for malformed lines")
    j.add_argument("--seed", type=int, default=42)

    j = jobs.add_parser("trailing-sum", help="trailing four-row duration sums from text")
    j.add_argument("--text", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--rejects")

    j = jobs.add_parser("blocklist-counts", help="per-interval tab-token counts of landed line files")
    j.add_argument("--lines", required=True, help="folder of (line_id, value, received_at) files")
    j.add_argument("--max-files", type=int, default=100, help="files of a micro-batch at most")
    j.add_argument("--blocked", required=True, help="parquet block list with a token column")
    j.add_argument("--output", required=True)
    j.add_argument("--checkpoint", required=True)

    j = jobs.add_parser("visitor-labels", help="new or returning label per handle occurrence")
    source = j.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="folder of (line_id, value, received_at) files")
    source.add_argument("--socket", metavar="HOST:PORT", help="live text lines")
    j.add_argument("--max-files", type=int, default=100, help="files of a micro-batch at most")
    j.add_argument("--output", required=True)
    j.add_argument("--checkpoint", required=True)

    for name, helptext in (
        ("term-counts", "Kafka term counts per interval, for running totals and expiring runs"),
        ("term-totals", "one running count per Kafka term, kept in state"),
        ("running-terms", "each Kafka term's running count after every interval, kept in state"),
        ("expiring-terms", "Kafka term counts that are reported and forgotten after 60 idle seconds"),
    ):
        j = jobs.add_parser(name, help=helptext)
        j.add_argument("--brokers", required=True)
        j.add_argument("--topics", default="term-events,term-events-mobile")
        j.add_argument("--output", required=True)
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--max-records", type=int, default=5_000_000, help="records of a micro-batch at most")

    j = jobs.add_parser("merge-batches", help="merge the small files that a streaming job has written")
    j.add_argument("--output", required=True, help="the job's output folder")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    from kestrel.plans import durations, model_selection, recommendations
    from kestrel.streaming import blocklist, live_terms, sinks, terms, visitors

    if args.job == "item-cf":
        recommendations.run_item_cf(spark, args.source, args.k, args.n, args.output)
    elif args.job == "user-cf":
        recommendations.run_user_cf(spark, args.source, args.k, args.n, args.output, args.truncate_similarity)
    elif args.job == "model-selection":
        result = model_selection.run_model_selection(spark, args.text, args.seed, args.rejects)
        result.write.mode("overwrite").parquet(args.output)
    elif args.job == "trailing-sum":
        durations.run_trailing_rows_sum(spark, args.text, args.rejects).write.mode("overwrite").parquet(args.output)
    elif args.job == "merge-batches":
        sinks.merge_batches(spark, args.output)
    else:
        if args.job == "blocklist-counts":
            stream = spark.readStream.schema(blocklist.LINE_SCHEMA).option("maxFilesPerTrigger", args.max_files).parquet(args.lines)
            blocked = spark.read.parquet(args.blocked)
            query = blocklist.start_blocklist_counts(stream, blocked, args.output, args.checkpoint)
        elif args.job == "visitor-labels":
            if args.socket:
                from kestrel.sources.socket import stream_socket_lines

                host, port = args.socket.rsplit(":", 1)
                stream = stream_socket_lines(spark, host, int(port))
            else:
                stream = spark.readStream.schema(blocklist.LINE_SCHEMA).option("maxFilesPerTrigger", args.max_files).parquet(args.lines)
            query = visitors.start_visitor_labels(stream, args.output, args.checkpoint)
        else:
            from kestrel.sources.kafka import stream_kafka

            records = stream_kafka(spark, args.brokers, args.topics, max_offsets_per_trigger=args.max_records)
            start = {
                "term-counts": terms.start_interval_counts,
                "term-totals": terms.start_term_totals,
                "running-terms": live_terms.start_running_counts,
                "expiring-terms": live_terms.start_expiring_counts,
            }[args.job]
            query = start(records, args.output, args.checkpoint, topics=args.topics)
        query.awaitTermination()


if __name__ == "__main__":
    main()
