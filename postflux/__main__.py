"""Command line for the streaming jobs.

    python -m postflux ingest    --feed DIR --topic T --checkpoint DIR --target BROKERS|DIR [--format kafka|parquet]
    python -m postflux ingest-terms --feed DIR --terms TABLE --checkpoint DIR --output DIR
    python -m postflux sentiment --topic T --source BROKERS|DIR --lexicon FILE --checkpoint DIR --history DIR
    python -m postflux trending  --lines DIR --checkpoint DIR --snapshots DIR
    python -m postflux trending-from-feed --feed DIR --checkpoint DIR --snapshots DIR --relay DIR
    python -m postflux trending-live --feed DIR --checkpoint DIR --output DIR
    python -m postflux sentiment-files --feed DIR --positive FILE --negative FILE --checkpoint DIR --history DIR

``trending-live`` runs until Ctrl-C and then reads what has arrived.  The other
jobs drain the input available now; with ``--seconds`` they first run live for that long.
``--max-files`` bounds the files that a batch reads.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postflux.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postflux")
    sub = parser.add_subparsers(dest="job", required=True)

    ingest = sub.add_parser("ingest", help="forward matching feed messages to a topic")
    ingest.add_argument("--feed", required=True)
    ingest.add_argument("--topic", default="post-stream")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--target", required=True)
    ingest.add_argument("--term", action="append", dest="terms")
    ingest.add_argument("--format", default="kafka")

    sentiment = sub.add_parser("sentiment", help="per-second positive/negative word counts of a topic")
    sentiment.add_argument("--topic", default="post-stream")
    sentiment.add_argument("--source", required=True)
    sentiment.add_argument("--format", default="kafka")
    sentiment.add_argument("--lexicon", required=True)
    sentiment.add_argument("--checkpoint", required=True)
    sentiment.add_argument("--history", required=True)
    sentiment.add_argument("--starting-offsets", default="latest")

    trending = sub.add_parser("trending", help="running hashtag totals and the live top 8")
    trending.add_argument("--lines", required=True)
    trending.add_argument("--lines-format", default="text")
    trending.add_argument("--checkpoint", required=True)
    trending.add_argument("--snapshots", required=True)

    from_feed = sub.add_parser("trending-from-feed", help="feed to relay lines to the live top 8")
    from_feed.add_argument("--feed", required=True)
    from_feed.add_argument("--checkpoint", required=True)
    from_feed.add_argument("--snapshots", required=True)
    from_feed.add_argument("--relay", required=True)

    live = sub.add_parser("trending-live", help="feed to the top 8 of every second, until stopped")
    live.add_argument("--feed", required=True)
    live.add_argument("--feed-format", default="text")
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--output", required=True)

    files = sub.add_parser("sentiment-files", help="per-second positive/negative word counts of text files")
    for name in ("feed", "positive", "negative", "checkpoint", "history"):
        files.add_argument(f"--{name}", required=True)

    tracked = sub.add_parser("ingest-terms", help="forward messages that mention any of many terms, with the terms")
    for name in ("feed", "terms", "checkpoint", "output"):
        tracked.add_argument(f"--{name}", required=True)
    tracked.add_argument("--feed-format", default="text")

    for p in sub.choices.values():
        p.add_argument("--max-files", type=int, default=None, help="files a batch reads at most")
    for p in (ingest, sentiment, trending, from_feed, files, tracked):
        p.add_argument("--seconds", type=float, default=None, help="run live for this long, then stop")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"postflux-{args.job}").getOrCreate()
    limits = {"max_files_per_trigger": args.max_files}
    if args.job != "trending-live":
        limits["seconds"] = args.seconds
    if args.job == "ingest":
        jobs.run_ingest(
            spark, args.feed, args.topic, args.checkpoint, args.target,
            terms=args.terms or ["#"], fmt=args.format, **limits,
        )
    elif args.job == "ingest-terms":
        jobs.run_tracked_ingest(
            spark, args.feed, args.terms, args.checkpoint, args.output, feed_format=args.feed_format, **limits
        ).show(truncate=False)
    elif args.job == "sentiment":
        jobs.run_sentiment_monitor(
            spark, args.topic, args.lexicon, args.checkpoint, args.history, args.source,
            fmt=args.format, starting_offsets=args.starting_offsets, **limits,
        ).show(truncate=False)
    elif args.job == "trending":
        jobs.run_trending(
            spark, args.lines, args.checkpoint, args.snapshots, lines_format=args.lines_format, **limits
        ).show(truncate=False)
    elif args.job == "trending-live":
        jobs.run_trending_live(
            spark, args.feed, args.checkpoint, args.output, feed_format=args.feed_format, **limits
        ).show(truncate=False)
    elif args.job == "sentiment-files":
        jobs.run_sentiment_files(
            spark, args.feed, args.positive, args.negative, args.checkpoint, args.history, **limits
        ).show(truncate=False)
    else:
        jobs.run_trending_from_feed(
            spark, args.feed, args.checkpoint, args.snapshots, args.relay, **limits
        ).show(truncate=False)


if __name__ == "__main__":
    main()
