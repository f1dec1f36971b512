"""Command line: ``python -m botsieve <job> ...``.

Jobs:
  batch              preprocess, detect and back up the blacklist for one table folder
  restore            rebuild the live blacklist in --out from the last two hours of its backups
  preprocess-stream  continuous preprocessing of raw lines (Parquet folder or Kafka)
  detect-stream      continuous crawler detection over processed search lines
"""

from __future__ import annotations

import argparse
import datetime as dt
import signal
import threading

from botsieve.session import build_session


def _lines(spark, args):
    from botsieve.streaming import sources
    if args.kafka:
        return sources.kafka_line_stream(spark, args.kafka, args.topic,
                                         max_offsets_per_trigger=args.max_per_trigger)
    return sources.parquet_line_stream(spark, args.input, args.max_per_trigger)


def _run_until_signalled(queries) -> None:
    from botsieve.streaming.runner import stop_gracefully
    done = threading.Event()
    for sig in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sig, lambda *_: done.set())
    while not done.wait(5):
        if not all(q.isActive for q in queries):
            break
    for q in queries:
        stop_gracefully(q)
    for q in queries:
        if failure := q.exception():
            raise failure


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="botsieve")
    parser.add_argument("job", choices=["batch", "restore", "preprocess-stream", "detect-stream"])
    parser.add_argument("--tables", required=True, help="folder holding the log and rule tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--input", help="folder that new Parquet line files land in")
    parser.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--max-per-trigger", type=int, default=None)
    parser.add_argument("--trigger", default="3 seconds")
    parser.add_argument("--watermark", default="10 minutes")
    parser.add_argument("--as-of", help="ISO time for restore (default: now)")
    args = parser.parse_args(argv)
    spark = build_session()

    if args.job == "batch":
        from botsieve.plans.pipeline import run_batch
        run_batch(spark, args.tables, args.out)
    elif args.job == "restore":
        from botsieve.plans.blacklist import restore_from_folder
        from botsieve.sources.keyvalue import TableStore
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc)
        restore_from_folder(spark, f"{args.out}/blacklist_backup", TableStore(f"{args.out}/blacklist", as_of), as_of)
    elif args.job == "preprocess-stream":
        from botsieve.streaming import preprocess_stream
        q = preprocess_stream.start(spark, _lines(spark, args), args.tables,
                                    preprocess_stream.PreprocessOutputs(args.out), trigger=args.trigger)
        _run_until_signalled([q])
    else:
        from botsieve.streaming import detect_stream
        qs = detect_stream.start(spark, _lines(spark, args), args.tables, detect_stream.DetectOutputs(args.out),
                                 watermark=args.watermark, trigger=args.trigger)
        _run_until_signalled(list(qs))


if __name__ == "__main__":
    main()
