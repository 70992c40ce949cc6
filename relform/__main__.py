"""Command line: ``spark-submit -m relform <command> ...`` or ``python -m relform``.

Commands:

* ``first-load --feed DIR --store DIR`` — build the nine tables from a folder of drop
  files and publish them as the store's first snapshot.
* ``seed --state DIR --store DIR`` — publish an existing model (``known_*.parquet``
  tables in DIR) as the store's first snapshot.
* ``refresh --feed DIR --store DIR [--files-per-step N]`` — apply drop files to the
  latest snapshot; started again after a stop, it resumes after the last committed
  file.
* ``stream --drops DIR --store DIR --checkpoint DIR [--files-per-trigger N]
  [--keep-running]`` — apply drop files as they arrive.
* ``audit --store DIR`` — check the 23 constraints of the latest snapshot.

Intermediate data goes below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from relform.plans.model import check_all, normalize, refresh, seed
from relform.schema import TABLE_NAMES
from relform.session import apply_recommended
from relform.sources.catalog import read_state
from relform.sources.feed import scan_feed
from relform.sources.snapshot import SnapshotStore
from relform.streaming.feed_stream import apply_drop_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="relform", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("first-load")
    p.add_argument("--feed", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("seed")
    p.add_argument("--state", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("--feed", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--files-per-step", type=int, default=None)
    p = sub.add_parser("stream")
    p.add_argument("--drops", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--files-per-trigger", type=int, default=1)
    p.add_argument("--keep-running", action="store_true")
    p = sub.add_parser("audit")
    p.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"relform {args.command}").getOrCreate()
    apply_recommended(spark)
    store = SnapshotStore(spark, args.store)
    if args.command == "first-load":
        result = normalize(scan_feed(spark, args.feed), store)
    elif args.command == "seed":
        result = seed(store, read_state(spark, args.state))
    elif args.command == "refresh":
        result = refresh(scan_feed(spark, args.feed), store, files_per_step=args.files_per_step)
    elif args.command == "stream":
        running = apply_drop_files(
            spark,
            args.drops,
            store,
            args.checkpoint,
            files_per_trigger=args.files_per_trigger,
            until_caught_up=not args.keep_running,
        )
        if args.keep_running:
            running.awaitTermination()
        result = store.latest()["counts"]
    else:
        broken, counts = check_all(store.read(store.latest(), TABLE_NAMES))
        result = {"violations": dict(broken), "rows": counts}
    print(json.dumps(result, sort_keys=True))
    return 0 if not (args.command == "audit" and result["violations"]) else 1


if __name__ == "__main__":
    sys.exit(main())
