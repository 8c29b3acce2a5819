"""Run one job from the command line.

    python -m channelmart <job> <tables_dir> [--out <folder>] [--format parquet|json|csv]
    python -m channelmart incremental_load --landing <folder> --raw <folder>
        --state <folder> --checkpoint <folder> [--once]

Without ``--out`` the first rows are printed; with it the whole result is
written to that folder. ``incremental_load`` streams newly landed files into
the raw table until stopped (or, with ``--once``, loads what has landed and
stops). ``python -m channelmart --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="channelmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per input")
    parser.add_argument("--out", help="folder to write the full result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--landing", help="incremental_load: folder the collector lands files in")
    parser.add_argument("--raw", help="incremental_load: raw table folder")
    parser.add_argument("--state", help="incremental_load: folder of the load's state tables")
    parser.add_argument("--checkpoint", help="incremental_load: streaming checkpoint folder")
    parser.add_argument("--once", action="store_true", help="incremental_load: load what has landed, then stop")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, "incremental_load"])))
        return 0
    if args.job == "incremental_load":
        return _incremental_load(parser, args)
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a tables folder")
    spark = (
        SparkSession.builder.appName(f"channelmart-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out and args.format == "csv":
        # CSV holds no nested values: arrays and structs are written as JSON text.
        nested = {f.name for f in df.schema.fields if f.dataType.typeName() in ("array", "struct", "map")}
        df = df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


def _incremental_load(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    from .plans import ingest
    from .streaming.load import IncrementalLoader, start_incremental_load, stream_landed_folder

    if not (args.landing and args.raw and args.state and args.checkpoint):
        parser.error("incremental_load needs --landing, --raw, --state and --checkpoint")
    spark = (
        SparkSession.builder.appName("channelmart-incremental-load")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    ingest.create_raw_table(spark, args.raw)
    loader = IncrementalLoader(spark, args.raw, args.state)
    files = stream_landed_folder(spark, args.landing)
    start_incremental_load(files, loader, args.checkpoint, available_now=args.once).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
