"""Command line: run the whole batch, one stage of it, or one job or writer over a folder of tables.

    python -m civiclean run-all --housing H --shooting S --out OUT [--text]
    python -m civiclean stage NAME --input FILES --out OUT [--indexed]
    python -m civiclean job NAME --root TABLES --out OUT
    python -m civiclean write NAME --root TABLES --out OUT

``run-all`` reads the two exports as Parquet line tables, or with ``--text``
as raw CSV files, and writes every output under OUT (which must not
exist). ``stage`` profiles or cleans one export from raw CSV files, or with
``--indexed`` from numbered lines that an earlier run wrote. ``job`` runs one
named job from ``civiclean.plans`` and writes its result as Parquet. ``write``
runs one writer from ``civiclean.plans.outputs``, named without ``write_``.
"""

from __future__ import annotations

import argparse

from civiclean.plans import (analysis, batch, closures, history, housing, incidents, landing, outputs, places, risk, shooting,
                             stages, violations)
from civiclean.session import build_session
from civiclean.sources.landing import text_line_table

MODULES = (housing, shooting, landing, analysis, violations, incidents, risk, history, places, closures)
WRITERS = {name.removeprefix("write_"): writer for name, writer in vars(outputs).items()
           if name.startswith("write_") and writer.__module__ == outputs.__name__}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m civiclean")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-all", help="repair, index, profile and clean both exports")
    run.add_argument("--housing", required=True)
    run.add_argument("--shooting", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--text", action="store_true", help="inputs are raw CSV files, not line tables")
    job = sub.add_parser("job", help="run one job over a folder of Parquet tables")
    job.add_argument("name")
    job.add_argument("--root", required=True)
    job.add_argument("--out", required=True)
    stage = sub.add_parser("stage", help="profile or clean one export from its files")
    stage.add_argument("name", choices=stages.STAGES)
    stage.add_argument("--input", required=True)
    stage.add_argument("--out", required=True)
    stage.add_argument("--indexed", action="store_true", help="inputs are numbered lines, not raw CSV files")
    write = sub.add_parser("write", help="run one writer over a folder of Parquet tables")
    write.add_argument("name", choices=WRITERS)
    write.add_argument("--root", required=True)
    write.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="spark.sql.shuffle.partitions; default: the cluster's setting")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "run-all":
        read = (lambda p: text_line_table(spark, p)) if args.text else spark.read.parquet
        counts = batch.run_all(spark, read(args.housing), read(args.shooting), args.out)
        for row in counts.collect():
            print(f"{row.output_name}\t{row.n_rows}")
    elif args.command == "stage":
        stages.run_stage(spark, args.name, args.input, args.out, args.indexed)
    elif args.command == "write":
        WRITERS[args.name](spark, args.root, args.out)
    else:
        find_job(args.name)(spark, args.root).write.parquet(args.out)


if __name__ == "__main__":
    main()
