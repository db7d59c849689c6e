"""Command line: run single jobs over a data folder, or keep a dataset and a warehouse up to date.

    python -m statforge list
    python -m statforge run JOB --data DIR [--out DIR] [--show N]
    python -m statforge update --pages PATH --dataset DIR [--years FROM TO] [--parts matches maps stats] [--force] [--boards team player]
    python -m statforge load --data DIR --warehouse DIR [--year YEAR] [--reset]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from statforge.operators.warehouse import TARGETS, load_all, reset_load
from statforge.plans import queries
from statforge.plans.dataset import run_board, run_results
from statforge.plans.results import PARTS
from statforge.sources.dataset import Dataset
from statforge.sources.pages import landed_pages, read_raw_pages
from statforge.sources.stored import read_stored


def jobs() -> dict[str, object]:
    """Public job functions of ``statforge.plans.queries`` that take (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in params[:2]] == ["spark", "d"] and len(required) == 2:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="statforge")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with raw_pages and the stored tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    update = sub.add_parser("update", help="bring a dataset's tables up to date with landed pages")
    update.add_argument("--pages", required=True, help="the landed raw_pages table")
    update.add_argument("--dataset", required=True, help="folder of the dataset; made on the first run")
    update.add_argument("--years", nargs=2, type=int, metavar=("FROM", "TO"), help="only matches of these years")
    update.add_argument("--parts", nargs="*", choices=PARTS, default=PARTS, help="match tables to update")
    update.add_argument("--force", action="store_true", help="build the chosen years and parts anew")
    update.add_argument("--boards", nargs="*", choices=("team", "player"), default=(), help="leaderboards to update")
    load = sub.add_parser("load", help="load stored match tables into the warehouse")
    load.add_argument("--data", required=True, help="folder with the stored tables")
    load.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    load.add_argument("--year", type=int, help="only this year")
    load.add_argument("--reset", action="store_true", help="replace what the warehouse has")
    for command in (run, update, load):
        command.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = ap.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.cmd == "run" and args.job not in table:
        print(f"unknown job {args.job!r}; see `python -m statforge list`", file=sys.stderr)
        return 2

    from statforge.session import builder, configure

    spark = configure(builder("statforge-" + (args.job if args.cmd == "run" else args.cmd), args.master).getOrCreate())
    if args.cmd == "update":
        raw, dataset = read_raw_pages(spark, args.pages), Dataset(spark, args.dataset)
        if args.parts:
            run_results(dataset, raw, args.years and tuple(args.years), tuple(args.parts), args.force)
        for board in args.boards:
            run_board(dataset, landed_pages(raw), board)
        return 0
    if args.cmd == "load":
        sources = {t.source: read_stored(spark, args.data, t.source, ordered=True) for t in TARGETS}
        (reset_load if args.reset else load_all)(sources, args.warehouse, args.year)
        return 0
    df = table[args.job](spark, args.data)
    if args.out:
        df.write.mode("overwrite").option("compression", "zstd").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
