"""Command line: list the named queries, or run one over a table folder.

    python -m paceline list
    python -m paceline run long_run_report /data/landed --show 20
    python -m paceline run weekly_distance_by_athlete /data/landed --out /data/out/weekly --format parquet

Runs on the session ``spark-submit`` provides, or on a local session when
started with plain ``python``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paceline.plans import queries


def named_queries() -> dict:
    """Every public function of ``plans.queries`` taking (spark, table folder)."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paceline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding the landed tables")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master for a session started here")
    args = parser.parse_args(argv)

    known = named_queries()
    if args.command == "list":
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in known:
        print(f"unknown query {args.query!r}; see 'python -m paceline list'", file=sys.stderr)
        return 2
    from paceline.session import build_session

    spark = build_session(args.master or None, app_name=f"paceline-{args.query}")
    df = known[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
