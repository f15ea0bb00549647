"""Command line: load the store, run a named query, or run SQL.

    python -m ledgerlens sync  --exports DIR --store DIR [--mode auto|resync|rebuild]
                               [--object all|NAME]
    python -m ledgerlens lines --lines DIR --store DIR
    python -m ledgerlens query NAME --root DIR [--rows N] [--out DIR]
    python -m ledgerlens sql   "SELECT ..." --root DIR [--rows N] [--out DIR]
    python -m ledgerlens save  NAME "SELECT ..." --store DIR [--about TEXT]
    python -m ledgerlens saved --store DIR

``save`` keeps a query in the store; ``sql`` can then select from its name, and ``saved``
lists all of them with their present number of rows.

With ``--out`` results are written as Parquet instead of printed. Submit it with
``spark-submit`` to run on a cluster; the session takes the cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from ledgerlens import catalog
from ledgerlens.plans import views
from ledgerlens.session import build_session
from ledgerlens.sources.tables import EXPORT_LINES
from ledgerlens.store import export_load, load
from ledgerlens.store.saved_queries import SavedQuery, save_queries


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def _emit(df: DataFrame, rows: int, out: str | None) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    sync = sub.add_parser("sync", help="load, resync or rebuild the store from exports")
    sync.add_argument("--exports", required=True)
    sync.add_argument("--store", required=True)
    sync.add_argument("--mode", default="auto", choices=load.SYNC_MODES)
    sync.add_argument("--object", default="all")

    lines = sub.add_parser("lines", help="load raw JSON export lines into the store")
    lines.add_argument("--lines", required=True, help="folder of export-line Parquet files")
    lines.add_argument("--store", required=True)

    for name, help_ in (("query", "run a named query"), ("sql", "run Spark SQL text")):
        p = sub.add_parser(name, help=help_)
        p.add_argument("text", help="query name" if name == "query" else "SQL text")
        p.add_argument("--root", required=True, help="store or export folder")
        p.add_argument("--rows", type=int, default=50)
        p.add_argument("--out")

    save = sub.add_parser("save", help="keep a named query in the store")
    save.add_argument("name")
    save.add_argument("text", help="SQL text")
    save.add_argument("--store", required=True)
    save.add_argument("--about", help="what the query shows")

    saved = sub.add_parser("saved", help="list the queries kept in the store")
    saved.add_argument("--store", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ledgerlens-{args.command}")

    if args.command == "sync":
        sources = load.exports_from(spark, args.exports)
        _emit(load.sync_entry(spark, args.store, sources, args.mode, args.object), 20, None)
    elif args.command == "lines":
        raw = spark.read.schema(EXPORT_LINES).parquet(args.lines)
        _emit(export_load.load_export_lines(spark, args.store, raw), 20, None)
    elif args.command == "query":
        queries = _queries()
        if args.text not in queries:
            parser.error(f"unknown query {args.text!r}; choose from {', '.join(sorted(queries))}")
        _emit(queries[args.text](spark, args.root), args.rows, args.out)
    elif args.command == "save":
        save_queries(spark, args.store, {args.name: SavedQuery(args.about, args.text)})
    elif args.command == "saved":
        views.query_counts(spark, args.store).show(1000, truncate=False)
    else:
        _emit(views.adhoc_sql(spark, args.root, args.text), args.rows, args.out)


if __name__ == "__main__":
    main()
