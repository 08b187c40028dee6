"""Command line: ``python -m barkeep <command> ...`` (or through ``spark-submit``).

Commands
    import STORE TABLES        seed a new store from a folder of <table>.parquet files (--link: read them in place)
    merge STORE                merge staging into core (optionally scoped)
    ingest-range STORE LANDED  stage one feed's bars for tickers and dates as one batch, then merge
    ingest-all STORE LANDED    stage and merge every landing not yet staged, in landed order
    daily STORE LANDED         ingest-all, then update the stored metrics and show each symbol's newest bar
    load-config STORE FILE     validate a source configuration (CSV or Parquet) and make it current
    refresh-metrics STORE      bring the stored metrics up to date, or recompute them from --from-date on
    report NAME TABLES         run a report over a store or a table folder; show it or write it as Parquet
    sql QUERY TABLES           run ad hoc SQL over the nine price and log views of a store or a table folder
    close-runs STORE           finish interrupted runs and give them their final status
    withdraw STORE             take bad batches out of staging and restore the core bars they supplied
    compact STORE              rewrite the store's many small log writes as one write per table

Reports take the parameters of their function, such as ``--symbol``, ``--k`` or
``--threshold``. Run times default to the current time; ``--now`` fixes one for reruns.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from barkeep.plans import config, daily, ingest, maintenance, merge, metric_store, recovery, reports, views, withdrawal
from barkeep.schemas import SOURCE_PRIORITY
from barkeep.session import build_session
from barkeep.sources import vendor
from barkeep.sources.store import PriceStore, open_tables

REPORT_PARAMETERS = {
    "symbol": str, "symbols": str, "pattern": str, "k": int, "min_days": int, "threshold": float, "share": float, "risk_free": float,
    "start": dt.date.fromisoformat, "end": dt.date.fromisoformat,
}


def _now(text: str | None) -> dt.datetime:
    return dt.datetime.fromisoformat(text) if text else dt.datetime.now().replace(microsecond=0)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="barkeep", description="Daily price reconciliation and analytics on Spark.")
    p.add_argument("--master", help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("import", help="seed a new store from a folder of tables")
    s.add_argument("store")
    s.add_argument("tables")
    s.add_argument("--link", action="store_true", help="read the tables in place instead of copying them")

    s = sub.add_parser("merge", help="merge staging into core")
    s.add_argument("store")
    s.add_argument("--now")
    s.add_argument("--symbol")
    s.add_argument("--trade-date", type=dt.date.fromisoformat)
    s.add_argument("--source")
    s.add_argument("--preferred", help="ignore the configuration: this source first, all others second")

    for name in ("ingest-range", "ingest-all", "daily"):
        s = sub.add_parser(name, help=f"{name.replace('-', ' ')} from landed vendor files")
        s.add_argument("store")
        s.add_argument("landed", help="landed vendor files (folder or glob)")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        s.add_argument("--now")
        if name == "ingest-range":
            s.add_argument("--source", required=True)
            s.add_argument("--tickers", required=True, help="comma-separated tickers")
            s.add_argument("--start", required=True, type=dt.date.fromisoformat)
            s.add_argument("--end", required=True, type=dt.date.fromisoformat, help="exclusive")

    s = sub.add_parser("compact", help="compact the store's log tables")
    s.add_argument("store")

    s = sub.add_parser("close-runs", help="finish interrupted runs and give them their final status")
    s.add_argument("store")
    s.add_argument("--now")
    s.add_argument("--before", type=dt.datetime.fromisoformat, help="leave runs that started at this time or later open")

    s = sub.add_parser("withdraw", help="take bad batches out of staging and restore the core bars they supplied")
    s.add_argument("store")
    s.add_argument("--now")
    s.add_argument("--batches", type=lambda ids: [int(i) for i in ids.split(",")], help="comma-separated batch ids (default: every failed batch)")

    s = sub.add_parser("load-config", help="validate a source configuration and make it current")
    s.add_argument("store")
    s.add_argument("file", help="CSV with a header, or Parquet: source, priority, is_active, description")

    s = sub.add_parser("refresh-metrics", help="bring the stored per-bar metrics up to date")
    s.add_argument("store")
    s.add_argument("--from-date", type=dt.date.fromisoformat, help="recompute from this trade date on, changed or not")

    s = sub.add_parser("sql", help="run ad hoc SQL over the price and log views")
    s.add_argument("query")
    s.add_argument("tables")
    s.add_argument("--out", help="write the result here as Parquet instead of showing it")
    s.add_argument("--show", type=int, default=20)

    s = sub.add_parser("report", help="run a report over a store or a table folder")
    s.add_argument("name")
    for parameter, kind in REPORT_PARAMETERS.items():
        s.add_argument(f"--{parameter.replace('_', '-')}", type=kind)
    s.add_argument("tables")
    s.add_argument("--out", help="write the result here as Parquet instead of showing it")
    s.add_argument("--show", type=int, default=20)
    return p


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The named report with the parameters that were given; it must take all of them."""
    report = None if args.name.startswith("_") else getattr(reports, args.name, None)
    if not inspect.isfunction(report) or report.__module__ != reports.__name__:
        raise SystemExit(f"unknown report {args.name}")
    given = {p: getattr(args, p) for p in REPORT_PARAMETERS if getattr(args, p) is not None}
    unknown = given.keys() - inspect.signature(report).parameters.keys()
    if unknown:
        raise SystemExit(f"report {args.name} takes no {', '.join(sorted(unknown))}")
    return report(spark, args.tables, **given)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "import":
        PriceStore.create_from_tables(spark, args.store, args.tables, copy=not args.link)
    elif args.command == "merge":
        run = merge.run_merge(
            PriceStore(spark, args.store), _now(args.now), symbol=args.symbol, trade_date=args.trade_date,
            source=args.source, preferred=args.preferred,
        )
        print(f"merge run {run.run_id}: {run.counts}")
    elif args.command in ("ingest-range", "ingest-all", "daily"):
        store = PriceStore(spark, args.store)
        landed = vendor.read_landed(spark, args.landed, args.format)
        if args.command == "ingest-range":
            staged, _ = ingest.ingest_ticker_range(
                store, landed, args.source, args.tickers, args.start, args.end, _now(args.now)
            )
            print(f"staged {staged.rows} rows as batch {staged.first_batch_id}")
        elif args.command == "daily":
            daily.update_market(store, landed, _now(args.now)).show(truncate=False)
        else:
            done = ingest.ingest_all_landings(store, landed, _now(args.now))
            print(f"processed {len(done)} landings")
    elif args.command == "compact":
        print(f"compacted: {maintenance.compact_logs(PriceStore(spark, args.store))}")
    elif args.command == "close-runs":
        recovery.close_interrupted_runs(PriceStore(spark, args.store), _now(args.now), args.before).show(truncate=False)
    elif args.command == "withdraw":
        withdrawal.withdraw_batches(PriceStore(spark, args.store), _now(args.now), args.batches).show(truncate=False)
    elif args.command == "load-config":
        rows = spark.read.parquet(args.file) if args.file.endswith(".parquet") else spark.read.schema(SOURCE_PRIORITY).csv(args.file, header=True)
        config.load_source_config(PriceStore(spark, args.store), rows).show(truncate=False)
    elif args.command == "refresh-metrics":
        store = PriceStore(spark, args.store)
        if args.from_date:
            metric_store.refresh_metrics(store, args.from_date)
        else:
            metric_store.update_metrics(store)
    elif args.command in ("report", "sql"):
        if args.command == "sql":
            t = open_tables(spark, args.tables)
            df = views.query_views(spark, t.price_core, t.batch_runs, t.merge_runs, args.query)
        else:
            df = _report(spark, args)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0
