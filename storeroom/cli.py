"""Command line for the daily jobs.

    spark-submit storeroom/cli.py cancelled-orders --data DIR [--run-date yyyyMMdd]
    spark-submit storeroom/cli.py customer-load --data DIR [--run-date ...] [--as-of ...] [--bulk-url URL [--log DIR]]
    spark-submit storeroom/cli.py studies-migration --data DIR
    spark-submit storeroom/cli.py retention --data DIR --as-of yyyy-MM-dd [--apply [--remover module:function]]
    spark-submit storeroom/cli.py retention --landing DIR --backup-root DIR --as-of yyyy-MM-dd [--apply ...]

(ship the package with ``--py-files``, or run ``python -m storeroom.cli`` locally).

The run date defaults to today's business day at UTC-03:00.  Output goes
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from storeroom.functions.dates import default_run_date, validate_run_date
from storeroom.session import build_session, new_run_folder


def _cancelled_orders(spark, args) -> None:
    from storeroom.jobs.snapshots import SNAPSHOT_TABLE, run_snapshot, snapshot_location

    written = run_snapshot(spark, args.data, SNAPSHOT_TABLE, snapshot_location(spark), args.run_date)
    print(f"cancelled_orders partition run_date={args.run_date}: {written.count()} rows")


def _customer_load(spark, args) -> None:
    from storeroom.jobs.defaults import DOC_TYPE, MAX_ACTIONS
    from storeroom.plans import customer_report, index_load
    from storeroom.plans.logged_load import LoadStopped, load_documents
    from storeroom.session import materialize
    from storeroom.sources.bulk import HttpBulkTransport, NdjsonFileTransport, batch_actions, deliver
    from storeroom.sources.tables import read_table

    report = customer_report.customer_report(
        read_table(spark, args.data, "work_orders"), read_table(spark, args.data, "work_customers"),
        args.run_date, args.as_of,
    )
    accepted, rejected = index_load.split_conflicts(report)
    folder = new_run_folder(spark, f"customer-load-{args.run_date}")
    rejected.write.parquet(f"{folder}/rejected")
    documents = materialize(customer_report.report_documents(accepted), "load-documents")
    if not args.bulk_url:
        actions = index_load.bulk_actions(accepted, "update")
        log = deliver(batch_actions(actions, MAX_ACTIONS), NdjsonFileTransport(f"{folder}/files"), f"{folder}/deliveries")
        print(f"{log.count()} files written to {folder}/files, not acknowledged by any index")
        return
    log = args.log or f"{folder}/log"
    transport = HttpBulkTransport(args.bulk_url, args.index, DOC_TYPE)
    try:
        outcomes = load_documents(documents, transport, log)
    except LoadStopped as stopped:
        sys.exit(f"{stopped}; go on with --log {log}")
    outcomes.groupBy("action", "status", "given_up").count().show()


def _studies(spark, args) -> None:
    from storeroom.plans import studies
    from storeroom.sources.tables import read_table, table_path

    version = f"{new_run_folder(spark, 'studies')}/version"
    audit = studies.migrate(spark, read_table(spark, args.data, "studies"), table_path(args.data, "studies"), version)
    print(f"rows {audit.source_rows} -> {audit.new_rows}, failed casts {audit.failed_casts}, aliases -> {audit.target}")
    if not audit.switched:
        sys.exit(2)


def _retention(spark, args) -> None:
    from storeroom.jobs.defaults import ARCHIVE_DAYS, BACKUP_ROOT, PURGE_DAYS, PURGE_LIMIT
    from storeroom.jobs.retention import stored_retention_plan
    from storeroom.plans import retention
    from storeroom.sources.tables import read_table

    days, root = (args.archive_days or ARCHIVE_DAYS, args.purge_days or PURGE_DAYS), args.backup_root or BACKUP_ROOT
    if args.landing:
        plan = stored_retention_plan(spark, args.landing, root, args.as_of, *days)
    else:
        plan = retention.retention_plan(
            read_table(spark, args.data, "landing_files"), read_table(spark, args.data, "backup_dirs"), args.as_of, *days, root, PURGE_LIMIT
        )
    if args.apply:
        remover = None
        if args.remover:
            module, _, name = args.remover.partition(":")
            remover = getattr(importlib.import_module(module), name)
        log = retention.apply_plan(plan, f"{new_run_folder(spark, 'retention')}/status", remover)
        log.groupBy("action", "status").count().show()
    else:
        plan.groupBy("action").count().show()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storeroom")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("cancelled-orders", "customer-load", "studies-migration", "retention"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=name != "retention", help="folder holding one Parquet dataset per table")
        p.add_argument("--run-date", default=None)
        p.add_argument("--as-of", default=None)
    load = sub.choices["customer-load"]
    load.add_argument("--bulk-url", default=None)
    load.add_argument("--index", default="customers")
    load.add_argument("--log", default=None, help="log folder of a stopped load, to go on with it")
    keep = sub.choices["retention"]
    keep.add_argument("--archive-days", type=int, default=None)
    keep.add_argument("--purge-days", type=int, default=None)
    keep.add_argument("--backup-root", default=None)
    keep.add_argument("--landing", default=None, help="landing folder to list, in place of the listings in --data")
    keep.add_argument("--apply", action="store_true")
    keep.add_argument("--remover", default=None, help="module:function that deletes an expired folder, given its path")
    args = parser.parse_args(argv)
    args.run_date = validate_run_date(args.run_date or default_run_date())
    if args.as_of is None:
        args.as_of = default_run_date() if args.job == "customer-load" else None
    if args.job == "retention" and not args.as_of:
        parser.error("retention needs --as-of")
    if args.job == "retention" and not (args.data or args.landing):
        parser.error("retention needs --data or --landing")
    spark = build_session()
    jobs = {
        "cancelled-orders": _cancelled_orders,
        "customer-load": _customer_load,
        "studies-migration": _studies,
        "retention": _retention,
    }
    jobs[args.job](spark, args)


if __name__ == "__main__":
    main()
