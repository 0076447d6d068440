"""Command-line interface. Run ``python -m siltbed`` or pass this file to ``spark-submit``."""

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siltbed.audits.merges import dry_run
from siltbed.audits.tables import Inventory
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.session import build_session
from siltbed.settings import Settings
from siltbed.table import maintenance

MAINTENANCE_COMMANDS = {
    "compact": (maintenance.compact, "rewrite partitions that have too many files"),
    "purge-repeats": (
        maintenance.purge_repeats,
        "leave each partition one row per identity",
    ),
    "roll-back": (
        maintenance.roll_back,
        "return every partition to its version before",
    ),
    "list-obsolete": (
        maintenance.obsolete_folders,
        "list the folders that nothing needs",
    ),
}
AUDIT_COMMANDS = {
    "audit-folders": (Inventory.folder_states, "compare storage with the catalog"),
    "audit-versions": (
        Inventory.version_changes,
        "list what changed from version to version",
    ),
    "audit-identities": (
        Inventory.scattered_identities,
        "find identities in several partitions",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("siltbed").setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    if args.hive:
        conf["spark.sql.catalogImplementation"] = "hive"
    args.command(build_session(master=args.master, conf=conf), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siltbed")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument("settings", help="path of the TOML settings")
    feed_parser.add_argument("feed", help="name of a feed in the settings")
    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--output", help="new folder for the result; without it, show a preview"
    )

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser, **defaults: object
    ):
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(**defaults)
        return subparser

    ingest_parser = add_command(
        "ingest", "ingest a feed's next batch", feed_parser, command=_ingest
    )
    ingest_parser.add_argument(
        "--drain", action="store_true", help="repeat until the backlog is gone"
    )
    add_command(
        "dry-run",
        "show what the next batch would do to the table",
        feed_parser,
        report_parser,
        command=_dry_run,
    )
    add_command(
        "retry",
        "decode quarantined messages again",
        feed_parser,
        command=_retry_quarantined,
    )
    for name, (task, help_text) in MAINTENANCE_COMMANDS.items():
        add_command(name, help_text, feed_parser, command=_run_maintenance, task=task)
    for name, (audit, help_text) in AUDIT_COMMANDS.items():
        add_command(
            name, help_text, feed_parser, report_parser, command=_run_audit, audit=audit
        )
    job_parser = add_command(
        "job",
        "run a ready-made job on a folder of tables",
        report_parser,
        command=_run_job,
    )
    job_parser.add_argument(
        "job", help="module and function, such as consumers.consumer_lag"
    )
    job_parser.add_argument("data_dir")
    return parser


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingestion = Settings.load(spark, args.settings).ingestion(args.feed)
    for report in ingestion.drain() if args.drain else [ingestion.run_once()]:
        print(f"{report.n_messages} messages: {report.outcomes}")
        if report.capped:
            print(
                f"capped, with {sum(offset_range.span for offset_range in report.backlog)} offsets left"
            )


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings.load(spark, args.settings)
    ingestion = settings.ingestion(args.feed)
    table = settings.table(args.feed)
    records = table.align(ingestion.records(ingestion.plan()), keep=POSITION_COLUMNS)
    versions = table.folder_frame(table.current().values())
    spec = table.spec
    _write_or_show(
        dry_run(records, table.read(), versions, spec.identity, spec.partition_by), args
    )


def _retry_quarantined(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings.load(spark, args.settings)
    print(settings.ingestion(args.feed).retry_quarantined(settings.table(args.feed)))


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Settings.load(spark, args.settings).table(args.feed)
    for url in sorted(map(table.url, args.task(table))):
        print(url)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Settings.load(spark, args.settings).table(args.feed)
    _write_or_show(args.audit(Inventory.of(table)), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"siltbed.jobs.{module_name}"), function_name)
    _write_or_show(job(spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


if __name__ == "__main__":
    main()
