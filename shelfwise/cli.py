"""Command-line interface. See ``python -m shelfwise --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise import jobs
from shelfwise.operators import compare, search, snapshots
from shelfwise.plans.literals import literal_table
from shelfwise.queries import downloads, extraction
from shelfwise.session import build_session
from shelfwise.sources.text_blocks import DEFAULT_OPTIONS, ReadOptions
from shelfwise.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": args.spark_log}
    )
    try:
        result_df = args.action(spark, args)
    except (FileExistsError, LookupError, ValueError) as error:
        raise SystemExit(str(error)) from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.snapshot)
    previous_version = warehouse.current().number
    options = ReadOptions(encoding=args.encoding)
    snapshot = snapshots.refresh_snapshot(
        spark,
        args.archives,
        args.feed_date,
        args.snapshot,
        options,
        name_prefix=args.weekday_prefix,
    )
    if snapshot is None or snapshot.version.number == previous_version:
        raise SystemExit(
            f"No archive in {args.archives} was accepted; nothing was published."
        )
    return snapshots.summarize_snapshots(warehouse, [snapshot])


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return downloads.folder_audit(spark, args.archives)


def _run_scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return extraction.folder_scan(spark, args.files)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return search.search_products(
        _load_snapshot(spark, args.snapshot).prices, args.text, args.limit
    )


def _run_basket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = _load_snapshot(spark, args.snapshot)
    return compare.compare_basket(snapshot.prices, snapshot.retailers, args.eans)


def _run_product(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = _load_snapshot(spark, args.snapshot)
    return compare.product_detail(snapshot.prices, snapshot.retailers, args.ean)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output)
    for table_name in warehouse.current().tables:
        warehouse.compact(table_name)
    return literal_table(
        spark,
        [(folder,) for folder in warehouse.superseded_folders()],
        "superseded_folder string",
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs.discover_jobs()[args.job]
    return job(spark, args.tables, **jobs.parse_parameters(job, args.parameters))


def _load_snapshot(spark: SparkSession, snapshot_dir: str) -> snapshots.Snapshot:
    if snapshot := snapshots.open_snapshot(spark, snapshot_dir):
        return snapshot
    raise LookupError(f"No snapshot has been published in {snapshot_dir}.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Load supermarket price feeds and compare prices."
    )
    parser.add_argument(
        "--spark-log",
        default="ERROR",
        choices=["ERROR", "WARN", "INFO"],
        help="Spark's own log level",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **parser_kwargs
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="rows to print otherwise (default: 50)",
        )
        return subparser

    load_parser = add_command(
        "load", _run_load, "replace the snapshot by one day's archives"
    )
    load_parser.add_argument("archives", help="folder with the day's ZIP files")
    load_parser.add_argument(
        "feed_date", type=date.fromisoformat, help="the day, as YYYY-MM-DD"
    )
    load_parser.add_argument("snapshot", help="folder to publish in")
    load_parser.add_argument(
        "--encoding",
        default=DEFAULT_OPTIONS.encoding,
        choices=["utf-8", "latin-1", "cp1252"],
    )
    load_parser.add_argument(
        "--weekday-prefix",
        metavar="TEXT",
        help="take only the files called TEXT<the day's weekday>.zip",
    )

    audit_parser = add_command(
        "audit", _run_audit, "check that the downloads in a folder open"
    )
    audit_parser.add_argument("archives", help="folder with ZIP files")

    scan_parser = add_command(
        "scan", _run_scan, "stack the loose price files in a folder by column name"
    )
    scan_parser.add_argument("files", help="folder with pipe-delimited files")

    search_parser = add_command(
        "search", _run_search, "find products in the snapshot by text"
    )
    search_parser.add_argument("snapshot")
    search_parser.add_argument("text")
    search_parser.add_argument("--limit", type=int, default=search.DEFAULT_LIMIT)

    basket_parser = add_command(
        "basket", _run_basket, "rank the snapshot's chains for a basket"
    )
    basket_parser.add_argument("snapshot")
    basket_parser.add_argument("eans", nargs="*", metavar="ean")

    product_parser = add_command(
        "product", _run_product, "show each chain's best price for a product"
    )
    product_parser.add_argument("snapshot")
    product_parser.add_argument("ean")

    compact_parser = add_command(
        "compact",
        _run_compact,
        "merge an output's small appends, and list the folders left unused",
    )
    compact_parser.add_argument(
        "output", help="output folder that no job is writing to"
    )

    available_jobs = jobs.discover_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {jobs.get_job_summary(job)}"
        for name, job in sorted(available_jobs.items())
    )
    parser_kwargs = {
        "epilog": f"jobs:\n{jobs_help}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    run_parser = add_command(
        "run", _run_job, "run any job over a folder of tables", **parser_kwargs
    )
    run_parser.add_argument("job", choices=available_jobs, metavar="job")
    run_parser.add_argument("tables", help="folder with the input tables")
    run_parser.add_argument(
        "parameters", nargs="*", metavar="name=value", help="lists are comma-separated"
    )
    return parser
