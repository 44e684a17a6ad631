"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillbook.generation.dataset import write_dataset
from tillbook.generation.shop import Shop
from tillbook.plans import deletes, exports, merge
from tillbook.plans.consolidation import consolidate_csv_parts
from tillbook.plans.full_refresh import LoadRejected, load_csv_folder
from tillbook.plans.pseudonyms import publish_pseudonymized
from tillbook.plans.refresh import refresh
from tillbook.plans.repair import repair_delivery
from tillbook.plans.report import report_on_store
from tillbook.session import build_session
from tillbook.sources import datasets, files
from tillbook.sources.csv_inputs import UnreadableCsv
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.store import NoLoad, Store
from tillbook.streaming.ingest import OrderUpsert, PaymentIngest
from tillbook.streaming.monitors import FailureRate, OrderBursts, UnpaidOrders
from tillbook.streaming.totals import DailyRevenue, PaymentMismatches, TopProducts

log = logging.getLogger("tillbook")

_QUERY_PACKAGES = (
    "quality",
    "analytics",
    "graphs",
    "models",
    "sources",
    "plans",
    "streaming",
    "generation",
)

# Maps each streaming job name to its class and the lookup tables it reads from the store.
_STREAM_JOBS = {
    "payment-ingest": (PaymentIngest, []),
    "order-upsert": (OrderUpsert, []),
    "daily-revenue": (DailyRevenue, ["users"]),
    "top-products": (TopProducts, ["products"]),
    "payment-mismatches": (PaymentMismatches, []),
    "failure-rate": (FailureRate, []),
    "unpaid-orders": (UnpaidOrders, []),
    "order-bursts": (OrderBursts, []),
}

_OPTIONS = {
    "--store": {"required": True, "help": "the store folder"},
    "--source": {"required": True, "help": "the folder that holds the input"},
    "--out": {"required": True, "help": "the folder to write into"},
    "--run-id": {
        "help": "names the load; give it again to resume a stopped run (default: the current time)"
    },
    "--seed": {"type": int, "default": Shop.seed},
    "--users": {"type": int, "default": Shop.user_count},
    "--products": {"type": int, "default": Shop.product_count},
    "--top": {"type": int, "default": 5, "help": "the length of the rankings"},
    "--sql": {
        "help": "a file with one Spark SQL query (default: lifetime value by signup cohort)"
    },
    "--sql-dir": {
        "required": True,
        "help": "a folder of files with one Spark SQL query each",
    },
    "--key-file": {"required": True, "help": "a file whose bytes are the secret key"},
}


class _QueriesFailed(Exception):
    """Raised when one or more SQL files in a batch fail to export."""


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a synthetic shop dataset as five CSV tables."""
    row_counts = write_dataset(
        Shop(spark, args.seed, args.users, args.products), args.out
    )
    log.info("generated %d rows in all", sum(row_counts.values()))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Fully refresh a store from five CSV tables if they pass validation."""
    load_csv_folder(spark, args.source, args.store, args.run_id).manifest().show(
        truncate=False, vertical=True
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the store report as JSON and Markdown."""
    report_on_store(spark, args.store, args.out, args.top)
    log.info("wrote report.json and report.md to %s", args.out)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file on a store and export the result as CSV and JSON."""
    export = exports.export_sql_file(spark, args.store, args.out, args.sql)
    log.info("wrote %s and %s", export.csv_path, export.json_path)


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Run a folder of SQL files on one load and export every result as CSV and JSON."""
    results = exports.export_sql_folder(spark, args.store, args.sql_dir, args.out)
    if failed := [
        name for name, result in results.items() if isinstance(result, Exception)
    ]:
        raise _QueriesFailed(
            f"{', '.join(failed)} failed; see {args.out}/{exports.BATCH_LOG}.parquet"
        )
    log.info("exported %d results to %s", len(results), args.out)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV part files with different schemas into five standardized CSV tables."""
    consolidate_csv_parts(spark, args.source, args.out).show(truncate=False)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable formatting errors in a raw delivery and write the result to a new folder."""
    faults_df = repair_delivery(spark, datasets.delivered(spark, args.source), args.out)
    faults_df.selectExpr("count(*) AS faults", "count(new_value) AS repaired").show()


def _pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of a store with customer identifiers replaced by keyed tokens."""
    load = publish_pseudonymized(
        spark, args.store, args.out, files.read_bytes(spark, args.key_file), args.run_id
    )
    load.manifest().show(truncate=False, vertical=True)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the valid rows of a raw delivery, then write the report and the cohort export."""
    load = refresh(
        spark, datasets.delivered(spark, args.source), args.store, args.out, args.run_id
    )
    load.manifest().show(truncate=False, vertical=True)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a raw delivery into a store."""
    store = Store(spark, args.store)
    load = merge.merge_delivery(
        store.current().tables(),
        datasets.delivered(spark, args.source),
        store,
        args.run_id,
    )
    merge.summarize_merge(load).show()


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Apply delete requests to a store."""
    requests = datasets.delete_requests(spark, args.source)
    load = deletes.apply_delete_requests(
        requests, Store(spark, args.store), args.run_id
    )
    deletes.removed_rows(load).groupBy("table_name", "cause").count().show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on all available input records. Rerun it to process new arrivals."""
    job_class, lookup_names = _STREAM_JOBS[args.name]
    if (lookup_names or job_class is OrderUpsert) and not args.store:
        raise NoLoad(f"{args.name} needs a --store")
    tables = datasets.stored(spark, args.store) if args.store else {}
    job = job_class(
        spark, f"{args.out}/{args.name}", *(tables[name] for name in lookup_names)
    )
    if job_class is OrderUpsert:
        job.initialize(tables["orders"])
    job.catch_up(args.source)
    if args.finish:
        job.finish()
    job.result().show()


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a store or a data folder, and export the result as CSV and JSON."""
    export = exports.export_result(
        discover_builtin_queries()[args.name](spark, args.source), args.out, args.name
    )
    log.info("wrote %s and %s", export.csv_path, export.json_path)


def discover_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tillbook.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description="Load, check and analyse a shop's data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, run_id=f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
        return subparser

    add_command("generate", _generate, "--out", "--seed", "--users", "--products")
    add_command("ingest", _ingest, "--source", "--store", "--run-id")
    add_command("report", _report, "--store", "--out", "--top")
    add_command("query", _query, "--store", "--out", "--sql")
    add_command("batch", _batch, "--store", "--sql-dir", "--out")
    add_command("consolidate", _consolidate, "--source", "--out")
    add_command("repair", _repair, "--source", "--out")
    add_command(
        "pseudonymize", _pseudonymize, "--store", "--out", "--key-file", "--run-id"
    )
    add_command("refresh", _refresh, "--source", "--store", "--out", "--run-id")
    add_command("merge", _merge, "--source", "--store", "--run-id")
    add_command("delete", _delete, "--source", "--store", "--run-id")

    stream = add_command("stream", _stream, "--source", "--out")
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument(
        "--store",
        help="the store to look users and products up in, or to take the first orders from",
    )
    stream.add_argument(
        "--finish",
        action="store_true",
        help="the feeds have ended, so wait for none of them",
    )

    queries = discover_builtin_queries()
    analyse = add_command("analyse", _analyse, "--source", "--out")
    analyse.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    analyse.formatter_class = RawDescriptionHelpFormatter
    analyse.epilog = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the input is missing or rejected, or an output cannot be written."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with scratch_scope():
        try:
            args.job(build_session(), args)
        except LoadRejected as rejection:
            log.error("%s, and nothing was loaded", rejection)
            rejection.violations().show(truncate=60)
            return 1
        except (
            FileNotFoundError,
            FileExistsError,
            UnreadableCsv,
            _QueriesFailed,
        ) as error:
            log.error("%s", error)
            return 1
    return 0
