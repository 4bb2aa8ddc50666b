"""Run the batch job on any source and target, extract a warehouse query, or run a job by name."""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.errors import InvalidArgument, LoadError, QualityFailure
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, parse_batch_date
from ledgerlift.jobs import JOBS
from ledgerlift.operators.categories import BUILT_IN_CATEGORIES
from ledgerlift.plans.batch_load import (
    TARGET_TABLE,
    run_batch_load,
    run_journal,
    staged_source,
    target_table,
)
from ledgerlift.plans.gated import QualityGate, Rule, rule_results_table
from ledgerlift.plans.inputs import FolderSource, Source, WarehouseSource
from ledgerlift.plans.warehouse_jobs import FiniteAmounts, unload
from ledgerlift.schemas import PROCESSED
from ledgerlift.sources.files import CATEGORIES, CUSTOMERS, TRANSACTIONS, read_parquet
from ledgerlift.sources.sinks import APPEND, OVERWRITE, ParquetFolder, Sink
from ledgerlift.sources.storage import Location, join, require_apart
from ledgerlift.sources.warehouse import (
    DEFAULT_PARALLELISM,
    JdbcWarehouse,
    Warehouse,
    WarehouseTable,
)
from ledgerlift.streaming.runner import TriggerConfig

log = logging.getLogger("ledgerlift")

Job = Callable[..., DataFrame]

# Jobs that return check results as rows, mapped to the column that determines the exit status.
_CHECK_RESULT_COLUMNS = {
    "quality_gated_load": "passed",
    "batch_run_report": "counts_match",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Spark is configured by `spark-submit`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        parse_batch_date(getattr(options, "batch_date", None))
        app_name = getattr(options, "job_name", options.command)
        options.run(SparkSession.builder.appName(app_name).getOrCreate(), options)
    except LoadError as error:
        log.error("%s stopped: %s", options.command, error)
        return 1
    return 0


def _load(spark: SparkSession, options: Namespace) -> None:
    source, target = _ends(spark, options)
    journal = run_journal(spark, options.work_dir)
    if options.stage:
        source = staged_source(spark, source, options.work_dir)
    if options.rules:
        rules = [Rule(**rule) for rule in _read_json(spark, options.rules)]
        target = QualityGate(target, rule_results_table(spark, options.work_dir), rules)
    categories = BUILT_IN_CATEGORIES
    if options.categories:
        categories = read_parquet(spark, options.categories, CATEGORIES.schema)
    try:
        run_batch_load(
            options.job_name,
            options.batch_date,
            source,
            target,
            journal,
            options.mode,
            categories,
        )
    except QualityFailure:
        if options.stage:
            source.abandon()
        raise


def _ends(spark: SparkSession, options: Namespace) -> tuple[Source, Sink]:
    """The warehouse is the default source and target; input folders and `--output` override it."""
    folder_source = _build_folder_source(spark, options)
    warehouse = _build_warehouse(spark, options) if options.warehouse else None
    if not (folder_source or warehouse):
        raise InvalidArgument(
            "give --source, --transactions with --customers, or --warehouse"
        )
    table_args = (
        options.transactions_table,
        options.customers_table,
        options.customers_split_by,
    )
    target = file_sink = _build_output_folder(spark, options) or target_table(
        spark, options.work_dir
    )
    if warehouse and not options.output:
        target = WarehouseTable(warehouse, options.target_table, PROCESSED)
        if folder_source:
            file_sink = ParquetFolder(
                spark, join(options.work_dir, "set_aside"), PROCESSED
            )
            target = FiniteAmounts(target, file_sink)
    if folder_source:
        folder_source.require_apart(file_sink.uri)
    return folder_source or WarehouseSource(warehouse, *table_args), target


def _build_folder_source(
    spark: SparkSession, options: Namespace
) -> FolderSource | None:
    transactions_uri = (
        options.transactions or options.source and TRANSACTIONS.uri(options.source)
    )
    customers_uri = (
        options.customers or options.source and CUSTOMERS.uri(options.source)
    )
    if bool(transactions_uri) != bool(customers_uri):
        raise InvalidArgument(
            "--transactions and --customers need each other, or --source"
        )
    return (
        FolderSource(spark, transactions_uri, customers_uri)
        if transactions_uri
        else None
    )


def _build_output_folder(
    spark: SparkSession, options: Namespace
) -> ParquetFolder | None:
    layout = (options.file_count, options.cluster_by)
    if options.output:
        require_apart(spark, options.output, [run_journal(spark, options.work_dir).uri])
        return ParquetFolder(spark, options.output, PROCESSED, *layout)
    if any(layout):
        raise InvalidArgument("--file-count and --cluster-by need --output")
    return None


def _extract(spark: SparkSession, options: Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    df = warehouse.read_query(options.query, options.split_by)
    with warehouse.reporting("extract"):
        df.write.parquet(options.output)


def _unload(spark: SparkSession, options: Namespace) -> None:
    unload(
        _build_warehouse(spark, options),
        _read_json(spark, options.queries),
        options.output,
    )


def _run_job(job: Job, spark: SparkSession, options: Namespace) -> None:
    if "every" in options:
        options.pace = TriggerConfig(options.every, options.files_per_batch)
    job_kwargs = {name: getattr(options, name) for name in _get_job_parameters(job)}
    result = job(spark, options.source_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    check_column = _CHECK_RESULT_COLUMNS.get(options.command)
    if check_column and not result.filter(f"NOT {check_column}").isEmpty():
        raise LoadError(f"the result has rows in which {check_column} is false")


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    connection_options = _read_json(spark, options.warehouse)
    if options.connector == "jdbc":
        parallelism = options.parallelism
        return JdbcWarehouse(
            spark,
            connection_options,
            DEFAULT_PARALLELISM if parallelism is None else parallelism,
        )
    if options.parallelism is not None:
        raise InvalidArgument(
            "--parallelism is for JDBC; set the connector's own option instead"
        )
    return Warehouse(spark, options.connector, connection_options)


def _read_json(spark: SparkSession, uri: str):
    return json.loads(Location(spark, uri).read_text())


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Map each job parameter after the session and source directory to its default value."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerlift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_load_options(add_command("load", "Run the batch job.", _load))
    _add_extract_options(
        add_command("extract", "Save the result of a warehouse query.", _extract)
    )
    _add_unload_options(
        add_command("unload", "Save named queries with a manifest.", _unload)
    )
    for name, job in JOBS.items():
        _add_job_options(
            add_command(name, inspect.getdoc(job), partial(_run_job, job)), job
        )
    return parser


def _add_load_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--job-name", required=True)
    add_arg(
        "--batch-date",
        default=DEFAULT_BATCH_DATE,
        help="first day to load, as YYYY-MM-DD",
    )
    add_arg(
        "--work-dir",
        required=True,
        help="folder for the list of runs and for Parquet tables",
    )
    add_arg("--mode", choices=(OVERWRITE, APPEND), default=OVERWRITE)
    add_arg(
        "--stage",
        action="store_true",
        help="stage the extracts, so that a restart reuses them",
    )
    add_arg(
        "--categories",
        metavar="URI",
        help="Parquet category map to use for the built-in one",
    )
    add_arg(
        "--rules",
        metavar="URI",
        help="JSON list of quality rules that the batch must pass",
    )

    add_source_arg = parser.add_argument_group(
        "source and target", inspect.getdoc(_ends)
    ).add_argument
    add_source_arg("--source", metavar="URI", help="folder of Parquet source tables")
    add_source_arg(
        "--transactions", metavar="URI", help="Parquet transactions, wherever they lie"
    )
    add_source_arg(
        "--customers", metavar="URI", help="Parquet customers, wherever they lie"
    )
    add_source_arg(
        "--warehouse",
        metavar="URI",
        help="JSON file of the connector's connection options",
    )

    add_output_arg = parser.add_argument_group("output folder").add_argument
    add_output_arg(
        "--output",
        metavar="URI",
        help="flat Parquet folder to write in place of the table",
    )
    add_output_arg("--file-count", type=int, help="number of evenly filled files")
    add_output_arg(
        "--cluster-by", nargs="+", choices=PROCESSED.names, default=(), metavar="COLUMN"
    )

    add_warehouse_arg = _add_connector_options(parser)
    add_warehouse_arg("--transactions-table", default="transactions")
    add_warehouse_arg("--customers-table", default="customers")
    add_warehouse_arg(
        "--customers-split-by",
        help="column that spreads the customer read; default: the id",
    )
    add_warehouse_arg("--target-table", default=TARGET_TABLE)


def _add_extract_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--warehouse",
        required=True,
        metavar="URI",
        help="JSON file of connection options",
    )
    add_arg("--query", required=True, help="SQL for the warehouse to evaluate")
    add_arg(
        "--split-by",
        help="column of the result that spreads the read; else one is chosen",
    )
    add_arg(
        "--output",
        required=True,
        metavar="URI",
        help="new Parquet folder for the result",
    )
    _add_connector_options(parser)


def _add_unload_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--warehouse",
        required=True,
        metavar="URI",
        help="JSON file of connection options",
    )
    add_arg(
        "--queries",
        required=True,
        metavar="URI",
        help="JSON object of names and SQL texts",
    )
    add_arg(
        "--output",
        required=True,
        metavar="URI",
        help="folder that gets a subfolder per name",
    )
    _add_connector_options(parser)


def _add_connector_options(parser: ArgumentParser) -> Callable:
    """Add the warehouse argument group and return its `add_argument` for further options."""
    add_arg = parser.add_argument_group("warehouse").add_argument
    add_arg("--connector", default="jdbc", help="name of the Spark data source")
    add_arg(
        "--parallelism",
        type=int,
        help=f"JDBC connections; default: {DEFAULT_PARALLELISM}",
    )
    return add_arg


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter, inferring its type from the default value."""
    add_arg = parser.add_argument
    add_arg("source_dir", help="folder of Parquet source tables")
    add_arg(
        "--output",
        metavar="URI",
        help="new Parquet folder for the result; else it is previewed",
    )
    for name, default in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, TriggerConfig):
            add_arg(
                "--every",
                metavar="INTERVAL",
                help="keep running, looking for files this often",
            )
            add_arg("--files-per-batch", type=int)
        elif isinstance(default, tuple):
            add_arg(flag, nargs="*", default=default, help="default: %(default)s")
        elif default is None:
            add_arg(flag)
        else:
            add_arg(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
