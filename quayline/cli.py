"""The ``quayline`` command-line interface."""

import inspect
import logging
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.numbers import COLD_CHAIN, TemperatureRange
from quayline.functions.times import utc_now
from quayline.jobs.carrier_tracking import load_tracking_events
from quayline.jobs.csv_report import build_csv_report, format_report
from quayline.jobs.feature_store import refresh_features
from quayline.jobs.fulfillment import SourceRows, load_fulfillment
from quayline.jobs.kpi_snapshots import publish_snapshot
from quayline.jobs.landed_files import LandedFiles
from quayline.jobs.late_dimensions import rekey_order_facts
from quayline.jobs.refresh import Refresh, count_table_rows
from quayline.jobs.source_list import read_source_list
from quayline.plans.catalog import get_available_plans, defaults, with_settings
from quayline.session import build_session, scratch_path
from quayline.sources.csv_files import read_orders_csv, read_telemetry_csv
from quayline.sources.jdbc import JdbcTable
from quayline.sources.landing import read_table
from quayline.sources.messages import TELEMETRY_TOPICS
from quayline.storage.warehouse import Warehouse
from quayline.streaming.ingest import replay_quarantine
from quayline.streaming.landed import STREAMS, LandedStreams


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayline").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_report_command(arguments: Namespace) -> None:
    """Print KPIs, telemetry and feature counts for order and telemetry CSV files."""
    spark = _get_session()
    multi_line = not arguments.single_line
    orders = read_orders_csv(spark, arguments.orders, multi_line)
    readings = read_telemetry_csv(spark, arguments.telemetry, multi_line)
    output_dir = arguments.output or scratch_path(spark, "report")
    report = build_csv_report(
        orders, readings, output_dir, arguments.as_of, _get_temperature_range(arguments)
    )
    print(format_report(report.first()))


def _run_refresh_command(arguments: Namespace) -> None:
    """Load the star schema from all sources or a single source."""
    warehouse = _warehouse(arguments)
    refresh = Refresh(
        warehouse, arguments.data, arguments.run_time, _get_temperature_range(arguments)
    )
    refresh.run(read_source_list(arguments.sources), arguments.source)
    count_table_rows(warehouse).show(truncate=False)


def _run_repair_keys_command(arguments: Namespace) -> None:
    """Backfill keys for late-arriving dimensions on existing orders."""
    for dimension, repaired_count in rekey_order_facts(_warehouse(arguments)).items():
        print(f"{dimension}: {repaired_count} orders repaired")


def _run_load_tracking_command(arguments: Namespace) -> None:
    """Merge the carrier events and shipment records that have landed since the last run."""
    warehouse = _warehouse(arguments)
    with _read_new_files(
        arguments, "tracking", ["carrier_events", "wms_shipments"]
    ) as (run_id, batches):
        changed_count = load_tracking_events(
            warehouse, *batches, warehouse.read("dim_carrier"), run_id
        )
    print(f"{changed_count} shipments changed")


def _run_load_fulfillment_command(arguments: Namespace) -> None:
    """Update order fulfillment progress from the files that have landed since the last run."""
    with _read_new_files(arguments, "fulfillment", SourceRows._fields) as (
        run_id,
        batches,
    ):
        changed_count = load_fulfillment(
            _warehouse(arguments), SourceRows(*batches), run_id
        )
    print(f"{changed_count} orders changed")


def _run_replay_command(arguments: Namespace) -> None:
    """Replay quarantined tracker messages and load those that now decode successfully."""
    replay_quarantine(
        _warehouse(arguments), allowed=_get_temperature_range(arguments)
    ).groupBy("outcome").count().show()


def _run_publish_kpis_command(arguments: Namespace) -> None:
    """Store one day's KPI snapshot in the metrics table."""
    publish_snapshot(
        _warehouse(arguments),
        _read_landed_table(arguments, "order_records"),
        arguments.as_of,
    )


def _run_refresh_features_command(arguments: Namespace) -> None:
    """Refresh the stored demand features."""
    changes = refresh_features(
        _warehouse(arguments), _read_landed_table(arguments, "order_records")
    )
    changes.groupBy("change_type").count().show()


def _stream(arguments: Namespace) -> None:
    """Run a streaming job on the files that land in the data folder."""
    streams = LandedStreams(
        _warehouse(arguments),
        arguments.data,
        arguments.interval,
        arguments.files_per_batch,
        _get_temperature_range(arguments),
        arguments.topics,
    )
    STREAMS[arguments.job](streams).awaitTermination()


def _run_compact_command(arguments: Namespace) -> None:
    """Compact a table, or selected months of it, into a few well-clustered files."""
    table = _warehouse(arguments).table(arguments.table, zone=arguments.zone)
    print(f"{table.compact(arguments.month_of)} rows rewritten")


def _run_export_command(arguments: Namespace) -> None:
    """Append rows from a warehouse table to the JDBC table of the same name."""
    df = _warehouse(arguments).read(arguments.table).filter(arguments.where)
    print(f"{JdbcTable(arguments.url, arguments.table).append(df)} rows written")


def _run_plan_command(arguments: Namespace) -> None:
    """Run a plan and preview the result or write it as Parquet."""
    result = with_settings(get_available_plans()[arguments.plan], arguments.set)(
        _get_session(), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _run_list_plans_command(_: Namespace) -> None:
    """List the plans with their parameters."""
    for name, plan in get_available_plans().items():
        print(
            f"{name}({', '.join(defaults(plan))})\n    {inspect.getdoc(plan).splitlines()[0]}"
        )


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_get_session(), arguments.warehouse, arguments.daily_folders)


def _read_landed_table(arguments: Namespace, table: str) -> DataFrame:
    return read_table(_get_session(), arguments.data, table)


@contextmanager
def _read_new_files(
    arguments: Namespace, job: str, tables: Sequence[str]
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield a run id, stable across retries on the same files, and each table's rows not yet processed by ``job``."""
    with ExitStack() as stack:
        sources = [
            LandedFiles(_warehouse(arguments), arguments.data, table, f"{job}_{table}")
            for table in tables
        ]
        batches = [stack.enter_context(source.unread()) for source in sources]
        paths = sorted(path for batch in batches for path in batch.inputFiles())
        yield uuid.uuid5(uuid.NAMESPACE_URL, " ".join(paths)).hex, batches


def _get_temperature_range(arguments: Namespace) -> TemperatureRange:
    return TemperatureRange(arguments.min_temperature, arguments.max_temperature)


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    data_opts, warehouse_opts, temperature_opts, date_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    data_opts.add_argument(
        "--data", required=True, help="folder with the landed source tables"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--daily-folders",
        action="store_true",
        help="store facts by day instead of by month",
    )
    temperature_opts.add_argument(
        "--min-temperature",
        type=float,
        default=COLD_CHAIN.low,
        help="in degrees Celsius",
    )
    temperature_opts.add_argument(
        "--max-temperature",
        type=float,
        default=COLD_CHAIN.high,
        help="in degrees Celsius",
    )
    date_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today, in UTC",
    )
    return data_opts, warehouse_opts, temperature_opts, date_opts


def _build_parser() -> ArgumentParser:
    data_opts, warehouse_opts, temperature_opts, date_opts = _build_parent_parsers()
    parser = ArgumentParser(
        prog="quayline", description="A supply-chain warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=list(parents),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _run_report_command, temperature_opts, date_opts)
    report.add_argument(
        "--orders", required=True, help="CSV file, or folder of files, with orders"
    )
    report.add_argument(
        "--telemetry", required=True, help="CSV file, or folder of files, with readings"
    )
    report.add_argument(
        "--output", help="new folder in which to keep the window and feature tables"
    )
    report.add_argument(
        "--single-line",
        action="store_true",
        help="no field spans lines, so large files can be split",
    )

    refresh = add_command(
        "refresh", _run_refresh_command, data_opts, warehouse_opts, temperature_opts
    )
    refresh.add_argument(
        "--sources", help="TOML source list; default: the standard one"
    )
    refresh.add_argument("--source", help="load only the source of this name")
    refresh.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )

    add_command("repair-keys", _run_repair_keys_command, warehouse_opts)
    add_command("load-tracking", _run_load_tracking_command, data_opts, warehouse_opts)
    add_command(
        "load-fulfillment", _run_load_fulfillment_command, data_opts, warehouse_opts
    )
    add_command("replay", _run_replay_command, warehouse_opts, temperature_opts)
    add_command(
        "publish-kpis", _run_publish_kpis_command, data_opts, warehouse_opts, date_opts
    )
    add_command(
        "refresh-features", _run_refresh_features_command, data_opts, warehouse_opts
    )

    stream = add_command("stream", _stream, data_opts, warehouse_opts, temperature_opts)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every e.g. '1 minute'; default: drain and stop",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )
    stream.add_argument(
        "--topics",
        default=TELEMETRY_TOPICS,
        help="the subscription; default: %(default)s",
    )

    compact = add_command("compact", _run_compact_command, warehouse_opts)
    compact.add_argument(
        "table", help="a table of the star schema, or one that a job or stream keeps"
    )
    compact.add_argument(
        "--zone", default="tables", choices=["tables", "quarantine", "gates", "files"]
    )
    compact.add_argument(
        "--month-of",
        type=date.fromisoformat,
        action="append",
        help="any day of a month to rewrite",
    )

    export = add_command("export", _run_export_command, warehouse_opts)
    export.add_argument("table")
    export.add_argument("--url", required=True, help="JDBC address of the database")
    export.add_argument(
        "--where",
        default="true",
        help="SQL condition for the rows to send; default: all",
    )

    run = add_command("run", _run_plan_command, data_opts)
    run.add_argument(
        "plan",
        choices=get_available_plans(),
        metavar="plan",
        help="see the command 'plans'",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    run.add_argument("--output", help="new folder for the result, as Parquet")

    add_command("plans", _run_list_plans_command)
    return parser
