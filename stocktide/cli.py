"""The command line: ``python -m stocktide WAREHOUSE COMMAND ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stocktide.jobs import drills, market, master_data, periods
from stocktide.jobs.refresh import STAGES, refresh
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.reports import REPORTS, Stored
from stocktide.session import session_builder
from stocktide.sources.text_files import read_lines
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.monitors import MONITORS

Command = Callable[[Warehouse, argparse.Namespace], DataFrame | None]


def append(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append Parquet files of events to the bronze log."""
    warehouse.log.append(warehouse.spark.read.parquet(*options.paths))


def load_baseline(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Add the new pairs of a Parquet extract to the baseline."""
    return master_data.load_baseline(
        warehouse, warehouse.spark.read.parquet(*options.paths)
    )


def correct_baseline(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Update the stored pairs that a partial Parquet extract changes."""
    return master_data.correct_baseline(
        warehouse, warehouse.spark.read.parquet(*options.paths)
    )


def sync_baseline(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Make the baseline mirror a full Parquet extract."""
    synced = master_data.sync_baseline(
        warehouse, warehouse.spark.read.parquet(*options.paths)
    )
    return synced.groupBy("merge_action").count()


def load_files(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load semicolon-separated files: market prices, or with --table files of any layout."""
    lines = read_lines(warehouse.spark, *options.paths)
    provenance = (options.source, options.doi)
    if options.table:
        return market.preview(
            market.load_external(warehouse, options.table, lines, *provenance)
        )
    return market.preview(market.load_market(warehouse, lines, *provenance))


def run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest what is new and bring decisions, collisions and gold tables up to date."""
    monitors = [MONITORS[name] for name in options.monitor]
    refresh(warehouse, options.policy, monitors, options.stop_after)
    return REPORTS["layer_counts"](Stored(warehouse, options.policy))


def release(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Recover quarantined events whose pair the baseline has gained; the next run decides them."""
    return master_data.release_quarantined(warehouse, options.policy)


def close_period(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Move old events to the archive; later runs go on from the stock that they left."""
    return periods.close_period(warehouse, options.open_hours, options.policy).summary()


def replay(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append the log to itself and show that a run then changes nothing else."""
    return drills.replay_log(warehouse, options.policy)


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Compute a report from the stored tables."""
    return REPORTS[options.name](Stored(warehouse, options.policy))


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the stored tables; SHOW VIEWS lists them."""
    warehouse.register_views()
    return warehouse.spark.sql(options.statement)


def reset(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Discard all tables and stream progress, and start empty."""
    print(
        f"{warehouse.path} is no longer used; the tables are now in {warehouse.reset().path}"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        "stocktide", description="Omnichannel inventory on Spark."
    )
    parser.add_argument(
        "--policy",
        type=lambda text: Policy(**json.loads(text)),
        default=DEFAULT_POLICY,
        help='rules that differ from the defaults, as JSON: {"window_seconds": 30}',
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("warehouse", help="the warehouse's root folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    for command in (append, load_baseline, correct_baseline, sync_baseline):
        add(command).add_argument("paths", nargs="+")
    files = add(load_files)
    files.add_argument("paths", nargs="+")
    files.add_argument("--source", required=True, help="who supplied the files")
    files.add_argument("--doi", required=True, help="the identifier of the data set")
    files.add_argument("--table", help="a name for the table; its columns are inferred")
    runner = add(run)
    runner.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    runner.add_argument("--monitor", choices=MONITORS, action="append", default=[])
    add(close_period).add_argument("--open-hours", type=int, default=periods.WEEK_HOURS)
    add(report).add_argument("name", choices=REPORTS)
    add(sql).add_argument("statement")
    for command in (release, replay, reset):
        add(command)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stocktide").setLevel(logging.INFO)
    result = options.command(
        Warehouse(session_builder().getOrCreate(), options.warehouse), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)
