"""Command-line interface. Run ``python -m tallyhouse COMMAND --help`` for details on a command."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tallyhouse import commands
from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.queries.index import all_queries
from tallyhouse.session import start_session
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse

_PARTITIONINGS = {"day": DAILY_PARTITIONING, "month": MONTHLY_PARTITIONING}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. Option names match the parameters in :mod:`tallyhouse.commands`."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A bronze, silver and gold sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        source_help: str | None = None,
        warehouse: bool = True,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if warehouse:
            command.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
            command.add_argument(
                "--partition-by",
                choices=_PARTITIONINGS,
                help="layout for new bronze and silver",
            )
        if source_help:
            command.add_argument("--source", required=True, help=source_help)
        return command

    add_command("init", commands.init)
    command = add_command(
        "refresh",
        commands.full_refresh,
        "Parquet file or folder with the six sale columns",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep the layers that an earlier attempt completed",
    )
    command = add_command("demo", commands.demo)
    command.add_argument("--rows", type=int, default=500)
    command.add_argument("--seed", type=int, default=42)
    add_command("rebuild", commands.rebuild).add_argument(
        "layer", choices=(SILVER, DAILY_SUMMARY, TOP_PRODUCTS)
    )

    command = add_command(
        "load-deliveries",
        commands.load_deliveries,
        "Parquet text rows with row_id and delivery_id",
    )
    command.add_argument(
        "--manifest", help="Parquet table of the sizes that deliveries announced"
    )
    add_command(
        "load-rows", commands.load_rows, "Parquet text rows with row_id and delivery_id"
    )
    add_command("load-csv", commands.load_csv, "CSV file, folder or pattern")
    add_command(
        "load-orders",
        commands.load_orders,
        "folder with lineitem, part, supplier, nation and region",
    )
    add_command(
        "consolidate",
        commands.consolidate,
        "folder with source_sales, raw_sales, reseller_sales and sale_feed",
    )

    add_command("correct", commands.correct).add_argument(
        "--changes", required=True, help="Parquet table of changes"
    )
    add_command("catch-up", commands.catch_up).add_argument(
        "layer", choices=(DAILY_SUMMARY, TOP_PRODUCTS)
    )
    command = add_command("merge", commands.merge)
    command.add_argument("layer", choices=(BRONZE, SILVER))
    command.add_argument("--changes", required=True, help="Parquet table of changes")
    add_command("fold", commands.fold).add_argument("layer", choices=(BRONZE, SILVER))
    command = add_command(
        "update-gold", commands.update_gold, "Parquet extract of the last full load"
    )
    command.add_argument("layer", choices=(DAILY_SUMMARY, TOP_PRODUCTS))
    command.add_argument("--changes", required=True, help="Parquet table of changes")
    command = add_command("backfill", commands.backfill)
    command.add_argument(
        "first", type=date.fromisoformat, help="first date, as yyyy-mm-dd"
    )
    command.add_argument("last", type=date.fromisoformat, help="last date, included")
    command.add_argument(
        "--changes", help="Parquet table of changes that bronze has not taken yet"
    )
    command = add_command("archive", commands.archive)
    command.add_argument(
        "as_of", type=date.fromisoformat, help="last date of the window, as yyyy-mm-dd"
    )
    command.add_argument("--days", type=int, default=90, help="length of the window")
    command = add_command(
        "stream", commands.stream, "folder in which Parquet files land"
    )
    command.set_defaults(partition_by="day")
    command.add_argument("job", choices=commands.STREAMS)
    command.add_argument(
        "--interval", help="keep running and look for files this often, e.g. '1 minute'"
    )

    add_command("serve", commands.serve).add_argument(
        "listing", choices=commands.LISTINGS
    )
    add_command("export", commands.export).add_argument("layer", choices=LAYERS)
    add_command("ranking", commands.ranking).add_argument(
        "run_id", type=int, help="the run, as its refresh printed it"
    )
    add_command("catalog", commands.publish_catalog)
    add_command("status", commands.status)
    add_command("unused", commands.unused)
    add_command("audit", commands.audit).add_argument("check", choices=commands.AUDITS)
    command = add_command("check-sizes", commands.check_sizes)
    command.add_argument(
        "--sales",
        type=int,
        required=True,
        help="rows of bronze; silver must have as many",
    )
    command.add_argument(
        "--min-days", type=int, required=True, help="least number of dates with sales"
    )
    command.add_argument(
        "--products", type=int, required=True, help="rows of the product ranking"
    )

    command = add_command(
        "validate", commands.validate, "Parquet table to check", warehouse=False
    )
    command.add_argument("layer", help="layer of the contract")
    command.add_argument(
        "--contract", help="JSON contract document; the sales contract by default"
    )
    command.add_argument(
        "--output",
        help="new folder for the held back rows and, unless the load fails, the others",
    )
    command = add_command("contract", commands.show_contract, warehouse=False)
    command.add_argument("--draft-from", help="Parquet table to learn a draft from")
    command.add_argument(
        "--columns", nargs="+", help="columns of the draft; the sale columns by default"
    )
    command = add_command(
        "query",
        commands.query,
        "folder with one NAME.parquet per input",
        warehouse=False,
    )
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    command.add_argument("--output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it failed or found a violation, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    target = start_session()
    if "warehouse" in options:
        target = Warehouse(
            target,
            options.pop("warehouse"),
            _PARTITIONINGS.get(options.pop("partition_by")),
        )
    try:
        return int(handler(target, **options) is False)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
