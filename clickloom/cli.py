"""Run the batch job, generate inputs for a load test, or run a ready-made query."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from clickloom.jobs.batch import format_preview, run_batch
from clickloom.plans import available_plans
from clickloom.scratch import scratch_scope
from clickloom.session import build_session
from clickloom.sinks.results import CatalogStore, ResultStore
from clickloom.sinks.tsv import write_inputs
from clickloom.sources.synthetic import SyntheticShop


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default=ResultStore.prefix, help="start of each table's name"
    )
    parser.add_argument(
        "--format", default=ResultStore.format, help="a Spark data source"
    )
    parser.add_argument(
        "--mode",
        default=ResultStore.mode,
        choices=["overwrite", "append", "error", "ignore"],
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a data source KEY=VALUE",
    )
    parser.add_argument(
        "--table-option",
        help="the option in which a warehouse connector takes the table name",
    )
    parser.add_argument(
        "--catalog",
        dest="store_type",
        action="store_const",
        const=CatalogStore,
        default=ResultStore,
        help="take the output for a database of Spark's catalog, and write named tables",
    )


def _get_store_settings(args: argparse.Namespace) -> dict:
    return {
        "format": args.format,
        "mode": args.mode,
        "options": dict(args.option),
        "table_option": args.table_option,
    }


def _run_batch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = {
        "report": print,
        "store_type": args.store_type,
        **_get_store_settings(args),
    }
    run_batch(
        spark, args.input_folder, args.output, args.prefix, args.run_time, **settings
    )


def _run_generate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    shop = SyntheticShop(
        **{field.name: getattr(args, field.name) for field in fields(SyntheticShop)}
    )
    write_inputs(
        shop.events(spark), shop.orders(spark), shop.catalog(spark), args.input_folder
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = available_plans()[args.name]
    location_kwargs = {} if args.location is None else {"location": args.location}
    if location_kwargs and "location" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.name} keeps no stored tables, so it takes no --location"
        )
    with scratch_scope(spark):
        result = plan(spark, args.data_dir, **location_kwargs)
        if args.output is None:
            print(format_preview(args.name, result))
        else:
            args.store_type(
                args.output, args.prefix, **_get_store_settings(args)
            ).write(args.name, result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    batch = subparsers.add_parser(
        "batch", help="turn the three input files into the six result tables"
    )
    batch.add_argument(
        "input_folder", help="holds events.csv, orders.csv and catalog.csv"
    )
    batch.add_argument("output", help="folder or dataset for the result tables")
    batch.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamp for the KPI snapshot; default: now",
    )
    _add_store_arguments(batch)
    batch.set_defaults(run=_run_batch_command)

    generate = subparsers.add_parser(
        "generate", help="write made-up input files of any size"
    )
    generate.add_argument("input_folder")
    for field in fields(SyntheticShop):
        generate.add_argument(
            f"--{field.name.replace('_', '-')}", type=int, default=field.default
        )
    generate.set_defaults(run=_run_generate_command)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of shop tables"
    )
    query.add_argument(
        "name",
        choices=sorted(available_plans()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="store the whole result here instead of showing its first rows"
    )
    query.add_argument(
        "--location",
        help="where the query keeps its stored tables, so that a later run resumes them",
    )
    _add_store_arguments(query)
    query.set_defaults(run=_run_query_command)

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(available_plans().items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
    else:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"clickloom {args.command}"),
            args,
        )
