"""Command-line interface: ``storepulse GROUP COMMAND [options]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from storepulse.cli import batch, stream
from storepulse.cli.context import Context
from storepulse.session import build_session

COMMAND_GROUPS = (
    stream.STREAM_GROUP,
    batch.BACKFILL_GROUP,
    batch.MAINTAIN_GROUP,
    batch.REPORT_GROUP,
    batch.TRAIN_GROUP,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="storepulse",
        description="Batch and streaming analytics for an online shop.",
    )
    group_subparsers = parser.add_subparsers(dest="group", required=True)
    for group in COMMAND_GROUPS:
        command_subparsers = group_subparsers.add_parser(
            group.name, help=group.summary
        ).add_subparsers(dest="command", required=True)
        for name, (handler, options) in group.commands.items():
            command_parser = command_subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            command_parser.set_defaults(run=handler)
            for option in options:
                command_parser.add_argument(option.flag, **option.settings)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. Without ``--drain``, streaming commands block until a query fails or the process is stopped."""
    args = build_parser().parse_args(arguments)
    spark = spark or build_session(f"storepulse {args.group} {args.command}")
    args.run(Context(spark, args))
    if args.group == stream.STREAM_GROUP.name and not args.drain:
        spark.streams.awaitAnyTermination()
