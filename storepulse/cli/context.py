"""Shared CLI options and the context that builds library objects from them."""

import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.calendar import Period, today
from storepulse.plans.changes import DATABASE as DEFAULT_DATABASE
from storepulse.plans.coupons import DEFAULT_RULE, CouponRule
from storepulse.sources.datasets import Datasets
from storepulse.sources.topics import FolderTopics, KafkaTopics, Topics
from storepulse.sources.users import UserSource, make_user_source
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions

KAFKA_SCHEME = "kafka://"


class Option:
    """A command-line option and its ``argparse`` settings."""

    def __init__(self, flag: str, help_text: str, **settings: object) -> None:
        self.flag = flag
        self.settings = {"help": help_text, **settings}


def date_option(flag: str, help_text: str, **settings: object) -> Option:
    """Create an option that accepts an ISO date."""
    return Option(
        flag, help_text, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings
    )


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


INPUT_OPTION = Option("--input", "folder of the raw tables", required=True)
WAREHOUSE_OPTION = Option(
    "--warehouse", "root folder of the output tables", required=True
)
DATABASE_OPTION = Option(
    "--database", "the shop's database in the change feed", default=DEFAULT_DATABASE
)
TOPIC_OPTIONS = (
    Option(
        "--topics", f"folder of the topics, or {KAFKA_SCHEME}host:port", required=True
    ),
    Option(
        "--kafka-options",
        "JSON file of further options for the Kafka connector",
        type=_json_file,
        default={},
    ),
)
USER_TABLE_OPTIONS = (
    Option(
        "--users",
        "Parquet path, table:NAME or JDBC URL of the user table",
        required=True,
    ),
    Option(
        "--users-options",
        "JSON file of reader options, such as credentials",
        type=_json_file,
    ),
    date_option("--as-of", "the date of buyers' ages; today by default"),
)
PERIOD_OPTIONS = (
    date_option(
        "--from", "first date; the first of the source by default", dest="first"
    ),
    date_option("--to", "last date; the last of the source by default", dest="last"),
)
RULE_OPTIONS = (
    Option(
        "--window-minutes",
        "length of the rule's window",
        type=int,
        default=DEFAULT_RULE.window_minutes,
    ),
    Option(
        "--min-accounts",
        "coupon accounts that make an alert",
        type=int,
        default=DEFAULT_RULE.min_accounts,
    ),
)
STREAM_OPTIONS = (
    Option("--checkpoint", "folder for the job's progress and state", required=True),
    Option(
        "--interval",
        "time between batches, such as '10 seconds'; the job's own by default",
    ),
    Option("--drain", "process what has arrived, then stop", action="store_true"),
    Option(
        "--preview", "print up to 1,000 result rows of each batch", action="store_true"
    ),
    Option("--files-per-batch", "most input files to take in one batch", type=int),
    Option(
        "--state-partitions",
        "partitions of Spark's state store; fixed by the first start",
        type=int,
    ),
    Option(
        "--unload-state",
        "close each partition of the state after its task, to save memory",
        action="store_true",
    ),
    Option(
        "--join-salts",
        "tasks that share one order's lines in the sale join; fixed by the first start",
        type=int,
    ),
)


@dataclass(frozen=True)
class Context:
    """The Spark session and parsed ``arguments`` for a command."""

    spark: SparkSession
    arguments: Namespace

    def read(self, *table_names: str) -> list[DataFrame]:
        """Read the named raw tables."""
        return [
            Datasets(self.spark, self.arguments.input).read(name)
            for name in table_names
        ]

    def stream(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream."""
        return Datasets(self.spark, self.arguments.input).stream(
            table_name, self.arguments.files_per_batch
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse containing the output tables."""
        return Warehouse(self.spark, self.arguments.warehouse)

    @property
    def topics(self) -> Topics:
        """The Kafka or file-based topic backend."""
        location = self.arguments.topics
        if location.startswith(KAFKA_SCHEME):
            return KafkaTopics(
                self.spark,
                location.removeprefix(KAFKA_SCHEME),
                self.arguments.kafka_options,
            )
        return FolderTopics(self.spark, location, self.arguments.files_per_batch)

    @property
    def users(self) -> UserSource:
        """The source of the user table."""
        return make_user_source(
            self.spark, self.arguments.users, self.arguments.users_options
        )

    @property
    def as_of(self) -> date:
        """The reference date for calculating buyer ages."""
        return self.arguments.as_of or today()

    @property
    def period(self) -> Period:
        """The date range to process."""
        return Period.of_dates(self.arguments.first, self.arguments.last)

    @property
    def rule(self) -> CouponRule:
        """The coupon alert rule."""
        return CouponRule(
            self.arguments.window_minutes, min_accounts=self.arguments.min_accounts
        )

    @property
    def run(self) -> RunOptions:
        """The run options for a streaming job."""
        return RunOptions(
            **{
                option.name: getattr(self.arguments, option.name)
                for option in fields(RunOptions)
            }
        )


Command = Callable[[Context], None]


@dataclass
class CommandGroup:
    """A group of related commands and their shared options."""

    name: str
    summary: str
    shared: Sequence[Option] = ()
    commands: dict[str, tuple[Command, Sequence[Option]]] = field(default_factory=dict)

    def command(self, *options: Option) -> Callable[[Command], Command]:
        """Return a decorator that registers a function as a command under its hyphenated name."""

        def register(handler: Command) -> Command:
            self.commands[handler.__name__.replace("_", "-")] = (
                handler,
                (*options, *self.shared),
            )
            return handler

        return register
