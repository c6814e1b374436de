"""Shared CLI options and helpers for declaring subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from wallglean.functions.photos import SIZE_POLICIES
from wallglean.operators.pages import DEFAULT_PAGE_SIZE
from wallglean.schemas import IMAGE_RESPONSES_SCHEMA
from wallglean.sources.database import Database
from wallglean.sources.hosts import Hosts, LiveHosts, RecordedHosts
from wallglean.sources.http import RequestPolicy
from wallglean.sources.inputs import read_input
from wallglean.sources.tables import Table
from wallglean.streaming.runner import Schedule

# Adds one or more arguments to a parser.
Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]
    epilog: str | None = None

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        help_kwargs = {
            "help": self.run.__doc__,
            "description": self.run.__doc__,
            "epilog": self.epilog,
        }
        parser = subparsers.add_parser(
            self.name, formatter_class=RawDescriptionHelpFormatter, **help_kwargs
        )
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def option(flag: str, description: str, **kwargs) -> Option:
    """Declare a single argument; `kwargs` are passed to `add_argument`."""
    help_text = (
        f"{description} (default: %(default)s)" if "default" in kwargs else description
    )
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def required_option(flag: str, description: str) -> Option:
    return option(flag, description, required=True)


def mutually_exclusive_options(*alternatives: Option) -> Option:
    """Declare a group of arguments of which exactly one must be given."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in alternatives:
            add_option(group)

    return add_group


STORE_OPTION = required_option("--store", "root folder of the groups and posts tables")
GROUPS_OPTION = required_option(
    "--groups", "the groups; only those whose `allow` is true count"
)
OUTPUT_OPTION = required_option("--output", "root folder of the job's output")
PAGE_SIZE_OPTION = option(
    "--page-size", "posts per page, at most 100", type=int, default=DEFAULT_PAGE_SIZE
)
SIZE_POLICY_OPTION = option(
    "--size-policy",
    "how a photo's rendition is chosen",
    choices=SIZE_POLICIES,
    default="nearest",
)

DATABASE_OPTIONS = [
    required_option("--url", "JDBC URL of the database"),
    option(
        "--properties",
        "local file of key=value lines for JDBC, such as user and password",
        type=Path,
    ),
    option(
        "--connections",
        "tasks that talk to the database at a time",
        type=int,
        default=Database.connections,
    ),
]

SCHEDULE_OPTIONS = [
    option(
        "--interval",
        "seconds between batches",
        type=float,
        default=Schedule.interval_seconds,
    ),
    option("--time-limit", "stop after this many seconds", type=float),
    option(
        "--drain",
        "work through the input that is there, then stop",
        action="store_true",
    ),
    option("--files-per-batch", "most input files that one batch takes", type=int),
]


def request_policy_options(defaults: RequestPolicy) -> list[Option]:
    """Return the options read by `build_request_policy`, with default values from `defaults`."""
    return [
        option(
            "--rate",
            "requests per second of the whole cluster",
            type=float,
            default=defaults.requests_per_second,
        ),
        option(
            "--connections",
            "tasks that send requests",
            type=int,
            default=defaults.connections,
        ),
        option(
            "--timeout",
            "seconds to wait for an answer",
            type=float,
            default=defaults.timeout_seconds,
        ),
        option(
            "--attempts",
            "most tries per request",
            type=int,
            default=defaults.max_attempts,
        ),
    ]


HOST_OPTIONS = [
    option("--recorded", "replay this table of answers instead of asking the hosts"),
    *request_policy_options(RequestPolicy()),
]


def parse_properties(lines: Sequence[str]) -> dict[str, str]:
    """Parse `key=value` lines into a dict, skipping lines that have no `=` or start with `#`."""
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {key.strip(): value.strip() for key, value in pairs}


def build_database(arguments: Namespace) -> Database:
    lines = (
        arguments.properties.read_text().splitlines() if arguments.properties else []
    )
    return Database(arguments.url, parse_properties(lines), arguments.connections)


def get_checkpoint_path(arguments: Namespace) -> str:
    """Return the command's streaming checkpoint location under the output folder."""
    return f"{arguments.output}/checkpoints/{arguments.command}"


def build_schedule(arguments: Namespace) -> Schedule:
    return Schedule(arguments.interval, arguments.time_limit, arguments.drain)


def build_request_policy(arguments: Namespace) -> RequestPolicy:
    return RequestPolicy(
        arguments.rate, arguments.connections, arguments.timeout, arguments.attempts
    )


def build_hosts(spark: SparkSession, arguments: Namespace, root: str) -> Hosts:
    """Return a replay fetcher if `--recorded` is set, else a live fetcher that records to `<root>/image_responses`."""
    if arguments.recorded:
        return RecordedHosts(
            read_input(spark, arguments.recorded, "image_responses"), arguments.attempts
        )
    return LiveHosts(
        Table(spark, f"{root}/image_responses", IMAGE_RESPONSES_SCHEMA),
        build_request_policy(arguments),
    )
